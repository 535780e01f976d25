"""Scan text for credentials using a trigram inverted index.

Each rule's regex is converted to a Boolean query over trigrams. The posting lists of those trigrams are intersected
to find candidate documents, and the regex runs only on those candidates. A rule with no required trigrams scans
every document.
"""

import operator
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflock.llm.columns import (
    bind,
    identity,
    null_to_empty,
    prefix_sums,
    unique_column_name,
)
from sensorflock.llm.repeats import FrequentDuplicates
from sensorflock.llm.tables import save
from sensorflock.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    trigrams_in,
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret using the leftmost non-overlapping matches of a Java regex.

    The secret is capture ``group``, which must end where the match ends; use a lookahead for trailing context. Matches
    must not be empty. A match is dropped if its secret is shorter than ``min_chars`` characters. The span covers only
    the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    whole_match: bool = False

    @property
    def query(self) -> Query:
        return build_trigram_query(self.pattern)


# Password and token assignments, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus the published formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]{2,10} )?PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
)


def build_trigram_index(
    documents: DataFrame,
    trigrams: Collection[str] | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build an inverted index of (``trigram``, ``document``) postings from the lowercased texts.

    The full index can be reused with any rule. If ``trigrams`` is given, only those are indexed, which is enough for a
    single scan.
    """
    trigram_pattern = (
        "(?s:...)" if trigrams is None else _build_trigram_pattern(trigrams)
    )
    # Lowercasing uses the JVM locale, and a Turkish locale would turn I into a dotless i.
    lowercase_text = F.lower(F.replace(text_col, F.lit("I"), F.lit("i")))
    matched_trigrams = F.array_distinct(
        F.regexp_extract_all(lowercase_text, F.lit(f"(?=({trigram_pattern}))"), 1)
    )
    trigrams_df = documents.select(
        identity(id_col, text_col).alias("document"), matched_trigrams.alias("found")
    )
    # A plain explode would add a filter that computes the array a second time.
    return trigrams_df.select(
        F.explode_outer("found").alias("trigram"), "document"
    ).where(F.col("trigram").isNotNull())


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    *,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with each secret's ``kind``, ``start`` and ``end``, ordered by start and then by rule.

    Offsets are zero-based code point positions, with an exclusive end. ``index`` may be a saved result of
    ``build_trigram_index`` for these documents.

    Every row is returned and its full text is searched, including rows with null or duplicate ids. A null or empty
    text has no spans. Other columns are preserved, but an existing ``spans`` column is overwritten. Empty input
    returns no rows.
    """
    if not rules:
        raise ValueError("there must be at least one rule")
    queries = {
        rule_id: rule.query
        for rule_id, rule in enumerate(rules)
        if rule.query != MATCH_ALL
    }
    rule_ids_col = unique_column_name(documents, "candidate_for")
    if queries:
        trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
        if index is None:
            index = build_trigram_index(
                documents, trigrams, id_col=id_col, text_col=text_col
            )
        candidates_df = save(
            _find_candidates(index.where(F.col("trigram").isin(trigrams)), queries),
            "secret-candidates",
        )
        documents = FrequentDuplicates(documents, id_col, text_col).attach(
            candidates_df, rule_ids_col
        )
    spans_per_rule = []
    for rule_id, rule in enumerate(rules):
        is_candidate = (
            F.array_contains(rule_ids_col, rule_id)
            if rule_id in queries
            else F.lit(True)
        )
        spans_per_rule.append(
            F.when(
                is_candidate, _extract_spans(null_to_empty(text_col), rule, rule_id)
            ).otherwise(F.array())
        )
    spans = F.transform(
        F.sort_array(F.concat(*spans_per_rule)),
        lambda span: F.struct(
            *[span[field].alias(field) for field in ("kind", "start", "end")]
        ),
    )
    return documents.withColumn("spans", spans).drop(rule_ids_col)


def _build_trigram_pattern(trigrams: Collection[str]) -> str:
    """Build a trigram regex that fails fast at most positions by checking character classes, then the first character."""
    char_classes = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in zip(*trigrams)
    )
    branches = [
        f"{re.escape(first_char)}(?:{'|'.join(re.escape(trigram[1:]) for trigram in group)})"
        for first_char, group in groupby(sorted(trigrams), key=operator.itemgetter(0))
    ]
    return f"(?={char_classes})(?:{'|'.join(branches)})" if trigrams else "(?!)"


def _find_candidates(postings_df: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each candidate document with the ids of the rules whose trigram queries it satisfies.

    Grouping by document intersects all posting lists at once, so a common trigram does not become a hot key.
    """
    trigrams_df = postings_df.groupBy(F.col("document").alias("key")).agg(
        F.collect_set("trigram").alias("present")
    )
    rule_ids = F.array_compact(
        F.array(
            *[
                F.when(_query_to_predicate(query), rule_id)
                for rule_id, query in queries.items()
            ]
        )
    )
    return trigrams_df.select("key", rule_ids.alias("value")).where(F.size("value") > 0)


def _query_to_predicate(query: Query) -> Column:
    if isinstance(query, str):
        return F.array_contains("present", query)
    terms = sorted(query.terms, key=lambda term: sorted(trigrams_in(term)))
    return reduce(
        operator.and_ if isinstance(query, AllOf) else operator.or_,
        map(_query_to_predicate, terms),
    )


def _extract_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Extract a rule's spans. End offsets are the cumulative lengths of the matches and the gaps before them."""
    pattern = F.lit(rule.pattern)

    def build_span(end: Column, span_text: Column) -> Column:
        fields = {
            "start": end - F.length(span_text),
            "rule": F.lit(rule_id),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def build_valid_spans(
        end_offsets: Column, matches: Column, secrets: Column
    ) -> Column:
        spans = F.zip_with(
            end_offsets, matches if rule.whole_match else secrets, build_span
        )
        return F.filter(spans, lambda _, i: F.length(secrets[i]) >= rule.min_chars)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        end_offsets = F.slice(prefix_sums(offset_deltas), 2, F.size(matches))
        secrets = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        return F.when(
            F.size(matches) > 0,
            bind(secrets, partial(build_valid_spans, end_offsets, matches)),
        ).otherwise(F.array())

    return bind(F.regexp_extract_all(text, pattern, 0), locate_matches)
