"""Document fingerprinting using I-Match (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) falls within a band. This excludes common,
uninformative terms as well as rare ones such as typos and serial numbers. A signature is the hash of a document's
sorted, distinct lexicon terms. Changing a single term changes the signature, so additional signatures are computed
over random subsets ranging from 1/2 to 1/256 of the lexicon. The more terms two documents share, the more of their
signatures match.
"""

import math
import re
from dataclasses import dataclass
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sensorflock.llm.columns import identity, unique_column_name
from sensorflock.llm.joins import join_salted
from sensorflock.llm.repeats import FrequentDuplicates
from sensorflock.llm.tables import save

# Keep terms that appear in at most 1 in 5 documents and at least 1 in 10,000.
IDF_BAND = (math.log(5), math.log(10_000))
NUM_SIGNATURES = 32
# At 8 bytes per term, this caps the broadcast at 32 MB.
MAX_BROADCAST_TERMS = 4_000_000

# ASCII text is lowercased and tokenized with a byte translation table, which is several times faster than a regex.
_ASCII_TRANSLATION_TABLE = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256)).lower())
_NON_ASCII_SEPARATOR = re.compile(r"[^\x00-\x7f\w]")
_HASH_SEED = 42
_MIN_SUBSET_FRACTION = 1 / 256


@dataclass(frozen=True)
class Lexicon:
    """A table of XXH64 ``term`` hashes and document frequencies (``rows``), plus a sorted broadcast if it is small."""

    table: DataFrame
    sorted_terms: Broadcast | None


def fit_lexicon(
    documents: DataFrame,
    *,
    text_col: str = "text",
    idf_band: tuple[float, float] = IDF_BAND,
    min_documents: int = 2,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> Lexicon:
    """Build a lexicon of the terms that appear in at least ``min_documents`` documents and have an IDF in ``idf_band``.

    IDF is ``ln(document count / document frequency)``. Terms are lowercased runs of letters and digits. Every row
    counts as a document, including duplicates and nulls.
    """
    terms = documents.select(_terms(F.col(text_col)).alias("terms")).select(
        F.explode_outer("terms").alias("term")
    )
    doc_frequencies = (
        terms.groupBy("term")
        .agg(F.count("*").alias("rows"))
        .where(F.col("term").isNotNull())
    )
    in_band = F.log(documents.count() / F.col("rows")).between(*idf_band) & (
        F.col("rows") >= min_documents
    )
    table = save(doc_frequencies.where(in_band), "lexicon")
    if table.count() > broadcast_terms:
        return Lexicon(table, None)
    sorted_terms = np.sort(table.select("term").toArrow()["term"].to_numpy())
    return Lexicon(table, documents.sparkSession.sparkContext.broadcast(sorted_terms))


def add_fingerprints(
    documents: DataFrame,
    lexicon: Lexicon,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "fingerprint",
    signatures: int = NUM_SIGNATURES,
    min_terms: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Add an array of signatures computed over each document's full text.

    The first signature uses the full lexicon. A signature of 0 means the text has no terms in that subset.

    Identical texts have identical fingerprints, and word order and repetition are ignored. A text with fewer than
    ``min_terms`` lexicon terms falls back to all its terms, so that unrelated short texts do not match. Null texts,
    empty texts and texts with no words share one fingerprint. Every row is returned, even if its id is null or
    duplicated. Other columns pass through, but an existing ``output_col`` is overwritten. A lexicon too large to
    broadcast is joined instead, with the same result.
    """
    generator = _SignatureGenerator(signatures, min_terms, seed)
    text = F.col(text_col)
    if (lexicon_bc := lexicon.sorted_terms) is not None:

        @F.arrow_udf("array<long>")
        def fingerprint_broadcast(texts: pa.Array) -> pa.Array:
            doc_terms = map(_hash_terms, texts)
            return _to_list_array(
                [
                    generator.sign(terms, _filter_to_lexicon(terms, lexicon_bc.value))
                    for terms in doc_terms
                ]
            )

        return documents.withColumn(
            output_col, fingerprint_broadcast(text.cast("binary"))
        )

    @F.arrow_udf("array<long>")
    def fingerprint_joined(texts: pa.Array, lexicon_terms: pa.Array) -> pa.Array:
        term_arrays = (
            np.array(terms.as_py() or [], np.int64) for terms in lexicon_terms
        )
        return _to_list_array(
            list(map(generator.sign, map(_hash_terms, texts), term_arrays))
        )

    duplicates = FrequentDuplicates(documents, id_col, text_col)
    temp_col = unique_column_name(documents, f"{output_col}_terms")
    terms = duplicates.thinned().select(
        identity(id_col, text_col).alias("key"), F.explode(_terms(text)).alias("term")
    )
    matched_terms = join_salted(terms, lexicon.table, "term", "key")
    terms_by_doc = matched_terms.groupBy("key").agg(
        F.sort_array(F.collect_set("term")).alias("value")
    )
    return (
        duplicates.attach(terms_by_doc, temp_col)
        .withColumn(output_col, fingerprint_joined(text.cast("binary"), temp_col))
        .drop(temp_col)
    )


def likeness(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets empty in both documents. Identical texts score 1."""
    matches = F.zip_with(left, right, lambda x, y: F.when((x != 0) | (y != 0), x == y))
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


class _SignatureGenerator:
    """Compute signatures over the full lexicon and random subsets of it.

    A term belongs to a subset if its hash times the subset's random odd multiplier is below the subset's limit.
    """

    def __init__(self, n_signatures: int, min_terms: int, seed: int):
        if n_signatures < 1:
            raise ValueError("there must be at least one signature")
        self._multipliers = (
            np.random.default_rng(seed).integers(
                2**64, size=(n_signatures - 1, 1), dtype=np.uint64
            )
            | 1
        )
        self._limits = (
            np.geomspace(0.5, _MIN_SUBSET_FRACTION, n_signatures - 1) * 2.0**64
        ).astype(np.uint64)[:, None]
        self._min_terms = min_terms

    def sign(self, terms: np.ndarray, lexicon_terms: np.ndarray) -> np.ndarray:
        selected_terms = (
            lexicon_terms if len(lexicon_terms) >= self._min_terms else terms
        ).view(np.uint64)
        in_subset = selected_terms * self._multipliers < self._limits
        subset_bytes = np.broadcast_to(selected_terms, in_subset.shape)[
            in_subset
        ].tobytes()
        offsets = accumulate(
            (in_subset.sum(axis=1) * selected_terms.itemsize).tolist(), initial=0
        )
        subsets = [subset_bytes[start:end] for start, end in pairwise(offsets)]
        hashes = [
            xxh64_intdigest(subset, index) if subset else 0
            for index, subset in enumerate(subsets, 1)
        ]
        return np.array([xxh64_intdigest(selected_terms), *hashes], np.uint64).view(
            np.int64
        )


def _terms(text: Column) -> Column:
    @F.arrow_udf("array<long>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return _to_list_array(list(map(_hash_terms, texts)))

    return extract_terms(text.cast("binary"))


def _hash_terms(text: pa.BinaryScalar) -> np.ndarray:
    """Return the sorted hashes of a text's distinct terms."""
    content = text.as_py() or b""
    if not content.isascii():
        content = _NON_ASCII_SEPARATOR.sub(
            " ", content.decode(errors="replace").lower()
        ).encode()
    terms = set(content.translate(_ASCII_TRANSLATION_TABLE).split())
    hashes = np.fromiter(
        map(xxh64_intdigest, terms, repeat(_HASH_SEED)), np.uint64, len(terms)
    )
    return np.sort(hashes.view(np.int64))


def _filter_to_lexicon(terms: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    return (
        terms[lexicon.take(np.searchsorted(lexicon, terms), mode="clip") == terms]
        if len(lexicon)
        else terms[:0]
    )


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return pa.array(rows, pa.list_(pa.int64()))
