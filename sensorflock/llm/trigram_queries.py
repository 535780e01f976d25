"""Convert a regular expression to a Boolean query over the trigrams that every match must contain (Cox, 2012).

Trigrams are lowercase ASCII. Unsupported syntax is treated as matching anything, so a query may produce false
positives but never false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as codes
from re import _parser as parser

_MAX_EXACT_STRINGS = 16

# Java syntax that Python's parser would misinterpret: character class set operations, \v, octals and the x and u flags.
_INCOMPATIBLE_SYNTAX = re.compile(r"&&|\[(?:[^\]\\]|\\.)*\[|\\[v0]|\(\?[a-z]*[xu]")


@dataclass(frozen=True)
class AllOf:
    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())

# Analysis result for a subpattern: either the exact set of strings it can match, or a query that its matches satisfy.
_RegexInfo = frozenset[str] | Query


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a Java regular expression. Return ``MATCH_ALL`` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_sequence(parser.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.terms))
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(
        term
        for query in queries
        for term in (query.terms if isinstance(query, AllOf) else [query])
    )
    return next(iter(terms)) if len(terms) == 1 else AllOf(terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else AnyOf(terms)


def _as_query(known: _RegexInfo) -> Query:
    if not isinstance(known, frozenset):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyze_sequence(nodes: Iterable) -> _RegexInfo:
    """Concatenate the exact string sets of adjacent nodes, up to the size limit, so trigrams can span nodes."""
    queries, exact_strings = [], frozenset([""])
    for info in (_analyze_node(*node) for node in nodes):
        if not isinstance(info, frozenset):
            queries += [_as_query(exact_strings), info]
            exact_strings = frozenset([""])
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            queries.append(_as_query(exact_strings))
            exact_strings = info
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in info
            )
    return _all_of([*queries, _as_query(exact_strings)]) if queries else exact_strings


def _analyze_node(opcode, argument) -> _RegexInfo:
    match opcode, argument:
        case codes.LITERAL, code_point if code_point < 128:
            return frozenset([chr(code_point).lower()])
        case codes.RANGE, (first, last) if last < 128:
            return frozenset(
                chr(code_point).lower() for code_point in range(first, last + 1)
            )
        case codes.IN, members:
            return _analyze_alternation([_analyze_node(*member) for member in members])
        case codes.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case codes.SUBPATTERN, (*_, body):
            return _analyze_sequence(body)
        case (
            (codes.MAX_REPEAT | codes.MIN_REPEAT | codes.POSSESSIVE_REPEAT),
            (min_count, max_count, body),
        ):
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([frozenset([""]), _analyze_sequence(body)])
            required = _analyze_sequence(list(body) * min(min_count, 3))
            return required if min_count == max_count <= 3 else _as_query(required)
        case ((codes.AT | codes.ASSERT | codes.ASSERT_NOT), _):
            return frozenset([""])
    return MATCH_ALL


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        exact_strings = frozenset().union(*branches)
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _any_of(map(_as_query, branches))
