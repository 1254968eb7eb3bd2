"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular expression matching with a trigram index" (2012). Trigrams are
three bytes of UTF-8 with A-Z lowercased. A query may produce false positives, but never false
negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import Any

# Larger character classes are treated as wildcards, and larger string sets are not enumerated.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    terms: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    terms: frozenset[Query]


Query = bytes | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query for an ``re.ASCII`` pattern, or ``MATCH_ALL`` if it requires no trigrams."""
    parsed = syntax.parse(pattern, re.ASCII)
    return _analyze_sequence(parsed).query


def trigrams_in(query: Query) -> set[bytes]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.terms))
    )


def _combine_queries(
    query_type: type[AllOf | AnyOf], queries: Iterable[Query]
) -> Query:
    terms = frozenset().union(
        *(q.terms if isinstance(q, query_type) else [q] for q in queries)
    )
    if query_type is AnyOf and MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else query_type(terms)


def _build_contains_any_query(strings: Iterable[bytes]) -> Query:
    """Build a query for texts containing any of ``strings``, factoring out common trigrams."""
    trigram_sets = [
        {string[i : i + 3] for i in range(len(string) - 2)} for string in strings
    ]
    common = set.intersection(*trigram_sets)
    return _combine_queries(
        AllOf,
        [
            *common,
            _combine_queries(
                AnyOf,
                (
                    _combine_queries(AllOf, trigrams - common)
                    for trigrams in trigram_sets
                ),
            ),
        ],
    )


@dataclass(frozen=True)
class _MatchInfo:
    """Every match has a prefix in ``starts``, has a suffix in ``ends`` and satisfies ``query``.

    If ``exact`` is true, both sets contain the complete matching strings.
    """

    exact: bool
    starts: set[bytes]
    ends: set[bytes]
    query: Query


def _exact_match_info(strings: set[bytes]) -> _MatchInfo:
    return _MatchInfo(True, strings, strings, _build_contains_any_query(strings))


def _inexact_match_info(
    prefixes: set[bytes], suffixes: set[bytes], query: Query
) -> _MatchInfo:
    """Truncate prefixes and suffixes to two bytes, the most a boundary-crossing trigram can use."""
    affix_sets = {string[:2] for string in prefixes}, {
        string[-2:] for string in suffixes
    }
    return _MatchInfo(
        False,
        *(affixes if len(affixes) <= _MAX_STRINGS else {b""} for affixes in affix_sets),
        query,
    )


_EMPTY_MATCH = _exact_match_info({b""})
_ANY_MATCH = _inexact_match_info({b""}, {b""}, MATCH_ALL)


def _cross_concat(left_strings: set[bytes], right_strings: set[bytes]) -> set[bytes]:
    return {left + right for left in left_strings for right in right_strings}


def _analyze_concatenation(first: _MatchInfo, second: _MatchInfo) -> _MatchInfo:
    boundary_strings = _cross_concat(first.ends, second.starts)
    within_limit = len(boundary_strings) <= _MAX_STRINGS
    if first.exact and second.exact and within_limit:
        return _exact_match_info(boundary_strings)
    return _inexact_match_info(
        boundary_strings if first.exact else first.starts,
        boundary_strings if second.exact else second.ends,
        _combine_queries(
            AllOf,
            [
                first.query,
                second.query,
                (
                    _build_contains_any_query(boundary_strings)
                    if within_limit
                    else MATCH_ALL
                ),
            ],
        ),
    )


def _analyze_alternation(one: _MatchInfo, other: _MatchInfo) -> _MatchInfo:
    prefixes = one.starts | other.starts
    if one.exact and other.exact and len(prefixes) <= _MAX_STRINGS:
        return _exact_match_info(prefixes)
    return _inexact_match_info(
        prefixes,
        one.ends | other.ends,
        _combine_queries(AnyOf, [one.query, other.query]),
    )


def _analyze_repetition(min_count: int, max_count: int, body: _MatchInfo) -> _MatchInfo:
    if min_count == 0:
        return (
            _analyze_alternation(_EMPTY_MATCH, body) if max_count == 1 else _ANY_MATCH
        )
    unroll_count = min(min_count, 3)
    unrolled = reduce(_analyze_concatenation, [body] * unroll_count)
    return (
        unrolled
        if max_count == unroll_count
        else _inexact_match_info(unrolled.starts, unrolled.ends, unrolled.query)
    )


def _analyze_char_class(members: list[tuple[Any, Any]]) -> _MatchInfo:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return _ANY_MATCH
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    if sum(high - low + 1 for low, high in ranges) > _MAX_CHAR_CLASS_SIZE:
        return _ANY_MATCH
    return _exact_match_info(
        {chr(c).encode().lower() for low, high in ranges for c in range(low, high + 1)}
    )


def _analyze_sequence(nodes: Iterable[tuple[Any, Any]]) -> _MatchInfo:
    return reduce(_analyze_concatenation, map(_analyze_node, nodes), _EMPTY_MATCH)


def _analyze_node(node: tuple[Any, Any]) -> _MatchInfo:
    match node:
        case syntax.LITERAL, _:
            return _analyze_char_class([node])
        case syntax.IN, members:
            return _analyze_char_class(members)
        case syntax.BRANCH, (_, branches):
            return reduce(_analyze_alternation, map(_analyze_sequence, branches))
        case syntax.SUBPATTERN, (_, flags, _, body) if not flags & re.UNICODE:
            return _analyze_sequence(body)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            body,
        ):
            return _analyze_repetition(min_count, max_count, _analyze_sequence(body))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return _EMPTY_MATCH
    return _ANY_MATCH
