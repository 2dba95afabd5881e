"""Trigram indexing of texts, and translation of regular expressions into Boolean trigram queries.

A text can match a regex only if it satisfies the regex's query. Trigrams are lowercase printable
ASCII, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.llm.rows import row_key, select_before_explode

# Larger character classes and sets of alternatives are treated as wildcards, which only makes a query less selective.
_MAX_CLASS, _MAX_STRINGS = 8, 64
# Syntax that Spark's regex dialect and Python's parser interpret differently: nested classes, octals, some flags.
_DIALECT_MISMATCH_PATTERN = re.compile(
    r"\[\^?\]?(?:\\.|[^\]\\])*(?:\[|&&)|\\0|\(\?[a-zA-Z-]*[uUx]"
)


class TrigramQuery(NamedTuple):
    """A conjunction (if ``needs_all``) or disjunction of trigrams and subqueries."""

    needs_all: bool
    parts: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for part in self.parts
            for trigram in ([part] if isinstance(part, str) else part.trigrams())
        }

    def holds(self, trigrams: Column) -> Column:
        """Return a predicate that checks whether an array of trigrams satisfies the query."""
        predicates = (
            F.array_contains(trigrams, p) if isinstance(p, str) else p.holds(trigrams)
            for p in self.parts
        )
        return reduce(
            operator.and_ if self.needs_all else operator.or_,
            predicates,
            F.lit(self.needs_all),
        )


MATCH_ALL = TrigramQuery(True, frozenset())
# Result of analyzing a subexpression: either the exact set of strings it matches, or a query.
_MatchInfo = set[str] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching ``pattern`` satisfies, or ``MATCH_ALL`` if no trigram is required."""
    if _DIALECT_MISMATCH_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern, re.ASCII)))
    except re.error:
        return MATCH_ALL


def build_trigram_postings(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build an inverted index pairing each requested ``trigram`` with the ``key`` of every row containing it."""
    # Slicing binary data takes constant time, whereas slicing a string scans its characters from the start.
    texts = select_before_explode(
        docs, key=row_key(), data=F.lower("text").cast("binary")
    )
    positions = texts.withColumn(
        "at",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("data") - 2, F.lit(1)))),
    )
    postings = positions.select(
        F.substring("data", F.col("at"), 3).cast("string").alias("trigram"), "key"
    )
    return postings.filter(F.col("trigram").isin(sorted(trigrams))).distinct()


def search(postings: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Evaluate the queries on the postings, returning each matching ``key`` with the query names it ``satisfies``."""
    trigram_sets = postings.groupBy("key").agg(
        F.collect_set("trigram").alias("present")
    )
    names = F.array(
        *(
            F.when(query.holds(F.col("present")), name)
            for name, query in queries.items()
        )
    )
    return trigram_sets.select("key", F.array_compact(names).alias("satisfies")).filter(
        F.size("satisfies") > 0
    )


def _analyze_sequence(elements: Iterable[tuple]) -> _MatchInfo:
    literals, clauses = {""}, []
    for opcode, argument in elements:
        info = _element(opcode, argument)
        if isinstance(info, TrigramQuery):
            literals, clauses = {""}, [*clauses, _as_query(literals), info]
        elif len(literals) * len(info) > _MAX_STRINGS:
            literals, clauses = info, [*clauses, _as_query(literals)]
        else:
            literals = {prefix + suffix for prefix in literals for suffix in info}
    return (
        TrigramQuery(True, frozenset([*clauses, _as_query(literals)]) - {MATCH_ALL})
        if clauses
        else literals
    )


def _element(opcode: object, argument: object) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_character_class([(opcode, argument)])
        case syntax.IN:
            return _analyze_character_class(argument)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in argument[1]]
            if all(isinstance(branch, set) for branch in branches):
                return set().union(*branches)
            return _any_of(map(_as_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _element(syntax.BRANCH, (None, [[], body]))
            info = _analyze_sequence(list(body) * min(min_repeats, 3))
            return info if min_repeats == max_repeats <= 3 else _as_query(info)
    return MATCH_ALL


def _analyze_character_class(members: Iterable[tuple]) -> _MatchInfo:
    characters = set()
    for opcode, argument in members:
        low, high = (
            (argument, argument)
            if opcode is syntax.LITERAL
            else argument if opcode is syntax.RANGE else (0, 0)
        )
        if low < ord(" ") or high > ord("~"):
            return MATCH_ALL
        characters |= {chr(code).lower() for code in range(low, high + 1)}
    return characters if len(characters) <= _MAX_CLASS else MATCH_ALL


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    minimal = (
        text for text in known if not any(other in text for other in known - {text})
    )
    return _any_of(
        TrigramQuery(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in minimal
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)
