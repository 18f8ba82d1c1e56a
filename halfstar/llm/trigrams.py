"""Build a trigram index of a corpus and derive Boolean trigram queries from regular expressions.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index and queries
are case-insensitive, so one index serves all patterns.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.sparse_joins import set_bit_positions, bit_mask

# Subpatterns that can match more distinct strings than this are not expanded into an exact set.
MAX_EXACT_STRINGS = 12

# Java parses nested or intersected character classes and `\v` differently from Python.
JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\v")


@dataclass(frozen=True)
class Query:
    """A Boolean query over `parts` (trigrams or subqueries): AND if `needs_all`, otherwise OR."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, frozenset())


def derive_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if no trigram is known to be required."""
    try:
        return (
            MATCH_ALL
            if JAVA_ONLY_SYNTAX.search(pattern)
            else _to_query(_analyse_sequence(syntax.parse(pattern)))
        )
    except re.error:
        return MATCH_ALL


def build_index(documents: DataFrame) -> DataFrame:
    """Build the inverted index: a `members` bitmap of matching documents per `trigram` and `block` of 64 ids.

    The index can be stored and reused when the patterns change. If it is queried directly, Spark
    pushes the trigram filter down to the scan. Null ids and null texts have no postings.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.lower("text").cast("binary").alias("bytes")
    )
    positions = texts.withColumn(
        "place",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))),
    )
    group_keys = _trigram_hash(F.substring("bytes", F.col("place"), 3)).alias(
        "trigram"
    ), F.shiftright("doc_id", 6).alias("block")
    bitmap = F.bit_or(bit_mask(F.col("doc_id").bitwiseAND(63)))
    return (
        positions.where("doc_id IS NOT NULL")
        .groupBy(*group_keys)
        .agg(bitmap.alias("members"))
    )


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `doc_id` that satisfies any query, with the `names` of those queries. No query may be `MATCH_ALL`."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = index.where(
        F.col("trigram").isin(
            [_trigram_hash(F.lit(trigram.encode())) for trigram in query_trigrams]
        )
    )
    blocks = postings.groupBy("block").agg(
        F.array(*map(_evaluate_postings, queries.values())).alias("members")
    )
    union_bitmap = F.aggregate(
        "members", F.lit(0).cast("bigint"), lambda acc, bitmap: acc.bitwiseOR(bitmap)
    )
    names = F.filter(
        F.lit(list(queries)),
        lambda _, i: F.bit_get(F.col("members")[i], F.col("bit")) == 1,
    )
    matches = blocks.withColumn("bit", F.explode(set_bit_positions(union_bitmap)))
    return matches.select(
        (F.shiftleft("block", 6) + F.col("bit")).alias("doc_id"), names.alias("names")
    )


def _trigram_hash(trigram: Column) -> Column:
    return F.hash(trigram)


def _evaluate_postings(query: Query | str) -> Column:
    """Return an aggregate expression that evaluates `query` on a block's posting bitmaps."""
    if isinstance(query, str):
        return F.bit_or(
            F.when(
                F.col("trigram") == _trigram_hash(F.lit(query.encode())),
                F.col("members"),
            ).otherwise(0)
        )
    bitmaps = map(_evaluate_postings, query.parts)
    return reduce(
        lambda left, right: (
            left.bitwiseAND(right) if query.needs_all else left.bitwiseOR(right)
        ),
        bitmaps,
    )


def _combine_queries(needs_all: bool, parts: list[Query]) -> Query:
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    selective_parts = frozenset(parts) - {MATCH_ALL}
    return (
        next(iter(selective_parts))
        if len(selective_parts) == 1
        else Query(needs_all, selective_parts)
    )


def _to_query(analysis: set[str] | Query) -> Query:
    """Convert a subpattern's set of exact strings to a query. An existing query is returned unchanged."""
    if isinstance(analysis, Query):
        return analysis
    trigram_sets = [
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in analysis
    ]
    return _combine_queries(False, [Query(True, trigrams) for trigrams in trigram_sets])


def _analyse_sequence(nodes) -> set[str] | Query:
    clauses, exact_strings = [], {""}
    for analysis in (_analyse_node(*node) for node in nodes):
        if isinstance(analysis, Query):
            clauses, exact_strings = [*clauses, _to_query(exact_strings), analysis], {
                ""
            }
        elif len(exact_strings) * len(analysis) > MAX_EXACT_STRINGS:
            clauses, exact_strings = [*clauses, _to_query(exact_strings)], analysis
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in analysis
            }
    return (
        _combine_queries(True, [*clauses, _to_query(exact_strings)])
        if clauses
        else exact_strings
    )


def _analyse_node(operator, argument) -> set[str] | Query:
    match operator:
        case syntax.LITERAL if argument < 128:
            return {chr(argument).lower()}
        case syntax.RANGE if argument[1] < 128:
            return {chr(code).lower() for code in range(argument[0], argument[1] + 1)}
        case syntax.IN:
            return _analyse_alternation([_analyse_node(*member) for member in argument])
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if min_repeats:
                return _to_query(_analyse_sequence(list(body) * min(min_repeats, 3)))
            return (
                _analyse_alternation([{""}, _analyse_sequence(body)])
                if max_repeats == 1
                else MATCH_ALL
            )
    return MATCH_ALL


def _analyse_alternation(options: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(option, set) for option in options)
        and len(exact_strings := set().union(*options)) <= MAX_EXACT_STRINGS
    ):
        return exact_strings
    return _combine_queries(False, [_to_query(option) for option in options])
