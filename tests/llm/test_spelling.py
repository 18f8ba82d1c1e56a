"""Tests for grouping spelling variants. All words and misspellings are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm.position_index import PositionIndex
from halfstar.llm.sorted_groups import rebatch_by_group
from halfstar.llm.spelling import (
    SpellingConfig,
    assign_cells,
    group_spellings,
    extract_words,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    sort_rows,
    prose,
    collect_sorted_rows,
    table,
    build_rows_with_edge_cases,
)


@given(
    st.lists(
        st.text("abé😀", min_size=1, max_size=5), min_size=1, max_size=200, unique=True
    )
)
def test_index_returns_count_and_first_neighbour_at_edit_distance_one(words):
    upper_bounds = np.full(len(words), len(words))
    neighbour_counts, first_neighbours = PositionIndex(words).neighbours(
        np.arange(len(words)),
        0 * upper_bounds,
        upper_bounds,
        6 + upper_bounds,
        max(map(len, words)),
    )
    for word, count, first in zip(words, neighbour_counts, first_neighbours):
        edits = brute_force.generate_single_edits(word, "abé😀")
        neighbours = [i for i, other in enumerate(words) if other in edits]
        assert (count, first) == (len(neighbours), min(neighbours, default=len(words)))


@given(st.lists(st.integers(0, 4)).map(sorted), st.integers(1, 5))
def test_rebatching_does_not_split_groups(keys, batch_size):
    batches = [
        pa.record_batch({"key": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert sum(rebatched, []) == keys and sum(
        len(set(batch_keys)) for batch_keys in rebatched
    ) == len(set(keys))


def test_preferred_forms_ties_and_chains_match_hand_computed_values(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "colr": 99,
        "colon": 12,
        "colox": 3,
        "coloxs": 5,
        "dolor": 2,
        "Zebra": 3,
    }
    documents = table(spark, [(1, f"{word}, " * n) for word, n in counts.items()])
    assert sorted(group_spellings(extract_words(documents)).collect()) == [
        ("colon", None, "colon", 12, 2, None),
        ("color", "colour", "colour", 12, 3, 24),
        ("colour", None, "colour", 24, 1, None),
        ("colox", "colon", "colon", 3, 3, 12),
        ("coloxs", None, "coloxs", 5, 1, None),
        ("zebra", None, "zebra", 3, 0, None),
    ]


def test_dense_vocabulary_with_small_cells_matches_brute_force_on_edge_cases(
    spark, no_broadcast
):
    rng = random.Random(1)
    words = ["".join(rng.choices("aaAbÉé", k=rng.randint(3, 8))) for _ in range(30_000)]
    rows = build_rows_with_edge_cases(
        [" ".join(words[:100]), "-7".join(words[100:]), prose(rng, 50) * 3]
    )
    expected = brute_force.group_spelling_variants(
        word for _, text in rows for word in brute_force.extract_latin_words(text)
    )
    assert collect_sorted_rows(
        group_spellings(extract_words(table(spark, rows)), SpellingConfig(cell_size=4)),
        "*",
    ) == sort_rows(expected)


def test_handles_null_short_long_and_non_latin_words(spark):
    long_word = prose(random.Random(2), 1_000)
    words = [
        None,
        "",
        "a",
        "b",
        "b",
        "ab",
        "😀",
        "😀a",
        "～",
        long_word,
        long_word,
        long_word[:900] + long_word[901:],
    ]
    occurrences = table(spark, zip(words), "given string").withColumn(
        "word", F.col("given")
    )
    actual = group_spellings(occurrences, SpellingConfig(1, 1))
    expected = brute_force.group_spelling_variants(words[:-3], 1, 1)
    expected += [
        (long_word, None, long_word, 2, 1, None),
        (words[-1], long_word, long_word, 1, 1, 2),
    ]
    assert collect_sorted_rows(actual, "*") == sort_rows(expected)


def test_common_prefix_does_not_skew_cell_sizes(spark):
    vocabulary = spark.range(5_000).selectExpr(
        "format_string('international%04d', id) AS word", "3 AS n"
    )
    entries, _ = assign_cells(vocabulary, 128)
    sizes = [row["count"] for row in entries.groupBy("cell").count().collect()]
    assert max(sizes) <= 128 and sum(sizes) <= 12 * 5_000


def test_rejects_dominance_that_allows_cycles():
    with pytest.raises(ValueError, match="dominance"):
        SpellingConfig(dominance=1)
