"""Test that distinct rows sharing an id are processed independently. All texts and vectors are synthetic."""

import random

import pytest

from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.embedding_dedup import cluster_embeddings
from halfstar.llm.line_dedup import drop_repeated_lines
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.substring_dedup import dedup_substrings
from halfstar.llm.ties import with_rank
from tests.comparing import get_physical_plan
from tests.llm.corpora import sort_rows, prose, collect_sorted_rows, table

SHARED, OWN, OTHER, LATER = (prose(random.Random(seed), 60) for seed in range(4))


def test_exact_duplicate_rows_need_no_tie_break_or_shuffle(spark):
    ranked, rank_col = with_rank(
        table(spark, [(7, "a"), (7, "a"), (-3, None), (None, "a"), (None, "b")])
    )
    assert all(
        row[rank_col] == row["doc_id"] for row in ranked.collect()
    ) and "Exchange" not in get_physical_plan(ranked)


def test_ranks_follow_id_order_regardless_of_row_order(spark, no_broadcast):
    rows = [(5, str(i), 0) for i in range(50)] + [
        (5, "0", 0),
        (5, None, 0),
        (-9, "z", 0),
        (2**40, "", 0),
    ]
    results = []
    for input_rows in (rows, rows[::-1]):
        ranked, rank_col = with_rank(
            table(spark, input_rows, "doc_id bigint, text string, rank int")
        )
        results.append(sorted(ranked.select(rank_col, "doc_id", "text").collect()))
    ranks, ids, _ = zip(*results[0])
    assert results[0] == results[1] and len(set(ranks)) == len(set(rows))
    assert list(ids) == sorted(doc_id for doc_id, *_ in rows)


def test_line_dedup_handles_rows_with_same_id_independently(
    spark, no_broadcast, only_built_in_functions
):
    rows = [
        (1, SHARED),
        (2, f"{SHARED}\n{OWN}"),
        (2, OTHER),
        (2, OTHER),
        (2, None),
        (3, f"{LATER}\n{OTHER}"),
    ]
    documents = table(spark, [*rows, (None, SHARED)])
    deduped = drop_repeated_lines(documents)
    expected = [
        (1, SHARED),
        (2, OWN),
        (2, OTHER),
        (2, OTHER),
        (2, None),
        (3, LATER),
        (None, SHARED),
    ]
    assert deduped.dtypes == documents.dtypes and collect_sorted_rows(
        deduped, "doc_id", "text"
    ) == sort_rows(expected)


def test_substring_dedup_handles_rows_with_same_id_independently(spark):
    rows = [
        (1, SHARED),
        (2, f"{SHARED} {OWN}"),
        (2, OTHER),
        (2, None),
        (3, f"{LATER} {OTHER}"),
        (None, SHARED),
    ]
    expected = [
        (1, 0, SHARED),
        (2, 60, OWN),
        (2, 0, OTHER),
        (2, 0, ""),
        (3, 60, LATER),
        (None, 0, SHARED),
    ]
    assert collect_sorted_rows(
        dedup_substrings(table(spark, rows)), "doc_id", "n_removed", "text"
    ) == sort_rows(expected)


def test_decontamination_keeps_clean_row_sharing_id_with_contaminated_row(spark):
    benchmark = table(spark, [(1, SHARED)], "item_id bigint, text string")
    assert collect_sorted_rows(
        drop_contaminated(table(spark, [(2, SHARED), (2, OWN)]), benchmark),
        "doc_id",
        "text",
    ) == [(2, OWN)]


def test_near_dedup_keeps_one_document_per_cluster_when_clusters_share_ids(spark):
    rows = [
        (1, SHARED),
        (2, SHARED),
        (2, OWN),
        (2, OTHER),
        (2, OTHER.replace(" ", "\t")),
        (3, OWN),
        (None, OWN),
    ]
    documents = table(spark, rows)
    deduped = drop_near_duplicates(documents)
    actual = [
        (doc_id, text.replace("\t", " "))
        for doc_id, text in collect_sorted_rows(deduped, "doc_id", "text")
    ]
    assert deduped.dtypes == documents.dtypes
    assert sort_rows(actual) == sort_rows(
        [(1, SHARED), (2, OWN), (2, OTHER), (None, OWN)]
    )


@pytest.mark.parametrize(
    "tied", [([0, 1], 0), ([1, 0], 1)], ids=["another vector", "another label"]
)
def test_vectors_with_same_id_are_clustered_independently(spark, tied):
    rows = [
        (10, [1, 0], 0),
        (20, [1, 0.01], 0),
        (20, *tied),
        (20, None, 0),
        (30, *tied),
        (40, *tied),
    ]
    actual = cluster_embeddings(
        table(spark, rows, "vec_id bigint, embedding array<double>, label int")
    )
    first_cluster = [(10, 1, 10, True), (20, 1, 10, False)]
    second_cluster = [(20, 2, 20, True), (30, 2, 20, False), (40, 2, 20, False)]
    assert collect_sorted_rows(actual, "*") == sort_rows(
        [*first_cluster, *second_cluster, (20, 0, 20, True)]
    )
