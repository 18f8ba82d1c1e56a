"""Tests for the quality classifier and benchmark decontamination. Low-quality texts and benchmark items are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.decontamination import ContaminationConfig, find_contamination
from halfstar.llm.fm_index import FMIndex, suffix_array
from halfstar.llm.quality import QualityModel, CovarianceShrinkage, score_quality
from halfstar.llm.reports import quality_report
from halfstar.llm.text_statistics import CHARACTER_CLASSES, compute_statistics
from tests.comparing import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_rows,
    junk,
    prose,
    collect_sorted_rows,
    table,
    build_rows_with_edge_cases,
)

LABELS = "doc_id bigint, quality int"
ITEMS = "item_id bigint, text string"


def test_classifies_unseen_texts_and_scores_edge_case_rows(spark, output_dir):
    rng = random.Random(1)
    texts = [
        (junk if i % 3 == 0 else prose)(rng, rng.randrange(40, 400)) for i in range(300)
    ]
    rows = build_rows_with_edge_cases([*texts, prose(rng, 50_000)])
    labels = [(doc_id, int(i % 3 > 0)) for i, (doc_id, _) in enumerate(rows[:150])]
    model = QualityModel.fit(
        table(spark, rows),
        table(spark, [*labels, labels[1], (None, 1), (rows[200][0], None)], LABELS),
    )
    model.save(spark, output_dir)
    scored = score_quality(
        table(spark, rows), QualityModel.load(spark, output_dir)
    ).collect()
    predicted = {row["doc_id"]: row["predicted"] for row in scored}
    expected = [int(i % 3 > 0) for i in range(150, 300)]
    assert [predicted[doc_id] for doc_id, _ in rows[150:301]] == [*expected, 1]
    assert len(scored) == len(rows) and all(0 <= row["score"] <= 1 for row in scored)


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    documents = table(spark, [(1, "a"), (2, "b c"), (3, None)])
    scored = score_quality(
        documents, QualityModel.fit(documents, table(spark, labels, LABELS))
    )
    assert [row["score"] for row in scored.collect()] == pytest.approx([expected] * 3)


def test_fit_uses_exactly_the_labeled_texts(spark, no_broadcast):
    rng = random.Random(7)
    texts = [(prose if i % 2 else junk)(rng, 50) for i in range(400)]
    labels = table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(60)], "doc_id int, quality int"
    )
    model = QualityModel.fit(table(spark, list(enumerate(texts))), labels)
    labeled_features = compute_statistics(pa.array(texts[:60]))
    assert model.poor.mean == pytest.approx(labeled_features[0::2].mean(axis=0))
    assert model.good.mean == pytest.approx(labeled_features[1::2].mean(axis=0))


def test_scores_match_bayes_rule_without_shrinkage():
    rng = np.random.default_rng(2)
    class_samples = [rng.normal(0, 2, (39, 3)), rng.normal(1, 1, (59, 3))]
    design_matrices = [
        np.column_stack([np.ones(len(samples)), samples]) for samples in class_samples
    ]
    model = QualityModel.from_moments(
        np.array([matrix.T @ matrix for matrix in design_matrices]),
        CovarianceShrinkage(0, 0),
    )
    points, joint = rng.normal(size=(20, 3)), []
    for samples, prior in zip(class_samples, (0.4, 0.6)):
        covariance = np.cov(samples.T, ddof=0)
        offsets = points - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", offsets, np.linalg.inv(covariance), offsets
        )
        joint.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    assert model.probabilities(points) == pytest.approx(joint[1] / sum(joint))


def compute_reference_statistics(text):
    words, text = [
        word.encode() for word in brute_force.split_on_whitespace(text)
    ], text or ""
    trigrams = brute_force.build_ngrams(words, 3)
    n_adjacent_repeats = sum(
        left == right for left, right in brute_force.build_ngrams(words, 2)
    )
    ratios = [
        sum(map(text.count, char_class)) / (len(text.encode()) + 61)
        for char_class in CHARACTER_CLASSES.values()
    ]
    counts = (
        sum(len(word) <= 3 for word in words) + 3,
        n_adjacent_repeats,
        len(trigrams) - len(set(trigrams)),
    )
    ratios += [count / (len(words) + 10) for count in counts]
    return [*np.sqrt(ratios), np.log((sum(map(len, words)) + 50) / (len(words) + 10))]


def test_scores_match_reference_discriminant_fit_without_holdout_labels(
    spark, tmp_path
):
    rng = random.Random(3)
    texts = [
        f"{prose(rng, 60)} {junk(rng, rng.randrange(8 + doc_id % 2 * 20))}"
        for doc_id in range(200)
    ]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (0, "Another text under that id, 2 times!"),
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(205)] + [(0, 0)]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")

    features = np.array([compute_reference_statistics(text) for _, text in rows])
    log_joint = []
    train_labels = {
        (doc_id, label)
        for doc_id, label in labels
        if zlib.crc32(b"%d" % doc_id) % 4 != 2
    }
    class_samples = [
        features[[(doc_id, label) in train_labels for doc_id, _ in rows]]
        for label in (0, 1)
    ]
    pooled = sum(
        len(samples) * np.cov(samples.T, ddof=0) for samples in class_samples
    ) / sum(map(len, class_samples)) + 1e-4 * np.eye(9)
    for samples in class_samples:
        blended = 0.3 * np.cov(samples.T, ddof=0) + 0.7 * pooled
        offsets = features - samples.mean(axis=0)
        covariance = 0.95 * blended + 0.05 * np.mean(
            np.diag(blended) / np.diag(pooled)
        ) * np.diag(np.diag(pooled))
        distances = np.einsum(
            "ij,jk,ik->i", offsets, np.linalg.inv(covariance), offsets
        )
        log_joint.append(
            np.log(len(samples) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    expected = sorted(
        zip(
            (doc_id for doc_id, _ in rows),
            np.exp(log_joint[1] - np.logaddexp(*log_joint)),
        )
    )
    scored = quality_report(spark, str(tmp_path)).select("doc_id", "score")
    assert {(0, 0), (0, 1)} <= train_labels
    np.testing.assert_allclose(
        sorted(map(tuple, scored.collect())), expected, atol=1e-4
    )


def test_text_statistics_are_independent_of_batching():
    texts = ["a b c a b c a", "a a B!", *EDGE_CASE_TEXTS, "b c a"]
    unbatched = [compute_statistics(pa.array([text], pa.string()))[0] for text in texts]
    np.testing.assert_array_equal(compute_statistics(pa.array(texts)), unbatched)


SYMBOL_LISTS = st.lists(st.integers(1, 3), max_size=150)


@given(SYMBOL_LISTS, st.integers(1, 40))
def test_suffix_array_is_sorted_for_repetitive_input(symbols, n_repeats):
    symbols = [*(symbols * n_repeats)[:400], 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@given(SYMBOL_LISTS, st.lists(st.integers(1, 3), min_size=1, max_size=5))
def test_fm_index_locates_all_occurrences(symbols, pattern):
    symbols = [*symbols, 1, 2, 3]
    index = FMIndex(np.array(symbols))
    (low,), (high,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        pos
        for pos, ngram in enumerate(brute_force.build_ngrams(symbols, len(pattern)))
        if list(ngram) == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


@pytest.mark.parametrize(
    "overlap",
    [ContaminationConfig(), ContaminationConfig(block_bytes=400, shard_bytes=1)],
    ids=["whole", "in pieces"],
)
def test_contamination_matches_brute_force_on_edge_cases(spark, overlap):
    rng = random.Random(3)
    passages = [prose(rng, size) for size in (1, 3, 12, 13, 14, 60)] + ["la " * 20]
    items = [
        *enumerate(passages, 7),
        (3, passages[3]),
        (3, "naïve CAFÉ"),
        (None, "zweite zeile"),
        (4, None),
        (5, "?!"),
    ]
    fragments = [
        *passages,
        *(passage[: len(passage) * 2 // 3] for passage in passages),
        prose(rng, 50),
    ]
    texts = ["-,\n".join(rng.choices(fragments, k=3)).title() for _ in range(60)]
    texts += [
        f"{passages[3]} {prose(rng, size)}" for size in (247, 248, 40_000)
    ] + passages[3].split(" ", 1)
    rows = build_rows_with_edge_cases(texts)
    ngram_index = brute_force.build_benchmark_ngram_index(items)
    result = find_contamination(table(spark, rows), table(spark, items, ITEMS), overlap)
    expected = sort_rows(
        (doc_id, *brute_force.measure_contamination(text, ngram_index))
        for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(
            result, "doc_id", "n_words", "n_hit", "items", "contaminated"
        )
        == expected
    )


def test_overlapping_matches_are_removed_as_one_span_without_shuffle(spark):
    documents = table(spark, [(1, "😀 é: One, two three four! Stays. Two three")])
    result = find_contamination(
        documents, table(spark, [(1, "one two"), (2, "two three"), (3, "four")], ITEMS)
    )
    assert collect_sorted_rows(result, "spans", "text") == [
        ([(5, 24, 2, 6), (33, 42, 7, 9)], "😀 é: ! Stays. ")
    ]
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    assert collect_sorted_rows(
        find_contamination(documents, table(spark, [], ITEMS)), "n_hit", "items"
    ) == [(0, [])]
