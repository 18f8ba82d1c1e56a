import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.llm import merge_path, tokenising
from halfstar.llm.reports import TOKENIZER_FILES
from halfstar.llm.token_alignment import (
    SUM_COLUMNS,
    align_tokens,
    count_pairs,
    aggregate_link_counts,
)
from halfstar.llm.tokenising import Codec, JointEncoder, read_tokenizer
from tests.comparing import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    sort_rows,
    prose,
    collect_sorted_rows,
    table,
    build_rows_with_edge_cases,
)

END_OFFSETS = st.sets(st.integers(1, 59)).map(
    lambda offsets: np.array(sorted(offsets | {60}))
)
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
    "\x1c",
    "\x00",
    "a",
    "the",
]
TEXT_FRAGMENTS += [
    "'s",
    "'",
    ".",
    "12",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "я",
    "語",
    "😀",
    "—",
    "<s>",
    "<0x41>",
]
TEXT_FRAGMENTS += [
    "<|endoftext|>",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    "\N{REPLACEMENT CHARACTER}",
]


@pytest.fixture(scope="module")
def pair():
    return [
        read_tokenizer(Path(os.environ["TOKENIZER_DIR"], name))
        for name in TOKENIZER_FILES
    ]


@pytest.fixture(scope="module")
def encoder(pair):
    return JointEncoder(pair)


@given(END_OFFSETS, END_OFFSETS)
def test_diagonal_crossings_match_sequential_merge(a, b):
    from_a = [side == "a" for _, side in sorted([*product(a, "a"), *product(b, "b")])]
    assert merge_path.diagonal_crossings(a, b, np.arange(len(from_a) + 1)).tolist() == [
        0,
        *np.cumsum(from_a),
    ]


@given(END_OFFSETS, END_OFFSETS, st.integers(1, 9))
def test_overlaps_and_groups_are_correct_for_any_partition_size(a, b, n_steps):
    overlaps = merge_path.find_overlaps(a, b, n_steps)
    expected = {
        (np.searchsorted(a, byte), np.searchsorted(b, byte)) for byte in range(1, 61)
    }
    assert (
        sorted(zip(overlaps.a, overlaps.b)) == sorted(expected)
        and np.bincount(overlaps.piece).max() <= n_steps
    )
    for ends, groups in zip((a, b), merge_path.token_groups(a, b, n_steps)):
        assert groups.tolist() == np.searchsorted(np.intersect1d(a, b), ends).tolist()


def assert_matches_full_text_encoding(encoder, texts):
    for side, tokens in enumerate(encoder.encode(pa.array(texts, pa.string()))):
        expected = [
            [
                token_id
                for group in brute_force.token_groups(text)
                for token_id in group[side]
            ]
            for text in texts
        ]
        assert [
            ids.tolist() for ids in np.split(tokens.ids, tokens.firsts[1:-1])
        ] == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.just(" ")).map("".join)
        | st.text(),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder._by_words
    assert_matches_full_text_encoding(encoder, texts)


def test_word_cache_eviction_does_not_change_tokens(encoder, monkeypatch):
    monkeypatch.setattr(tokenising, "MEMORY_BYTES", 500)
    for seed in (1, 2, 1):
        assert_matches_full_text_encoding(encoder, [prose(random.Random(seed), 100)])


def test_texts_are_not_split_when_tokens_span_words():
    class PhraseTokenizer:
        def load(self):
            return Codec(
                [b" a b", b" a"], lambda texts: [[int(text == " a")] for text in texts]
            )

    (tokens,) = JointEncoder([PhraseTokenizer()]).encode(pa.array(["a b", "c", "a"]))
    assert [field.tolist() for field in tokens] == [[0, 1], [4, 6], [0, 1, 1, 2]]


@pytest.mark.parametrize(
    "max_shared_pairs",
    [0, 300, 10**6],
    ids=["all joined", "rare ones joined", "none joined"],
)
def test_alignments_and_counts_match_brute_force_on_edge_cases(
    spark, no_broadcast, pair, max_shared_pairs
):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=40)) + prose(rng, 30) for _ in range(60)
    ]
    texts += [
        "a ▁ b",
        " ",
        prose(rng, 20_000),
        *(prefix + char * 300 for prefix, char in product("x=", "a=-.*_")),
    ]
    rows = [
        *build_rows_with_edge_cases(texts),
        (7, "one text"),
        (7, "another text under its id"),
    ]
    actual = aggregate_link_counts(
        align_tokens(table(spark, rows), *pair, steps_per_piece=5), max_shared_pairs
    )
    expected = [
        (doc_id, *row)
        for (doc_id, _), row in zip(
            rows, brute_force.compute_token_alignments(text for _, text in rows)
        )
    ]
    assert collect_sorted_rows(
        actual, "doc_id", "n_a", "n_b", "n_groups", *SUM_COLUMNS, "groups"
    ) == sort_rows(expected)


def test_large_group_is_counted_without_enumerating_links(spark):
    class TwoByteTokenizer:
        """Stub tokenizer that splits a space and a run of x into a token of `lead` bytes, then two-byte tokens."""

        def __init__(self, lead):
            self.lead = lead

        def load(self):
            return Codec(
                [b" x"[: self.lead], b"xx", b"xxx"[self.lead :]],
                lambda texts: [[0, *[1] * 10**5, 2]],
            )

    aligned = align_tokens(
        table(spark, [(1, "x" * 200_002)]), TwoByteTokenizer(1), TwoByteTokenizer(2)
    )
    assert collect_sorted_rows(
        aggregate_link_counts(aligned), "n_a", "n_b", "n_groups", *SUM_COLUMNS
    ) == [(100_002, 100_002, 1, *[100_002**2] * 3)]


def test_count_pairs_uses_document_frequency_and_marks_all_ties_as_best(spark, pair):
    texts = ["1234 1234 tokenizers", "1234"]
    aligned = align_tokens(table(spark, enumerate(texts)), *pair)
    links_per_doc = [
        {link for group in brute_force.token_groups(text) for link in product(*group)}
        for text in texts
    ]
    counts = Counter(link for links in links_per_doc for link in links)
    expected = [
        (a, b, n, n == max(m for (other_a, _), m in counts.items() if other_a == a))
        for (a, b), n in counts.items()
    ]
    assert collect_sorted_rows(
        count_pairs(aligned), "a_id", "b_id", "n_documents", "is_best"
    ) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(aligned)


def test_invalid_utf8_produces_no_tokens(spark, pair):
    documents = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xff").cast("string").alias("text")
    )
    assert aggregate_link_counts(align_tokens(documents, *pair)).collect() == [
        (0, 0, 0, 0, "", 0, 0, 0)
    ]
