"""Check every report on the sample corpus against a brute-force reference or held-out labels."""

import hashlib
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from halfstar.cli import discover_jobs
from halfstar.llm import reports, reports_sql
from tests.comparing import assert_plan_scales, assert_same_rows
from tests.llm import brute_force


def read(data_dir, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


@pytest.fixture(scope="module")
def texts(medium_dir):
    return dict(read(medium_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def report(spark, medium_dir):
    """Yield a function that returns a report's rows keyed by id.

    All reports are submitted up front because a single report leaves most cores idle.
    """

    def collect_rows_by_id(job):
        result = job(spark, medium_dir)
        assert_plan_scales(result)
        rows = result.collect()
        assert len({row[0] for row in rows}) == len(rows)
        return {row[0]: row for row in rows}

    with ThreadPoolExecutor(4) as pool:
        futures = {
            job: pool.submit(collect_rows_by_id, job)
            for job in discover_jobs([reports]).values()
        }
        yield lambda job: futures[job].result()


@pytest.mark.parametrize(
    "job, find, kinds",
    [
        (
            reports.secret_report,
            brute_force.generic_secrets,
            ["assign", "access", "hex"],
        ),
        (
            reports.personal_data_report,
            brute_force.entities,
            ["email", "ip", "card", "phone"],
        ),
    ],
    ids=["secrets", "personal data"],
)
def test_span_report_counts_and_hashes_match_brute_force(
    report, texts, job, find, kinds
):
    rows = report(job)
    assert rows.keys() == texts.keys() and any(row["spans"] for row in rows.values())
    for doc_id, row in rows.items():
        spans = find(texts[doc_id])
        assert [row[f"n_{kind}"] for kind in kinds] == [
            sum(span[0] == kind for span in spans) for kind in kinds
        ]
        assert row["base_sha256"] == sha256(format_spans(spans))
        assert ",".join(
            span for span in row["spans"].split(",") if span.split(":")[0] in kinds
        ) == format_spans(spans)
        assert bool(row["spans"]) == bool(spans)


@pytest.mark.parametrize(
    "job, statement",
    [
        (reports.repeated_passage_report, reports_sql.REPEATED_PASSAGES_SQL),
        (reports.contamination_report, reports_sql.CONTAMINATION_SQL),
    ],
    ids=["passages", "contamination"],
)
def test_report_matches_reference_sql(spark, small_dir, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{small_dir}/{name}.parquet"))
        assert_same_rows(job(spark, small_dir), pa.table(connection.sql(statement)))


def test_repeated_passages(report, texts):
    expected = {}
    for doc_id, kept_words in brute_force.remove_duplicate_ngrams(texts, 20).items():
        n_words = len(brute_force.split_on_whitespace(texts[doc_id]))
        expected[doc_id] = (
            doc_id,
            n_words,
            n_words - len(kept_words),
            sha256(" ".join(kept_words)),
        )
    assert report(reports.repeated_passage_report) == expected


def test_line_dedup_leaves_unique_lines_and_removes_only_near_duplicates(report, texts):
    rows = report(reports.repeated_line_report)
    before = {
        line
        for text in texts.values()
        for line in (text or "").split("\n")
        if line.strip()
    }
    after = [
        line
        for row in rows.values()
        for line in (row["text"] or "").split("\n")
        if line.strip()
    ]
    assert rows.keys() == texts.keys() and len(after) == len(set(after)) < len(before)
    for removed in before - set(after):
        words = set(removed.split())
        candidates = (
            line
            for line in before
            if line != removed
            and 2 * len(words.intersection(line.split())) >= len(words)
        )
        assert any(
            brute_force.jaccard_similarity(removed, line) >= 0.8 for line in candidates
        )


def test_line_dedup_has_high_recall_against_all_pairs_comparison(report, texts):
    lines = {
        line
        for text in texts.values()
        for line in (text or "").split("\n")
        if line.strip()
    }
    shingle_counts = Counter(
        shingle for line in lines for shingle in brute_force.shingles(line)
    )
    lines_by_shingle = defaultdict(list)
    # Prefix filtering: lines with Jaccard similarity >= 0.8 must share one of their rarest n // 5 + 1 shingles.
    for line in lines:
        shingles = sorted(
            brute_force.shingles(line),
            key=lambda shingle: (shingle_counts[shingle], shingle),
        )
        for shingle in shingles[: len(shingles) // 5 + 1]:
            lines_by_shingle[shingle].append(line)
    pairs = {
        pair for bucket in lines_by_shingle.values() for pair in combinations(bucket, 2)
    }
    roots = brute_force.components(
        lines, (pair for pair in pairs if brute_force.jaccard_similarity(*pair) >= 0.8)
    )
    deduped_texts = (
        row["text"] or "" for row in report(reports.repeated_line_report).values()
    )
    kept_roots = [
        roots[line]
        for text in deduped_texts
        for line in text.split("\n")
        if line.strip()
    ]
    assert (
        set(kept_roots) == set(roots.values())
        and len(lines) - len(kept_roots)
        >= 0.98 * (len(lines) - len(set(kept_roots)))
        > 100
    )


def test_near_duplicates(report, texts):
    hashes = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    roots = brute_force.components(
        hashes,
        [
            (a, b)
            for a in hashes
            for b in hashes
            if (hashes[a] ^ hashes[b]).bit_count() <= 4
        ],
    )
    assert report(reports.near_duplicate_report) == {
        doc_id: (doc_id, f"{hashes[doc_id]:016x}", roots[doc_id]) for doc_id in hashes
    }


def test_near_duplicate_embeddings(report, medium_dir):
    vectors = read(medium_dir, "embeddings", "vec_id", "embedding", "label")
    edges = brute_force.find_similar_vector_pairs(vectors)
    roots = brute_force.components([row[0] for row in vectors], edges)
    expected = {
        vec_id: (vec_id, sum(vec_id in edge for edge in edges), root, vec_id == root)
        for vec_id, root in roots.items()
    }
    assert report(reports.near_embedding_report) == expected


def test_quality_is_predicted_for_held_out_documents(report, texts, medium_dir):
    rows = report(reports.quality_report)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
    for label in (0, 1):
        labelled_rows = [
            rows[doc_id]
            for doc_id, quality in read(medium_dir, "labels", "doc_id", "quality")
            if quality == label
        ]
        is_correct = [
            row["predicted"] == label for row in labelled_rows if row["held_out"]
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_contamination(report, texts, medium_dir):
    ngram_index = brute_force.build_benchmark_ngram_index(
        read(medium_dir, "benchmark", "item_id", "text")
    )
    expected = {}
    for doc_id, text in texts.items():
        n_words, n_hit, items, is_contaminated = brute_force.measure_contamination(
            text, ngram_index
        )
        expected[doc_id] = (
            doc_id,
            n_words,
            n_hit,
            len(items),
            sha256(",".join(items)),
            is_contaminated,
        )
    assert report(reports.contamination_report) == expected and any(
        row[-1] for row in expected.values()
    )


def test_source_mix_is_within_one_document_of_each_target(report, texts):
    rows = report(reports.source_mix_report)
    assert {doc_id: row["size"] for doc_id, row in rows.items()} == {
        doc_id: len(brute_force.split_on_whitespace(texts[doc_id])) for doc_id in texts
    }
    targets = {row["source"]: row["target"] for row in rows.values()}
    assert sum(targets.values()) == pytest.approx(
        sum(row["size"] for row in rows.values())
    )
    for source, target in targets.items():
        source_rows = [row for row in rows.values() if row["source"] == source]
        assert abs(sum(row["taken"] for row in source_rows) - target) <= max(
            row["size"] for row in source_rows
        )


def test_licence_phrases(report, texts):
    phrases = {
        ("cc", "by"): "cc-by",
        ("general", "public", "license"): "gpl",
        ("all", "rights", "reserved"): "reserved",
    }
    rows = report(reports.licence_report)
    assert rows.keys() == texts.keys() and any(
        row["labels"] != row["base_labels"] for row in rows.values()
    )
    for doc_id, row in rows.items():
        words = brute_force.extract_normalized_words(texts[doc_id])
        matches = [
            (pos, phrases[ngram])
            for n in (2, 3)
            for pos, ngram in enumerate(brute_force.build_ngrams(words, n))
            if ngram in phrases
        ]
        starts = [pos for pos, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row["labels"].split(",")) and (
            row["score"] > 0
        ) == bool(row["labels"])


def test_spellings(report, texts):
    expected = brute_force.group_spelling_variants(
        word
        for text in texts.values()
        for word in brute_force.extract_latin_words(text)
    )
    assert report(reports.spelling_report) == {row[0]: row for row in expected}
    assert any(form not in (None, root) for _, form, root, *_ in expected)


def test_toxicity_is_predicted_for_held_out_documents(report, texts, medium_dir):
    rows = report(reports.toxicity_report)
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    # The sample has only about 40 confirmed toxic texts across four languages, too few to learn each language's insults.
    for label, min_recall in ((0, 0.97), (1, 0.5)):
        labelled_rows = [
            rows[doc_id]
            for doc_id, toxic in read(medium_dir, "labels", "doc_id", "toxic")
            if toxic == label
        ]
        is_correct = [
            row["predicted"] == label for row in labelled_rows if row["held_out"]
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_token_alignments(report, texts):
    expected = zip(texts, brute_force.compute_token_alignments(texts.values()))
    assert report(reports.token_alignment_report) == {
        doc_id: (doc_id, *counts, groups and sha256(groups))
        for doc_id, (*counts, groups) in expected
    }
