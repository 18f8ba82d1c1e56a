"""Report jobs that run one operator on a full table and summarise each row with counts and hashes instead of text."""

import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.decontamination import find_contamination
from halfstar.llm.embedding_dedup import cluster_embeddings
from halfstar.llm.licence_templates import DEFAULT_TEMPLATES, KEY_PHRASES
from halfstar.llm.licences import scan_licences
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.mixing import mix_report
from halfstar.llm.personal_data import ENTITY_PATTERNS, sanitise
from halfstar.llm.quality import QualityModel, score_quality
from halfstar.llm.secret_scan import GENERIC_RULES, scan_secrets
from halfstar.llm.simhash import group_near_duplicates
from halfstar.llm.spelling import group_spellings, extract_words
from halfstar.llm.substring_dedup import dedup_substrings
from halfstar.llm.tables import is_held_out, read_corpus_table, read_training_labels
from halfstar.llm.token_alignment import (
    SUM_COLUMNS,
    align_tokens,
    aggregate_link_counts,
)
from halfstar.llm.tokenising import read_tokenizer
from halfstar.llm.toxicity import ToxicityModel, score_toxicity

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document.

    `n_assign`, `n_access` and `n_hex` count the spans matched by the generic rules, and `base_sha256` is
    the hash of that span list. `spans` lists the matches of all rules, formatted as `kind:start:end`.
    """
    scanned_df = scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _span_report(scanned_df, [rule.kind for rule in GENERIC_RULES])


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words covered by a previously seen 20-gram, and a hash of the remaining text."""
    deduped_df = dedup_substrings(read_corpus_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without exact or near duplicates of earlier lines, plus the number of lines removed."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 4)."""
    grouped_df = group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return grouped_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_embedding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's same-label edges (cosine threshold 0.98), its component and if it represents it."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality score. Labels in the 25% `held_out` split are excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = QualityModel.fit(documents, read_training_labels(spark, data_dir))
    return _score_report(score_quality(documents, model), "quality")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count of words covered by benchmark 13-grams, and a hash of the matched item ids."""
    contamination_df = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    item_cols = F.size("items").cast("bigint").alias("n_items"), digest.alias(
        "items_sha256"
    )
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document.

    `n_email`, `n_ip`, `n_card` and `n_phone` count the entities, and `base_sha256` is the digest of
    their list. `spans` lists them and the terms that disclose them, each as `kind:start:end`.
    """
    return _span_report(
        sanitise(read_corpus_table(spark, data_dir, "documents")), ENTITY_PATTERNS
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document for a data mix with source weights 5, 2 and 1."""
    mix_df = mix_report(read_corpus_table(spark, data_dir, "documents"))
    return mix_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences that each document names or quotes.

    `n_base`, `first_word`, `last_word` and `base_labels` describe key phrase matches only.
    `labels` and `score` cover all templates.
    """
    key_phrase_ids = [DEFAULT_TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    scanned_df = scan_licences(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("spans", lambda span: span["template"].isin(key_phrase_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct("base.label"))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each word, its more frequent spelling at edit distance 1, and the root spelling of that chain."""
    return group_spellings(
        extract_words(read_corpus_table(spark, data_dir, "documents"))
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score. Labels in the 20% `held_out` split are excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(documents, read_training_labels(spark, data_dir, "toxic"))
    return _score_report(score_toxicity(documents, model), "toxic")


def token_alignment_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token alignment between two tokenizers, and the corpus frequency of its links.

    Loads `TOKENIZER_FILES` from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
    variable. `groups_sha256` is the hash of the alignment groups, or empty if the document has no tokens.
    """
    base_dir = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    tokenizer_a, tokenizer_b = (
        read_tokenizer(base_dir / name) for name in TOKENIZER_FILES
    )
    aligned_df = align_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_a, tokenizer_b
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    link_counts_df = aggregate_link_counts(
        aligned_df.withColumn("groups_sha256", digest).drop("groups")
    )
    return link_counts_df.select(
        "doc_id", "n_a", "n_b", "n_groups", *SUM_COLUMNS, "groups_sha256"
    )


def _score_report(scored_df: DataFrame, label: str) -> DataFrame:
    return scored_df.select(
        "doc_id", is_held_out(label).alias("held_out"), "score", "predicted"
    )


def _span_report(scanned_df: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", formatted)

    count_cols = [
        F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(format_spans(filter_spans(*base_kinds)), 256)
    return scanned_df.select(
        "doc_id",
        *count_cols,
        digest.alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
