"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.decontamination import drop_contaminated
from halfstar.llm.line_dedup import drop_repeated_lines
from halfstar.llm.mixing import mix_documents
from halfstar.llm.quality import QualityModel, drop_low_quality
from halfstar.llm.simhash import drop_near_duplicates
from halfstar.llm.tables import read_corpus_table, read_training_labels
from halfstar.sources.scratch import materialize, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and keep the documents it accepts.

    Only the text is scored, with null treated as empty, so duplicate rows get the same result. Texts
    are never truncated, and different texts that share an id are scored independently.
    """
    return drop_low_quality(
        docs, QualityModel.fit(docs, read_training_labels(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, drop documents left blank, and recompute `n_chars`.

    The first occurrence of each line is kept. Rows with a null or blank text or a null id pass through.
    Duplicate rows get the same result, and different texts that share an id are treated as separate
    documents. Lines are never truncated for comparison.
    """
    return _recompute_n_chars(drop_repeated_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Null and empty texts form one cluster. Duplicate rows are reduced to one, and rows with a null id
    pass through. Different texts that share an id are treated as separate documents, and texts are
    never truncated for hashing.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more, leaving the rest unchanged.

    Only the text is searched, so null and empty texts pass through and duplicate rows get the same result.
    Texts are never truncated, and different texts that share an id are searched independently.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source weights, adding each row's `epoch` and `position` in the mix.

    Null and empty texts are never selected, a null source counts as its own source, and duplicate rows
    are selected together. Different texts that share an id are treated as separate documents. Only the
    text in which a source reaches its target is truncated, at that point. Input columns named `size`,
    `source_size`, `target`, `epoch`, `position` or `taken` are kept with an `input_` prefix.
    """
    return _recompute_n_chars(mix_documents(docs))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
