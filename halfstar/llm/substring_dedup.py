"""Remove long duplicate passages by compacting the paths of the corpus's de Bruijn graph.

1. `de_bruijn` compacts repeated word n-grams into non-branching paths. A passage maps to one path
   regardless of how many documents contain it, and its earliest traversal is its source.
2. Every other traversal is a duplicate. Consecutive ones that are also consecutive in their source form one span.
3. The words of each span are verified against those of its source. The graph only stores hashes,
   so the few spans that fail verification are rechecked edge by edge against the actual words.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.de_bruijn import CompactedGraph, compact_graph
from halfstar.llm.kmer_edges import Exchange
from halfstar.llm.passages import remove_passages, with_digests
from halfstar.llm.sparse_joins import left_join_sparse
from halfstar.llm.ties import with_rank
from halfstar.operators.joins import HotKeys, lookup
from halfstar.sources.scratch import (
    materialize,
    materialize_with,
    prompt_shuffle_cleanup,
    release,
)

SPANS_TYPE = "array<struct<start:int,end:int>>"

# Spans are verified in chunks aligned to multiples of this many edges in their source. This bounds the distinct
# chunks of a source by a multiple of its length, regardless of how many documents copy from it.
EDGES_PER_CHUNK = 256


def dedup_substrings(
    documents: DataFrame, window: int = 20, exchange: Exchange = Exchange()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed`, the removed `spans` and the remaining `text` for each input row.

    Words are split on ASCII whitespace. A word is removed if it is part of a `window`-word n-gram that
    also occurs earlier, either in a document with a smaller id or in the same document. N-grams are
    matched against the original input, not the deduplicated output. `spans` holds zero-based word
    offsets, and `text` holds the remaining words joined by single spaces.

    Null and empty texts have no words and produce an empty text. Long texts are never truncated. Rows
    with a null id are left intact and never act as a source. Duplicate rows count as one document and
    each receive its result. Different texts that share an id are treated as separate documents, ordered
    by hash. Other columns are ignored, and empty input produces empty output.
    """
    ranked, rank_col = with_rank(documents.select("doc_id", "text"))
    texts = ranked.select(
        F.col(rank_col).cast("bigint").alias("doc_id"), "text"
    ).dropna()
    with prompt_shuffle_cleanup(documents.sparkSession):
        graph = compact_graph(texts, window, exchange)
        chunks = materialize(
            _split_into_chunks(find_repeated_spans(graph, window), window)
        )
        release(graph.paths, graph.traversals)
        joined, spans_col = left_join_sparse(
            ranked, F.col(rank_col), _merged(_verify_chunks(chunks, texts, window))
        )
        release(chunks)

    spans = F.coalesce(spans_col, F.array().cast(SPANS_TYPE))
    deduped = joined.select(
        "doc_id",
        spans.alias("spans"),
        remove_passages(F.col("text"), spans).alias("rest"),
    )
    return deduped.selectExpr(
        "doc_id",
        "rest.n_words",
        "rest.n_words - rest.n_kept AS n_removed",
        "spans",
        "rest.text",
    )


def find_repeated_spans(graph: CompactedGraph, window: int) -> DataFrame:
    """Return the word ranges [`start`, `end`) in `doc_id` that also occur in `source_id`, offset by `shift` words."""
    hot_keys = HotKeys(graph.paths, F.col("n_traversals"))
    with_source = lookup(
        graph.traversals,
        "path",
        graph.paths.select("path", "source_id", "source_start"),
        hot=hot_keys,
    )
    with_shift = with_source.withColumn("shift", F.col("source_start") - F.col("start"))
    duplicates = with_shift.where("source_id != doc_id OR shift != 0")

    # Gaps and islands: the number of source edges a document has skipped is constant within a span.
    partition_cols = ["doc_id", "source_id", "shift"]
    cumulative_edges = F.sum(F.col("end") - F.col("start") - window + 1).over(
        Window.partitionBy(*partition_cols).orderBy("start")
    )
    spans = duplicates.withColumn("skipped", F.col("end") - cumulative_edges).groupBy(
        *partition_cols, "skipped"
    )
    return spans.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "skipped"
    )


def _split_into_chunks(spans: DataFrame, window: int) -> DataFrame:
    """Split spans into chunks with `doc_id`, `start`, `end` and a `source` struct holding the same three fields."""
    shift = F.col("shift")
    bounds = (
        F.floor((edge + shift) / EDGES_PER_CHUNK).cast("int")
        for edge in (F.col("start"), F.col("end") - window)
    )
    block_start = F.col("block") * EDGES_PER_CHUNK - shift
    start = F.greatest("start", block_start)
    end = F.least("end", block_start + EDGES_PER_CHUNK + window - 1)
    source = F.struct(
        F.col("source_id").alias("doc_id"),
        (start + shift).alias("start"),
        (end + shift).alias("end"),
    )
    blocks = spans.withColumn("block", F.explode(F.sequence(*bounds)))
    return blocks.select(
        "doc_id", start.alias("start"), end.alias("end"), source.alias("source")
    )


def _add_source_chunks(chunks: DataFrame) -> DataFrame:
    """Append each distinct source as a chunk of its own."""
    return chunks.unionByName(
        chunks.select("source").distinct().select("source.*", "source")
    )


def _verify_chunks(chunks: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return the `doc_id`, `start` and `end` of the true duplicates in `chunks`, dropping hash false positives."""
    by_source = with_digests(_add_source_chunks(chunks), texts).groupBy("source")
    mismatched = by_source.agg(
        (F.min("digest") != F.max("digest")).alias("is_doubted")
    ).where("is_doubted")
    mismatched, metrics = materialize_with(mismatched, n=F.count("*"))
    if not metrics["n"]:
        return chunks.drop("source")
    flagged = materialize(lookup(chunks, "source", mismatched))
    verified = flagged.where("is_doubted IS NULL").select("doc_id", "start", "end")
    return verified.union(
        _find_exact_repeats(
            flagged.where("is_doubted").drop("is_doubted"), texts, window
        )
    )


def _find_exact_repeats(
    unverified: DataFrame, texts: DataFrame, window: int
) -> DataFrame:
    """Return the edges of the unverified chunks and their sources that duplicate an earlier edge in that set.

    No duplicate is missed: identical n-grams share a source, so the earlier occurrence is either that
    source, verified to equal it, or also unverified.
    """
    start = F.explode(F.sequence("start", F.col("end") - window)).alias("start")
    edges = (
        _add_source_chunks(unverified)
        .select("doc_id", start)
        .distinct()
        .withColumn("end", F.col("start") + window)
    )
    digests = materialize(with_digests(edges, texts))
    first_occurrences = materialize(
        digests.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    )
    duplicates = lookup(digests, "digest", first_occurrences).where(
        F.struct("doc_id", "start") != F.col("first")
    )
    return duplicates.select("doc_id", "start", "end")


def _merged(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into a sorted array, merging overlapping and adjacent spans."""
    bounds = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    )
    starts = F.filter(
        "starts",
        lambda start, index: F.coalesce(start > F.get("ends", index - 1), F.lit(True)),
    )
    ends = F.filter(
        "ends",
        lambda end, index: F.coalesce(end < F.get("starts", index + 1), F.lit(True)),
    )
    return (
        spans.groupBy("doc_id")
        .agg(*bounds)
        .select("doc_id", F.arrays_zip(starts, ends).cast(SPANS_TYPE))
    )
