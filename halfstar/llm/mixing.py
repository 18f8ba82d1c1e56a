"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of its documents in shuffled order, repeated once per allowed epoch. A
document's virtual finish time is the queue's cumulative word count through that document, divided by
the source's target. The mix is all queues sorted by finish time and cut off at the word budget, so any
contiguous range has the sources in proportion. The document in which a queue reaches its target is
truncated there, so even a document longer than the whole target cannot block its source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.literals import double_array, long_array
from halfstar.llm.sparse_joins import unique_column_name
from halfstar.operators.copies import repeat_rows
from halfstar.operators.joins import lookup
from halfstar.operators.ranking import add_row_numbers
from halfstar.sources.scratch import materialize, release

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source's running total is computed in 2 ** 12 separate buckets, so no task holds a whole source.
SHUFFLE_BUCKET_BITS = 12

SCHEDULE_COLUMNS = ("size", "source_size", "target", "epoch", "position", "taken")


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: the budget is `share` times the corpus word count, with at most `max_passes` epochs.

    `weights` maps each source to its weight, and unlisted sources are excluded. If it is a sequence,
    the weights are assigned round-robin to the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.0
    max_passes: int = 3
    seed: int = 0


def mix_report(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and the words `taken` for each input row.

    Sizes count words delimited by ASCII whitespace. A source's target is its weighted share of the
    budget, capped at `max_passes` times its size; the excess is redistributed to the other sources.
    Documents of any length are taken in full, except the one in which a source reaches its target. The
    result does not depend on partitioning, and ties in finish time are broken by the shuffle key.

    Null and empty texts have size 0 and are not selected. Null is a valid source, and ids may be null.
    Duplicate rows are all counted and are selected together. Different texts with the same id are
    separate documents. Other columns are ignored, and empty input produces empty output.
    """
    queues, schedule = _build_schedule(documents, config)
    with_taken = queues.join(
        schedule.groupBy("ticket").agg(F.sum("taken").alias("taken")), "ticket", "left"
    )
    distinct = with_taken.fillna(0, "taken").select(
        "doc_id", "source", "size", "source_size", "target", "taken", "n_rows"
    )
    return repeat_rows(distinct, "n_rows", "copy").drop("copy")


def mix_documents(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mix described by `mix_report`, with each row of `documents` repeated once per selection.

    Adds `epoch` (zero-based), `position` (the number of preceding words in the mix), `size`,
    `source_size`, `target` and `taken` (the words taken in this epoch only). A partially selected text
    is truncated to `taken` words. Sort by `position` to get the training order.

    An input column that collides with one of these six names is kept with an `input_` prefix.
    """
    queues, schedule = _build_schedule(documents, config)
    release(queues)
    for column in documents.columns:
        if column.lower() in SCHEDULE_COLUMNS:
            documents = documents.withColumnRenamed(
                column, unique_column_name(documents, f"input_{column.lower()}")
            )
    key_col = unique_column_name(documents, "ticket")
    keyed_schedule = schedule.select(F.col("ticket").alias(key_col), *SCHEDULE_COLUMNS)
    truncated_text = F.regexp_substr(
        "text", F.format_string(r"(?:\s*+\S++){%d}+", "taken")
    )
    text = F.when(F.col("taken") < F.col("size"), truncated_text).otherwise(
        F.col("text")
    )
    return (
        documents.join(keyed_schedule, _shuffle_key(config) == F.col(key_col))
        .withColumn("text", text)
        .drop(key_col)
    )


def compute_source_targets(
    source_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Add `target` to a DataFrame of `source` and `source_size`, and return it with the sum of the targets."""
    if isinstance(config.weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in config.weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    else:
        source_sizes, _ = add_row_numbers(
            source_sizes, [F.col("source").asc_nulls_last()], "rank", start=0
        )
        weight = double_array(config.weights)[F.col("rank") % len(config.weights)]
    cap = F.col("source_size") * float(config.max_passes)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_words, capped_words, uncapped_weight = (
            total or 0 for total in source_sizes.agg(*sums).first()
        )
        next_scale = (
            (config.share * n_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            targets = source_sizes.select(
                "source", "source_size", F.least(cap, weight * scale).alias("target")
            )
            return targets, capped_words + uncapped_weight * scale
        scale = next_scale


def _shuffle_key(config: MixConfig) -> Column:
    """Return a seeded 128-bit hash that sets a row's shuffle order and also identifies it, up to duplicates."""
    key_fields = F.struct(
        F.lit(config.seed).alias("seed"),
        "doc_id",
        "source",
        F.xxhash64("text").alias("text"),
    )
    return F.md5(F.to_json(key_fields))


def _build_schedule(
    documents: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the source queues and a schedule with one row per document and epoch within the budget."""
    queues, budget = _build_source_queues(documents, config)
    epochs = F.explode(F.lit(list(range(config.max_passes))))
    with_epochs = queues.where("size > 0 AND target > 0").withColumn("epoch", epochs)
    start = (
        F.col("epoch") * F.col("source_size") + F.col("words_so_far") - F.col("words")
    )
    remaining_words = F.floor((F.col("target") - start) / F.col("n_rows"))
    taken = F.when(remaining_words > 0, F.least(remaining_words, "size")).otherwise(
        F.col("size")
    )
    with_taken = with_epochs.withColumns(
        {"start": start, "taken": taken, "words": taken * F.col("n_rows")}
    )
    finish_time = ((F.col("start") + F.col("words")) / F.col("target")).alias("finish")
    schedule = with_taken.select(
        finish_time,
        "ticket",
        "epoch",
        "words",
        "taken",
        "size",
        "source_size",
        "target",
    )
    positioned = _with_position(schedule, ["finish", "ticket", "epoch"])
    return queues, positioned.where(F.col("position") + F.col("words") / 2 <= budget)


def _build_source_queues(
    documents: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return the deduplicated rows with a per-source running word count in shuffled order, and the word budget."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    with_size = documents.select(
        "doc_id", "source", _shuffle_key(config).alias("ticket"), size.alias("size")
    )
    distinct = with_size.groupBy(with_size.columns).agg(F.count("*").alias("n_rows"))
    bucket = F.substring("ticket", 1, SHUFFLE_BUCKET_BITS // 4)
    bucketed = materialize(
        distinct.withColumns(
            {"words": F.col("size") * F.col("n_rows"), "stretch": bucket}
        )
    )

    source_sizes = materialize(
        bucketed.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    targets, budget = compute_source_targets(source_sizes, config)
    bucket_sizes = bucketed.groupBy("source", "stretch").agg(
        F.sum("words").alias("words")
    )
    preceding_words = _cumulative_words(["source"], ["stretch"]) - F.col("words")
    offsets = lookup(
        bucket_sizes.withColumn("earlier", preceding_words),
        "source",
        targets,
        match_nulls=True,
    )
    join_key = F.struct("source", "stretch").alias("part")
    joined = bucketed.select("*", join_key).join(
        offsets.select(join_key, "earlier", "source_size", "target"), "part"
    )
    running_total = F.col("earlier") + _cumulative_words(["part"], ["ticket"])
    queues = materialize(
        joined.withColumn("words_so_far", running_total).drop(
            "part", "stretch", "earlier"
        )
    )
    release(bucketed, source_sizes)
    return queues, budget


def _cumulative_words(partition_by: list[str], order_by: list[str]) -> Column:
    return F.sum("words").over(
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_position(schedule: DataFrame, order_by: list[str]) -> DataFrame:
    """Range-partition and add `position`, the word count of all preceding rows. Collects one total per partition."""
    partitioned = materialize(
        schedule.repartitionByRange(*order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    totals = dict(partitioned.groupBy("range").agg(F.sum("words")).collect())
    offsets = long_array(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )
    return partitioned.withColumn(
        "position",
        offsets[F.col("range")]
        + _cumulative_words(["range"], order_by)
        - F.col("words"),
    )
