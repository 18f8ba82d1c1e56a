"""Skew-safe joins from a large fact table to lookup tables with one row per join key."""

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, IntegralType, StructField, StructType

from halfstar.operators.parcels import Buckets, hash_keys, packed, get_partition_id
from halfstar.session import get_shuffle_partitions
from halfstar.sources.tables import create_small_dataframe

# A key is hot when its rows exceed one slice, i.e. 1 / SLICES_PER_TASK of an average shuffle partition.
SLICES_PER_TASK = 4


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark's size estimate for `table` is within the session's broadcast threshold.

    The estimate is only reliable for stored tables, so materialize a derived table first.
    """
    setting = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    threshold_bytes = int(amount) * 1024 ** "bkmgtp".index(unit or "b")
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold_bytes
    )


def coalesce_if_small(table: DataFrame) -> DataFrame:
    """Coalesce a materialized table to one partition if it `fits_broadcast`, so aggregations need no shuffle."""
    return table.coalesce(1) if fits_broadcast(table) else table


class HotKeys:
    """Lazily detects and salts hot keys: key values with too many rows for one task.

    A value is hot when it exceeds one slice of the table, so there are fewer hot values than slices
    regardless of table size. Existing aggregates can be passed instead of the full table, with
    `weight` giving the number of source rows that each aggregated row represents.
    """

    def __init__(self, rows: DataFrame, weight: Column | None = None):
        self._rows = rows
        self._weight = weight
        self._counted: dict[str, list[Row]] = {}

    def sizes(self, key: str) -> dict:
        """Return the row count for each hot value of `key`."""
        return {value: row_count for value, row_count, _ in self._count(key)}

    def salted(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a `_salt` column that splits the rows of each hot value into one group per slice they fill."""
        # The partition ID separates duplicate rows. Like the integer columns, and unlike a random
        # number, it is deterministic across task retries.
        integer_cols = [
            field.name
            for field in rows.schema
            if isinstance(field.dataType, IntegralType)
        ]
        return self._with_salt(
            rows, key, F.pmod(F.hash(F.spark_partition_id(), *integer_cols), "_n_salts")
        )

    def copied(self, table: DataFrame, key: str) -> DataFrame:
        """Replicate the rows of each hot value once per `_salt` that `salted` can assign to it."""
        return self._with_salt(
            table, key, F.explode(F.sequence(F.lit(0), F.col("_n_salts") - 1))
        )

    def _with_salt(self, rows: DataFrame, key: str, salt: Column) -> DataFrame:
        schema = StructType(
            [self._rows.schema[key], StructField("_n_salts", IntegerType())]
        )
        salt_counts_df = create_small_dataframe(
            rows.sparkSession,
            [(value, n_slices) for value, _, n_slices in self._count(key)],
            schema,
        )
        joined_df = _left_join(
            rows,
            F.broadcast(salt_counts_df),
            [key],
            match_nulls=None in self.sizes(key),
        )
        return (
            joined_df.fillna(1, "_n_salts").withColumn("_salt", salt).drop("_n_salts")
        )

    def _count(self, key: str) -> list[Row]:
        """Return each hot value with its row count and slice count, cached per key."""
        if key not in self._counted:
            row_count = F.count("*") if self._weight is None else F.sum(self._weight)
            key_counts_df = self._rows.groupBy(key).agg(row_count.alias("_size"))
            n_slices = SLICES_PER_TASK * get_shuffle_partitions(
                key_counts_df.sparkSession
            )
            rows_per_slice = key_counts_df.agg(F.sum("_size") / n_slices).scalar()
            self._counted[key] = (
                key_counts_df.withColumn("_n", F.ceil(F.col("_size") / rows_per_slice))
                .where("_n > 1")
                .collect()
            )
        return self._counted[key]


def lookup(
    rows: DataFrame,
    key: str,
    *tables: DataFrame,
    match_nulls: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left-join `rows` to `tables`, each of which must have at most one row per `key`.

    Tables within the broadcast threshold are broadcast. Larger ones share a single shuffle of `rows`,
    in which hot keys are salted across several tasks and only the lookup rows for those keys are
    replicated. Detecting hot keys requires a scan of `rows`; pass `hot` to detect them from a
    cheaper table, or to reuse the result across lookups.
    """
    lookup_cols = [
        column for table in tables for column in table.columns if column != key
    ]
    joined_df, large_tables = rows, []
    for table in tables:
        if fits_broadcast(table):
            joined_df = _left_join(joined_df, F.broadcast(table), [key], match_nulls)
        else:
            large_tables.append(table)
    hot = hot or HotKeys(rows)
    if large_tables and hot.sizes(key):
        joined_df, large_tables, join_keys = (
            hot.salted(joined_df, key),
            [hot.copied(table, key) for table in large_tables],
            [key, "_salt"],
        )
    else:
        join_keys = [key]
    for table in large_tables:
        joined_df = _left_join(joined_df, table, join_keys, match_nulls)
    return joined_df.select(*rows.columns, *lookup_cols)


def lookup_in_parcels(
    rows: DataFrame, key: str, *tables: DataFrame, counted: DataFrame
) -> DataFrame:
    """Like `lookup` for narrow numeric rows and an ID key, using a packed shuffle for tables too large to broadcast.

    Buckets are sized from `counted`, which has the same keys as `rows` and may be cheaper to scan.
    """
    small_tables = [table for table in tables if fits_broadcast(table)]
    large_tables = [table for table in tables if table not in small_tables]
    if not large_tables:
        return lookup(rows, key, *small_tables)
    lookup_df = reduce(lambda left, right: left.join(right, key, "full"), large_tables)
    buckets = Buckets.of(counted, key)
    integer_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, IntegralType)
    ]
    schema = StructType([*rows.schema, *lookup_df.drop(key).schema]).toNullable()

    def partition_chunk(chunk: pa.Table) -> pa.Table:
        return buckets.deal(chunk, hash_keys(chunk, integer_cols) + get_partition_id())

    joined_df = buckets.joined(
        buckets.gathered(packed(rows, partition_chunk)),
        lookup_df,
        lambda bucket: bucket,
        schema,
    )
    lookup_cols = [
        column for table in tables for column in table.columns if column != key
    ]
    return lookup(joined_df, key, *small_tables).select(*rows.columns, *lookup_cols)


def inner_lookup(
    rows: DataFrame, key: str, table: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Like `lookup`, but drop the rows whose key is not in `table`."""
    joined_df = lookup(rows, key, table.withColumn("_matched", F.lit(True)), hot=hot)
    return joined_df.where("_matched").drop("_matched")


class RepeatedLookup:
    """A `lookup` for iterative jobs that join the same rows to a new table on each iteration.

    The first time a table is too large to broadcast, the rows are repartitioned, sorted and cached.
    After that, only the lookup tables are shuffled. Call `close` to release the cache.
    """

    def __init__(self, rows: DataFrame, key: str, hot: HotKeys | None = None):
        self._rows = rows
        self._key = key
        self._hot = hot or HotKeys(rows)
        self._placed: DataFrame | None = None

    def placed(self) -> DataFrame:
        """Return the cached rows with `_salt`. Rows of a non-hot key are co-located, so they aggregate locally."""
        if self._placed is None:
            salted_df = self._hot.salted(self._rows, self._key)
            join_keys = [self._key, "_salt"]
            partitioned_df = salted_df.repartition(
                get_shuffle_partitions(salted_df.sparkSession), *join_keys
            )
            self._placed = partitioned_df.sortWithinPartitions(*join_keys).persist()
        return self._placed

    def join(self, table: DataFrame) -> DataFrame:
        """Left-join the rows to `table`."""
        if fits_broadcast(table):
            return lookup(
                self._rows if self._placed is None else self._placed.drop("_salt"),
                self._key,
                table,
            )
        return (
            self.placed()
            .join(self._hot.copied(table, self._key), [self._key, "_salt"], "left")
            .drop("_salt")
        )

    def close(self) -> None:
        """Unpersist the cached rows, if any."""
        if self._placed is not None:
            self._placed.unpersist()


def _left_join(
    rows: DataFrame, table: DataFrame, join_keys: list[str], match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return rows.join(table, join_keys, "left")
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    join_conditions = [
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in key_aliases.items()
    ]
    return rows.join(
        table.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())
