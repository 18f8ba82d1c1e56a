"""Packed shuffle: exchange narrow rows as compressed Parquet blobs.

A shuffled row of a few numeric columns is mostly padding, and takes three to five times its Parquet size.
Instead, each task partitions its rows into buckets, and Spark shuffles one small blob per bucket (the `parcel`
column). The bucket count scales with the row count, so each bucket fits in the memory of the task that unpacks it.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.session import estimate_num_partitions

ROWS_PER_BUCKET = 1_500_000

# A key is hot when its rows exceed 1 / SLICES_PER_BUCKET of a bucket.
SLICES_PER_BUCKET = 4

# Number of rows a task packs at a time. Larger chunks put more rows in each blob.
ROWS_PER_CHUNK = 1_000_000

# Up to this row count, a regular shuffle is cheap and avoids the cost of starting Python workers.
FEW_ROWS = 3_000_000

PACKED_BUCKET_SCHEMA = "bucket int, parcel binary"


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning of the ID column `key` into `count` buckets, with `hot` values salted across all of them."""

    key: str
    count: int
    hot: tuple[int, ...] = ()

    @classmethod
    def sized(
        cls, spark: SparkSession, key: str, n_rows: int, hot: Iterable[int] = ()
    ) -> "Buckets":
        """Create enough buckets to hold `n_rows` and to use all of the session's cores."""
        parallelism = estimate_num_partitions(spark, 0, ROWS_PER_BUCKET)
        return cls(
            key,
            parallelism * max(math.ceil(n_rows / (parallelism * ROWS_PER_BUCKET)), 1),
            tuple(hot),
        )

    @classmethod
    def of(cls, df: DataFrame, key: str, weight: Column | None = None) -> "Buckets":
        """Size the buckets and detect hot keys from `df`, counting each row as `weight` rows if given."""
        key_counts_df = df.groupBy(key).agg(
            (F.count("*") if weight is None else F.sum(weight)).alias("_size")
        )
        is_hot = F.col("_size") * SLICES_PER_BUCKET > ROWS_PER_BUCKET
        n_rows, hot_keys = key_counts_df.agg(
            F.sum("_size"), F.collect_set(F.when(is_hot, F.zeroifnull(key)))
        ).first()
        return cls.sized(df.sparkSession, key, n_rows or 0, hot_keys)

    def is_hot(self, table: pa.Table) -> np.ndarray:
        """Return a boolean mask of the rows that have a hot key."""
        return np.isin(ids(table, self.key), self.hot)

    def deal(self, table: pa.Table, salt: np.ndarray | int = 0) -> pa.Table:
        """Partition and pack `table` by key. Hot keys are routed by `salt`, which must not depend on row order."""
        return pack_rows(
            table,
            np.where(self.is_hot(table), salt, hash_integers(ids(table, self.key)))
            % self.count,
        )

    def copy(self, table: pa.Table) -> pa.Table:
        """Partition and pack `table` by key, replicating hot-key rows to every bucket."""
        is_hot = self.is_hot(table)
        packed_non_hot = self.deal(table.filter(~is_hot))
        if not is_hot.any():
            return packed_non_hot
        return pa.concat_tables(
            [
                packed_non_hot,
                _build_packed_table(
                    range(self.count), [_encoded(table.filter(is_hot))] * self.count
                ),
            ]
        )

    def gathered(self, packed_df: DataFrame) -> DataFrame:
        """Repartition `packed_df` so that each partition holds one bucket."""
        return packed_df.repartitionById(self.count, F.col("bucket"))

    def joined(
        self,
        bucketed_df: DataFrame,
        lookup_df: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Left-join each bucket of `bucketed_df` (from `gathered`) to `lookup_df` and apply `func` to the result."""
        key = self.key
        empty_table = to_arrow_schema(lookup_df.schema.toNullable()).empty_table()

        def join_bucket(left: pa.Table, right: pa.Table) -> pa.Table:
            if not len(left):
                return pa.table({})
            lookup_rows = unpack_rows(right["parcel"]) if len(right) else empty_table
            return func(
                unpack_rows(left["parcel"]).join(
                    lookup_rows, key, join_type="left outer", use_threads=False
                )
            )

        bucketed_lookup_df = self.gathered(packed(lookup_df, self.copy))
        return (
            bucketed_df.groupBy("bucket")
            .cogroup(bucketed_lookup_df.groupBy("bucket"))
            .applyInArrow(join_bucket, schema)
        )


def should_pack(n_rows: int) -> bool:
    """Return whether `n_rows` justifies a packed shuffle, even if the lookup tables could be broadcast."""
    return n_rows > FEW_ROWS


def packed(df: DataFrame, partitioner: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Pack `df` into per-bucket blobs by applying `partitioner` to each chunk of rows."""
    chunk_size = ROWS_PER_CHUNK

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_row_count(batches, chunk_size):
            yield from partitioner(pa.Table.from_batches(chunk)).to_batches()

    return df.mapInArrow(pack_partition, PACKED_BUCKET_SCHEMA)


def map_buckets(
    bucketed_df: DataFrame,
    func: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType | str,
) -> DataFrame:
    """Unpack each bucket of `bucketed_df` (from `Buckets.gathered`) and return the rows that `func` yields for it."""

    def process_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if blobs := [blob for batch in batches for blob in batch["parcel"]]:
            for table in func(unpack_rows(blobs)):
                yield from table.to_batches(ROWS_PER_CHUNK // 10)

    return bucketed_df.mapInArrow(process_bucket, schema)


def chunk_by_row_count(batches: Iterable, size: int) -> Iterator[list]:
    """Group `batches` into lists of at least `size` rows; the last list may be smaller."""
    chunk, n_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        n_rows += len(batch)
        if n_rows >= size:
            yield chunk
            chunk, n_rows = [], 0
    if n_rows:
        yield chunk


def pack_rows(table: pa.Table, bucket_ids: np.ndarray) -> pa.Table:
    """Serialize `table` into one blob per bucket ID. Row order is preserved, so sorted input compresses well."""
    sizes = np.bincount(bucket_ids)
    sorted_table = table.take(
        np.argsort(bucket_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    )
    offsets = np.cumsum(sizes) - sizes
    non_empty_buckets = np.flatnonzero(sizes)
    return _build_packed_table(
        non_empty_buckets,
        [
            _encoded(sorted_table.slice(offsets[bucket], sizes[bucket]))
            for bucket in non_empty_buckets
        ],
    )


def unpack_rows(blobs: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more Parquet blobs into a single table."""
    files = (pq.ParquetFile(pa.BufferReader(blob.as_buffer())) for blob in blobs)
    return pa.concat_tables(
        file.read(use_threads=False) for file in files
    ).combine_chunks()


def sum_by_keys(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Group by `keys` and sum all other columns. Null is treated as a regular key value."""
    value_cols = [name for name in table.column_names if name not in keys]
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_cols]
    )
    return pa.table(
        {key: sums[key] for key in keys}
        | {name: sums[f"{name}_sum"] for name in value_cols}
    )


def ids(table: pa.Table, column: str) -> np.ndarray:
    """Return an integer column as an int64 array, with nulls replaced by 0."""
    return table[column].cast(pa.int64()).fill_null(0).to_numpy()


def hash_integers(integers: np.ndarray) -> np.ndarray:
    """Return a well-mixed hash in [0, 2 ** 31) for each 64-bit integer."""
    hashes = integers.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
    return (hashes >> np.uint64(33)).view(np.int64)


def hash_keys(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Combine the integer or string `keys` of each row into one hash using `hash_integers`."""
    hashes = np.zeros(len(table), np.int64)
    for key in keys:
        hashes = hash_integers(
            hashes
            + (
                ids(table, key)
                if pa.types.is_integer(table[key].type)
                else _crc32_checksums(table[key])
            )
        )
    return hashes


def get_partition_id() -> int:
    """Return the current task's partition ID, which separates duplicate rows and is stable across task retries."""
    return TaskContext.get().partitionId()


def _crc32_checksums(strings: pa.ChunkedArray) -> np.ndarray:
    dict_array = (
        strings.cast(pa.binary()).fill_null(b"").combine_chunks().dictionary_encode()
    )
    return np.array(
        [zlib.crc32(value) for value in dict_array.dictionary.to_pylist()], np.int64
    )[dict_array.indices.to_numpy()]


def _encoded(table: pa.Table) -> bytes:
    # The high bytes of integers rarely vary, so byte stream split encoding makes them compress very well.
    integer_cols = [
        field.name for field in table.schema if pa.types.is_integer(field.type)
    ]
    other_cols = [name for name in table.column_names if name not in integer_cols]
    sink = pa.BufferOutputStream()
    write_options = {
        "compression": "zstd",
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        table,
        sink,
        use_byte_stream_split=integer_cols,
        use_dictionary=other_cols,
        **write_options,
    )
    return sink.getvalue().to_pybytes()


def _build_packed_table(bucket_ids: Iterable[int], values: list[bytes]) -> pa.Table:
    return pa.table(
        {
            "bucket": pa.array(bucket_ids, pa.int32()),
            "parcel": pa.array(values, pa.binary()),
        }
    )
