"""Numeric rows packed into blocks, for iterative algorithms that make many NumPy passes over them."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.sources.scratch import materialize

# Small enough for a block and its derived arrays to fit in the CPU cache.
ROWS_PER_BLOCK = 1_000

NUMPY_TYPES = {"double": np.float64, "bigint": np.int64}

Block = dict[str, np.ndarray]


class NumericBlocks:
    """A table of non-null doubles and 64-bit integers, materialized as one binary value per block and column.

    Per-row conversion happens only once, during packing. Later passes transfer whole blocks to Python.
    """

    def __init__(self, df: DataFrame):
        self._types = {name: NUMPY_TYPES[dtype] for name, dtype in df.dtypes}
        self._table = materialize(
            df.mapInArrow(
                _pack_blocks, ", ".join(f"`{name}` binary" for name in df.columns)
            )
        )

    def total(self, func: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Apply `func` to every block and return the flattened element-wise sum.

        Each task sums its own blocks and Spark aggregates the partial sums, so the driver collects
        a single array regardless of the number of tasks.
        """
        dtypes = self._types

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                func(block).astype(np.float64).ravel()
                for block in _unpack_blocks(batches, dtypes)
            )
            if isinstance(total, np.ndarray):
                yield pa.record_batch({"slot": np.arange(total.size), "value": total})

        partial_sums = self._table.mapInArrow(
            sum_partition, "slot bigint, value double"
        )
        sums = partial_sums.groupBy("slot").agg(F.sum("value").alias("value"))
        return sums.toArrow().sort_by("slot")["value"].to_numpy()


def _pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = [
            batch.slice(start, ROWS_PER_BLOCK)
            for start in range(0, len(batch), ROWS_PER_BLOCK)
        ]
        yield pa.record_batch(
            {
                name: [block[name].to_numpy().tobytes() for block in blocks]
                for name in batch.column_names
            }
        )


def _unpack_blocks(
    batches: Iterable[pa.RecordBatch], dtypes: dict[str, type]
) -> Iterator[Block]:
    for batch in batches:
        for index in range(len(batch)):
            yield {
                name: np.frombuffer(batch[name][index].as_buffer(), dtype)
                for name, dtype in dtypes.items()
            }
