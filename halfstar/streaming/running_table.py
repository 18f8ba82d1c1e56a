"""An incremental streaming sink that writes each micro-batch exactly once, without rewriting the whole table."""

from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources.published import get_current_version, is_published, publish
from halfstar.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class RunningTable:
    """A table that publishes each micro-batch (numbered from 0) as its own part, so retries are idempotent.

    Compaction is tiered: every `fan_in` parts in one tier are compacted into one part in the next. A read
    therefore opens fewer than `fan_in` parts per tier, and a row is rewritten only once per tier.

    With `merge`, rows are partial aggregates per key, which are merged on read. Without it, the
    table is the union of its batches.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    fan_in: int = 10

    def start_from(self, load_initial_df: Callable[[], DataFrame]) -> None:
        """Write the initial snapshot that precedes the first batch. The loader is skipped if it already exists."""
        if not is_published(self.spark, self._start):
            publish(self._merged(load_initial_df()), self._start)

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch, compact any full tiers, and return the batch's rows as written."""
        end, part_size = batch_id + 1, self.fan_in
        written = publish(self._merged(df), self._part(batch_id, end))
        while end % part_size == 0:
            publish(
                self._read(self._cover(end - part_size, end, part_size // self.fan_in)),
                self._part(end - part_size, end),
            )
            part_size *= self.fan_in
        return written

    def read(self) -> DataFrame:
        """Return the table as of the last complete batch."""
        n_batches, part_size = self._count_batches(), 1
        while part_size * self.fan_in <= n_batches:
            part_size *= self.fan_in
        initial_parts = [self._start] if is_published(self.spark, self._start) else []
        return self._read(initial_parts + self._cover(0, n_batches, part_size))

    def _count_batches(self) -> int:
        """Count published batches by exponential search, because the directory listing grows with every batch."""

        def is_missing(batch_id: int) -> bool:
            return not is_published(self.spark, self._part(batch_id, batch_id + 1))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _cover(self, start: int, end: int, part_size: int) -> list[str]:
        """Return the fewest published parts, of up to `part_size` batches each, that cover batches `[start, end)`."""
        parts = []
        for part_start in range(start, end, part_size):
            if part_size == 1 or is_published(
                self.spark, self._part(part_start, part_start + part_size)
            ):
                parts.append(self._part(part_start, part_start + part_size))
            else:
                parts += self._cover(
                    part_start,
                    min(part_start + part_size, end),
                    part_size // self.fan_in,
                )
        return parts

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_small_dataframe(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(
            *(get_current_version(self.spark, part) for part in parts)
        )
        return self._merged(df) if len(parts) > 1 else df

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df) if self.merge else df

    @property
    def _start(self) -> str:
        return f"{self.path}/start"

    def _part(self, start: int, end: int) -> str:
        return f"{self.path}/batches-{start:09d}-{end - 1:09d}"
