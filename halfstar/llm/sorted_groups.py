"""Helpers for processing many small groups in one task, avoiding a Python call and an Arrow batch per group."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. Rows with the same integer `key_col` must be contiguous."""
    buffered = []
    for batch in filter(len, batches):
        last_group_start = int(group_bounds(batch[key_col].to_numpy())[-2])
        if last_group_start or (
            buffered and buffered[-1][key_col][-1] != batch[key_col][0]
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
