"""NumPy and Arrow helpers for processing data within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the integers of all half-open ranges ``[start, end)``."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum value in each non-empty half-open range, using a sparse table."""
    levels = np.frexp(ends - starts)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row. The result is sorted by row and start."""
    shift = rows.astype(np.int64) * (int(ends.max(initial=0)) + 1)
    order = np.argsort(shift + starts, kind="stable")
    rows = rows[order]
    starts = starts[order]
    ends = ends[order]
    shift = shift[order]
    is_group_start = np.ones(len(rows), bool)
    is_group_start[1:] = (shift + starts)[1:] > np.maximum.accumulate(shift + ends)[:-1]
    group_starts = np.flatnonzero(is_group_start)
    return (
        rows[group_starts],
        starts[group_starts],
        np.maximum.reduceat(ends, group_starts),
    )


def build_list_array(
    row_count: int, rows: np.ndarray, values: pa.Array
) -> pa.ListArray:
    """Build one list per row from values that are sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def build_span_array(
    row_count: int, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Build an ``array<struct<start bigint, end bigint>>`` column from spans that are sorted by row index."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int64), ends.astype(np.int64)], ["start", "end"]
    )
    return build_list_array(row_count, rows, spans)


def slice_by_size(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a column into row slices that exceed ``target_bytes`` by at most the size of their last text.

    Unused Arrow memory is released after each slice. Workers are reused across tasks and would otherwise retain
    their peak allocation.
    """
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(run_start_mask(byte_offsets // target_bytes)).tolist()
    for start, end in pairwise([*slice_starts, len(texts)]):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches by the byte size of ``column``, since arrays derived from a batch are many times larger."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch[column], target_bytes)
    )
