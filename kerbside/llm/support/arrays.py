"""Moving between Arrow columns and flat NumPy arrays inside tasks."""

import ctypes
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import numpy.typing as npt
import pyarrow as pa


def flatten_column(
    column: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The contents of a text or binary column end to end, and the offsets of its rows in them."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_values``: one binary row for each stretch between two offsets."""
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_lengths(column: pa.Array) -> np.ndarray:
    return np.diff(flatten_column(column)[1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + length - 1`` of each range, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return is_first


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cover all items with runs that weigh at most ``limit``; a heavier item runs alone."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Each group of a partition that is sorted by its integer keys, at little cost per group."""

    def stretches() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            firsts = np.flatnonzero(
                np.any([is_run_start(column) for column in columns], axis=0)
            )
            for start, stop in pairwise([*firsts.tolist(), len(batch)]):
                yield tuple(column[start] for column in columns), batch[start:stop]

    for _, parts in groupby(stretches(), key=lambda stretch: stretch[0]):
        yield pa.concat_batches([part for _, part in parts])


def release_memory() -> None:
    """Hand freed memory back to the system. A Python worker outlives its task and would keep it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)
