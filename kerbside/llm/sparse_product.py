"""Block multiplication of a sparse binary matrix, counting the columns each row pair shares."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbside.llm.support.arrays import (
    slice_by_weight,
    flatten_column,
    concat_ranges,
    is_run_start,
)

_TERM_BATCH_SIZE = 1 << 20
_PANEL_COLUMNS = 1024
# Dense multiplication is cheaper for columns set in more than this fraction of a block's rows.
_DENSITY_THRESHOLD = 1 / 24
_MIN_DENSE_ROWS = 4


class Block(NamedTuple):
    """The nonzero entries of a block of rows in coordinate (COO) format, sorted by column."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, packed_rows: pa.Array) -> "Block":
        columns, offsets = flatten_column(packed_rows, np.int64)
        order = np.argsort(columns)
        rows = np.repeat(np.arange(len(packed_rows)), np.diff(offsets))
        return cls(len(packed_rows), rows[order], columns[order])

    def postings(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each column's posting list."""
        starts = np.searchsorted(self.columns, columns)
        return starts, np.searchsorted(self.columns, columns, "right") - starts

    def panel(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense matrix."""
        starts, sizes = self.postings(columns)
        panel = np.zeros((self.n_rows, len(columns)), np.float32)
        panel[
            self.rows[concat_ranges(starts, sizes)],
            np.repeat(np.arange(len(columns)), sizes),
        ] = 1
        return panel


def overlap_counts(left: Block, right: Block) -> np.ndarray:
    """Compute ``left @ right.T`` in batches of bounded size.

    Sparse columns are accumulated entry by entry; dense columns are multiplied as panels.
    """
    counts = np.zeros((left.n_rows, right.n_rows), np.int64)
    starts, sizes = right.postings(left.columns)
    is_dense = sizes > max(right.n_rows * _DENSITY_THRESHOLD, _MIN_DENSE_ROWS)
    sizes[is_dense] = 0
    for batch in slice_by_weight(sizes, _TERM_BATCH_SIZE):
        flat_indices = np.repeat(left.rows[batch] * right.n_rows, sizes[batch])
        flat_indices += right.rows[concat_ranges(starts[batch], sizes[batch])]
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    dense_columns = left.columns[is_dense & is_run_start(left.columns)]
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        columns = dense_columns[start : start + _PANEL_COLUMNS]
        counts += (left.panel(columns) @ right.panel(columns).T).astype(np.int64)
    return counts
