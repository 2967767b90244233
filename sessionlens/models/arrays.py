"""Conversions between Arrow columns of equal-length arrays and NumPy matrices, row for row."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def column_to_matrix(column: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list column to a matrix with ``width`` columns."""
    return column.flatten().to_numpy().reshape(-1, width)


def matrix_to_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take ``values`` at ``indices`` known to be valid. Wrap mode is faster than bounds checking."""
    return values.take(indices, mode="wrap")


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows`` rows.

    The last table may be smaller, but is never empty.
    """
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_buffered := n_buffered + batch.num_rows) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield pa.Table.from_batches(buffer)
