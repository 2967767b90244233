"""Ragged arrays (variable-length rows) backed by flat NumPy arrays, with indexing helpers."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, column: pa.Array | pa.ChunkedArray, dtype="u1") -> "Ragged":
        """Read an Arrow string or binary column as rows of ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, byte_offsets, data = column.buffers()
        byte_offsets = np.frombuffer(
            byte_offsets, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    def to_binary(self) -> pa.Array:
        """Convert the rows to an Arrow binary column."""
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def ended_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged.of_lengths(values, self.lengths + 1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``, followed by the end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to roughly ``budget``.

    A slice may exceed the budget, but by less than the size of its last item.
    """
    for start, stop in pairwise(
        find_run_bounds(lengths_to_offsets(sizes)[:-1] // budget).tolist()
    ):
        yield slice(start, stop)


def extract_padded_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Extract substrings of ``data`` as rows zero-padded to ``width``, plus a trailing length byte.

    The rows compare in the same order as the original strings, even if those contain zero bytes.
    """
    rows = sliding_window_view(np.pad(data, (0, width + 1)), width + 1)[starts]
    rows *= np.tri(width + 1, k=-1, dtype=np.uint8)[lengths]
    rows[:, -1] = lengths
    return rows


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Compute one hash per row across the given uint64 columns."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = hashes ^ column
        for _ in range(2):
            hashes *= HASH_MULTIPLIER
            hashes ^= hashes >> 32
    return hashes
