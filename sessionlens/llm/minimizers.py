"""Split texts into fragments by minimizer, so that identical byte windows share an anchor.

A window's anchor (its minimizer) is the half-length substring with the smallest hash (Roberts et
al., 2004), so it depends only on the bytes in that window. Adjacent windows usually select the same
anchor, and each run of such windows forms a fragment.
"""

from dataclasses import dataclass

import numpy as np

from sessionlens.llm.ragged import (
    HASH_MULTIPLIER,
    Ragged,
    hash_columns,
    concat_ranges,
    find_run_bounds,
)

_WORD_BYTES = 8

# Windows are hashed in chunks that fit in the CPU cache. A hash's low bits store its position.
_STRIDE = 2**14
_POSITION_MASK = np.uint64(2**16 - 1)


def anchor_length(window: int) -> int:
    """Return the anchor length for the given window size."""
    return window // 2


def max_fragment_length(window: int) -> int:
    """Return the fragment length when every window containing an anchor selects that anchor."""
    return 2 * window - anchor_length(window)


@dataclass(frozen=True)
class Fragments:
    """Byte ranges in concatenated texts. Identical windows get the same fragment ``key``."""

    start: np.ndarray
    length: np.ndarray
    key: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, window: int) -> "Fragments":
        """Split ``texts`` into fragments that cover every window exactly once."""
        anchors = _anchors(texts.values, window)
        n_crossing = np.minimum(texts.lengths, window - 1)
        anchors[concat_ranges(texts.offsets[1:] - n_crossing, n_crossing)] = -1
        bounds = find_run_bounds(anchors)
        is_valid = anchors[bounds[:-1]] >= 0
        start = bounds[:-1][is_valid]
        n_windows = np.diff(bounds)[is_valid]
        keys = _hash_substrings(texts.values, anchors[start], anchor_length(window))
        return cls(start, n_windows + window - 1, keys)

    def __getitem__(self, index) -> "Fragments":
        return Fragments(self.start[index], self.length[index], self.key[index])

    def single_windows(self, texts: Ragged, window: int) -> "Fragments":
        """Return one fragment per window, keyed by the hash of the full window."""
        start = concat_ranges(self.start, self.length - window + 1)
        return Fragments(
            start,
            np.full_like(start, window),
            _hash_substrings(texts.values, start, window),
        )


def _words(data: np.ndarray) -> np.ndarray:
    """Return a view of the 64-bit word starting at each byte offset."""
    return np.ndarray(max(len(data) - _WORD_BYTES + 1, 0), "<u8", data, strides=(1,))


def _word_offsets(length: int) -> list[int]:
    return [*range(0, length - _WORD_BYTES, _WORD_BYTES), length - _WORD_BYTES]


def _hash_substrings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return hash_columns(
        _words(data)[starts + offset] for offset in _word_offsets(length)
    )


def _anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Return the anchor offset for the window at each byte. Ties go to the leftmost anchor."""
    length = anchor_length(window)
    anchors = np.full(len(data), -1, np.min_scalar_type(-len(data) - 1))
    positions = np.arange(_STRIDE + window, dtype=np.uint64)
    for start in range(0, len(data) - window + 1, _STRIDE):
        chunk = data[start : start + _STRIDE + window - 1]
        words = _words(chunk).copy()
        n_anchors = len(chunk) - length + 1
        hashes = np.zeros(n_anchors, np.uint64)
        for offset in _word_offsets(length):
            hashes ^= words[offset : offset + n_anchors]
            hashes *= HASH_MULTIPLIER
        hashes = hashes & ~_POSITION_MASK | positions[:n_anchors]
        covered = 1
        while step := min(covered, window - length + 1 - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        anchors[start : start + len(hashes)] = (hashes & _POSITION_MASK) + start
    return anchors
