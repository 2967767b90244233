"""Bounds on integer inner products from the mean and standard deviation of each vector segment.

On a segment of m components, the inner product of two vectors is m times the product of their
means, plus the inner product of their mean-centred residuals. By the Cauchy-Schwarz inequality, the
magnitude of the residual term is at most m times the product of their standard deviations (Hwang,
Han and Ahn, 2012). Shorter segments give tighter bounds but cost more, so they are only evaluated
for pairs that longer segments could not prune.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from sessionlens.llm.ragged import find_run_bounds

LOWEST_SCORE = -(2**63 - 1)
HIGHEST_SCORE = 2**63 - 1

# Summaries are stored as float32. This tolerance times both norms covers their rounding error.
_ROUNDING_TOLERANCE = 1e-6
_FIRST_TILE, _LARGEST_TILE = 64, 1024
_COMPONENT_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class Summaries:
    """Integer ``vectors`` with segment means and standard deviations per level, coarse to fine.

    Both statistics are scaled by the square root of the segment length, so the bounds reduce to
    plain inner products.
    """

    vectors: np.ndarray
    levels: Sequence[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, segment_lengths: Sequence[int]) -> "Summaries":
        """Compute segment statistics for each row. The last segment of a level may be shorter."""
        values, levels = vectors.astype(np.float64), []
        for length in segment_lengths:
            starts = np.arange(0, vectors.shape[1], length)
            sizes = np.diff(starts, append=vectors.shape[1])
            means = np.add.reduceat(values, starts, axis=1) / sizes
            residual_sum_sq = np.add.reduceat(
                (values - means.repeat(sizes, axis=1)) ** 2, starts, axis=1
            )
            levels.append(
                np.stack([means * np.sqrt(sizes), np.sqrt(residual_sum_sq)]).astype(
                    np.float32
                )
            )
        return cls(vectors, levels)

    @classmethod
    def from_bytes(cls, payload: bytes) -> "Summaries":
        """Deserialize the output of ``to_bytes``."""
        vectors, *levels = np.load(io.BytesIO(payload)).values()
        return cls(vectors.astype(np.int64), levels)

    def to_bytes(self) -> bytes:
        """Serialize the summaries, downcasting the vectors to the smallest dtype that fits."""
        min_dtype = np.min_scalar_type(-np.abs(self.vectors).max(initial=0) - 1)
        np.savez(buffer := io.BytesIO(), self.vectors.astype(min_dtype), *self.levels)
        return buffer.getvalue()

    def bounds(
        self, rows: np.ndarray, other: "Summaries", columns: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for all pairs of ``rows`` and other's ``columns``."""
        left = self.levels[level][:, rows].astype(np.float64)
        right = other.levels[level][:, columns].astype(np.float64)
        norms = (np.sqrt((side**2).sum(axis=(0, 2))) for side in (left, right))
        estimate = left[0] @ right[0].T
        margin = left[1] @ right[1].T + _ROUNDING_TOLERANCE * np.outer(*norms)
        return np.minimum(estimate - margin, HIGHEST_SCORE), np.maximum(
            estimate + margin, LOWEST_SCORE
        )

    def scores(
        self, rows: np.ndarray, other: "Summaries", columns: np.ndarray
    ) -> np.ndarray:
        """Return the exact inner product of each (row, column) pair, clamped to 64 bits."""
        left = self.vectors[rows]
        right = other.vectors[columns]
        max_magnitudes = (int(np.abs(side).max(initial=0)) for side in (left, right))
        if left.shape[1] * next(max_magnitudes) * next(max_magnitudes) <= HIGHEST_SCORE:
            return np.einsum("ij,ij->i", left, right)
        bigint_scores = (left.astype(object) * right.astype(object)).sum(axis=1)
        return bigint_scores.clip(LOWEST_SCORE, HIGHEST_SCORE).astype(np.int64)


class WindowSearch:
    """Search for the top ``k`` candidates within each score window of each anchor.

    ``low`` and ``high`` are inclusive bounds with one row per anchor and one column per window.
    ``eligible`` has one row per anchor and one column per candidate. Ties go to earlier candidates.
    """

    def __init__(self, anchors: Summaries, low: np.ndarray, high: np.ndarray, k: int):
        self._anchors = anchors
        self._low = low.copy()
        self._high = high
        self._k = k
        self._found = np.empty((3, 0), np.int64)
        self.n_scored = 0

    def run(self, candidates: Summaries, eligible: np.ndarray) -> np.ndarray:
        """Return one (window, candidate, score) column per hit, with windows in row-major order.

        Tiles start small because a window with ``k`` hits raises its lower bound, which improves
        pruning in later tiles.
        """
        start, n_candidates = 0, len(candidates.vectors)
        batch_size = _COMPONENT_BATCH_SIZE // max(candidates.vectors.shape[1], 1) + 1
        while start < n_candidates:
            stop = min(
                start + min(max(start, _FIRST_TILE), _LARGEST_TILE), n_candidates
            )
            rows, columns = self._undecided(
                candidates, start, eligible[:, start:stop].copy()
            )
            for batch_start in range(0, len(rows), batch_size):
                batch = slice(batch_start, batch_start + batch_size)
                self._score(candidates, rows[batch], columns[batch])
            start = stop
        return self._found

    def _undecided(
        self, candidates: Summaries, start: int, is_active: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a tile's pairs whose bounds overlap their anchor's score range at every level."""
        low = self._low.min(axis=1, keepdims=True)
        high = self._high.max(axis=1, keepdims=True)
        for level in range(len(candidates.levels)):
            rows, columns = (
                np.flatnonzero(is_active.any(axis=axis)) for axis in (1, 0)
            )
            lower_bound, upper_bound = self._anchors.bounds(
                rows, candidates, start + columns, level
            )
            is_active[np.ix_(rows, columns)] &= (upper_bound >= low[rows]) & (
                lower_bound <= high[rows]
            )
        rows, columns = np.nonzero(is_active)
        return rows, start + columns

    def _score(
        self, candidates: Summaries, rows: np.ndarray, columns: np.ndarray
    ) -> None:
        self.n_scored += len(rows)
        scores = self._anchors.scores(rows, candidates, columns)
        in_window = (scores[:, None] >= self._low[rows]) & (
            scores[:, None] <= self._high[rows]
        )
        pair_idx, window_idx = np.nonzero(in_window)
        new_hits = [
            rows[pair_idx] * self._low.shape[1] + window_idx,
            columns[pair_idx],
            scores[pair_idx],
        ]
        window, candidate, score = hits = np.hstack([self._found, new_hits])
        hits = hits[:, np.lexsort((candidate, -score, window))]
        run_bounds = find_run_bounds(hits[0])
        rank = np.arange(hits.shape[1]) - np.repeat(
            run_bounds[:-1], np.diff(run_bounds)
        )
        self._found = hits[:, rank < self._k]
        full_windows, _, kth_score = hits[:, rank == self._k - 1]
        self._low.flat[full_windows] = kth_score
