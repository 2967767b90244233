"""Find maximal repeats in short strings using the LCP-interval tree of an enhanced suffix array.

Suffixes with a common prefix form an interval of the suffix array, and these intervals nest like
the internal nodes of a suffix tree. A single stack-based scan of the longest common prefix (LCP)
array visits them all (Abouelhoda, Kurtz and Ohlebusch, 2004). An interval's prefix is always
right-maximal. If its suffixes are not all preceded by the same byte, it is also left-maximal, and
is therefore a maximal repeat whose occurrences are exactly the suffixes in the interval.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from sessionlens.llm.ragged import (
    extract_padded_strings,
    lengths_to_offsets,
    concat_ranges,
)


@dataclass(frozen=True)
class EnhancedSuffixArray:
    """Sorted suffixes, each identified by a ``string`` index and an ``offset`` into that string.

    ``common[i]`` is the LCP length of suffixes ``i - 1`` and ``i``, padded with zero at both ends.
    ``preceding`` is the byte before each suffix, or a unique sentinel at the start of a string.
    """

    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    common: np.ndarray
    preceding: np.ndarray

    @classmethod
    def build(
        cls, strings: np.ndarray, n_suffixes: np.ndarray
    ) -> "EnhancedSuffixArray":
        """Sort the first ``n_suffixes`` suffixes of each row from ``extract_padded_strings``."""
        string_ids = np.repeat(np.arange(len(strings)), n_suffixes)
        offset = concat_ranges(np.zeros_like(n_suffixes), n_suffixes)
        data = strings.ravel()
        width = strings.shape[1] - 1
        start = string_ids * (width + 1) + offset
        length = strings[string_ids, -1] - offset
        preceding = np.where(offset > 0, data[start - 1], -1 - string_ids)

        suffixes = extract_padded_strings(data, start, length, width)
        order = np.argsort(suffixes.view(f"S{width + 1}").ravel(), kind="stable")
        suffixes, length = suffixes[order], length[order]
        is_mismatch = suffixes[1:] != suffixes[:-1]
        is_mismatch[:, -1] = True
        lcp = np.minimum(
            is_mismatch.argmax(axis=1), np.minimum(length[1:], length[:-1])
        )
        return cls(
            string_ids[order], offset[order], length, np.pad(lcp, 1), preceding[order]
        )

    def maximal_repeats(self, min_length: int, is_repeated: np.ndarray) -> np.ndarray:
        """Return one (first suffix, suffix count, length) row per maximal repeat.

        A string flagged in ``is_repeated`` represents several identical strings, so the whole
        string counts as a repeat.
        """
        n_changes = lengths_to_offsets(self.preceding[1:] != self.preceding[:-1])
        # Skip top-level intervals with a single preceding byte: no nested interval is left-diverse.
        bounds = np.flatnonzero(self.common < min_length)
        is_candidate = np.repeat(
            n_changes[bounds[1:] - 1] > n_changes[bounds[:-1]], np.diff(bounds)
        )
        intervals = np.fromiter(
            self._intervals(np.flatnonzero(is_candidate), min_length), (int, 3)
        )
        first, count, _ = intervals.T
        is_left_diverse = n_changes[first + count - 1] > n_changes[first]

        is_leaf = self.length > np.maximum(self.common[:-1], self.common[1:])
        full_strings = np.flatnonzero(
            is_leaf & (self.offset == 0) & is_repeated[self.string]
        )
        leaves = np.column_stack(
            [full_strings, np.ones_like(full_strings), self.length[full_strings]]
        )
        return np.vstack([intervals[is_left_diverse], leaves])

    def _intervals(
        self, suffixes: np.ndarray, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the LCP intervals over the given suffixes in post-order (children first)."""
        stack: list[tuple[int, int]] = []
        for last, lcp in zip(
            suffixes.tolist(), self.common[suffixes + 1].tolist(), strict=True
        ):
            first = last
            while stack and stack[-1][1] > lcp:
                first, length = stack.pop()
                yield first, last - first + 1, length
            if lcp >= min_length and (not stack or stack[-1][1] < lcp):
                stack.append((first, lcp))
