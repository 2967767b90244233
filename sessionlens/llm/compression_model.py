"""Binary text classification by comparing compressed sizes under two zstandard dictionaries.

A text is split into overlapping windows of several words, and each window is compressed with both
dictionaries. Bytes saved by the toxic dictionary raise the toxicity score, and bytes saved by the
ordinary one lower it. Windows are byte ranges, so the text does not need to contain spaces.
"""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import zstandard

# Candidate noise thresholds for a window's difference in compressed size, in bytes.
WINDOW_THRESHOLDS = (0, 1, 2, 3)

# Minimum length of a zstandard dictionary match, in bytes.
MIN_MATCH = 6

# Every MIN_MATCH-byte n-gram falls in exactly two windows. zstandard stores fewer than 64 literals
# uncompressed, so a match saves its full length.
STRIDE = 28
WINDOW_BYTES = 2 * STRIDE + MIN_MATCH - 1
WINDOWS_PER_PASSAGE = 40

# zstandard never starts a match in the last 16 bytes of its input, and stores incompressible
# windows raw. Padding that always compresses avoids both problems.
PADDING_SUFFIX = bytes(32)

_ASCII_SEPARATORS = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)
_UNICODE_SEPARATORS = re.compile(
    f"[{''.join(c for c in map(chr, range(128, 2**16)) if unicodedata.category(c)[0] in 'PZ')}]"
)


def normalize_text(text: str) -> bytes:
    """Apply NFKC, lowercase, and replace each run of whitespace and punctuation with two spaces.

    Using two spaces makes even a two-letter word long enough to match.
    """
    if not text.isascii():
        text = _UNICODE_SEPARATORS.sub(" ", unicodedata.normalize("NFKC", text))
    return b"  %s  " % b"  ".join(
        text.lower().encode().translate(_ASCII_SEPARATORS).split()
    )


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries and the calibration parameters that convert byte savings to a score."""

    toxic: bytes
    ordinary: bytes
    window_threshold: int = 0
    cutoff: float = 8.5
    slope: float = 2.0

    def measurer(self) -> Callable[[str], np.ndarray]:
        """Return a function that computes a text's evidence for each of ``WINDOW_THRESHOLDS``.

        Evidence is the maximum rolling sum, over passages, of the bytes per window that the toxic
        dictionary saves relative to the ordinary one, after soft thresholding. Taking the maximum
        keeps a long text from diluting an insult or accumulating noise.
        """
        compress_ordinary = build_compressor(self.ordinary)
        compress_toxic = build_compressor(self.toxic)
        thresholds = np.array(WINDOW_THRESHOLDS)[:, None]

        def compute_evidence(text: str) -> np.ndarray:
            data = normalize_text(text)
            starts = range(-STRIDE, len(data), STRIDE)
            windows = (
                data[max(start, 0) : start + WINDOW_BYTES] + PADDING_SUFFIX
                for start in starts
            )
            savings = np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )
            totals = (savings - savings.clip(-thresholds, thresholds)).cumsum(axis=1)
            totals[:, WINDOWS_PER_PASSAGE:] -= totals[:, :-WINDOWS_PER_PASSAGE].copy()
            return totals.max(axis=1, initial=0)

        return compute_evidence

    def calibrated(
        self, evidence: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
    ) -> "CompressionModel":
        """Return a model with its threshold, cutoff and slope fitted on held-out texts.

        The model is returned unchanged if no toxic text has evidence or no text is ordinary.
        """
        if is_toxic.all() or not evidence[is_toxic].any():
            return self

        def log_loss(model: CompressionModel) -> float:
            margins = np.where(is_toxic, -1, 1) * model.log_odds(evidence)
            return weights @ np.logaddexp(0, margins)

        cutoffs = [
            _find_best_cutoff(column, is_toxic, weights) for column in evidence.T
        ]
        candidates = (
            replace(self, window_threshold=threshold, cutoff=cutoff, slope=slope)
            for threshold, cutoff in zip(WINDOW_THRESHOLDS, cutoffs, strict=True)
            for slope in np.geomspace(0.25, 8, 21).tolist()
        )
        return min(candidates, key=log_loss)

    def log_odds(self, evidence: np.ndarray) -> np.ndarray:
        """Return the log-odds of toxicity for each row of evidence, positive above the cutoff."""
        selected_evidence = evidence[:, WINDOW_THRESHOLDS.index(self.window_threshold)]
        return self.slope * (np.log1p(selected_evidence) - np.log1p(self.cutoff))


def build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    """Return a zstandard compression function that uses ``content`` as its dictionary."""
    table_bits = max(14, len(content).bit_length() + 1)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=MIN_MATCH,
        search_log=5,
        hash_log=table_bits,
        chain_log=table_bits,
        window_log=table_bits,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _find_best_cutoff(
    evidence: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> float:
    """Return the cutoff with the lowest weighted error, midway between values on a log1p scale."""
    log_evidence = np.log1p(np.append(evidence, evidence.max() + 1))
    unique_values, inverse = np.unique(log_evidence, return_inverse=True)
    relative_errors = np.bincount(
        inverse[:-1], np.where(is_toxic, 1, -1) * weights
    ).cumsum()
    best_idx = np.argmin(relative_errors)
    return float(np.expm1(unique_values[best_idx : best_idx + 2].mean()))
