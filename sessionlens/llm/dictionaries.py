"""Contrastive training of one zstandard dictionary for each of two text classes.

The standard trainer fills a dictionary with the sample segments that cover the most frequent
n-grams (Liao, Petri, Moffat and Wirth, 2016). Toxic and ordinary texts share those n-grams, so two
such dictionaries differ mostly by chance. Here only n-grams that are discriminative for a class are
selected, and each dictionary is filled with segments from its own class that cover them.
Training uses every byte of every text, regardless of script or spacing.
"""

from collections.abc import Iterator
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.compression_model import MIN_MATCH, STRIDE, normalize_text
from sessionlens.llm.ragged import hash_columns

# A discriminative n-gram must exceed this lift over the other class and this log-likelihood ratio.
_MIN_LIFT = 5
_MIN_LOG_RATIO = 14

# Cap each n-gram's count per text so that a single text cannot make it discriminative.
_MAX_OCCURRENCES_PER_TEXT = 6

_CONTEXT_BITS = 64 - 8 * MIN_MATCH

# Normalized text never contains this byte. A dictionary's first and last 8 bytes are not indexed.
_SENTINEL = b"\1"
_SENTINEL_PADDING = _SENTINEL * 8


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Count ``MIN_MATCH``-byte n-grams, grouped by ``string``, ``is_toxic`` and ``calibrates``.

    Occurrences are deduplicated by their surrounding bytes, so near-duplicates count about once.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            occurrences = [
                _encode_ngram_occurrences(normalize_text(text))
                for text in batch["text"].to_pylist()
            ]
            row_indices = np.repeat(np.arange(len(batch)), list(map(len, occurrences)))
            flags = batch.select(["is_toxic", "calibrates"]).take(row_indices)
            yield flags.append_column(
                "use", pa.array(np.concatenate(occurrences).view(np.int64))
            )

    ngram = F.shiftrightunsigned("use", _CONTEXT_BITS).alias("string")
    distinct_df = texts.mapInArrow(
        extract_occurrences, "is_toxic boolean, calibrates boolean, use long"
    ).distinct()
    return distinct_df.groupBy(ngram, "is_toxic", "calibrates").count()


def train_dictionary(
    texts: DataFrame, counts: DataFrame, is_target: Column, n_bytes: int
) -> bytes:
    """Train one class's dictionary of up to about ``n_bytes``, most frequent segments last."""
    selected_ngrams = _select_discriminative_ngrams(counts, is_target, n_bytes)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            normalized = map(normalize_text, batch["text"].to_pylist())
            if segments := [
                segment
                for data in normalized
                for segment in _iter_ngram_runs(data, selected_ngrams)
            ]:
                yield pa.record_batch(
                    list(map(pa.array, zip(*segments))), ["stretch", "strings"]
                )

    if not len(selected_ngrams):
        return _SENTINEL_PADDING
    rank_key = F.struct("count", -F.length("stretch"), "stretch")
    best_per_ngram = (
        texts.filter(is_target)
        .mapInArrow(extract_segments, "stretch binary, strings array<long>")
        .groupBy("stretch", "strings")
        .count()
        .select(F.explode("strings").alias("string"), rank_key.alias("merit"))
        .groupBy("string")
        .agg(F.max("merit").alias("merit"))
    )
    ranked = sorted(best_per_ngram.select("merit.*").distinct().collect(), reverse=True)
    entries = [bytes(row.stretch) + _SENTINEL for row in ranked]
    n_entries = len(
        list(takewhile(lambda size: size <= n_bytes, accumulate(map(len, entries))))
    )
    return b"".join(
        [_SENTINEL_PADDING, *reversed(entries[:n_entries]), _SENTINEL_PADDING]
    )


def _select_discriminative_ngrams(
    counts: DataFrame, is_target: Column, n_bytes: int
) -> np.ndarray:
    """Return up to ``n_bytes`` of the most discriminative n-grams, sorted by value."""
    class_totals = (
        F.sum(F.when(in_class, F.col("count")).otherwise(0))
        for in_class in (is_target, ~is_target)
    )
    aggregations = [
        total.alias(name)
        for total, name in zip(class_totals, ("own", "other"), strict=True)
    ]
    n_target, n_other = (n or 0 for n in counts.agg(*aggregations).first())
    if not (n_target and n_other):
        return np.empty(0, np.int64)
    target = F.col("own")
    other = F.col("other")
    target_share = n_target / (n_target + n_other)

    def log_ratio_term(n: Column, expected_share: float) -> Column:
        return F.zeroifnull(n * F.log(n / ((target + other) * expected_share)))

    log_ratio = log_ratio_term(target, target_share) + log_ratio_term(
        other, 1 - target_share
    )
    is_discriminative = (target / n_target > _MIN_LIFT * other / n_other) & (
        log_ratio > _MIN_LOG_RATIO
    )
    discriminative_df = (
        counts.groupBy("string").agg(*aggregations).filter(is_discriminative)
    )
    top_df = discriminative_df.orderBy(log_ratio.desc(), "string").limit(n_bytes)
    return np.sort(top_df.toArrow()["string"].to_numpy())


def _words(data: bytes) -> np.ndarray:
    """Return the big-endian 64-bit word at each offset, starting eight bytes before the text."""
    padded = bytes(8) + data + bytes(8)
    return np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,)).astype(np.uint64)


def _extract_ngrams(words: np.ndarray) -> np.ndarray:
    return words[8:-MIN_MATCH] >> _CONTEXT_BITS


def _encode_ngram_occurrences(data: bytes) -> np.ndarray:
    """Pack each n-gram's first occurrences: n-gram in the high bits, context hash in the low."""
    words = _words(data)
    positions = np.argsort(_extract_ngrams(words), kind="stable")
    ngrams = _extract_ngrams(words)[positions]
    within_cap = np.ones(len(positions), bool)
    within_cap[_MAX_OCCURRENCES_PER_TEXT:] = (
        ngrams[_MAX_OCCURRENCES_PER_TEXT:] != ngrams[:-_MAX_OCCURRENCES_PER_TEXT]
    )
    context_hashes = (
        hash_columns([words[positions], words[positions + 8 + MIN_MATCH]])
        >> 64 - _CONTEXT_BITS
    )
    return (ngrams << _CONTEXT_BITS | context_hashes)[within_cap]


def _iter_ngram_runs(
    data: bytes, selected_ngrams: np.ndarray
) -> Iterator[tuple[bytes, list[int]]]:
    """Yield ``(segment, ngrams)`` for each run of selected n-grams, split to fit in a window."""
    ngrams = _extract_ngrams(_words(data)).view(np.int64)
    is_selected = (
        selected_ngrams.take(np.searchsorted(selected_ngrams, ngrams), mode="clip")
        == ngrams
    )
    runs = np.flatnonzero(np.diff(is_selected, prepend=False, append=False)).reshape(
        -1, 2
    )
    for run_start, run_end in runs.tolist():
        for start in range(run_start, run_end, STRIDE):
            stop = min(start + STRIDE, run_end)
            yield data[start : stop + MIN_MATCH - 1], ngrams[start:stop].tolist()
