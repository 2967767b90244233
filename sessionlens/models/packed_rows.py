"""Encoded rows packed into binary packets, one byte per bin, for cheap reads by fits and curves.

Transferring rows to Python value by value costs more than training several trees on them, so the
conversion is done once for all segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.labels import is_labelled
from sessionlens.models.arrays import coalesce_batches, column_to_matrix
from sessionlens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from sessionlens.runtime import materialize
from sessionlens.schemas import SEGMENTS

PACKET_ROWS = 20_000

_COLUMNS = ["segments", "numbers", *(f"rates_{segment}" for segment in SEGMENTS)]


def pack_rows(encoded: DataFrame) -> DataFrame:
    """Pack labels and bins into one row per batch. Already packed input is returned unchanged."""
    if encoded.columns == _COLUMNS:
        return encoded

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, PACKET_ROWS):
            numeric_bins, rate_bins = bin_matrices(chunk)
            labels = chunk["segment"].to_numpy().tobytes()
            buffers = (
                labels,
                *map(_serialize_bins, (numeric_bins, *rate_bins.values())),
            )
            yield pa.record_batch([pa.array([buffer]) for buffer in buffers], _COLUMNS)

    segment = F.when(is_labelled(), F.col("segment")).otherwise(0).cast("byte")
    df = encoded.select(segment.alias("segment"), "numbers", "rates")
    return df.mapInArrow(pack_batches, ", ".join(f"{name} binary" for name in _COLUMNS))


def materialize_packets(encoded: DataFrame) -> DataFrame:
    """Materialize packed rows in the shared directory, so task retries cannot regroup them."""
    return encoded if encoded.columns == _COLUMNS else materialize(pack_rows(encoded))


def select_segment_packets(encoded: DataFrame, segment: int) -> DataFrame:
    """Select the three packet columns that the classifier of ``segment`` reads."""
    return pack_rows(encoded).select(
        "segments", "numbers", F.col(f"rates_{segment}").alias("rates")
    )


def unpack_packet(
    segments: bytes, numbers: bytes, rates: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a ``select_segment_packets`` row into labels, per-feature minimum bins and offsets.

    Adding the offsets to the minimum bins gives the features-by-rows bin matrix.
    """
    min_bins, offsets = [], []
    for buffer, names in ((numbers, NUMERIC_FEATURES), (rates, CATEGORICAL_FEATURES)):
        min_bins.append(np.frombuffer(buffer, np.int16, len(names)))
        offsets.append(
            np.frombuffer(buffer, np.uint8, offset=min_bins[-1].nbytes).reshape(
                len(names), -1
            )
        )
    return (
        np.frombuffer(segments, np.int8),
        np.concatenate(min_bins)[:, None],
        np.concatenate(offsets),
    )


def bin_matrices(encoded: pa.Table) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return features-by-rows bin matrices for the numeric features and each segment's rates."""
    widths = {
        "numbers": len(NUMERIC_FEATURES),
        "rates": len(SEGMENTS) * len(CATEGORICAL_FEATURES),
    }
    numeric_bins, rate_bins = (
        np.ascontiguousarray(column_to_matrix(encoded[name].combine_chunks(), width).T)
        for name, width in widths.items()
    )
    return numeric_bins, {
        s: rate_bins[index :: len(SEGMENTS)] for index, s in enumerate(SEGMENTS)
    }


def _serialize_bins(bins: np.ndarray) -> bytes:
    min_bins = bins.min(axis=1, keepdims=True)
    offsets = bins - min_bins
    if offsets.max() > np.iinfo(np.uint8).max:
        raise ValueError("the bins of an input must lie within 256 consecutive numbers")
    return min_bins.astype(np.int16).tobytes() + offsets.astype(np.uint8).tobytes()
