"""Parallel reader for multiline CSV files, whose quoted values contain line breaks.

Spark reads such a file in a single task because a split cannot tell whether it starts inside a
quoted field. In well-formed CSV, however, a line starts inside a quoted field if and only if an odd
number of quotes precedes it. This reader counts the quotes per split and computes a prefix sum per
file, which lets each split assemble its lines into records independently. Only the few records that
cross a batch boundary need a shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sessionlens.functions.csv_fields import has_unclosed_quote, count_quotes
from sessionlens.operators.lookup import Lookup
from sessionlens.runtime import materialize
from sessionlens.schemas import LINES_SCHEMA

# A longer record is assumed to result from two stray quotes and is not assembled in one task.
MAX_RECORD_BYTES = 64 * 2**20

_SPLIT_KEY_COLUMNS = ["file_name", "split"]
_FRAGMENTS_SCHEMA = (
    "split_no int, slot bigint, line string, n_lines bigint, starts boolean, ends boolean,"
    " n_started bigint"
)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside a quoted field. The scan stops at the first match."""
    return (
        not spark.read.text(path).filter(has_unclosed_quote(F.col("value"))).isEmpty()
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV records into a DataFrame with ``LINES_SCHEMA`` plus a ``file_no`` column.

    ``line_no`` numbers the records within a file, while ``line_id`` and ``file_no`` run across
    files in file name order. All three are consecutive and start at 1. Records are terminated by
    LF or CRLF; line breaks within quotes are preserved. Empty lines between records are skipped.
    Raises ``ValueError`` if a file has an unmatched quote.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )
    splits = _index_splits(lines)
    # The driver already listed all splits, so they fit in a broadcast, which preserves line order.
    indexed_lines = lines.join(F.broadcast(splits), _SPLIT_KEY_COLUMNS, "left").select(
        "split_no", "n_carried", "line"
    )
    fragments = materialize(
        indexed_lines.mapInArrow(_build_record_fragments, _FRAGMENTS_SCHEMA)
    )
    numbered_df = (
        _record_offsets(fragments, splits)
        .attach(fragments)
        .withColumns(
            {name: F.col(name) + F.col("n_started") for name in ("line_id", "line_no")}
        )
    )
    is_oversized = (F.col("n_lines") > 1) & (F.octet_length("line") >= MAX_RECORD_BYTES)
    is_complete = F.col("starts") & F.col("ends") & ~is_oversized
    record_keys = ["line_id", "file_name", "line_no", "file_no"]
    grouped_fragments = numbered_df.filter(~is_complete).groupBy(*record_keys)
    is_malformed = ~F.bool_or("ends") | (
        F.sum(F.octet_length("line") + 1) > MAX_RECORD_BYTES
    )
    if (
        bad_record := grouped_fragments.agg(is_malformed.alias("is_broken"))
        .filter("is_broken")
        .first()
    ):
        raise ValueError(
            f"{bad_record.file_name} has an unmatched quote in record {bad_record.line_no}"
        )

    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split_no", "slot", "line"))
    )
    reassembled_df = grouped_fragments.agg(
        F.array_join(sorted_fragments["line"], "\n").alias("line")
    )
    records = (
        numbered_df.filter(is_complete)
        .select(*reassembled_df.columns)
        .union(reassembled_df)
    )
    line = F.col("line")
    trimmed_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return records.withColumn("line", trimmed_line).select(
        *LINES_SCHEMA.names, "file_no"
    )


def _index_splits(lines: DataFrame) -> DataFrame:
    """Return each split's ``split_no`` and the count of preceding quotes in its file (``n_carried``)."""
    quote_counts = lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(
        F.sum(count_quotes(F.col("line"))).alias("n_quotes")
    )
    # These windows process only one row per split.
    split_no = (
        F.row_number().over(Window.orderBy(*_SPLIT_KEY_COLUMNS)).alias("split_no")
    )
    n_preceding_quotes = _exclusive_running_sum(
        "n_quotes", Window.partitionBy("file_name").orderBy("split")
    )
    return materialize(
        quote_counts.select(
            *_SPLIT_KEY_COLUMNS, split_no, n_preceding_quotes.alias("n_carried")
        )
    )


def _build_record_fragments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each record's lines within a batch into a fragment.

    ``n_started`` is the running count of records started in the split. A fragment with both
    ``starts`` and ``ends`` set is a complete record.
    """
    split_no = None
    for batch in _slice_batches_by_split(batches):
        if split_no != (batch_split_no := batch["split_no"][0].as_py()):
            split_no = batch_split_no
            n_preceding_quotes = batch["n_carried"][0].as_py()
            n_started = 0
            n_fragments = 0
        n_quotes = pc.count_substring(batch["line"], '"').to_numpy()
        cum_quotes = n_preceding_quotes + np.cumsum(n_quotes)
        starts = (cum_quotes - n_quotes) % 2 == 0
        ends = cum_quotes % 2 == 0
        n_preceding_quotes = cum_quotes[-1]
        is_empty = pc.is_in(batch["line"], pa.array(["", "\r"])).to_numpy(
            zero_copy_only=False
        )
        if not (keep_mask := ~(starts & is_empty)).any():
            continue
        lines = batch["line"].filter(keep_mask)
        starts = starts[keep_mask]
        ends = ends[keep_mask]
        offsets = np.flatnonzero(np.r_[True, starts[1:], True])
        fragment_lines = pa.ListArray.from_arrays(
            offsets.astype(np.int32), lines.cast(pa.string())
        )
        yield pa.record_batch(
            {
                "split_no": np.full(len(fragment_lines), split_no, np.int32),
                "slot": n_fragments + np.arange(len(fragment_lines)),
                "line": pc.binary_join(fragment_lines, "\n"),
                "n_lines": np.diff(offsets),
                "starts": starts[offsets[:-1]],
                "ends": ends[offsets[1:] - 1],
                "n_started": n_started + np.cumsum(starts[offsets[:-1]]),
            }
        )
        n_started = n_started + starts.sum()
        n_fragments = n_fragments + len(fragment_lines)


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch["split_no"].to_numpy())) + 1
        yield from (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )


def _record_offsets(fragments: DataFrame, splits: DataFrame) -> Lookup:
    """Build a lookup of each split's file and its ``line_id`` and ``line_no`` offsets.

    The offsets are those of the last record that started before the split.
    """
    record_counts = fragments.groupBy("split_no").agg(F.max("n_started").alias("n"))
    offsets = {
        "line_id": _exclusive_running_sum("n", Window.orderBy(*_SPLIT_KEY_COLUMNS)),
        "line_no": _exclusive_running_sum(
            "n", Window.partitionBy("file_name").orderBy("split")
        ),
        "file_no": F.dense_rank().over(Window.orderBy("file_name")),
    }
    offsets_df = record_counts.join(splits, "split_no").withColumns(offsets)
    return Lookup.of(offsets_df.select("split_no", "file_name", *offsets), ["split_no"])


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window) - F.col(column)
