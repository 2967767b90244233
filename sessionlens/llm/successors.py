"""Pair each document with its successor by id, using one shuffle and only built-in functions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.corpus import text_or_empty
from sessionlens.runtime import get_shuffle_partitions

_RANGES_PER_PARTITION = 8


def with_next_document(
    documents: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``doc_id``, ``columns`` and the next document's values as ``next_<name>``.

    ``transform`` adds derived columns to a DataFrame with ``doc_id`` and ``text``. It runs after
    the shuffle and processes almost every row only once. Other input columns are ignored.

    Each input row produces one output row, and null text is treated as empty. Rows with the same id
    are ordered by text. Null ids sort first, but the last row wraps around to the smallest non-null
    id.
    """
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    range_window = Window.partitionBy("range").orderBy("is_guest", "doc_id", "text")
    lead_columns = {f"next_{name}": F.lead(name).over(range_window) for name in columns}
    paired_df = transform(_assign_overlapping_ranges(texts_df)).withColumns(
        lead_columns
    )
    return paired_df.filter(~F.col("is_guest")).select(
        "doc_id", *columns, *lead_columns
    )


def _assign_overlapping_ranges(documents: DataFrame) -> DataFrame:
    """Partition by id range, copying the first row of each range into the previous range.

    The copies are flagged with ``is_guest``. Ranges start at id quantiles, which are actual ids,
    and the last range wraps around to the first, so every row's successor is in its own range.
    """
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    n_ranges = _RANGES_PER_PARTITION * n_partitions
    probabilities = _json_literal(
        [i / n_ranges for i in range(n_ranges)], "array<double>"
    )
    quantiles = F.percentile_approx("doc_id", probabilities, max(10_000, 10 * n_ranges))
    ((min_id, approx_bounds),) = documents.agg(F.min("doc_id"), quantiles).collect()

    # Quantiles are computed as doubles and can lose precision, so look up each exact first id.
    ids_df = _with_range_id(
        documents.select("doc_id").dropna(), [min_id or 0, *(approx_bounds or [])]
    )
    first_ids = [
        first_id for _, first_id in ids_df.groupBy("range").min("doc_id").collect()
    ]
    overlap_flags = F.when(F.col("is_first"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    target_range = F.pmod(
        F.col("range") - F.col("is_guest").cast("int"), F.lit(max(len(first_ids), 1))
    )
    return (
        _with_range_id(documents, first_ids)
        .withColumn("is_guest", F.explode(overlap_flags))
        .select(target_range.alias("range"), "is_guest", "doc_id", "text")
        .repartition(n_partitions, "range")
    )


def _with_range_id(df: DataFrame, bounds: list[int]) -> DataFrame:
    """Add ``range``, the index of the last bound <= ``doc_id``, using binary search."""
    sorted_bounds = _json_literal(sorted(set(bounds)), "array<long>")
    doc_id = F.col("doc_id")
    steps = _json_literal(
        [2**bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_bounds, index + step) <= doc_id, index + step
        ).otherwise(index)

    ranged_df = df.withColumn("range", F.aggregate(steps, F.lit(0), advance))
    return ranged_df.withColumn(
        "is_first", F.get(sorted_bounds, F.col("range")) == doc_id
    )


def _json_literal(values: list, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), data_type)
