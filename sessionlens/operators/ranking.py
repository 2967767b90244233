"""Distributed ranking and running totals for data too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.operators.lookup import Lookup
from sessionlens.runtime import materialize


def with_rank(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a zero-based row number sorted by ``order_by``, per non-null ``within`` group.

    A ranking window would sort each group in a single task. Range partitioning instead spreads a
    large group over many tasks. Each task numbers its own rows, and only the per-partition counts
    are accumulated. The partitioned data is materialised because range boundaries are sampled.
    """
    sort_keys = [*within, *order_by]
    partitioned_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_part": F.spark_partition_id(), "_slot": F.monotonically_increasing_id()}
        )
    )
    return number_across_partitions(partitioned_df, output_column, within)


def number_across_partitions(
    df: DataFrame, output_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Convert ``_slot``, consecutive in each ``_part``, to a zero-based index across partitions."""
    # This window runs over one aggregated row per partition, not the full data.
    preceding_partitions = (
        Window.partitionBy(*within)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_preceding_rows = F.coalesce(F.sum("n_rows").over(preceding_partitions), F.lit(0))
    offsets = (
        df.groupBy(*within, "_part")
        .agg(F.count("*").alias("n_rows"), F.min("_slot").alias("first_slot"))
        .select(
            *within, "_part", (n_preceding_rows - F.col("first_slot")).alias("_offset")
        )
    )
    return (
        Lookup.of(offsets, [*within, "_part"])
        .attach(df)
        .withColumn(output_column, F.col("_slot") + F.col("_offset"))
        .drop("_part", "_slot", "_offset")
    )


def with_running_totals(
    df: DataFrame, count_columns: Sequence[str], order_by: Column, group_column: str
) -> DataFrame:
    """Replace ``count_columns`` with their cumulative sums and add group totals as ``all_<name>``.

    ``order_by`` must be unique within a group. As in ``with_rank``, a group can span many tasks.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_column, order_by).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_column)
    partition_totals = partitioned_df.groupBy(group_column, "_part").agg(
        *(F.sum(c).alias(c) for c in count_columns)
    )
    offsets = partition_totals.select(
        group_column,
        "_part",
        *(
            (F.sum(c).over(group_window.orderBy("_part")) - F.col(c)).alias(f"_{c}")
            for c in count_columns
        ),
        *(F.sum(c).over(group_window).alias(f"all_{c}") for c in count_columns),
    )
    partition_window = Window.partitionBy(group_column, "_part").orderBy(order_by)
    return (
        Lookup.of(offsets, [group_column, "_part"])
        .attach(partitioned_df)
        .withColumns(
            {c: F.col(f"_{c}") + F.sum(c).over(partition_window) for c in count_columns}
        )
        .drop("_part", *(f"_{c}" for c in count_columns))
    )


def top_k(
    df: DataFrame, k: int, order_by: Sequence[str | Column], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based ``position``.

    Spark applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    if not within:
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)
