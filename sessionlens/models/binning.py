"""Quantile binning from exact counts, so tree split points do not depend on partitioning.

Binned features have low cardinality, so a tree can evaluate every split on the full dataset at any
scale.
"""

import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_BINS = 64

# MLlib estimates the number of zeros instead of counting them, so it would miss a sparse bin 0.
FIRST_BIN = 1

# Values within about 0.1% of each other are pre-aggregated, which bounds the rows sorted per task.
_STEPS_PER_DOUBLING = 1024
_MAX_DOUBLE = sys.float_info.max


def compute_bin_edges(
    df: DataFrame,
    columns: Sequence[str],
    weight: Column,
    group_columns: Sequence[str] = (),
) -> dict[tuple, list[float]]:
    """Return the ascending bin edges for each (column, *group). Each edge starts a new bin.

    There are up to ``N_BINS`` bins of roughly equal ``weight``, plus one for nulls, however rare.
    """
    group_keys = ["name", *group_columns]
    value = F.col("value")
    log_bucket = F.floor(
        F.log2(F.least(F.abs(value), F.lit(_MAX_DOUBLE))) * _STEPS_PER_DOUBLING
    )
    total_weight = F.sum("n").over(Window.partitionBy(*group_keys))
    midpoint_rank = (
        F.sum("n").over(Window.partitionBy(*group_keys).orderBy("low")) - F.col("n") / 2
    )
    bins_df = (
        df.select(
            *group_columns,
            weight.alias("n"),
            *(_to_sortable_double(name).alias(name) for name in columns),
        )
        .unpivot([*group_columns, "n"], list(columns), "name", "value")
        .groupBy(*group_keys, value == -inf, value > 0, log_bucket)
        .agg(F.min(value).alias("low"), F.sum("n").alias("n"))
        .withColumn("total", total_weight)
        .withColumn(
            "bin",
            F.when(
                F.col("low") > -inf, F.floor(midpoint_rank * N_BINS / F.col("total"))
            ),
        )
        .groupBy(*group_keys, "bin")
        .agg(F.min("low").alias("low"))
        .groupBy(*group_keys)
        .agg(F.sort_array(F.collect_list("low")).alias("lows"))
    )
    edges = defaultdict(list)
    for *key, lower_bounds in bins_df.collect():
        # Values below the observed minimum must fall in the lowest numeric bin, not the null bin.
        edges[tuple(key)] = (
            [-_MAX_DOUBLE, *lower_bounds[2:]]
            if lower_bounds[0] == -inf
            else lower_bounds[1:]
        )
    return edges


def apply_bins(df: DataFrame, edges: Mapping[str, Sequence[float]]) -> DataFrame:
    """Replace each column listed in ``edges`` with its bin index."""
    output_columns = {name: f"{name}_bin" for name in edges}
    bucketizer = Bucketizer(
        splitsArray=[
            [-inf, *(column_edges or [_MAX_DOUBLE]), inf]
            for column_edges in edges.values()
        ],
        inputCols=list(output_columns),
        outputCols=list(output_columns.values()),
    )
    return (
        bucketizer.transform(
            df.withColumns({name: _to_sortable_double(name) for name in edges})
        )
        .withColumns(
            {
                name: (F.col(output) + FIRST_BIN).cast("short")
                for name, output in output_columns.items()
            }
        )
        .drop(*output_columns.values())
    )


def _to_sortable_double(name: str) -> Column:
    """Cast a column to double, clamping to the finite range and mapping null and NaN to -inf."""
    value = F.col(name).cast("double")
    clamped = F.least(F.greatest(value, F.lit(-_MAX_DOUBLE)), F.lit(_MAX_DOUBLE))
    return F.when(value <= inf, clamped).otherwise(-inf)
