"""Value counts for every feature, computed in a single pass over the examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.labels import count_by_segment
from sessionlens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from sessionlens.operators.lookup import KEY_WEIGHT
from sessionlens.runtime import materialize


def value_counts(examples: DataFrame, part: Column) -> tuple[DataFrame, DataFrame]:
    """Return the categorical and the numeric value counts, both by ``column_name``.

    Categorical values are identified by their hashed ``key`` and counted per ``part`` and segment.
    A null numeric ``value`` is represented as NaN. ``KEY_WEIGHT`` counts all rows, labelled or not.
    """
    names = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    position = F.col("position")
    numeric_cols = [
        F.coalesce(F.col(n).cast("double"), F.lit(float("nan")))
        for n in NUMERIC_FEATURES
    ]
    # XXH64 is injective on eight-byte inputs, so distinct numeric values never collide.
    keys = F.array(*map(F.xxhash64, (*numeric_cols, *CATEGORICAL_FEATURES)))
    categorical_part = F.when(position >= len(numeric_cols), F.col("part")).otherwise(0)
    counts = materialize(
        examples.select("segment", part, F.array(*numeric_cols), keys)
        .toDF("segment", "part", "values", "keys")
        .select(
            "segment",
            "part",
            "values",
            F.posexplode_outer("keys").alias("position", "key"),
        )
        .groupBy(position, "key", categorical_part.alias("part"))
        .agg(
            F.min(F.get("values", position)).alias("value"),
            *count_by_segment(),
            F.count("*").alias(KEY_WEIGHT),
        )
        .withColumn("column_name", F.lit(names)[position])
        .drop("position")
    )
    is_numeric = F.col("value").isNotNull()
    numeric_counts = counts.filter(is_numeric).select(
        "column_name", "value", KEY_WEIGHT
    )
    return counts.filter(~is_numeric).drop("value"), numeric_counts
