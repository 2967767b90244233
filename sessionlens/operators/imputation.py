"""Mode imputation of missing app categories, using each app's most frequent value."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.cleaning import is_complete, union_logs, upper_case
from sessionlens.operators.lookup import KEY_WEIGHT, Lookup
from sessionlens.schemas import CATEGORY_COLUMNS

COUNTS_SCHEMA = "bundle string, column_name string, value string, n_sessions bigint"
MODES_SCHEMA = (
    "bundle string, gamecategory_imputed string, subgamecategory_imputed string"
)


def mode_column(column: str) -> str:
    """Return the name of the mode table column for ``column``."""
    return f"{column}_imputed"


def category_counts(
    logs: Iterable[DataFrame], columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Count ``n_sessions`` per upper-cased ``bundle``, ``column_name`` and upper-cased ``value``.

    Nulls are counted too, so apps that never report a category still appear in the result.
    """
    combined_df = reduce(
        DataFrame.union, (log.select("bundle", *columns) for log in logs)
    )
    raw_counts = (
        combined_df.filter(F.col("bundle").isNotNull())
        .groupBy("bundle", *columns)
        .count()
    )
    return (
        upper_case(raw_counts, ["bundle", *columns])
        .unpivot(["bundle", "count"], list(columns), "column_name", "value")
        .groupBy("bundle", "column_name", "value")
        .agg(F.sum("count").alias("n_sessions"))
    )


def modes_from_counts(
    counts: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return one row per bundle with each column's mode, breaking ties by the lowest value."""
    return weighted_modes(counts, columns).drop(KEY_WEIGHT)


def weighted_modes(
    counts: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Return each bundle's modes plus its ``KEY_WEIGHT``, which lookups use to detect hot keys."""
    sort_key = F.struct((-F.col("n_sessions")).alias("rarity"), "value")
    has_value = F.col("value").isNotNull()
    modes = (
        F.min(F.when(has_value & (F.col("column_name") == name), sort_key))["value"]
        for name in columns
    )
    return counts.groupBy("bundle").agg(
        *(
            mode.alias(mode_column(name))
            for name, mode in zip(columns, modes, strict=True)
        ),
        F.sum("n_sessions").alias(KEY_WEIGHT),
    )


def fit_modes(
    logs: Iterable[DataFrame], columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Fit the mode table on the union of ``logs``. Labels are not used, so any log is valid."""
    return modes_from_counts(category_counts(logs, columns), columns)


def mode_lookup(modes: DataFrame) -> Lookup:
    """Prepare a mode table for ``impute``."""
    return Lookup.of(modes, ["bundle"])


def impute(
    sessions: DataFrame,
    modes: Lookup,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    app_columns: Sequence[str] = (),
) -> DataFrame:
    """Upper-case ``bundle`` and ``columns``, and fill the nulls in ``columns`` from ``modes``.

    ``app_columns`` are extra columns of ``modes`` to add in the same join.
    """
    needs_lookup = None if app_columns else ~is_complete(columns)
    return (
        modes.attach(upper_case(sessions, ["bundle", *columns]), needs_lookup)
        .withColumns({name: F.coalesce(name, mode_column(name)) for name in columns})
        .select(*sessions.columns, *app_columns)
    )


def imputation_report(
    logs: Mapping[str, DataFrame],
    modes: Lookup,
    columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Report, per log and column, the nulls filled and how often modes match observed values."""

    def build_metrics(name: str):
        value = F.col(name)
        mode = F.col(mode_column(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_present"),
            F.count_if(value.isNull() & mode.isNotNull()).alias("n_filled"),
            F.count_if(value.isNull() & mode.isNull()).alias("n_unfilled"),
            F.count(value == mode).alias("n_compared"),
            F.avg((value == mode).cast("int")).alias("agreement"),
        )

    column_metrics = F.array(*map(build_metrics, columns)).alias("per_column")
    return union_logs(
        {
            source: modes.attach(upper_case(log, ["bundle", *columns]))
            .agg(column_metrics)
            .select(F.inline("per_column"))
            for source, log in logs.items()
        }
    )


def changed_modes(
    old_modes: DataFrame,
    new_modes: DataFrame,
    new_counts: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
) -> DataFrame:
    """Return the bundles and columns whose mode changed, with the new mode's session count."""

    def unpivot_modes(modes: DataFrame, value_name: str) -> DataFrame:
        renamed_df = modes.withColumnsRenamed(
            {mode_column(name): name for name in columns}
        )
        return renamed_df.unpivot("bundle", list(columns), "column_name", value_name)

    join_keys = ["bundle", "column_name"]
    return (
        unpivot_modes(new_modes, "new_mode")
        .join(unpivot_modes(old_modes, "old_mode"), join_keys, "left")
        .filter(~F.col("new_mode").eqNullSafe(F.col("old_mode")))
        .join(
            new_counts.withColumnRenamed("value", "new_mode"), [*join_keys, "new_mode"]
        )
        .select(*join_keys, "old_mode", "new_mode", "n_sessions")
    )
