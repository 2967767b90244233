"""Resumable backfill of scoring features, partitioned by date.

Each date is written to ``session_date=<date>/run=<number>`` and committed with a success marker.
Uncommitted output from an interrupted run is never read, and rewrites replace each date atomically.
"""

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.features import FeatureBuilder
from sessionlens.operators.times import MOSCOW_CLOCK, with_usable_time
from sessionlens.sources import files

TABLE = "daily_features"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def run_backfill(
    sessions: DataFrame,
    builder: FeatureBuilder,
    output_dir: str,
    first_date: date | None = None,
    last_date: date | None = None,
    rewrite: bool = False,
    dates_per_step: int = 92,
) -> DataFrame:
    """Write the features of ``sessions`` partitioned by Moscow date, and return the table.

    Sessions without a valid timestamp have a null ``session_date`` and are only written when no
    date range is given. Dates are written and committed in batches, so an interruption loses at
    most one batch. Partitions for other dates are never modified.

    Args:
        first_date: First date to write, inclusive. Defaults to the earliest date.
        last_date: Last date to write, inclusive. Defaults to the latest date.
        rewrite: Reprocess committed dates, for example to pick up late-arriving sessions.
        dates_per_step: Batch size. Smaller batches lose less work on interruption; larger ones
            need fewer scans of the log.
    """
    spark = sessions.sparkSession
    dated_df = with_usable_time(sessions, "session_date", MOSCOW_CLOCK).withColumn(
        "session_date", F.col("session_date").cast("date")
    )
    # Safe to collect: one row per calendar day, regardless of log size.
    dates = [day for (day,) in dated_df.select("session_date").distinct().collect()]
    if first_date or last_date:
        dates = [d for d in dates if d and (first_date or d) <= d <= (last_date or d)]
    committed_runs = _latest_runs_by_partition(spark, output_dir)
    pending_dates = sorted(
        (
            day
            for day in dates
            if rewrite or _partition_folder(day) not in committed_runs
        ),
        key=_partition_folder,
    )
    for batch in batched(pending_dates, dates_per_step):
        _write_dates(
            builder.features(dated_df.filter(_is_created_on(batch))), batch, output_dir
        )
    if not committed_runs and not pending_dates:
        return builder.features(dated_df.limit(0))
    return read_daily_features(spark, output_dir)


def read_daily_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the features of all committed dates. Filters on ``session_date`` prune partitions."""
    table_path = f"{output_dir}/{TABLE}"
    paths = [
        f"{table_path}/{partition}/{run}"
        for partition, run in _latest_runs_by_partition(spark, output_dir).items()
    ]
    if not paths:
        raise FileNotFoundError(f"{table_path} holds no finished date")
    features_df = spark.read.option("basePath", table_path).parquet(*paths)
    return features_df.withColumn(
        "session_date", F.col("session_date").cast("date")
    ).drop("run")


def daily_report(features_df: DataFrame) -> DataFrame:
    """Count sessions per date, and how many have a category, a place and a local time."""
    return features_df.groupBy("session_date").agg(
        F.count("*").alias("n_sessions"),
        F.count("gamecategory").alias("n_with_category"),
        F.count("population").alias("n_with_place"),
        F.count("loc_hour").alias("n_with_local_time"),
    )


def _latest_runs_by_partition(spark: SparkSession, output_dir: str) -> dict[str, str]:
    """Map each date partition directory to the directory of its latest committed run."""
    committed_paths = sorted(files.list_committed_paths(spark, f"{output_dir}/{TABLE}"))
    return dict(path.split("/")[-2:] for path in committed_paths)


def _partition_folder(day: date | None) -> str:
    return f"session_date={day or _NULL_PARTITION}"


def _is_created_on(dates: Sequence[date | None]) -> Column:
    in_dates = F.col("session_date").isin([day for day in dates if day])
    if None in dates:
        return in_dates | F.col("session_date").isNull()
    # A range filter on the raw string is pushed down to the scan, which can skip other days' files.
    return (
        F.col("created").between(f"{min(dates)} 00:00:00", f"{max(dates)} 23:59:59")
        & in_dates
    )


def _write_dates(
    features_df: DataFrame, dates: Sequence[date | None], output_dir: str
) -> None:
    spark = features_df.sparkSession
    table_path = f"{output_dir}/{TABLE}"
    previous_run_ids = (
        int(name.removeprefix("run="))
        for _, name in files.matches(spark, table_path, "*/run=*")
    )
    run_id = f"{max(previous_run_ids, default=0) + 1:09d}"
    # Rebalance so that small partitions produce one file and large ones are split across tasks.
    rebalanced_df = features_df.hint("rebalance", "session_date").withColumn(
        "run", F.lit(run_id)
    )
    rebalanced_df.write.parquet(
        table_path, "append", partitionBy=["session_date", "run"]
    )
    for day in dates:
        files.write_success_marker(
            spark, f"{table_path}/{_partition_folder(day)}/run={run_id}"
        )
