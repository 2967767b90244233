"""Queries that clean and union session logs."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import cleaning
from sessionlens.plans.clustering import write_snapshot
from sessionlens.runtime import new_work_dir
from sessionlens.schemas import NAME_COLUMNS
from sessionlens.sources.tables import read_input, read_logs


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the name columns and extract the significant digits of the OS version."""
    normalized = cleaning.normalize_text(read_input(spark, data_dir, "train_sessions"))
    return normalized.select("session_id", *NAME_COLUMNS, "osv_digits")


NORMALIZE_TEXT_SQL = """
SELECT session_id, upper(gamecategory) AS gamecategory, upper(subgamecategory) AS subgamecategory,
       upper(bundle) AS bundle, upper(oblast) AS oblast, upper(city) AS city, upper(os) AS os,
       rtrim(regexp_replace(osv, '[^0-9]', '', 'g'), '0') AS osv_digits
FROM train_sessions
"""


def filter_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to Android sessions, since their app IDs are human-readable."""
    return cleaning.keep_platform(read_input(spark, data_dir, "train_sessions"))


FILTER_PLATFORM_SQL = """
SELECT * REPLACE (upper(os) AS os) FROM train_sessions WHERE upper(os) = 'ANDROID'
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sessions that have a null in any column."""
    return cleaning.drop_incomplete(read_input(spark, data_dir, "train_sessions"))


DROP_INCOMPLETE_SQL = "SELECT * FROM train_sessions WHERE COLUMNS(*) IS NOT NULL"


def dedup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on all columns except ``session_id``, keeping the lowest ID and a row count."""
    return cleaning.deduplicate(read_input(spark, data_dir, "train_sessions"))


DEDUP_SESSIONS_SQL = """
SELECT min(session_id) AS session_id, * EXCLUDE (session_id), count(*) AS n_copies
FROM train_sessions GROUP BY ALL
"""


def union_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test logs, tagging each row with its source."""
    return cleaning.union_logs(read_logs(spark, data_dir, "train", "test"))


UNION_SESSIONS_SQL = """
SELECT 'train' AS source, * FROM train_sessions
UNION ALL BY NAME
SELECT 'test' AS source, * FROM test_sessions
"""


def clean_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete, deduplicated Android sessions to a CSV snapshot and read it back."""
    return write_snapshot(
        spark, data_dir, output_dir or new_work_dir(spark, "snapshot"), "csv"
    )


CLEAN_SNAPSHOT_SQL = f"""
SELECT min(session_id) AS session_id, * EXCLUDE (session_id)
FROM (SELECT * FROM ({FILTER_PLATFORM_SQL}) WHERE COLUMNS(*) IS NOT NULL) GROUP BY ALL
"""
