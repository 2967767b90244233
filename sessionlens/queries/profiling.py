"""Queries that profile the session logs before training."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import profiling
from sessionlens.operators.cleaning import union_logs
from sessionlens.queries.cleaning import UNION_SESSIONS_SQL
from sessionlens.queries.features import READABLE_VERSION_SQL
from sessionlens.queries.places import located_sessions_sql, read_places
from sessionlens.queries.times import MOSCOW_TIME_SQL
from sessionlens.schemas import INPUT_TABLES
from sessionlens.sources.tables import read_raw_input, read_input, read_logs


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each raw input table."""
    tables = {name: read_raw_input(spark, data_dir, name) for name in INPUT_TABLES}
    return profiling.table_shapes(tables)


TABLE_SHAPE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows,
           (SELECT count(*) FROM (DESCRIBE {name})) AS n_columns
    FROM {name}
    """ for name in INPUT_TABLES)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and placeholder values in each column of the training log."""
    return profiling.missing_profile(read_input(spark, data_dir, "train_sessions"))


MISSING_PROFILE_SQL = """
SELECT column_name, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value IS NULL OR value IN ('', '?', 'unknown')) AS n_missing,
       100 * n_missing / count(*) AS percent_missing,
       row_number() OVER (ORDER BY n_missing, column_name) AS position
FROM (SELECT COLUMNS(*)::VARCHAR FROM train_sessions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name HAVING n_missing > 0
"""


def session_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values that are invalid as feature inputs, per log and validation rule."""
    logs = read_logs(spark, data_dir, "train", "test")
    return profiling.validation_report(logs, read_places(spark, data_dir))


SESSION_VALIDATION_SQL = f"""
SELECT source, rule, count(session_id) AS n_rows, count(*) FILTER (fails) AS n_failed,
       min(session_id) FILTER (fails) AS first_session_id
FROM (
  SELECT source, session_id, segment NOT BETWEEN 1 AND 5 AS bad_segment,
         created IS NOT NULL AND {MOSCOW_TIME_SQL} IS NULL AS bad_created,
         year({MOSCOW_TIME_SQL}) = 1970 AS epoch_created,
         shift IS NOT NULL AND timezone IS NULL AS bad_shift,
         upper(os) NOT IN ('ANDROID', 'IOS') AS other_os,
         NOT {READABLE_VERSION_SQL} AS bad_version,
         oblast IS NOT NULL AND city IS NOT NULL AND size_city = 'unknown city' AS unknown_place
  FROM (SELECT unnest(['train', 'test']) AS source)
  LEFT JOIN ({located_sessions_sql(f"({UNION_SESSIONS_SQL})")}) USING (source)
)
UNPIVOT INCLUDE NULLS (fails FOR rule IN (COLUMNS(* EXCLUDE (source, session_id))))
GROUP BY source, rule
"""


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution of the training and holdout logs."""
    return profiling.label_balance(
        union_logs(read_logs(spark, data_dir, "train", "holdout"), "split")
    )


LABEL_BALANCE_SQL = """
SELECT split, segment, count(*) AS n_sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
       row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, segment) AS position
FROM (
  SELECT 'train' AS split, segment FROM train_sessions
  UNION ALL SELECT 'holdout', segment FROM holdout_sessions
)
WHERE segment IS NOT NULL GROUP BY split, segment
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for each one-vs-rest target."""
    return profiling.class_weights(read_input(spark, data_dir, "train_sessions"))


CLASS_WEIGHTS_SQL = """
WITH labels AS (SELECT segment AS label FROM train_sessions WHERE segment BETWEEN 1 AND 5)
SELECT *, (SELECT count(*) FROM labels) / nullif(2 * n_rows, 0) AS weight
FROM (
  SELECT *, (SELECT count(*) FROM labels WHERE (label = segment) = is_positive) AS n_rows
  FROM (SELECT range AS segment, unnest([true, false]) AS is_positive FROM range(1, 6))
)
"""


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the categorical columns between the training and test logs."""
    return profiling.drift(**read_logs(spark, data_dir, "train", "test"))


TRAIN_TEST_DRIFT_SQL = f"""
WITH counts AS (
  SELECT column_name, upper(value) AS value, count(*) FILTER (source = 'train') AS n_train,
         count(*) FILTER (source = 'test') AS n_test
  FROM ({UNION_SESSIONS_SQL} UNION ALL BY NAME SELECT 'neither' AS source)
  UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (gamecategory, subgamecategory, bundle, oblast, city, os)
  )
  GROUP BY 1, 2
)
SELECT column_name, count(value) FILTER (n_train > 0) AS n_train_values,
       count(value) FILTER (n_test > 0) AS n_test_values,
       count(value) FILTER (n_train = 0) AS n_unseen_values,
       sum(if(n_train = 0 AND value IS NOT NULL, n_test, 0))::BIGINT AS n_unseen_rows,
       sum(abs(n_train / (SELECT nullif(count(*), 0) FROM train_sessions)
               - n_test / (SELECT nullif(count(*), 0) FROM test_sessions))) / 2 AS distance
FROM counts GROUP BY column_name
"""


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string column, for sizing encodings."""
    return profiling.cardinalities(read_input(spark, data_dir, "train_sessions"))


def approx_frequent_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the apps that account for at least 0.5% of the training sessions."""
    return profiling.frequent_bundles(read_input(spark, data_dir, "train_sessions"))
