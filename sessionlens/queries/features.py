"""Queries that build model features and training examples."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sessionlens.functions.labels import is_labelled, one_hot_encode_label
from sessionlens.operators import stage_counts
from sessionlens.operators.features import CATEGORICAL_FEATURES, with_device_tags
from sessionlens.operators.profiling import category_codes
from sessionlens.plans.backfill import daily_report, run_backfill
from sessionlens.plans.training import fit_feature_builder
from sessionlens.queries.imputation import imputed_sessions_sql
from sessionlens.queries.places import located_sessions_sql
from sessionlens.queries.times import MOSCOW_TIME_SQL, timed_sessions_sql
from sessionlens.runtime import new_work_dir
from sessionlens.sources.tables import read_input, read_logs

READABLE_VERSION_SQL = """
list_bool_and([regexp_full_match(p, ' *[+-]?[0-9]+ *') FOR p IN string_split(osv, '.')[1:2]])
"""


def _device_sessions_sql(sessions: str) -> str:
    return f"""
    SELECT *,
      CASE WHEN os_ = 'ANDROID' AND osv_num >= 9 OR os_ = 'IOS' AND osv_num >= 10.03::DOUBLE
           THEN 'new_phone'
           WHEN os_ = 'ANDROID' AND osv_num >= 7 OR os_ = 'IOS' AND osv_num >= 10
           THEN 'medium_phone'
           WHEN os_ IN ('ANDROID', 'IOS') THEN 'old_phone' END AS new_phone
    FROM (
      SELECT *, upper(os) AS os_,
        CASE WHEN {READABLE_VERSION_SQL}
             THEN string_split(osv, '.')[1]::DOUBLE
                  + 0.01::DOUBLE * coalesce(string_split(osv, '.')[2]::DOUBLE, 0)
             ELSE -10 END AS osv_num
      FROM {sessions}
    )
    """


def tagged_sessions_sql(sessions: str) -> str:
    """Return SQL that adds the place, device and local-time features and tags to ``sessions``."""
    return timed_sessions_sql(
        f"({_device_sessions_sql(f'({located_sessions_sql(sessions)})')})"
    )


def device_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's platform, numeric OS version and device age bucket."""
    tagged = with_device_tags(read_input(spark, data_dir, "train_sessions"))
    return tagged.select("session_id", "os_", "osv_num", "new_phone")


DEVICE_TAGS_SQL = f"""
SELECT session_id, os_, osv_num, new_phone FROM ({_device_sessions_sql("train_sessions")})
"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 36 app, place, device and local-time features for each training session."""
    sessions = read_input(spark, data_dir, "train_sessions")
    return fit_feature_builder(spark, data_dir).features(sessions)


FEATURE_TABLE_SQL = f"""
SELECT session_id, segment, gamecategory, subgamecategory, bundle, lower(oblast) AS oblast,
       lower(city) AS city, os_ AS os, type, population, children, latitude_dd, longitude_dd,
       timezone::DOUBLE AS timezone, os_, new_phone,
       ('0' || rtrim(regexp_replace(osv, '[^0-9]', '', 'g'), '0'))::DOUBLE AS osv_digits,
       osv_num, COLUMNS('^loc_')
FROM ({tagged_sessions_sql(f"({imputed_sessions_sql('train_sessions')})")})
"""


def training_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five one-vs-rest targets for each deduplicated training example."""
    sessions = read_input(spark, data_dir, "train_sessions")
    examples = fit_feature_builder(spark, data_dir).examples(sessions)
    return examples.select("session_id", "n_copies", *one_hot_encode_label())


TRAINING_TARGETS_SQL = f"""
SELECT session_id, n_copies, (segment = 1)::INT AS segment_1, (segment = 2)::INT AS segment_2,
       (segment = 3)::INT AS segment_3, (segment = 4)::INT AS segment_4,
       (segment = 5)::INT AS segment_5
FROM (
  SELECT min(session_id) AS session_id, count(*) AS n_copies, * EXCLUDE (session_id)
  FROM ({FEATURE_TABLE_SQL}) WHERE segment BETWEEN 1 AND 5 GROUP BY ALL
)
"""


def training_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per cohort at the read, imputation, enrichment, split and deduplication stages."""
    train, test = read_logs(spark, data_dir, "train", "test").values()
    return stage_counts.training_funnel(
        train, test, fit_feature_builder(spark, data_dir)
    )


# Omits ``n_fitted``, which depends on which rows the seeded split holds out for validation.
FUNNEL_COUNTS_SQL = f"""
WITH logs AS (
  SELECT *, CASE WHEN segment BETWEEN 1 AND 5 THEN 'segment_' || segment ELSE 'unlabelled' END
              AS cohort
  FROM train_sessions UNION ALL BY NAME SELECT *, 'test' AS cohort FROM test_sessions
), marked AS (
  SELECT *, gamecategory IS NULL AS no_category, subgamecategory IS NULL AS no_subcategory FROM logs
), examples AS (
  SELECT 'segment_' || segment AS cohort, count(*) AS n
  FROM ({TRAINING_TARGETS_SQL}) JOIN train_sessions USING (session_id) GROUP BY 1
), cohorts AS (
  SELECT unnest(['segment_' || s FOR s IN range(1, 6)] || ['unlabelled', 'test']) AS cohort
)
SELECT cohort, count(session_id) AS n_read, n_read AS n_featured,
       count(*) FILTER (no_category AND gamecategory IS NOT NULL
                        OR no_subcategory AND subgamecategory IS NOT NULL) AS n_imputed,
       count(population) AS n_with_place, count(loc_hour) AS n_with_local_time,
       coalesce(max(n), 0) AS n_examples,
       CASE WHEN n_examples > 0 THEN round(n_read / 5) ELSE 0 END::BIGINT AS n_valid,
       CASE WHEN n_examples > 0 THEN n_read - n_valid ELSE 0 END AS n_rest
FROM cohorts
LEFT JOIN ({tagged_sessions_sql(f"({imputed_sessions_sql('marked')})")}) USING (cohort)
LEFT JOIN examples USING (cohort)
GROUP BY cohort
"""


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full value-to-code mapping for each of the 13 categorical features."""
    return category_codes(
        feature_table(spark, data_dir).filter(is_labelled()), CATEGORICAL_FEATURES
    )


ENCODE_CATEGORICALS_SQL = f"""
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code,
       count(*) AS n_sessions
FROM ({FEATURE_TABLE_SQL})
UNPIVOT (value FOR column_name IN (
  gamecategory, subgamecategory, bundle, oblast, city, os, type, os_, new_phone,
  loc_weekday_tag, loc_is_weekend_tag, loc_is_academic_year_tag, loc_time_of_day_tag
))
WHERE segment BETWEEN 1 AND 5 GROUP BY column_name, value
"""


def daily_feature_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Backfill the test log's features, partitioned by date, and report counts per partition."""
    sessions = read_input(spark, data_dir, "test_sessions")
    builder = fit_feature_builder(spark, data_dir)
    output_dir = output_dir or new_work_dir(spark, "backfill")
    return daily_report(
        run_backfill(sessions, builder, output_dir, start_date, end_date)
    )


DAILY_FEATURE_BACKFILL_SQL = f"""
SELECT CASE WHEN year({MOSCOW_TIME_SQL}) <> 1970 THEN created[:10]::DATE END AS session_date,
       count(*) AS n_sessions, count(gamecategory) AS n_with_category,
       count(population) AS n_with_place, count(loc_hour) AS n_with_local_time
FROM ({tagged_sessions_sql(f"({imputed_sessions_sql('test_sessions')})")}) GROUP BY 1
"""
