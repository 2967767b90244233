"""Queries that fit, apply and evaluate the app-only baseline."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import baseline
from sessionlens.plans.scoring import bucket_log, run_app_lookups, run_baseline_scoring
from sessionlens.queries.imputation import imputed_sessions_sql
from sessionlens.queries.times import MOSCOW_TIME_SQL
from sessionlens.runtime import new_work_dir
from sessionlens.sources.tables import read_input, read_logs


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per app and segment, with each segment's share of the app's total."""
    return baseline.segment_share(read_input(spark, data_dir, "train_sessions"))


SEGMENT_SHARE_SQL = """
SELECT bundle, segment, count(created) AS n_sessions,
       (sum(count(created)) OVER (PARTITION BY bundle))::BIGINT AS bundle_total,
       n_sessions / nullif(bundle_total, 0) AS share
FROM train_sessions WHERE segment BETWEEN 1 AND 5 AND bundle IS NOT NULL GROUP BY bundle, segment
"""


def segment_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of each segment given only the app."""
    return baseline.fit_prior(read_input(spark, data_dir, "train_sessions"))


SEGMENT_PRIOR_SQL = f"""
SELECT bundle, coalesce(max(share) FILTER (segment = 1), 0) AS segment_1_proba,
       coalesce(max(share) FILTER (segment = 2), 0) AS segment_2_proba,
       coalesce(max(share) FILTER (segment = 3), 0) AS segment_3_proba,
       coalesce(max(share) FILTER (segment = 4), 0) AS segment_4_proba,
       coalesce(max(share) FILTER (segment = 5), 0) AS segment_5_proba
FROM ({SEGMENT_SHARE_SQL}) GROUP BY bundle
"""


def baseline_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write baseline predictions for the unlabelled log to CSV and read them back."""
    return run_baseline_scoring(
        spark, data_dir, output_dir or new_work_dir(spark, "baseline")
    )


BASELINE_PREDICT_SQL = f"""
SELECT session_id, COLUMNS('_proba$')
FROM test_sessions LEFT JOIN ({SEGMENT_PRIOR_SQL}) USING (bundle)
"""


def bucketed_app_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the unlabelled log by app, then impute and score it without shuffling it again."""
    folder = new_work_dir(spark, "bucketed")
    bucket_log(spark, data_dir, folder)
    return run_app_lookups(spark, data_dir, folder)


BUCKETED_APP_LOOKUPS_SQL = f"""
SELECT session_id, bundle, gamecategory, subgamecategory, COLUMNS('_proba$')
FROM ({imputed_sessions_sql("test_sessions")}) JOIN ({BASELINE_PREDICT_SQL}) USING (session_id)
"""


def _auc_sql(sessions: str, cohort: str = "'all'") -> str:
    """Build SQL for the baseline AUC per cohort and segment, using the mean rank of positives."""
    return f"""
    WITH cases AS (
      SELECT cohort, c.segment, label = c.segment AS positive, coalesce(share, 0) AS score,
             (c.bundle IN (SELECT bundle FROM ({SEGMENT_SHARE_SQL}))) IS NOT TRUE AS missing
      FROM (
        SELECT {cohort} AS cohort, bundle, segment AS label, unnest([1, 2, 3, 4, 5]) AS segment
        FROM {sessions} s WHERE s.segment BETWEEN 1 AND 5
      ) c
      LEFT JOIN ({SEGMENT_SHARE_SQL}) USING (bundle, segment)
    ), ranked AS (
      SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
      FROM cases WINDOW by_score AS (PARTITION BY cohort, segment ORDER BY score)
    )
    SELECT cohort, segment, count(*) FILTER (positive) AS n_positive,
           count(*) FILTER (NOT positive) AS n_negative, count(*) FILTER (missing) AS n_missing,
           (avg(mean_rank) FILTER (positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS segment) LEFT JOIN ranked USING (segment)
    GROUP BY cohort, segment
    """


def baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the app-only baseline per segment on the holdout set."""
    holdout = read_input(spark, data_dir, "holdout_sessions")
    return baseline.evaluate(segment_prior(spark, data_dir), holdout)


BASELINE_JOB_SQL = f"""
SELECT segment, n_positive + n_negative AS n_rows, n_positive, n_missing, auc
FROM ({_auc_sql("holdout_sessions")})
"""


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline on each day of the log, simulating a nightly refit."""
    return baseline.backtest(read_input(spark, data_dir, "train_sessions"))


BASELINE_BACKTEST_SQL = f"""
WITH used AS (
  SELECT session_id, segment AS label, bundle, ({MOSCOW_TIME_SQL})::DATE AS session_date
  FROM train_sessions WHERE segment BETWEEN 1 AND 5 AND year({MOSCOW_TIME_SQL}) <> 1970
), cases AS (
  SELECT session_date, segment, label = segment AS positive,
         CASE WHEN bundle IS NOT NULL THEN avg(positive::INT) OVER (
           PARTITION BY bundle, segment ORDER BY session_date
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
         ) END AS score
  FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS segment FROM used)
), ranked AS (
  SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
  FROM cases WINDOW by_score AS (PARTITION BY session_date, segment ORDER BY coalesce(score, 0))
)
SELECT session_date, segment, count(*) AS n_rows, count(*) FILTER (positive) AS n_positive,
       count(*) FILTER (score IS NULL) AS n_missing,
       (avg(mean_rank) FILTER (positive) - (n_positive + 1) / 2) / nullif(n_rows - n_positive, 0)
         AS auc
FROM ranked GROUP BY session_date, segment
"""


def auc_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline AUC on the training and holdout sets. Rare apps cause the gap."""
    splits = read_logs(spark, data_dir, "train", "holdout")
    return baseline.auc_by_split(segment_prior(spark, data_dir), splits)


AUC_BY_SPLIT_SQL = f"""
SELECT 'train' AS split, segment, n_positive, n_negative, auc FROM ({_auc_sql("train_sessions")})
UNION ALL
SELECT 'holdout', segment, n_positive, n_negative, auc FROM ({_auc_sql("holdout_sessions")})
"""


def approx_auc_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline holdout AUC per region. Per-app counts make the exact AUC cheap."""
    holdout = read_input(spark, data_dir, "holdout_sessions")
    report = baseline.auc_by_region(segment_prior(spark, data_dir), holdout)
    return report.withColumnRenamed("auc", "approx_auc")


AUC_BY_REGION_SQL = f"""
SELECT cohort AS oblast, segment, n_positive, n_negative, auc AS approx_auc
FROM ({_auc_sql("holdout_sessions", "lower(oblast)")}) WHERE cohort IS NOT NULL
"""


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's confusion matrix on the holdout set."""
    holdout = read_input(spark, data_dir, "holdout_sessions")
    return baseline.confusion_matrix(segment_prior(spark, data_dir), holdout)


BASELINE_CONFUSION_MATRIX_SQL = f"""
WITH cases AS (
  SELECT segment AS truth, prediction
  FROM holdout_sessions JOIN (
    SELECT bundle, first(segment ORDER BY n_sessions DESC, segment) AS prediction
    FROM ({SEGMENT_SHARE_SQL}) WHERE n_sessions > 0 GROUP BY bundle
  ) USING (bundle)
  WHERE segment BETWEEN 1 AND 5
), labels AS (
  SELECT list(label) AS labels
  FROM (SELECT truth AS label FROM cases UNION SELECT prediction FROM cases)
), cells AS (
  SELECT truth, unnest(labels) AS prediction
  FROM (SELECT unnest(labels) AS truth, labels FROM labels)
)
SELECT cells.truth AS true_segment, cells.prediction AS predicted_segment,
       count(cases.truth) AS n_sessions,
       n_sessions / nullif(sum(n_sessions) OVER (PARTITION BY cells.truth), 0) AS share
FROM cells LEFT JOIN cases USING (truth, prediction) GROUP BY cells.truth, cells.prediction
"""
