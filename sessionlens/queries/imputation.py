"""Queries that fit, store, apply and refresh the per-app category modes."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.models.store import load_modes, save_modes
from sessionlens.operators import imputation
from sessionlens.plans.mode_refresh import ModeState
from sessionlens.runtime import new_work_dir
from sessionlens.schemas import CATEGORY_COLUMNS
from sessionlens.sources.tables import read_input, read_logs

_FITTING_LOGS_SQL = "(FROM train_sessions UNION ALL BY NAME FROM test_sessions)"
_ALL_LOGS_SQL = """(
  SELECT 'train' AS source, * FROM train_sessions
  UNION ALL BY NAME SELECT 'test' AS source, * FROM test_sessions
  UNION ALL BY NAME SELECT 'holdout' AS source, * FROM holdout_sessions
)"""


def _long_modes_sql(logs: str) -> str:
    return f"""
    SELECT * FROM (
      SELECT upper(bundle) AS bundle, column_name, upper(value) AS mode, count(*) AS n_sessions
      FROM {logs} UNPIVOT (value FOR column_name IN (gamecategory, subgamecategory))
      WHERE bundle IS NOT NULL GROUP BY 1, 2, 3
    )
    QUALIFY row_number() OVER (PARTITION BY bundle, column_name ORDER BY n_sessions DESC, mode) = 1
    """


def _fit_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputation.fit_modes(read_logs(spark, data_dir, "train", "test").values())


def _imputed(sessions: DataFrame, modes: DataFrame) -> DataFrame:
    categories = sessions.select("session_id", "bundle", *CATEGORY_COLUMNS)
    return imputation.impute(categories, imputation.mode_lookup(modes))


def bundle_modes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each app's most frequent category and subcategory, and read the table back."""
    output_dir = output_dir or new_work_dir(spark, "modes")
    save_modes(_fit_modes(spark, data_dir), output_dir)
    return load_modes(spark, output_dir)


BUNDLE_MODES_SQL = f"""
SELECT bundle, max(mode) FILTER (column_name = 'gamecategory') AS gamecategory_imputed,
       max(mode) FILTER (column_name = 'subgamecategory') AS subgamecategory_imputed
FROM (SELECT DISTINCT upper(bundle) AS bundle FROM {_FITTING_LOGS_SQL} WHERE bundle IS NOT NULL)
LEFT JOIN ({_long_modes_sql(_FITTING_LOGS_SQL)}) USING (bundle) GROUP BY bundle
"""


def imputed_sessions_sql(sessions: str) -> str:
    """Return SQL that uppercases the app ID and categories and imputes null categories."""
    return f"""
    SELECT s.* REPLACE (
      upper(s.bundle) AS bundle,
      coalesce(upper(gamecategory), gamecategory_imputed) AS gamecategory,
      coalesce(upper(subgamecategory), subgamecategory_imputed) AS subgamecategory
    )
    FROM {sessions} s LEFT JOIN ({BUNDLE_MODES_SQL}) m ON m.bundle = upper(s.bundle)
    """


def impute_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null categories in the training log using modes from the training and test logs."""
    return _imputed(
        read_input(spark, data_dir, "train_sessions"), _fit_modes(spark, data_dir)
    )


IMPUTE_TRAIN_SQL = f"""
SELECT session_id, bundle, gamecategory, subgamecategory
FROM ({imputed_sessions_sql("train_sessions")})
"""


def impute_from_stored_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null categories in the holdout log using saved modes fitted without holdout data."""
    return _imputed(
        read_input(spark, data_dir, "holdout_sessions"), bundle_modes(spark, data_dir)
    )


IMPUTE_FROM_STORED_MODES_SQL = f"""
SELECT session_id, bundle, gamecategory, subgamecategory
FROM ({imputed_sessions_sql("holdout_sessions")})
"""


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputed null counts and mode agreement with observed values for all three logs."""
    logs = read_logs(spark, data_dir, "train", "test", "holdout")
    return imputation.imputation_report(
        logs, imputation.mode_lookup(_fit_modes(spark, data_dir))
    )


IMPUTATION_REPORT_SQL = f"""
WITH cells AS (
  SELECT source, column_name, session_id, upper(bundle) AS bundle, upper(value) AS value
  FROM {_ALL_LOGS_SQL}
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (gamecategory, subgamecategory))
), expected AS (
  SELECT source, unnest(['gamecategory', 'subgamecategory']) AS column_name
  FROM (SELECT unnest(['train', 'test', 'holdout']) AS source)
)
SELECT source, column_name, count(value) AS n_present,
       count(mode) FILTER (value IS NULL) AS n_filled,
       count(session_id) FILTER (value IS NULL AND mode IS NULL) AS n_unfilled,
       count(mode) FILTER (value IS NOT NULL) AS n_compared,
       count(*) FILTER (value = mode) / nullif(n_compared, 0) AS agreement
FROM expected
LEFT JOIN (
  FROM cells LEFT JOIN ({_long_modes_sql(_FITTING_LOGS_SQL)}) USING (bundle, column_name)
) USING (source, column_name)
GROUP BY source, column_name
"""


def incremental_mode_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally add the test and holdout logs to the stored state and return changed modes."""
    logs = read_logs(spark, data_dir, "train", "test", "holdout")
    state = ModeState(spark, new_work_dir(spark, "mode-state"))
    state.add_log(logs.pop("train"), "train")
    old_modes = state.modes.read()
    for batch_id, log in logs.items():
        state.add_log(log, batch_id)
    return imputation.changed_modes(old_modes, state.modes.read(), state.counts.read())


INCREMENTAL_MODE_REFRESH_SQL = f"""
SELECT bundle, column_name, earlier.mode AS old_mode, later.mode AS new_mode, later.n_sessions
FROM ({_long_modes_sql(_ALL_LOGS_SQL)}) later
LEFT JOIN ({_long_modes_sql("train_sessions")}) earlier USING (bundle, column_name)
WHERE earlier.mode IS DISTINCT FROM later.mode
"""
