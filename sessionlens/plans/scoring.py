"""Batch scoring of unlabelled sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.models.store import Scorer
from sessionlens.operators.baseline import fit_prior, prior_lookup
from sessionlens.operators.imputation import fit_modes, impute
from sessionlens.operators.stage_counts import TEST, StageCounts
from sessionlens.runtime import ensure_parallelism
from sessionlens.schemas import CATEGORY_COLUMNS, PROBABILITY_COLUMNS
from sessionlens.sources.bucketed import BucketedLog
from sessionlens.sources.tables import read_input, store_output, write_output

_BUCKETED_LOG = "sessions_by_app"


def run_scoring(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    version: str,
    output_dir: str,
    score_duplicates_once: bool = False,
) -> DataFrame:
    """Score ``test_sessions`` with a saved model version, and return the written predictions.

    Overwrites the ``predictions`` CSV output in ``output_dir``. The ``stage_counts`` output reports
    how many rows were read, imputed, enriched with place and time features, and scored.
    """
    scorer = Scorer.load(
        model_dir, version, read_input(spark, input_dir, "settlements")
    )
    sessions = ensure_parallelism(read_input(spark, input_dir, "test_sessions"))
    counts = StageCounts([TEST], F.lit(TEST))
    scored = counts.watch(
        scorer.score(sessions, counts, score_duplicates_once), n_scored=True
    )
    predictions = _store_predictions(scored, output_dir, "predictions")
    write_output(counts.report(), output_dir, "stage_counts")
    return predictions


def run_baseline_scoring(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Score ``test_sessions`` with the app-only baseline; write ``baseline_predictions`` as CSV."""
    prior = prior_lookup(fit_prior(read_input(spark, input_dir, "train_sessions")))
    scored = prior.attach(read_input(spark, input_dir, "test_sessions"))
    return _store_predictions(scored, output_dir, "baseline_predictions")


def bucket_log(
    spark: SparkSession, input_dir: str, output_dir: str, n_buckets: int | None = None
) -> BucketedLog:
    """Write ``test_sessions`` to ``output_dir`` bucketed by app, for ``run_app_lookups`` to reuse."""
    sessions = read_input(spark, input_dir, "test_sessions")
    return BucketedLog.store(sessions, f"{output_dir}/{_BUCKETED_LOG}", n_buckets)


def run_app_lookups(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Impute categories and add baseline scores to the log written by ``bucket_log``.

    The prior is fitted on ``train_sessions`` in ``input_dir``, and the modes on both logs. The
    bucketed log is not shuffled, regardless of lookup size. Writes the ``app_lookups`` output.
    """
    log = BucketedLog.open(spark, f"{output_dir}/{_BUCKETED_LOG}")
    labelled = read_input(spark, input_dir, "train_sessions")
    scored = log.lookup(fit_prior(labelled)).attach(log.sessions)
    imputed = impute(scored, log.lookup(fit_modes([labelled, log.sessions])))
    columns = ("session_id", "bundle", *CATEGORY_COLUMNS, *PROBABILITY_COLUMNS)
    return store_output(imputed.select(*columns), output_dir, "app_lookups")


def _store_predictions(scored: DataFrame, output_dir: str, name: str) -> DataFrame:
    return store_output(
        scored.select("session_id", *PROBABILITY_COLUMNS), output_dir, name, "csv"
    )
