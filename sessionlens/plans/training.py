"""Training pipeline: fit, evaluate and save segment classifiers from raw session logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.labels import is_labelled
from sessionlens.models import attribution, store
from sessionlens.models.classifiers import (
    BOOSTING,
    BoostingParams,
    SegmentClassifiers,
    TrainingSet,
)
from sessionlens.models.finished_fits import FinishedFits
from sessionlens.models.validation import Stopping, cross_validate, fit_curves
from sessionlens.operators import metrics, sampling
from sessionlens.operators.cleaning import union_logs
from sessionlens.operators.features import FeatureBuilder
from sessionlens.operators.imputation import category_counts, weighted_modes
from sessionlens.operators.profiling import label_balance
from sessionlens.operators.stage_counts import (
    TRAINING_COHORTS,
    StageCounts,
    training_cohort,
)
from sessionlens.runtime import create_literal_df, materialize, run_steps_concurrently
from sessionlens.sources.tables import read_input, store_output, write_output

# Subfolder of a saved model version that contains its reports.
REPORTS = "reports"


def fit_feature_builder(
    spark: SparkSession, input_dir: str, sessions: DataFrame | None = None
) -> FeatureBuilder:
    """Fit a feature builder using modes from the labelled and unlabelled logs in ``input_dir``.

    If given, ``sessions`` is used instead of the labelled log.
    """
    labelled = (
        read_input(spark, input_dir, "train_sessions") if sessions is None else sessions
    )
    counts = category_counts([labelled, read_input(spark, input_dir, "test_sessions")])
    return FeatureBuilder.of(
        weighted_modes(counts), read_input(spark, input_dir, "settlements")
    )


def prepare_full_training_set(
    spark: SparkSession, input_dir: str
) -> tuple[FeatureBuilder, TrainingSet]:
    """Return the feature builder and a training set of all distinct labelled sessions."""
    builder = fit_feature_builder(spark, input_dir)
    examples = builder.examples(read_input(spark, input_dir, "train_sessions"))
    return builder, TrainingSet.of(materialize(examples))


def fit_and_save(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    version: str,
    valid_fraction: float = 0.0,
    boosting: Mapping[int, BoostingParams] = BOOSTING,
    sessions: DataFrame | None = None,
) -> None:
    """Fit and save a model version without reports, using the full labelled log by default.

    Given the same ``valid_fraction``, this saves the same models as ``run_training``.
    If given, ``sessions`` is used instead of the labelled log in ``input_dir``.
    """
    if sessions is None:
        sessions = read_input(spark, input_dir, "train_sessions")
    builder = fit_feature_builder(spark, input_dir, sessions)
    if valid_fraction:
        sessions = _filter_split(
            sampling.stratified_split(sessions, valid_fraction), "train"
        )
    training_set = TrainingSet.of(materialize(builder.examples(sessions)))
    classifiers = SegmentClassifiers.fit(training_set, boosting)
    store.save_version(builder.modes.table, classifiers, model_dir, version)


def run_training(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    version: str,
    valid_fraction: float = sampling.VALID_FRACTION,
    sample_fraction: float = 1.0,
    boosting: Mapping[int, BoostingParams] = BOOSTING,
    early_stopping: Stopping = Stopping(),
) -> DataFrame:
    """Train, evaluate and save the five classifiers, and return the AUC report.

    The modes and models are saved to a new folder under ``<output_dir>/<version>``. Its ``reports``
    subfolder contains per-stage row counts, the split's label balance, cross-validation results,
    top features and the returned report. Everything is committed atomically. Validation rows do not
    leak into fitting. Rerunning after an interruption fits only the missing folds and models.

    Args:
        input_dir: Directory containing ``train_sessions``, ``test_sessions`` and ``settlements``.
        valid_fraction: Fraction of each segment's sessions to hold out for validation.
        sample_fraction: Fraction of the labelled log to use. Set below 1 for quick experiments.
    """
    builder = fit_feature_builder(spark, input_dir)
    log = sampling.sample_fraction(
        read_input(spark, input_dir, "train_sessions"), sample_fraction
    )
    split_df = log.withColumn("split", sampling.split_assignment(log, valid_fraction))
    counts = StageCounts(TRAINING_COHORTS, training_cohort())
    examples = builder.examples(_filter_split(counts.watch_split(split_df), "train"))
    examples = materialize(counts.watch(examples, n_fitted=True))
    checkpoints = FinishedFits.of(examples, output_dir)

    def fit_and_evaluate(folder: str) -> DataFrame:
        classifiers = SegmentClassifiers.fit(
            TrainingSet.of(examples), boosting, finished=checkpoints
        )
        store.save_fit(builder.modes.table, classifiers, folder)
        top_features = attribution.leading_features(
            attribution.attributions(classifiers, examples)
        )
        write_output(top_features, f"{folder}/{REPORTS}", "leading_features")
        reloaded_scorer = store.Scorer.from_folder(
            folder, read_input(spark, input_dir, "settlements")
        )
        scored = {
            "train": classifiers.score(examples),
            "valid": classifiers.score(
                builder.features(_filter_split(split_df, "valid"))
            ),
            "reloaded": reloaded_scorer.score(_filter_split(split_df, "valid")),
        }
        outcomes = metrics.segment_outcomes(union_logs(scored, "run"), ["run"])
        return materialize(metrics.segment_auc(outcomes, run=list(scored)))

    with store.stage_version(spark, output_dir, version) as folder:
        reports_dir = f"{folder}/{REPORTS}"
        write_output(counts.report(), reports_dir, "stage_counts")
        write_output(
            label_balance(split_df.filter(is_labelled())), reports_dir, "label_balance"
        )
        aucs, cv_results = run_steps_concurrently(
            spark,
            lambda: fit_and_evaluate(folder),
            lambda: cross_validate(
                examples, boosting, early_stopping, finished=checkpoints
            ),
        )
        write_output(cv_results, reports_dir, "cross_validation")
        return store_output(_auc_report(aucs, cv_results, boosting), reports_dir, "auc")


def final_fit_curves(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the training and validation AUC per boosting round for the ``run_training`` models."""
    builder = fit_feature_builder(spark, input_dir)
    log = read_input(spark, input_dir, "train_sessions")
    split_df = sampling.stratified_split(log, sampling.VALID_FRACTION)
    examples = materialize(builder.examples(_filter_split(split_df, "train")))
    classifiers = SegmentClassifiers.fit(TrainingSet.of(examples))
    return fit_curves(
        classifiers, examples, builder.features(_filter_split(split_df, "valid"))
    )


def settings_table(
    spark: SparkSession, boosting: Mapping[int, BoostingParams]
) -> DataFrame:
    """Return the learning rate and number of boosting rounds for each segment."""
    rows = [
        (segment, params.learning_rate, params.rounds)
        for segment, params in boosting.items()
    ]
    return create_literal_df(
        spark, rows, "segment int, learning_rate double, rounds int"
    )


def _filter_split(df: DataFrame, split_name: str) -> DataFrame:
    return df.filter(F.col("split") == split_name).drop("split")


def _auc_report(
    aucs: DataFrame, cv_results: DataFrame, boosting: Mapping[int, BoostingParams]
) -> DataFrame:
    pivot_value = metrics.side_by_side("run")
    settings = settings_table(aucs.sparkSession, boosting)
    split_sizes = aucs.groupBy("segment").agg(
        (pivot_value("valid", "n_positive") + pivot_value("valid", "n_negative")).alias(
            "n_valid"
        ),
        pivot_value("valid", "n_positive").alias("n_valid_positive"),
        (pivot_value("train", "n_positive") + pivot_value("train", "n_negative")).alias(
            "n_train"
        ),
    )
    pivoted_aucs = aucs.groupBy("segment").agg(
        *(
            pivot_value(run, "auc").alias(f"{run}_auc")
            for run in ("train", "valid", "reloaded")
        )
    )
    return (
        settings.join(split_sizes, "segment")
        .join(
            cv_results.select("segment", F.col("valid_auc").alias("cv_auc")), "segment"
        )
        .join(pivoted_aucs, "segment")
    )
