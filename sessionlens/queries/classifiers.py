"""Queries that train, validate, apply and explain the boosted segment classifiers."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.models import attribution, corrections, evaluation, validation
from sessionlens.models.classifiers import SegmentClassifiers
from sessionlens.models.store import DEFAULT_VERSION, Scorer, activate_version
from sessionlens.operators import metrics
from sessionlens.operators.baseline import fit_prior
from sessionlens.operators.sampling import VALID_FRACTION
from sessionlens.plans import submission, training
from sessionlens.plans.audiences import run_audiences
from sessionlens.plans.retraining import run_retraining
from sessionlens.plans.scoring import run_scoring
from sessionlens.plans.tuning import run_tuning
from sessionlens.runtime import materialize, new_work_dir, ensure_parallelism
from sessionlens.sources.tables import read_input


def _read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, "holdout_sessions"))


def training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Train, cross-validate, save, reload and explain the classifiers, and report their AUCs."""
    output_dir = output_dir or new_work_dir(spark, "models")
    return training.run_training(spark, data_dir, output_dir, version)


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the same models as ``training_job``, then load them to score the test log."""
    work_dir = new_work_dir(spark, "scoring")
    training.fit_and_save(spark, data_dir, work_dir, DEFAULT_VERSION, VALID_FRACTION)
    return run_scoring(spark, data_dir, work_dir, DEFAULT_VERSION, work_dir)


def saved_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Fit and save classifiers on the full training set, then reload them as a ``Scorer``."""
    model_dir = new_work_dir(spark, "models")
    training.fit_and_save(spark, data_dir, model_dir, DEFAULT_VERSION)
    return Scorer.load(
        model_dir, DEFAULT_VERSION, read_input(spark, data_dir, "settlements")
    )


def train_one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one-vs-rest classifiers on the full training set and score the holdout sessions."""
    return saved_scorer(spark, data_dir).score(_read_holdout(spark, data_dir))


def train_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit classifiers with balanced class weights and evaluate each at a threshold of 0.5."""
    builder, training_set = training.prepare_full_training_set(spark, data_dir)
    scorer = Scorer(builder, SegmentClassifiers.fit(training_set, balanced=True))
    scored = scorer.score(_read_holdout(spark, data_dir))
    return evaluation.balanced_report(training_set, scored)


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's AUC per boosting round, until the holdout AUC stops improving."""
    builder, training_set = training.prepare_full_training_set(spark, data_dir)
    holdout_features = builder.features(_read_holdout(spark, data_dir))
    return validation.learning_curves(training_set, holdout_features)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each classifier's AUC, overfitting and best number of rounds from 3-fold CV."""
    sessions = read_input(spark, data_dir, "train_sessions")
    examples = training.fit_feature_builder(spark, data_dir).examples(sessions)
    return validation.cross_validate(materialize(examples))


def _compute_attributions(
    spark: SparkSession, data_dir: str, with_examples: bool = False
) -> tuple[DataFrame, DataFrame]:
    _, training_set = training.prepare_full_training_set(spark, data_dir)
    classifiers = SegmentClassifiers.fit(
        training_set, segments=list(attribution.LEADING_FEATURES)
    )
    examples = training_set.examples
    return (
        attribution.attributions(classifiers, examples, with_examples=with_examples),
        examples,
    )


def feature_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-feature contributions to each example's scores for segments 1-3."""
    return _compute_attributions(spark, data_dir)[0]


def feature_value_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how feature values (app, hour, city size, etc.) affect scores for segments 1-3."""
    return attribution.value_effects(
        *_compute_attributions(spark, data_dir, with_examples=True)
    )


def attribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top features by attribution for segments 1-3."""
    return attribution.leading_features(feature_attributions(spark, data_dir))


def model_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the classifiers with the app-only baseline on seen and unseen apps."""
    builder, training_set = training.prepare_full_training_set(spark, data_dir)
    return evaluation.gain_over_baseline(
        Scorer(builder, SegmentClassifiers.fit(training_set)),
        fit_prior(read_input(spark, data_dir, "train_sessions")),
        _read_holdout(spark, data_dir),
    )


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    builder, train_set = training.prepare_full_training_set(spark, data_dir)
    return Scorer(builder, SegmentClassifiers.fit(train_set)).score(
        _read_holdout(spark, data_dir)
    )


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment confusion matrix on the holdout sessions."""
    return evaluation.segment_confusion(_score_holdout(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed rates per segment in ten equal-width bins."""
    return metrics.calibration(_score_holdout(spark, data_dir))


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each session's scores after applying its latest feed correction."""
    log, feed = (
        read_input(spark, data_dir, name) for name in ("train_sessions", "session_feed")
    )
    return corrections.score_changes(saved_scorer(spark, data_dir), log, feed)


def training_auc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final fit's train and validation AUC curves to spot under- or overfitting."""
    return training.final_fit_curves(spark, data_dir)


def audience_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the classifiers, select a threshold per segment and export the audiences."""
    work_dir = new_work_dir(spark, "audiences")
    training.fit_and_save(spark, data_dir, work_dir, DEFAULT_VERSION)
    return run_audiences(spark, data_dir, work_dir, DEFAULT_VERSION, work_dir)


def retraining_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activate an initial model and compare it with a challenger fitted on the corrected log."""
    model_dir = new_work_dir(spark, "models")

    def deploy_initial_version() -> None:
        training.fit_and_save(spark, data_dir, model_dir, DEFAULT_VERSION)
        activate_version(spark, model_dir, DEFAULT_VERSION)

    return run_retraining(spark, data_dir, model_dir, "v2", deploy_initial_version)


def submission_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a self-contained pipeline and write its predictions in input order, without keys."""
    work_dir = new_work_dir(spark, "submission")
    submission.fit_and_save_pipeline(spark, data_dir, work_dir, DEFAULT_VERSION)
    return submission.run_submission(
        spark, data_dir, work_dir, DEFAULT_VERSION, work_dir
    )


def tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each segment's learning rate and rounds, then save and evaluate the selected models."""
    return run_tuning(spark, data_dir, new_work_dir(spark, "models"), DEFAULT_VERSION)
