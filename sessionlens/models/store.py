"""Versioned storage for the model artifacts that training produces and scoring loads."""

from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sessionlens.models.classifiers import SegmentClassifiers
from sessionlens.models.encoding import APP_RATES, with_hot_name_keys
from sessionlens.operators.features import FeatureBuilder
from sessionlens.operators.imputation import mode_lookup
from sessionlens.operators.stage_counts import StageCounts
from sessionlens.runtime import cached, run_steps_concurrently
from sessionlens.sources import files
from sessionlens.sources.tables import read_output, write_output

DEFAULT_VERSION = "v1"

_MODES = "bundle_modes"
_ACTIVE_VERSION = "_in_force"


def save_modes(modes: DataFrame, folder: str) -> None:
    """Write the mode imputation table to ``folder``."""
    write_output(modes, folder, _MODES)


def load_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the mode imputation table that ``save_modes`` wrote to ``folder``."""
    return read_output(spark, folder, _MODES)


def stage_version(
    spark: SparkSession, model_dir: str, version: str
) -> AbstractContextManager[str]:
    """Stage a new folder for a model version and commit it when the ``with`` block exits.

    The new folder supersedes the previous one only on commit, so a failed run leaves the version
    unchanged and running scoring jobs keep a consistent set of files.
    """
    return files.write_new_version(
        spark, f"{model_dir}/{files.validate_label(version)}", "fit"
    )


def save_fit(modes: DataFrame, classifiers: SegmentClassifiers, folder: str) -> None:
    """Write the modes and classifiers to a version's folder."""
    save_modes(modes, folder)
    classifiers.save(folder)


def save_version(
    modes: DataFrame, classifiers: SegmentClassifiers, model_dir: str, version: str
) -> None:
    """Commit a model version that contains only the modes and classifiers."""
    with stage_version(modes.sparkSession, model_dir, version) as folder:
        save_fit(modes, classifiers, folder)


def resolve_version_folder(spark: SparkSession, model_dir: str, version: str) -> str:
    """Return the latest committed folder of a model version."""
    return files.get_latest_version(spark, f"{model_dir}/{version}").path


def activate_version(spark: SparkSession, model_dir: str, version: str) -> None:
    """Mark a saved version as active, so that jobs use it unless they specify another."""
    resolve_version_folder(spark, model_dir, version)
    activation = files.next_versioned_dir(
        spark, f"{model_dir}/{_ACTIVE_VERSION}", version
    )
    files.write_success_marker(spark, activation.path)


def get_active_version(spark: SparkSession, model_dir: str) -> str:
    """Return the most recently activated version, or ``DEFAULT_VERSION`` if there is none."""
    activations = files.list_committed_versions(spark, f"{model_dir}/{_ACTIVE_VERSION}")
    return activations[-1].label if activations else DEFAULT_VERSION


@dataclass(frozen=True)
class Scorer:
    """Inference-only pipeline that turns raw sessions into segment probabilities."""

    builder: FeatureBuilder
    classifiers: SegmentClassifiers

    @classmethod
    def load(cls, model_dir: str, version: str, settlements: DataFrame) -> "Scorer":
        """Build a scorer from a saved model version and the settlement reference table."""
        folder = resolve_version_folder(settlements.sparkSession, model_dir, version)
        return cls.from_folder(folder, settlements)

    @classmethod
    def from_folder(cls, folder: str, settlements: DataFrame) -> "Scorer":
        """Build a scorer from the ``save_fit`` output in ``folder`` and the settlement table."""
        spark = settlements.sparkSession
        builder, classifiers = run_steps_concurrently(
            spark,
            lambda: FeatureBuilder.of(load_modes(spark, folder), settlements),
            lambda: SegmentClassifiers.load(spark, folder),
        )
        return cls(builder, classifiers)

    def score(
        self,
        sessions: DataFrame,
        counts: StageCounts | None = None,
        repeats_once: bool = False,
    ) -> DataFrame:
        """Replace each session's text columns with the five segment probabilities.

        If a lookup table is too large to broadcast, a bounded sample of the sessions is used to
        detect the skewed names that need salting, including names unseen in training. If neither
        the modes nor the app rates can be broadcast, both are attached in a single join.

        Args:
            counts: Collects the row count of each pipeline stage.
            repeats_once: Check for duplicate model inputs first, and score each distinct input
                only once if that is cheaper.
        """
        modes = self.builder.modes
        rates = self.classifiers.encoder.lookups
        if not all(lookup.is_small for lookup in (modes, *rates.values())):
            sessions = with_hot_name_keys(sessions)
        scorer = (
            self
            if modes.is_small or rates["bundle"].is_small
            else self._with_one_app_table
        )
        builder = scorer.builder
        models = scorer.classifiers
        df = (
            counts.watch_features(sessions, builder)
            if counts
            else builder.features(sessions)
        )
        return models.score_repeats_once(df) if repeats_once else models.score(df)

    @cached_property
    def _with_one_app_table(self) -> "Scorer":
        apps, encoder = self.classifiers.encoder.moved_to(self.builder.modes.table)
        # A checkpoint keeps Spark's size estimate, which joins inflate so much that Spark would
        # rescan the log to filter this table. Populating the cache gives it accurate statistics.
        with cached(apps):
            apps.count()
            modes = mode_lookup(apps.select("*"))
        builder = replace(self.builder, modes=modes, app_columns=[APP_RATES])
        return Scorer(builder, replace(self.classifiers, encoder=encoder))
