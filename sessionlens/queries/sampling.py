"""Queries that sample and split the training log."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import sampling
from sessionlens.operators.cleaning import clean_sessions
from sessionlens.runtime import materialize
from sessionlens.sources.tables import read_input


def sample_fraction(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.05,
    seed: int = sampling.SAMPLE_SEED,
) -> DataFrame:
    """Return a reproducible sample of the training log for quick experiments."""
    return sampling.sample_fraction(
        read_input(spark, data_dir, "train_sessions"), fraction, seed
    )


def sample_n(
    spark: SparkSession,
    data_dir: str,
    n: int = 1_000_000,
    seed: int = sampling.SAMPLE_SEED,
) -> DataFrame:
    """Sample exactly ``n`` complete, deduplicated Android sessions, or all if there are fewer."""
    cleaned = materialize(clean_sessions(read_input(spark, data_dir, "train_sessions")))
    return sampling.sample_n(cleaned, n, seed)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled sessions 80/20 into training and validation sets, stratified by segment."""
    return sampling.stratified_split(_read_labels(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled session a cross-validation fold for each of the five targets."""
    return sampling.assign_stratified_folds(_read_labels(spark, data_dir))


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "train_sessions").select("session_id", "segment")
