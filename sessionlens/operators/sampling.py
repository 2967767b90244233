"""Deterministic sampling, train/validation splits and cross-validation folds.

Randomness comes from a seeded hash of each row's unique key. The same seed and rows therefore give
the same result regardless of input order, partitioning or task retries.
"""

from collections.abc import Callable
from itertools import groupby
from math import floor
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.labels import is_labelled
from sessionlens.operators.ranking import with_rank
from sessionlens.schemas import SEGMENTS

SAMPLE_SEED = 27
FOLD_SEED = 42
VALID_FRACTION = 0.2

# Maximum number of rows per stratum to rank when taking an exact-size sample.
MAX_RANKED_ROWS = 1_000_000

_RANDOM_BITS = 62
_BUCKET_BITS = 10


def draw(namespace: str, seed: int, key: str = "session_id") -> Column:
    """Hash ``key`` to a uniform random integer below 2^62, independent for each ``namespace``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{namespace}:{seed}"), key), 64 - _RANDOM_BITS
    )


def sample_fraction(
    rows: DataFrame,
    fraction: float = 0.05,
    seed: int = SAMPLE_SEED,
    key: str = "session_id",
) -> DataFrame:
    """Return a Bernoulli sample that keeps each row with probability ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return rows.filter(draw("fraction", seed, key) < int(fraction * 2**_RANDOM_BITS))


def sample_n(
    rows: DataFrame, n: int, seed: int = SAMPLE_SEED, key: str = "session_id"
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer.

    ``rows`` is read several times, so materialise an expensive input first.
    """
    if n < 0:
        raise ValueError(f"n must not be negative, not {n}")
    return rows.filter(
        _is_in_stratum_sample(rows, F.lit(0), draw("size", seed, key), key, lambda _: n)
    )


def stratified_split(
    sessions: DataFrame, valid_fraction: float = VALID_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return labelled sessions with ``split`` set to 'valid' for an exact share of each segment."""
    split = split_assignment(sessions, valid_fraction, seed)
    return sessions.filter(is_labelled()).withColumn("split", split)


def split_assignment(
    sessions: DataFrame, valid_fraction: float = VALID_FRACTION, seed: int = SAMPLE_SEED
) -> Column:
    """Return each session's ``stratified_split`` value: 'train', 'valid', or null if unlabelled."""
    if not 0 <= valid_fraction <= 1:
        raise ValueError(
            f"valid_fraction must lie between 0 and 1, not {valid_fraction}"
        )

    def get_validation_size(n_rows: int) -> int:
        return floor(n_rows * valid_fraction + 0.5)

    labelled_df = sessions.filter(is_labelled())
    is_valid = _is_in_stratum_sample(
        labelled_df,
        F.col("segment"),
        draw("split", seed),
        "session_id",
        get_validation_size,
    )
    return F.when(is_labelled(), F.when(is_valid, "valid").otherwise("train"))


def _is_in_stratum_sample(
    rows: DataFrame,
    stratum: Column,
    random_value: Column,
    key: str,
    get_sample_size: Callable[[int], int],
) -> Column:
    """Return a predicate for the ``get_sample_size(size)`` lowest random values in each stratum.

    Assumes few strata. The full input is never sorted or shuffled. A histogram of the random
    values' leading bits locates the bucket containing the cutoff, and further bits refine that
    bucket until it is small. Only that bucket is ranked, to find the first excluded row. All other
    rows are then compared with this cutoff row.
    """
    candidates = rows.select(stratum.alias("stratum"), random_value.alias("draw"), key)
    remaining_by_stratum = {}
    for shift in range(_RANDOM_BITS - _BUCKET_BITS, 0, -_BUCKET_BITS):
        bucket = F.shiftright("draw", shift)
        histogram = sorted(candidates.groupBy("stratum", bucket).count().collect())
        in_cutoff_bucket = F.lit(False)
        max_bucket_size = 0
        for stratum_id, bucket_rows in groupby(histogram, itemgetter(0)):
            bucket_sizes = {bucket_id: size for _, bucket_id, size in bucket_rows}
            remaining_by_stratum.setdefault(
                stratum_id, get_sample_size(sum(bucket_sizes.values()))
            )
            for bucket_id, size in bucket_sizes.items():
                if size > remaining_by_stratum[stratum_id]:
                    in_cutoff_bucket |= (F.col("stratum") == stratum_id) & (
                        bucket == bucket_id
                    )
                    max_bucket_size = max(max_bucket_size, size)
                    break
                remaining_by_stratum[stratum_id] -= size
        candidates = candidates.filter(in_cutoff_bucket)
        if max_bucket_size <= MAX_RANKED_ROWS:
            break

    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("draw", key)) - 1
    cutoff_ranks = (
        F.when(F.col("stratum") == stratum_id, n)
        for stratum_id, n in remaining_by_stratum.items()
    )
    flagged_df = candidates.withColumn(
        "is_first", rank == F.coalesce(*cutoff_ranks, F.lit(0))
    )
    is_sampled = F.lit(True)
    for stratum_id, cutoff_value, cutoff_key, _ in flagged_df.filter(
        "is_first"
    ).collect():
        is_below_cutoff = (random_value < cutoff_value) | (
            (random_value == cutoff_value) & (F.col(key) < cutoff_key)
        )
        is_sampled &= (stratum != stratum_id) | is_below_cutoff
    return is_sampled


def _with_stratified_rank(sessions: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Return labelled sessions with a global rank ``_place``, ordered by segment, then randomly."""
    if n_folds < 2:
        raise ValueError(f"n_folds must be at least 2, not {n_folds}")
    labelled_df = sessions.filter(is_labelled()).withColumn("_draw", draw("fold", seed))
    return with_rank(labelled_df, "_place", ["segment", "_draw", "session_id"])


def assign_shared_folds(
    sessions: DataFrame, n_folds: int = 3, seed: int = FOLD_SEED
) -> DataFrame:
    """Return labelled sessions with a ``fold`` column that balances each segment to within one row.

    This stratifies all five targets at once, so they can share per-fold computation.
    """
    fold = (F.col("_place") % n_folds).cast("int").alias("fold")
    return _with_stratified_rank(sessions, n_folds, seed).select(
        *sessions.columns, fold
    )


def assign_stratified_folds(
    sessions: DataFrame, n_folds: int = 3, seed: int = FOLD_SEED
) -> DataFrame:
    """Return labelled sessions with ``fold_<segment>``, balancing both classes to within one row.

    All targets share one ranking, and folds are assigned round-robin by rank. For each target's
    negatives, the ranks are first shifted to skip over its positives.
    """
    ranked_df = _with_stratified_rank(sessions, n_folds, seed)
    segment_sizes = dict(
        sessions.filter(is_labelled()).groupBy("segment").count().collect()
    )

    def build_fold_column(segment: int) -> Column:
        rank_offset = F.when(
            F.col("segment") > segment, segment_sizes.get(segment, 0)
        ).otherwise(0)
        return (
            ((F.col("_place") - rank_offset) % n_folds)
            .cast("int")
            .alias(f"fold_{segment}")
        )

    return ranked_df.select(*sessions.columns, *map(build_fold_column, SEGMENTS))
