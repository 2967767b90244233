"""Case normalisation, deduplication, null filtering and unions of session logs."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.casing import upper
from sessionlens.functions.device import ANDROID, extract_version_digits
from sessionlens.operators.lookup import split_duplicate_candidates
from sessionlens.schemas import NAME_COLUMNS


def upper_case(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` with their upper-case values, without trimming whitespace."""
    return df.withColumns({name: upper(name) for name in columns})


def normalize_text(
    sessions: DataFrame, columns: Sequence[str] = NAME_COLUMNS, version: str = "osv"
) -> DataFrame:
    """Upper-case ``columns`` and add the version's significant digits as ``<version>_digits``."""
    digits = extract_version_digits(F.col(version))
    return upper_case(sessions, columns).withColumn(f"{version}_digits", digits)


def keep_platform(sessions: DataFrame, platform: str = ANDROID) -> DataFrame:
    """Filter sessions to one platform, ignoring case, and upper-case ``os``."""
    platform = platform.upper()
    return sessions.filter(upper("os") == platform).withColumn("os", F.lit(platform))


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of ``columns`` is null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with any null. Unlike ``dropna``, the predicate is pushed down to the scan."""
    return df.filter(is_complete(df.columns))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column``, including null, with counts in ``n_sessions``."""
    return df.groupBy(column).agg(F.count("*").alias("n_sessions"))


def deduplicate(df: DataFrame, key: str = "session_id") -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the lowest key and adding ``n_copies``.

    Only rows with a repeated hash are grouped, so for most rows a task holds a hash instead of the
    full text. Partial aggregation collapses heavily duplicated rows before the shuffle.
    ``df`` is scanned several times, so materialise an expensive input first.
    """
    value_cols = [name for name in df.columns if name != key]
    unique, candidates = split_duplicate_candidates(df, value_cols)
    deduped = candidates.groupBy(*value_cols).agg(
        F.min(key).alias(key), F.count("*").alias("n_copies")
    )
    return unique.withColumn("n_copies", F.lit(1).cast("long")).unionByName(deduped)


def clean_sessions(sessions: DataFrame, platform: str = ANDROID) -> DataFrame:
    """Filter sessions to one platform, drop rows with nulls and deduplicate.

    The default is Android because only Android app IDs consist of readable words.
    """
    return deduplicate(drop_incomplete(keep_platform(sessions, platform))).drop(
        "n_copies"
    )


def union_logs(logs: Mapping[str, DataFrame], name_column: str = "source") -> DataFrame:
    """Union logs by column name, tagging each row with its source. Missing columns are null."""
    tagged_logs = (
        log.select(F.lit(name).alias(name_column), "*") for name, log in logs.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_logs)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, partially aggregating before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest"))
        .select(*keys, "latest.*")
        .select(*df.columns)
    )
