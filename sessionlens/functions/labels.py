"""Column expressions for the audience segment label."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlens.schemas import SEGMENTS

COUNT_COLUMNS = tuple(f"n_{segment}" for segment in SEGMENTS)


def is_labelled() -> Column:
    """Check whether a session is labelled with one of the five segments."""
    return F.col("segment").isin(*SEGMENTS)


def one_hot_encode_label(
    label_col: str = "segment",
    classes: Sequence[int] = SEGMENTS,
    prefix: str = "segment",
) -> list[Column]:
    """Return one 0/1 indicator column per class. A null label yields all zeros."""
    return [
        F.col(label_col).eqNullSafe(c).cast("int").alias(f"{prefix}_{c}")
        for c in classes
    ]


def count_by_segment(condition: Column | None = None) -> list[Column]:
    """Return aggregates ``n_1`` to ``n_5`` that count the rows matching ``condition`` per segment.

    Keeping the five counts in one row yields both the counts and their total in a single shuffle.
    """
    segment = (
        F.col("segment") if condition is None else F.when(condition, F.col("segment"))
    )
    return [F.count_if(segment == s).alias(f"n_{s}") for s in SEGMENTS]


def sum_by_segment() -> list[Column]:
    """Return aggregates that sum each ``count_by_segment`` column."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def segment_count(segment: int) -> Column:
    """Return the ``count_by_segment`` column for one segment."""
    return F.col(f"n_{segment}")


def labelled_count() -> Column:
    """Return the row-wise total of the ``count_by_segment`` columns."""
    return reduce(add, map(segment_count, SEGMENTS))


def segment_shares(suffix: str = "proba") -> list[Column]:
    """Return each segment's share of the total as ``segment_<i>_<suffix>``; 0 if the total is 0."""
    total = F.greatest(labelled_count(), F.lit(1))
    return [(segment_count(s) / total).alias(f"segment_{s}_{suffix}") for s in SEGMENTS]


def explode_segments(
    build_fields: Callable[[int], Mapping[str, Column]],
    segments: Sequence[int] = SEGMENTS,
) -> Column:
    """Explode into one row per segment, with ``segment`` and the columns from ``build_fields``."""
    structs = (
        F.struct(
            F.lit(s).alias("segment"),
            *(c.alias(name) for name, c in build_fields(s).items()),
        )
        for s in segments
    )
    return F.inline(F.array(*structs))
