"""Merge and extend the short repeats found by suffix array shards into full maximal repeats.

Each row is an occurrence: ``doc_id``, ``text_hash`` and ``start``, plus the ``REPEAT_KEY`` columns
that identify its repeat.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.operators.lookup import Lookup
from sessionlens.runtime import materialize

REPEAT_KEY = ["first_doc_id", "first_start", "length"]

# Most repeats cannot be extended, so start with a short range and scale it up on each iteration.
_INITIAL_EXTENSION_BYTES = _GROWTH = 16


def merge_overlapping_repeats(occurrences_df: DataFrame) -> DataFrame:
    """Merge repeats that overlap and occur at the same locations."""
    start = F.col("first_start")
    location_hash = F.xxhash64("doc_id", "text_hash", F.col("start") - start).cast(
        "decimal(38)"
    )
    window = Window.partitionBy("first_doc_id", "places").orderBy(
        "first_start", "length"
    )
    stop = start + F.col("length")
    prev_max_stop = F.max(stop).over(window.rowsBetween(Window.unboundedPreceding, -1))
    chains_df = (
        occurrences_df.groupBy(*REPEAT_KEY)
        .agg(F.sum(location_hash).alias("places"))
        .withColumn("is_head", F.coalesce(start > prev_max_stop, F.lit(True)))
        .withColumn(
            "head", F.max(F.when(F.col("is_head"), F.struct(*REPEAT_KEY))).over(window)
        )
        .groupBy("first_doc_id", "places", "head")
        .agg((F.max(stop) - F.min(start)).alias("whole_length"))
        .select("head.*", "whole_length")
    )
    heads_df = (
        Lookup.of(chains_df, REPEAT_KEY)
        .attach(occurrences_df)
        .dropna(subset="whole_length")
    )
    return heads_df.withColumn("length", F.col("whole_length")).select(
        *occurrences_df.columns
    )


def extend_repeats(occurrences_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Extend each repeat left and right for as long as all of its occurrences match.

    This lets a chain of merged repeats span an inner substring that has additional occurrences.
    The longest common prefix of a set of strings equals that of its minimum and maximum, so groups
    never need to be collected.
    """
    finished_df = occurrences_df.limit(0)
    max_extension = _INITIAL_EXTENSION_BYTES
    active_df = materialize(occurrences_df)
    while not active_df.isEmpty():
        extended_df = materialize(
            Lookup.of(
                _measure_common_context(active_df, texts_df, max_extension), REPEAT_KEY
            ).attach(active_df)
        )
        left, right = F.col("left"), F.col("right")
        extended_df = extended_df.withColumns(
            {name: F.col(name) - left for name in ("first_start", "start")}
            | {"length": F.col("length") + left + right}
        )
        may_extend = F.greatest(left, right) == max_extension
        finished_df = finished_df.union(
            extended_df.filter(~may_extend).select(*occurrences_df.columns)
        )
        active_df = extended_df.filter(may_extend).select(*occurrences_df.columns)
        max_extension = max_extension * _GROWTH
    return finished_df.distinct()


def _measure_common_context(
    occurrences_df: DataFrame, texts_df: DataFrame, max_bytes: int
) -> DataFrame:
    """Count the bytes on each side of a repeat that all occurrences share, up to ``max_bytes``."""
    text_bytes = F.col("text").cast("binary")
    start = F.col("start")
    n_before = F.least(start, F.lit(max_bytes))
    contexts = {
        "left": F.reverse(
            F.hex(F.substring(text_bytes, start - n_before + 1, n_before))
        ),
        "right": F.hex(
            F.substring(text_bytes, start + F.col("length") + 1, F.lit(max_bytes))
        ),
    }
    min_max_aggs = (F.array(F.min(side), F.max(side)).alias(side) for side in contexts)
    context_df = (
        occurrences_df.join(texts_df, ["doc_id", "text_hash"])
        .withColumns(contexts)
        .drop("text")
    )
    min_max_df = context_df.groupBy(*REPEAT_KEY).agg(*min_max_aggs)
    return min_max_df.withColumns(
        {side: _common_prefix_length(F.col(side), max_bytes) for side in contexts}
    )


def _common_prefix_length(hex_pair: Column, max_bytes: int) -> Column:
    """Return the common prefix length in bytes of two hex strings, using binary search."""

    def advance(n_matched: Column, step: Column) -> Column:
        n_digits = 2 * (n_matched + step)
        prefix = F.left(hex_pair[0], n_digits)
        is_common_prefix = (F.length(prefix) == n_digits) & hex_pair[1].startswith(
            prefix
        )
        return F.when(is_common_prefix, n_matched + step).otherwise(n_matched)

    steps = [2**bit for bit in reversed(range(max_bytes.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)
