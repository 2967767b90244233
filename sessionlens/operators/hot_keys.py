"""Hot key detection from a bounded sample, used to handle skew in downstream joins.

A fitted table only records the keys that were hot at fit time, but a new app can appear overnight
and account for a third of a later log. The sampled key frequencies are stored in the metadata of an
all-null column, the same way MLlib passes attributes between stages. This makes them available to
every lookup in a plan, including those after a shuffle, where sampling would run the shuffle twice.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

HOT_KEYS = "_hot_keys"

# Read 1 in N input splits, clamped to the bounds below, and sample 1 in N rows from each.
_SAMPLING_STRIDE = 8
_FEWEST_SPLITS, _MOST_SPLITS = 4, 128

# Maximum number of keys returned per task and stored in the column metadata.
_SKETCH_SIZE = 4096

# Keys sampled fewer times than this may just be sampling noise.
_MIN_SAMPLE_COUNT = 8


def sampled_splits(n_splits: int) -> list[int]:
    """Return evenly spaced split indices to sample. Their count is capped for any log size."""
    n_selected = min(
        max(n_splits // _SAMPLING_STRIDE, _FEWEST_SPLITS), _MOST_SPLITS, n_splits
    )
    return [(2 * i + 1) * n_splits // (2 * n_selected) for i in range(n_selected)]


def with_hot_keys(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Add a ``HOT_KEYS`` column whose metadata holds the hashes and shares of frequent ``keys``.

    A key that is hot only outside the ``sampled_splits`` affects performance, not correctness.
    """

    def count_top_keys(rows: Iterable[Row]) -> Iterator[tuple[int, Counter]]:
        columns = list(zip(*rows, strict=True))
        key_counts = Counter()
        for hashes in columns:
            key_counts |= Counter(hashes)
        yield len(columns[0]) if columns else 0, Counter(
            dict(key_counts.most_common(_SKETCH_SIZE))
        )

    # Use the RDD API because DataFrame actions cannot target a subset of partitions.
    sample_rdd = (
        df.select(*map(F.xxhash64, keys)).sample(1 / _SAMPLING_STRIDE, seed=0).rdd
    )
    sketches = sample_rdd.context.runJob(
        sample_rdd, count_top_keys, sampled_splits(sample_rdd.getNumPartitions())
    )
    n_sampled = sum(n for n, _ in sketches)
    merged_counts = Counter()
    for _, sketch in sketches:
        merged_counts.update(sketch)
    shares = {
        key: n / n_sampled
        for key, n in merged_counts.most_common(_SKETCH_SIZE)
        if n >= _MIN_SAMPLE_COUNT
    }
    metadata = {"hashes": list(shares), "shares": list(shares.values())}
    return df.withColumn(HOT_KEYS, F.lit(None).cast("boolean")).withMetadata(
        HOT_KEYS, metadata
    )


def get_hot_key_shares(df: DataFrame) -> list[tuple[int, float]]:
    """Return the (hash, share) pairs from ``with_hot_keys``, or ``[]`` if it was not applied."""
    metadata = df.schema[HOT_KEYS].metadata if HOT_KEYS in df.columns else {}
    return list(
        zip(metadata.get("hashes", ()), metadata.get("shares", ()), strict=True)
    )
