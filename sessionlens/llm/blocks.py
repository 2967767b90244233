"""Partitioning of rows into blocks that each fit in a task's memory."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.lookup import prepare_filter_keys

# Split duplicates into chunks this many times smaller than a block, so that chunks that hash to
# the same block do not overfill it.
_SPLITS_PER_BLOCK = 16


def count_blocks(df: DataFrame, row_size: Column, block_size: int) -> int:
    """Return the number of blocks needed for ``row_size`` to sum to ``block_size`` per block."""
    ((total_size,),) = df.agg(F.sum(row_size)).collect()
    return max(1, ceil((total_size or 0) / block_size))


def assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    row_size: Column,
    block_size: int,
    min_blocks: int = 1,
) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``block`` id column, and the number of blocks.

    ``row_size`` must be positive and sums to about ``block_size`` per block. Block ids are a hash
    of ``keys``, so they are deterministic regardless of input partitioning or executor loss.
    Hot keys whose rows would overfill a block are salted across as many blocks as needed.
    """
    key_hash = F.xxhash64(*keys)
    key_stats = df.groupBy(key_hash.alias("key_hash")).agg(
        F.sum(row_size).alias("size"), F.count("*").alias("n_rows")
    )
    is_hot = (F.col("n_rows") > 1) & (F.col("size") > block_size)
    ((total_size, n_hot_keys),) = key_stats.agg(
        F.sum("size"), F.count_if(is_hot)
    ).collect()
    n_blocks = max(min_blocks, ceil((total_size or 0) / block_size))

    hashed_df = df.withColumn("block", key_hash)
    if n_hot_keys:
        hot_keys = prepare_filter_keys(key_stats.filter(is_hot).select("key_hash"))
        join_condition = key_hash == F.col("key_hash")
        salted_df = _assign_salted_hash(
            df.join(hot_keys, join_condition, "semi"), row_size, block_size
        )
        hashed_df = hashed_df.join(hot_keys, join_condition, "anti").unionByName(
            salted_df
        )
    return hashed_df.withColumn("block", F.pmod("block", F.lit(n_blocks))), n_blocks


def _assign_salted_hash(df: DataFrame, row_size: Column, block_size: int) -> DataFrame:
    """Add a salted hash as ``block``, so that only a small chunk of rows shares each value.

    Duplicate rows are indistinguishable, so they are collapsed to a count, split into chunks and
    exploded back into rows within each chunk.
    """
    rows_per_chunk = F.ceil(block_size / (_SPLITS_PER_BLOCK * row_size))
    n_copies = F.col("n_copies")
    chunk_start = F.col("first_copy")
    chunk_end = F.least(chunk_start + rows_per_chunk - 1, n_copies)
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("n_copies"))
        .withColumn(
            "first_copy", F.explode(F.sequence(F.lit(1), n_copies, rows_per_chunk))
        )
        .withColumn(
            "block", F.xxhash64(F.struct(*df.columns).cast("string"), chunk_start)
        )
        .repartition("block")
        .withColumn("copy", F.explode(F.sequence(chunk_start, chunk_end)))
        .select(*df.columns, "block")
    )
