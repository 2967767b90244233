"""Test that block assignment preserves rows, handles key skew and ignores input partitioning."""

import pytest
from pyspark.sql import functions as F

from sessionlens.llm.blocks import assign_blocks
from sessionlens.runtime import create_literal_df
from tests.compare import assert_rows_equal, to_sorted_rows

UNIQUE_ROWS = [(i, f"source {i % 7}") for i in range(4000)]


def assign_test_blocks(spark, rows, n_partitions=1):
    df = create_literal_df(spark, rows, "doc_id long, source string").repartition(
        n_partitions
    )
    return assign_blocks(df, ["doc_id"], F.lit(1), block_size=200)


@pytest.mark.parametrize(
    "hot",
    [
        [],
        [(7, "copy")] * 2001,
        [(None, None)] * 2001,
        [(7, str(i)) for i in range(2001)],
    ],
    ids=["none", "one row", "nulls", "one key"],
)
def test_block_size_is_bounded_under_skew(spark, hot):
    blocks_df, n_blocks = assign_test_blocks(spark, UNIQUE_ROWS + hot)
    assert_rows_equal(blocks_df.drop("block"), UNIQUE_ROWS + hot)
    assert_rows_equal(
        assign_test_blocks(spark, hot + UNIQUE_ROWS, 5)[0], to_sorted_rows(blocks_df)
    )
    block_sizes = dict(blocks_df.groupBy("block").count().collect())
    assert set(block_sizes) == set(range(n_blocks)) and max(block_sizes.values()) < 300


def test_empty_table(spark):
    blocks_df, n_blocks = assign_test_blocks(spark, [])
    assert (blocks_df.count(), n_blocks) == (0, 1)
