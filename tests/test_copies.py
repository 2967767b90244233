"""Tests that deduplication aggregates only the rows that have duplicates."""

from sessionlens.operators.cleaning import deduplicate
from sessionlens.runtime import create_literal_df
from tests.compare import assert_rows_equal
from tests.work import capture_job_metrics


def test_unique_rows_are_not_shuffled(spark):
    df = spark.range(5000).selectExpr(
        "id AS session_id", "sha2(string(id % 4990), 512) AS text"
    )
    with capture_job_metrics(spark) as metrics:
        counts_by_id = {
            row.session_id: row.n_copies for row in deduplicate(df).collect()
        }
    assert counts_by_id == {
        session_id: 1 + (session_id < 10) for session_id in range(4990)
    }
    assert metrics["shuffleWriteBytes"] < 5000 * 32


def test_handles_hash_collisions_nulls_and_duplicate_keys_without_broadcast(
    spark, no_broadcast
):
    # Spark skips nulls when it hashes, so the first two rows collide.
    rows = [
        (1, "a", None),
        (2, None, "a"),
        (3, None, None),
        (None, None, None),
        (3, "b", "c"),
    ]
    df = create_literal_df(
        spark, [*rows, rows[0]], "session_id bigint, x string, y string"
    )
    assert_rows_equal(
        deduplicate(df), [(*rows[0], 2), (*rows[1], 1), (*rows[2], 2), (*rows[4], 1)]
    )
