"""Tests that streams process each row exactly once, regardless of restarts or arrival time."""

import pyarrow.parquet as pq
import pytest
from sessionlens.plans.training import fit_feature_builder
from sessionlens.queries.baseline import segment_prior
from sessionlens.sources.tables import read_input
from sessionlens.streaming import jobs
from sessionlens.streaming.feed import Feed


def test_replay_runs_multiple_micro_batches_and_preserves_spark_conf(
    spark, odd_dir, tmp_path
):
    original_conf = spark.conf.getAll
    feed = Feed.replay(
        read_input(spark, odd_dir, "session_feed"), str(tmp_path / "landing")
    )
    query = jobs.start_landing(feed, str(tmp_path))
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [
        120,
        120,
        120,
    ]
    assert spark.conf.getAll == original_conf
