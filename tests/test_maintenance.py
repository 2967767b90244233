"""Tests that merges, mode refreshes and backfills are idempotent and resumable."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sessionlens.operators.features import FEATURES, FeatureBuilder
from sessionlens.operators.imputation import fit_modes
from sessionlens.plans import backfill, merging
from sessionlens.plans.mode_refresh import ModeState
from sessionlens.queries import merging as queries
from sessionlens.schemas import SETTLEMENTS_SCHEMA, VALUE_COLUMNS
from sessionlens.sources.tables import read_input
from tests.compare import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.faults import InjectedFailure, fail_at_call
from tests.made_up import make_df, make_settlement_rows, sessions


def test_feed_upsert_is_independent_of_batching_and_order(spark, odd_dir, tmp_path):
    table = merging.init_session_log(
        read_input(spark, odd_dir, "train_sessions"), str(tmp_path)
    )
    feed_df = read_input(spark, odd_dir, "session_feed")
    late_df = feed_df.filter("second(received_at) = 2")
    early_df = feed_df.filter("second(received_at) != 2")
    merging.merge_deliveries(table, late_df)
    with fail_at_call(table, "append"), pytest.raises(InjectedFailure):
        merging.merge_deliveries(table, early_df)
    for batch_df in (early_df, feed_df):
        merging.merge_deliveries(table, batch_df)
        merged_df = table.read().select(
            "session_id", *VALUE_COLUMNS, "delivery_id", "action"
        )
        assert_matches_sql(merged_df, queries.UPSERT_SESSIONS_SQL, odd_dir)


def test_settlement_edition_merge_is_idempotent(spark, odd_dir, tmp_path):
    queries.merge_settlement_edition(spark, odd_dir, str(tmp_path))
    rerun_df = queries.merge_settlement_edition(spark, odd_dir, str(tmp_path))
    assert_matches_sql(rerun_df, queries.MERGE_SETTLEMENT_EDITION_SQL, odd_dir)


def test_mode_refresh_counts_each_batch_once_despite_failures_and_retries(
    spark, tmp_path
):
    def make_log(bundle, *categories):
        return make_df(
            spark,
            sessions(*({"bundle": bundle, "gamecategory": c} for c in categories)),
        )

    state = ModeState(spark, str(tmp_path))
    state.add_log(make_log("a", *"XXX").union(make_log("b", "Z")), "first")
    with fail_at_call(state.counts, "append"), pytest.raises(InjectedFailure):
        state.add_log(make_log("A", *"yy"), "second")
    for _ in range(2):
        state.add_log(make_log("A", *"yy"), "second")
    assert_rows_equal(state.modes.read(), [("A", "X", "PUZZLE"), ("B", "Z", "PUZZLE")])
    state.add_log(make_log("a", *"YY"), "third")
    assert_rows_equal(state.modes.read(), [("A", "Y", "PUZZLE"), ("B", "Z", "PUZZLE")])


class TestBackfill:
    TIMES = [
        *(f"2021-07-0{day} 23:59:59" for day in (3, 1, 2, 2, 4)),
        "1970-01-01 03:00:00",
        None,
    ]

    @pytest.fixture
    def log(self, spark):
        return make_df(
            spark, sessions(*({"created": t, "shift": "MSK+5"} for t in self.TIMES))
        )

    @pytest.fixture
    def builder(self, spark, log):
        return FeatureBuilder.of(
            fit_modes([log]), make_df(spark, make_settlement_rows(), SETTLEMENTS_SCHEMA)
        )

    @staticmethod
    def files_by_date(output_dir: Path) -> dict[str, set[str]]:
        partitions = (output_dir / backfill.TABLE).glob("session_date=*")
        return {
            partition.name.split("=")[1]: {f.name for f in partition.rglob("*.parquet")}
            for partition in partitions
        }

    def test_failed_run_resumes_without_rewriting_completed_partitions(
        self, log, builder, tmp_path
    ):
        with fail_at_call(backfill, "_write_dates", 2), pytest.raises(InjectedFailure):
            backfill.run_backfill(log, builder, str(tmp_path), dates_per_step=2)
        completed_files = self.files_by_date(tmp_path)
        assert sorted(completed_files) == ["2021-07-01", "2021-07-02"]

        backfilled_df = backfill.run_backfill(log, builder, str(tmp_path))
        all_files = self.files_by_date(tmp_path)
        assert completed_files.items() <= all_files.items() and len(all_files) == 5
        columns = ["session_id", *FEATURES]
        assert to_sorted_rows(backfilled_df.select(columns)) == to_sorted_rows(
            builder.features(log).select(columns)
        )

        backfill.run_backfill(log, builder, str(tmp_path))
        assert self.files_by_date(tmp_path) == all_files

    def test_overwriting_one_partition_leaves_others_unchanged(
        self, log, builder, tmp_path
    ):
        day = date(2021, 7, 2)
        backfill.run_backfill(
            log.filter(F.col("session_id") != 4), builder, str(tmp_path), day
        )
        files_before = self.files_by_date(tmp_path)
        backfilled_df = backfill.run_backfill(
            log, builder, str(tmp_path), day, day, rewrite=True
        )
        files_after = self.files_by_date(tmp_path)
        assert [
            name for name in files_after if files_after[name] != files_before[name]
        ] == ["2021-07-02"]
        assert_rows_equal(
            backfill.daily_report(backfilled_df).select("session_date", "n_sessions"),
            [(day, 2), (date(2021, 7, 3), 1), (date(2021, 7, 4), 1)],
        )
