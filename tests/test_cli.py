"""End-to-end CLI tests using CSV inputs and files on disk."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.csv
import pyarrow.parquet
import pytest

from sessionlens.cli import main
from sessionlens.operators.imputation import fit_modes
from sessionlens.plans import clustering
from sessionlens.plans.backfill import read_daily_features
from sessionlens.plans.merging import open_place_table, open_session_log
from sessionlens.plans.mode_refresh import ModeState
from sessionlens.queries.baseline import BASELINE_PREDICT_SQL
from sessionlens.queries.merging import (
    MERGE_SETTLEMENT_EDITION_SQL,
    UPSERT_SESSIONS_SQL,
)
from sessionlens.runtime import get_shared_dir
from sessionlens.schemas import PROBABILITIES_SCHEMA
from sessionlens.sources.tables import read_input, read_output
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.faults import InjectedFailure, fail_at_call


def run(*args) -> None:
    main([str(arg) for arg in args])


def write_files(directory: Path, files: dict[str, list[str]]) -> Path:
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_text("\r\n".join(lines), encoding="utf-8-sig")
    return directory


def test_score_baseline_on_csv_matches_parquet(spark, tmp_path):
    session_rows = made_up.sessions(
        {}, {"segment": 3}, {"bundle": 'a,"b"'}, {"bundle": None}
    )
    parquet_dir = made_up.write_tables(
        tmp_path / "tables", train_sessions=session_rows, test_sessions=session_rows
    )
    for name in ("train_sessions", "test_sessions"):
        table = pyarrow.parquet.read_table(f"{parquet_dir}/{name}.parquet")
        pyarrow.csv.write_csv(table, tmp_path / f"{name}.csv")
    run("score-baseline", "--input", tmp_path, "--output", tmp_path)
    schema = f"session_id bigint, {PROBABILITIES_SCHEMA}"
    predictions_df = read_output(spark, str(tmp_path), "baseline_predictions", schema)
    assert_matches_sql(predictions_df, BASELINE_PREDICT_SQL, parquet_dir)


def test_ingest_handles_files_with_different_headers(spark, tmp_path):
    files = {name: made_up.SESSION_FILES[name] for name in ("plain.csv", "unnamed.csv")}
    run("ingest", "--input", write_files(tmp_path / "in", files), "--output", tmp_path)
    ingested_df = read_output(spark, str(tmp_path), "sessions")
    accepted_df = ingested_df.filter("status = 'accepted'")
    assert (accepted_df.count(), accepted_df.filter("segment IS NOT NULL").count()) == (
        7,
        3,
    )
    assert ingested_df.filter("status = 'quarantined'").count() == 12


def test_merge_edition_merges_settlement_files(spark, odd_dir, tmp_path):
    edition_dir = write_files(tmp_path / "in", made_up.SETTLEMENT_FILES)
    run(
        "merge-edition",
        "--input",
        odd_dir,
        "--edition",
        edition_dir,
        "--output",
        tmp_path,
    )
    merged_df = open_place_table(spark, str(tmp_path)).read()
    assert_matches_sql(merged_df, MERGE_SETTLEMENT_EDITION_SQL, odd_dir)


def test_merge_feed_upserts_sessions_and_refresh_modes_updates_modes(
    spark, odd_dir, tmp_path
):
    run("merge-feed", "--input", odd_dir, "--output", tmp_path)
    action_counts_df = (
        open_session_log(spark, str(tmp_path)).read().groupBy("action").count()
    )
    expected_sql = (
        f"SELECT action, count(*) AS count FROM ({UPSERT_SESSIONS_SQL}) GROUP BY action"
    )
    assert_matches_sql(action_counts_df, expected_sql, odd_dir)
    run(
        "refresh-modes",
        "--input",
        odd_dir,
        "--output",
        tmp_path,
        "--log",
        "test",
        "--batch",
        "b",
    )
    expected_modes_df = fit_modes([read_input(spark, odd_dir, "test_sessions")]).dropna(
        thresh=2
    )
    assert_rows_equal(
        ModeState(spark, str(tmp_path)).modes.read(), expected_modes_df.collect()
    )


def test_failed_fit_keeps_previous_topic_model_active(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    io_args = (
        "--input",
        made_up.export_as_csv(odd_dir, tmp_path / "in"),
        "--output",
        output_dir,
    )
    run("cluster", *io_args, "--topics", 3, "--passes", 1)
    first_fit_dir = clustering.resolve_fit_folder(spark, output_dir)
    for command in (("cluster", "--from-snapshot", "--passes", 1), ("refresh-topics",)):
        with fail_at_call(clustering, "store_fit", afterwards=True), pytest.raises(
            InjectedFailure
        ):
            run(*command, *io_args)
    assert clustering.resolve_fit_folder(spark, output_dir) == first_fit_dir
    run("assign-topics", *io_args, "--models", output_dir)
    assert {
        len(row.mixture)
        for row in read_output(spark, output_dir, "session_topics").collect()
    } == {3}


def test_backfill_respects_date_range(spark, odd_dir, tmp_path):
    date_args = ("--first-date", "2021-08-25", "--last-date", "2021-08-31")
    run("backfill", "--input", odd_dir, "--output", tmp_path, *date_args)
    dates_df = (
        read_daily_features(spark, str(tmp_path)).select("session_date").distinct()
    )
    assert sorted(str(day) for (day,) in dates_df.collect()) == [
        "2021-08-25",
        "2021-08-31",
    ]


def test_stream_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        run("stream", "model-scores", "--input", "a", "--feed", "b", "--output", "c")
    assert "needs --models" in capsys.readouterr().err


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
