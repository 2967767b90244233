"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sessionlens.models import store
from sessionlens.models.topics import TopicSettings
from sessionlens.operators.baseline import fit_prior, prior_lookup
from sessionlens.operators.cleaning import union_logs
from sessionlens.operators.features import FeatureBuilder
from sessionlens.plans import (
    backfill,
    clustering,
    ingest,
    merging,
    scoring,
    submission,
    training,
)
from sessionlens.plans.app_names import run_app_name_model
from sessionlens.plans.audiences import run_audiences
from sessionlens.plans.matrices import run_matrices
from sessionlens.plans.mode_refresh import ModeState
from sessionlens.plans.retraining import run_retraining
from sessionlens.plans.topic_refresh import run_topic_refresh
from sessionlens.plans.tuning import LEARNING_RATES, run_tuning
from sessionlens.runtime import build_session
from sessionlens.sources.csv_records import read_records
from sessionlens.sources.raw_lines import read_lines
from sessionlens.sources.tables import FILE_FORMATS, read_input, store_output
from sessionlens.streaming import jobs
from sessionlens.streaming.feed import Feed
from sessionlens.streaming.live_prior import LivePrior
from sessionlens.streaming.monitoring import ModelMonitor

Arguments = argparse.Namespace


def _train_models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train, evaluate and save the five segment classifiers."""
    return training.run_training(
        spark,
        args.input,
        args.output,
        args.version,
        sample_fraction=args.sample_fraction,
    )


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the unlabelled log with saved classifiers and write CSV."""
    model_ref = (args.models, _resolve_version(spark, args))
    return scoring.run_scoring(
        spark, args.input, *model_ref, args.output, args.repeats_once
    )


def _tune_models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Tune learning rates and boosting rounds by cross-validation and save the best classifiers."""
    return run_tuning(spark, args.input, args.output, args.version, args.learning_rates)


def _export_model(spark: SparkSession, args: Arguments) -> None:
    """Fit the classifiers and save them as one self-contained MLlib pipeline model."""
    submission.fit_and_save_pipeline(spark, args.input, args.output, args.version)


def _write_submission(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the unlabelled log with an exported model and write CSV in log order, without keys."""
    model_ref = (args.models, _resolve_version(spark, args))
    return submission.run_submission(spark, args.input, *model_ref, args.output)


def _write_sparse_vectors(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the app ids and descriptions of both logs as sparse vectors."""
    vectors = union_logs(run_matrices(spark, args.input, args.output), "matrix")
    return vectors.groupBy("matrix", "in_train").count()


def _train_app_id_models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit and save classifiers that use only app ids, then score the holdout log."""
    return run_app_name_model(spark, args.input, args.output)


def _write_bucketed_log(spark: SparkSession, args: Arguments) -> None:
    """Write the unlabelled log bucketed by app."""
    scoring.bucket_log(spark, args.input, args.output, args.buckets)


def _score_bucketed_log(spark: SparkSession, args: Arguments) -> DataFrame:
    """Impute the bucketed log and score it by app, without shuffling it."""
    return scoring.run_app_lookups(spark, args.input, args.output)


def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a new version on the corrected log and promote it if it beats the active version."""
    return run_retraining(spark, args.input, args.output, args.version)


def _export_audiences(spark: SparkSession, args: Arguments) -> DataFrame:
    """Select a threshold per segment and export the unlabelled sessions that meet it."""
    return run_audiences(
        spark, args.input, args.models, _resolve_version(spark, args), args.output
    )


def _score_baseline(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the unlabelled log with the per-app baseline and write CSV."""
    return scoring.run_baseline_scoring(spark, args.input, args.output)


def _cluster_sessions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Cluster the sessions into topics and describe the topics."""
    return clustering.run_clustering(
        spark,
        args.input,
        args.output,
        from_snapshot=args.from_snapshot,
        snapshot_format=args.snapshot_format,
        sample_size=args.sample_size,
        settings=TopicSettings(n_topics=args.topics, passes=args.passes),
    )


def _refresh_topics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refit the saved topic model on the corrected log, keeping topic ids stable."""
    return run_topic_refresh(spark, args.input, args.output)


def _assign_topics(spark: SparkSession, args: Arguments) -> DataFrame:
    """Assign the unlabelled Android sessions to saved topics."""
    assignments = clustering.assign_topics(spark, args.input, args.models)
    return store_output(assignments, args.output, "session_topics")


def _ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest a folder of raw session CSV files and quarantine invalid lines."""
    result = ingest.ingest_sessions(args.read_files(spark, args.input), args.output)
    return result.quarantine.groupBy("reason").count()


def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill features for the unlabelled log by date, resuming any interrupted run."""
    sessions = read_input(spark, args.input, "test_sessions")
    features = backfill.run_backfill(
        sessions,
        _get_feature_builder(spark, args),
        args.output,
        args.first_date,
        args.last_date,
        args.rewrite,
    )
    return backfill.daily_report(features)


def _merge_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the session feed into the stored training log."""
    table = merging.init_session_log(
        read_input(spark, args.input, "train_sessions"), args.output
    )
    merging.merge_deliveries(table, read_input(spark, args.input, "session_feed"))
    return table.read().groupBy("action").count()


def _merge_register_snapshot(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a CSV snapshot of the settlement register into the place dimension table."""
    table = merging.init_place_table(
        read_input(spark, args.input, "settlements"), args.output
    )
    merging.merge_edition(table, args.read_files(spark, args.edition), args.output)
    return table.read().groupBy("action").count()


def _refresh_modes(spark: SparkSession, args: Arguments) -> DataFrame:
    """Incrementally update the stored category modes with another log."""
    state = ModeState(spark, args.output)
    state.add_log(read_input(spark, args.input, f"{args.log}_sessions"), args.batch)
    return state.modes.read()


def _run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query that updates a table from files in a landing folder."""
    feed = Feed(spark, args.feed, args.files_per_batch, args.interval)

    def build_prior_lookup():
        return prior_lookup(fit_prior(read_input(spark, args.input, "train_sessions")))

    def load_scorer():
        settlements = read_input(spark, args.input, "settlements")
        return store.Scorer.load(
            args.models, _resolve_version(spark, args), settlements
        )

    def start_model_monitor():
        train_sessions = read_input(spark, args.input, "train_sessions")
        return ModelMonitor(spark, args.output).start(
            feed, load_scorer(), train_sessions
        )

    query_factories = {
        "deliveries": lambda: jobs.start_landing(feed, args.output),
        "tags": lambda: jobs.start_tagging(
            feed, _get_feature_builder(spark, args), args.output
        ),
        "baseline-scores": lambda: jobs.start_baseline_scoring(
            feed, build_prior_lookup(), args.output
        ),
        "model-scores": lambda: jobs.start_model_scoring(
            feed, load_scorer(), args.output
        ),
        "model-quality": start_model_monitor,
        "prior": lambda: LivePrior(spark, args.output).start(feed),
        "activity": lambda: jobs.start_activity_monitor(feed, args.output),
    }
    query_factories[args.table]().awaitTermination()


def _resolve_version(spark: SparkSession, args: Arguments) -> str:
    return args.version or store.get_active_version(spark, args.models)


def _get_feature_builder(spark: SparkSession, args: Arguments) -> FeatureBuilder:
    """Load the saved feature builder if ``--models`` is set, otherwise fit one on the input logs."""
    if args.models is None:
        return training.fit_feature_builder(spark, args.input)
    modes = store.load_modes(
        spark,
        store.resolve_version_folder(spark, args.models, _resolve_version(spark, args)),
    )
    return FeatureBuilder.of(modes, read_input(spark, args.input, "settlements"))


# Required CLI options for each streaming target table.
_STREAM_REQUIRED_ARGS = {
    "deliveries": (),
    "tags": ("input",),
    "baseline-scores": ("input",),
    "model-scores": ("input", "models"),
    "model-quality": ("input", "models"),
    "prior": (),
    "activity": (),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sessionlens", description="Audience analytics jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, needs_input: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=needs_input, help="folder of input tables or files"
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        return subparser

    def add_saved_model_args(
        subparser: argparse.ArgumentParser, required: bool = False
    ) -> None:
        subparser.add_argument(
            "--models", required=required, help="output folder of 'train'"
        )
        subparser.add_argument(
            "--version", help="version label; by default the one in force"
        )

    def add_output_version_arg(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--version", default=store.DEFAULT_VERSION, help="label to save under"
        )
        return subparser

    def add_multiline_arg(
        subparser: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--multiline",
            dest="read_files",
            action="store_const",
            const=read_records,
            default=read_lines,
            help="let quoted values hold line breaks; an unmatched quote then fails the job",
        )
        return subparser

    train_parser = add_output_version_arg(add_command("train", _train_models))
    train_parser.add_argument(
        "--sample-fraction", type=float, default=1.0, help="share of the log to use"
    )

    retrain_parser = add_command("retrain", _retrain)
    retrain_parser.add_argument(
        "--version", required=True, help="label to save the candidate under"
    )

    tune_parser = add_output_version_arg(add_command("tune", _tune_models))
    tune_parser.add_argument(
        "--learning-rates", type=float, nargs="+", default=LEARNING_RATES
    )

    score_parser = add_command("score", _score)
    add_saved_model_args(score_parser, required=True)
    score_parser.add_argument(
        "--repeats-once", action="store_true", help="score equal inputs only once"
    )

    add_output_version_arg(add_command("export-model", _export_model))
    add_saved_model_args(add_command("submit", _write_submission), required=True)
    add_saved_model_args(add_command("audiences", _export_audiences), required=True)
    add_command("score-baseline", _score_baseline)
    add_command("matrices", _write_sparse_vectors)
    add_command("train-app-names", _train_app_id_models)
    add_command("bucket", _write_bucketed_log).add_argument(
        "--buckets", type=int, help="number of files"
    )
    add_command("look-up-apps", _score_bucketed_log)

    cluster_parser = add_command("cluster", _cluster_sessions)
    cluster_parser.add_argument(
        "--from-snapshot", action="store_true", help="skip the cleaning"
    )
    cluster_parser.add_argument(
        "--snapshot-format", choices=FILE_FORMATS, default="parquet"
    )
    cluster_parser.add_argument(
        "--sample-size", type=int, help="number of cleaned sessions to use"
    )
    cluster_parser.add_argument("--topics", type=int, default=TopicSettings.n_topics)
    cluster_parser.add_argument("--passes", type=int, default=TopicSettings.passes)

    add_command("refresh-topics", _refresh_topics)
    assign_parser = add_command("assign-topics", _assign_topics)
    assign_parser.add_argument(
        "--models", required=True, help="output folder of 'cluster'"
    )

    add_multiline_arg(add_command("ingest", _ingest))

    backfill_parser = add_command("backfill", _backfill)
    add_saved_model_args(backfill_parser)
    backfill_parser.add_argument("--first-date", type=date.fromisoformat)
    backfill_parser.add_argument("--last-date", type=date.fromisoformat)
    backfill_parser.add_argument(
        "--rewrite", action="store_true", help="write finished dates again"
    )

    add_command("merge-feed", _merge_feed)
    snapshot_parser = add_multiline_arg(
        add_command("merge-edition", _merge_register_snapshot)
    )
    snapshot_parser.add_argument(
        "--edition", required=True, help="folder of the edition's CSV files"
    )

    refresh_parser = add_command("refresh-modes", _refresh_modes)
    refresh_parser.add_argument(
        "--log", choices=("train", "test", "holdout"), required=True
    )
    refresh_parser.add_argument(
        "--batch", required=True, help="a name under which the log counts once"
    )

    stream_parser = add_command("stream", _run_stream, needs_input=False)
    add_saved_model_args(stream_parser)
    stream_parser.add_argument("table", choices=_STREAM_REQUIRED_ARGS)
    stream_parser.add_argument(
        "--feed", required=True, help="folder into which Parquet files land"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=Feed.files_per_batch
    )
    stream_parser.add_argument(
        "--interval", help="keep running, and look for new files this often"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    for option in _STREAM_REQUIRED_ARGS[args.table] if args.job is _run_stream else ():
        if getattr(args, option) is None:
            parser.error(f"stream {args.table} needs --{option}")
    result = args.job(build_session(), args)
    if result is not None:
        result.orderBy(result.columns[0]).show(truncate=60)
