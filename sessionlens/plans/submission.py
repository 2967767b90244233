"""Export predictions as a submission file with no key column, in session log order."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.models.pipeline import build_segment_pipeline
from sessionlens.operators import sampling
from sessionlens.operators.ranking import with_rank
from sessionlens.runtime import create_literal_df, materialize, ensure_parallelism
from sessionlens.schemas import PROBABILITIES_SCHEMA, PROBABILITY_COLUMNS
from sessionlens.sources import files
from sessionlens.sources.raw_lines import HEADER_LINE_NO, read_lines
from sessionlens.sources.tables import get_current_output_dir, read_input

OUTPUT = "submission"
HEADER = ",".join(name.capitalize() for name in PROBABILITY_COLUMNS)


def fit_and_save_pipeline(
    spark: SparkSession, input_dir: str, model_dir: str, version: str, **params
) -> None:
    """Fit the final classifiers and save them with their preprocessing as one ``PipelineModel``.

    Any existing pipeline for ``version`` is replaced only after the save completes. ``params`` are
    passed to ``SegmentClassifier``.
    """
    log, unlabelled, settlements = (
        read_input(spark, input_dir, name)
        for name in ("train_sessions", "test_sessions", "settlements")
    )
    pipeline = build_segment_pipeline(
        settlements, [unlabelled], heldOutCol="is_valid", **params
    )
    model = pipeline.fit(
        log.withColumn("is_valid", sampling.split_assignment(log) == "valid")
    )
    with files.write_new_version(
        spark, _pipeline_dir(model_dir, version), "fit"
    ) as folder:
        model.save(f"{folder}/model")


def load_pipeline(spark: SparkSession, model_dir: str, version: str) -> PipelineModel:
    """Load the latest model committed by ``fit_and_save_pipeline`` for ``version``."""
    return PipelineModel.load(
        f"{files.get_latest_version(spark, _pipeline_dir(model_dir, version)).path}/model"
    )


def run_submission(
    spark: SparkSession, input_dir: str, model_dir: str, version: str, output_dir: str
) -> DataFrame:
    """Score ``test_sessions`` using only the saved pipeline, and write the submission."""
    sessions = read_input(spark, input_dir, "test_sessions")
    scored = load_pipeline(spark, model_dir, version).transform(
        ensure_parallelism(sessions)
    )
    return write_submission(scored, sessions, output_dir)


def write_submission(
    scored: DataFrame, sessions: DataFrame, output_dir: str
) -> DataFrame:
    """Write the probabilities in ascending ``session_id`` order and read them back.

    Concatenating the part files in name order yields one CSV file with a single header. The output
    replaces the previous submission only if it has one complete record per row of ``sessions``.
    Each returned row includes its 1-based ``record_no`` and the corresponding ``session_id``.
    """
    spark = scored.sparkSession
    line = F.concat_ws(
        ",", *(F.col(name).cast("string") for name in PROBABILITY_COLUMNS)
    )
    # Materialize first: a global sort samples its input, which would score the log twice.
    lines = materialize(scored.select("session_id", line.alias("line")))
    header = create_literal_df(
        spark, [(None, HEADER)], "session_id bigint, line string"
    )
    sorted_lines = (
        lines.union(header).orderBy(F.asc_nulls_first("session_id")).select("line")
    )
    ranked_ids = with_rank(sessions.select("session_id"), "n_earlier", ["session_id"])

    with files.write_new_version(spark, f"{output_dir}/{OUTPUT}", "csv") as folder:
        sorted_lines.write.text(f"{folder}/parts")
        records = _read_records(spark, f"{folder}/parts")
        if (n_records := records.dropna().count()) != (
            n_sessions := ranked_ids.count()
        ):
            raise ValueError(
                f"{folder} has {n_records} full records for {n_sessions} sessions"
            )
    ranked_ids = ranked_ids.select(
        "session_id", (F.col("n_earlier") + 1).alias("record_no")
    )
    return ranked_ids.join(records, "record_no")


def resolve_submission_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the folder containing the part files of the current submission."""
    return f"{get_current_output_dir(spark, output_dir, OUTPUT).path}/parts"


def _read_records(spark: SparkSession, parts_dir: str) -> DataFrame:
    lines = read_lines(spark, parts_dir, as_one_file=True).filter(
        F.col("line_no") != HEADER_LINE_NO
    )
    record_no = (F.col("line_no") - HEADER_LINE_NO).alias("record_no")
    parsed = lines.select(
        record_no, F.from_csv("line", PROBABILITIES_SCHEMA).alias("scores")
    )
    return parsed.select("record_no", "scores.*")


def _pipeline_dir(model_dir: str, version: str) -> str:
    return f"{model_dir}/{files.validate_label(version)}/pipeline"
