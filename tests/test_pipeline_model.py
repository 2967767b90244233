"""Tests for the MLlib pipeline stages and the submission file they produce, which has no ID column."""

import csv
import io
from dataclasses import replace
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, NaiveBayes
from pyspark.sql import functions as F

from sessionlens.cli import main
from sessionlens.models import pipeline
from sessionlens.models.classifiers import BOOSTING
from sessionlens.operators.lookup import DEFAULT_BROADCAST_BYTES
from sessionlens.operators.sampling import VALID_FRACTION
from sessionlens.plans import submission, training
from sessionlens.plans.scoring import run_scoring
from sessionlens.queries.features import FEATURE_TABLE_SQL
from sessionlens.runtime import session_settings
from sessionlens.schemas import PROBABILITY_COLUMNS
from sessionlens.sources.tables import read_input, read_logs
from tests import made_up
from tests.compare import assert_matches_sql, assert_rows_equal


def read_csv_parts(spark, output_dir: str) -> list[list[str]]:
    part_files = sorted(
        Path(submission.resolve_submission_folder(spark, output_dir)).glob("part-*")
    )
    return list(csv.reader(io.StringIO("".join(map(Path.read_text, part_files)))))


def test_exported_model_is_self_contained_and_matches_scoring_job(
    spark, odd_dir, tmp_path
):
    models_dir, output_dir, log_only_dir = (
        str(tmp_path / name) for name in ("models", "out", "log")
    )
    with patch.dict(
        BOOSTING,
        {segment: replace(params, rounds=2) for segment, params in BOOSTING.items()},
    ):
        main(["export-model", "--input", odd_dir, "--output", models_dir])
        training.fit_and_save(spark, odd_dir, models_dir, "v1", VALID_FRACTION)
    read_input(spark, odd_dir, "test_sessions").write.parquet(
        f"{log_only_dir}/test_sessions.parquet"
    )
    with patch.object(
        GBTClassifier, "fit", side_effect=AssertionError("scoring must not fit")
    ):
        main(
            [
                "submit",
                "--input",
                log_only_dir,
                "--models",
                models_dir,
                "--output",
                output_dir,
            ]
        )

    header, *records = read_csv_parts(spark, output_dir)
    assert header == [f"Segment_{segment}_proba" for segment in range(1, 6)]
    expected = sorted(
        run_scoring(spark, odd_dir, models_dir, "v1", output_dir).collect()
    )
    assert [tuple(map(float, record)) for record in records] == [
        row[1:] for row in expected
    ]


def test_saved_pipeline_can_be_fitted_and_used_with_other_estimators(
    spark, odd_dir, tmp_path
):
    train_df, test_df, holdout_df = read_logs(
        spark, odd_dir, "train", "test", "holdout"
    ).values()
    settlements_df = read_input(spark, odd_dir, "settlements")
    path = str(tmp_path / "pipeline")
    pipeline.build_segment_pipeline(
        settlements_df, [test_df], rounds=[1, 2, 3, 4, 5]
    ).save(path)
    *preprocessing_stages, classifier = Pipeline.load(path).getStages()
    assert classifier.getOrDefault("rounds") == [1, 2, 3, 4, 5]

    pipeline_model = Pipeline(
        stages=[*preprocessing_stages, pipeline.SegmentRateEncoder()]
    ).fit(train_df)
    imputer, featurizer, _ = pipeline_model.stages
    assert_matches_sql(
        featurizer.transform(imputer.transform(train_df)), FEATURE_TABLE_SQL, odd_dir
    )
    labeled_df = pipeline_model.transform(holdout_df).withColumn(
        "label", F.expr("int(segment <=> 1)")
    )
    assert (
        NaiveBayes(featuresCol=pipeline.input_column(1)).fit(labeled_df).numFeatures
        == 36
    )


def test_encoder_avoids_skew_from_new_hot_city_when_modes_are_broadcast(
    spark, small_dir, request
):
    builder, examples = training.prepare_full_training_set(spark, small_dir)
    columns = {name: F.lit(value) for name, value in made_up.DEFAULT_SESSION.items()}
    skewed_city = F.expr(
        "if(session_id >= 40000, 'boomtown', concat('town', session_id))"
    )
    sessions_df = (
        spark.range(0, 60_000, 1, 6)
        .toDF("session_id")
        .withColumns(columns | {"city": skewed_city})
    )
    rate_lookups = dict(examples.encoder.lookups)
    rate_lookups["city"] = replace(
        rate_lookups["city"], n_bytes=DEFAULT_BROADCAST_BYTES + 1
    )

    request.getfixturevalue("many_tasks")
    broadcast_df, shuffled_df = (
        pipeline.SegmentRateEncoderModel(encoder).transform(
            builder.features(sessions_df)
        )
        for encoder in (
            examples.encoder,
            replace(examples.encoder, lookups=rate_lookups),
        )
    )
    partition_sizes = [
        n for _, n in shuffled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 32
        and sum(partition_sizes) == 60_000
        and max(partition_sizes) < 2 * 60_000 / 32
    )
    checksum = F.bit_xor(F.xxhash64(*broadcast_df.columns))
    assert shuffled_df.columns == broadcast_df.columns
    assert shuffled_df.agg(checksum).first() == broadcast_df.agg(checksum).first()


def test_submission_is_sorted_by_id_and_not_replaced_by_incomplete_output(
    spark, tmp_path
):
    sorted_ids = sorted((i * 7919) % 1000 - 500 for i in range(400))
    output_dir = str(tmp_path)
    sessions_df = spark.range(400).select(
        (F.col("id") * 7919 % 1000 - 500).alias("session_id")
    )
    scored_df = sessions_df.withColumns(
        dict.fromkeys(PROBABILITY_COLUMNS, 1 / (sessions_df[0] + 3001))
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        submission_df = submission.write_submission(scored_df, sessions_df, output_dir)
    assert_rows_equal(
        submission_df,
        [(n, i, *[1 / (i + 3001)] * 5) for n, i in enumerate(sorted_ids, 1)],
    )

    with pytest.raises(ValueError, match="399 full records for 400 sessions"):
        submission.write_submission(
            scored_df.filter("session_id > -500"), sessions_df, output_dir
        )
    assert len(read_csv_parts(spark, output_dir)) == 401
    assert_rows_equal(
        submission.write_submission(
            scored_df.limit(0), sessions_df.limit(0), output_dir
        ),
        [],
    )
    assert len(read_csv_parts(spark, output_dir)) == 1
