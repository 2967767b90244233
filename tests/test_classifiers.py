"""Tests for the segment classifiers: holdout accuracy, persistence, learning curves and attributions."""

import random
from dataclasses import replace
from functools import cache, partial
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from sessionlens.models import store
from sessionlens.models.binning import compute_bin_edges, apply_bins
from sessionlens.models.classifiers import BOOSTING, SegmentClassifiers, TrainingSet
from sessionlens.models.encoding import MODEL_INPUTS, model_input
from sessionlens.operators import lookup
from sessionlens.operators.features import FeatureBuilder
from sessionlens.operators.imputation import fit_modes, mode_lookup
from sessionlens.operators.lookup import BROADCAST_SETTING
from sessionlens.plans import training
from sessionlens.plans.scoring import run_scoring
from sessionlens.queries.baseline import BASELINE_JOB_SQL, segment_prior
from sessionlens.queries.features import training_funnel
from sessionlens.runtime import create_literal_df, map_concurrently, session_settings
from sessionlens.schemas import SEGMENTS, SETTLEMENTS_SCHEMA, probability_column
from sessionlens.sources.tables import read_input
from sessionlens.streaming.jobs import start_model_scoring
from tests import brute_force, made_up
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.faults import InjectedFailure, fail_at_call

# Three trees per segment are enough for integration tests. Accuracy is checked with the full settings.
FAST_BOOSTING_PARAMS = {
    segment: replace(boosting, rounds=3) for segment, boosting in BOOSTING.items()
}


@pytest.fixture(scope="module")
def prepared(spark, small_dir):
    return training.prepare_full_training_set(spark, small_dir)


@pytest.fixture(scope="module")
def scorer(prepared):
    builder, examples = prepared
    return store.Scorer(builder, SegmentClassifiers.fit(examples, FAST_BOOSTING_PARAMS))


@pytest.fixture(scope="module")
def held_out(spark, small_dir):
    return read_input(spark, small_dir, "holdout_sessions").where(
        "segment BETWEEN 1 AND 5"
    )


def segment_aucs(scored_df) -> list[float]:
    scores_pdf = scored_df.where("segment BETWEEN 1 AND 5").toPandas()
    return [
        brute_force.auc(scores_pdf.segment == s, scores_pdf[probability_column(s)])
        for s in SEGMENTS
    ]


def make_examples(spark, *overrides):
    sessions_df = made_up.make_df(spark, made_up.sessions(*overrides))
    return FeatureBuilder.of(
        fit_modes([sessions_df]), made_up.make_df(spark, [], SETTLEMENTS_SCHEMA)
    ).examples(sessions_df)


def test_classifier_is_independent_of_partitioning(spark, medium_dir):
    builder, examples = training.prepare_full_training_set(spark, medium_dir)
    holdout_df = builder.features(read_input(spark, medium_dir, "holdout_sessions"))

    def fit_and_score(n_partitions):
        repartitioned = replace(
            examples, encoded=examples.encoded.repartition(n_partitions)
        )
        models = {3: repartitioned.fit(3, replace(BOOSTING[3], rounds=10))}
        return SegmentClassifiers(examples.encoder, models).score(holdout_df).toArrow()

    single_partition_scores, *other_scores = map_concurrently(
        spark, fit_and_score, (1, 3, 8)
    )
    for scores in other_scores:
        assert_rows_equal(scores, to_sorted_rows(single_partition_scores))


def test_binning_preserves_order_of_extreme_values_and_separates_nulls(spark):
    sorted_values = [-1e300, -10.0, 0.0, 1e29, 9e37, 2e38, 1e39, float("inf")]
    df = create_literal_df(
        spark, enumerate([None, float("nan"), *sorted_values]), "place int, x double"
    )
    edges = compute_bin_edges(df.where("place != 2"), ["x"], F.lit(1))["x",]
    assert_rows_equal(
        apply_bins(df, {"x": edges}), enumerate([1, 1, 2, 2, 3, 4, 5, 6, 7, 8])
    )


def test_rare_flags_and_rare_nulls_get_separate_bins(spark):
    df = spark.range(100_000).selectExpr(
        "int(id < 5) AS flag", "if(id < 5, NULL, 0) AS gap"
    )
    edges = {
        name: column_edges
        for (name,), column_edges in compute_bin_edges(df, df.columns, F.lit(1)).items()
    }
    assert_rows_equal(
        apply_bins(df, edges).groupBy("flag", "gap").count(),
        [(2, 1, 5), (1, 2, 99_995)],
    )


def test_edge_case_scores_are_unchanged_after_save_and_load(
    spark, scorer, small_dir, odd_dir, tmp_path
):
    edge_case_df = read_input(spark, odd_dir, "test_sessions")
    huge_osv_df = edge_case_df.withColumn("osv", F.repeat(F.lit("9"), 400))
    scores = to_sorted_rows(scorer.score(edge_case_df.union(huge_osv_df)))
    assert len(scores) == 2 * edge_case_df.count() and all(
        0 < p < 1 for row in scores for p in row[1:]
    )

    modes_df = scorer.builder.modes.table
    store.save_version(modes_df, scorer.classifiers, str(tmp_path), "v2.0")
    with fail_at_call(SegmentClassifiers, "save"), pytest.raises(InjectedFailure):
        store.save_version(modes_df.limit(0), scorer.classifiers, str(tmp_path), "v2.0")
    settlements_df = read_input(spark, small_dir, "settlements")
    reloaded = store.Scorer.load(str(tmp_path), "v2.0", settlements_df)
    assert (
        to_sorted_rows(reloaded.score(huge_osv_df.union(edge_case_df).repartition(3)))
        == scores
    )
    with pytest.raises(FileNotFoundError, match="v3"):
        store.Scorer.load(str(tmp_path), "v3", settlements_df)


def test_scores_are_unchanged_when_app_tables_are_too_large_to_broadcast(
    spark, scorer, held_out
):
    # The settlements table does not grow with the session log, so it stays below the broadcast threshold.
    builder = replace(scorer.builder, places=replace(scorer.builder.places, n_bytes=0))
    with session_settings(spark, {BROADCAST_SETTING: "20000"}):
        assert not (
            scorer.classifiers.encoder.lookups["bundle"].is_small
            or builder.modes.is_small
        )
        rate_tables = scorer.classifiers.encoder.lookups.values()
        n_large_rate_tables = sum(not table.is_small for table in rate_tables)
        all_shuffled_df = scorer.score(held_out)
        with patch.object(
            lookup, "materialize", side_effect=lookup.materialize
        ) as materialize_spy:
            shuffled_df = replace(scorer, builder=builder).score(held_out)
    assert not any(call.args[0].inputFiles() for call in materialize_spy.call_args_list)
    plan = shuffled_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("FileScan") == 1
        and plan.count("SortMergeJoin") == n_large_rate_tables
    )
    assert not held_out.where("bundle IS NULL").isEmpty()
    assert (
        to_sorted_rows(shuffled_df)
        == to_sorted_rows(all_shuffled_df)
        == to_sorted_rows(scorer.score(held_out))
    )


@pytest.mark.usefixtures("many_tasks")
def test_new_hot_app_at_scoring_time_does_not_skew_partitions(spark, scorer, held_out):
    columns = {name: F.lit(value) for name, value in made_up.DEFAULT_SESSION.items()}
    skewed_bundle = F.expr(
        "if(session_id >= 40000, 'overnight.hit', concat('app', session_id))"
    )
    sessions_df = (
        spark.range(0, 60_000, 1, 6)
        .toDF("session_id")
        .withColumns(columns | {"bundle": skewed_bundle})
    )
    # Broadcast the other lookups so that only the app tables use a shuffle join.
    encoder = scorer.classifiers.encoder
    mark_small = partial(replace, n_bytes=0)
    rate_lookups = {name: mark_small(table) for name, table in encoder.lookups.items()}
    rate_lookups["bundle"] = encoder.lookups["bundle"]
    shuffle_scorer = store.Scorer(
        replace(scorer.builder, places=mark_small(scorer.builder.places)),
        replace(scorer.classifiers, encoder=replace(encoder, lookups=rate_lookups)),
    )
    with session_settings(spark, {BROADCAST_SETTING: "20000"}):
        scored_df = shuffle_scorer.score(sessions_df)
    partition_sizes = [
        n for _, n in scored_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 32
        and sum(partition_sizes) == 60_000
        and max(partition_sizes) < 2 * np.mean(partition_sizes)
    )
    assert scored_df.columns == scorer.score(held_out).columns


@pytest.mark.parametrize("n_copies", [1, 5])
def test_scoring_deduplicates_inputs_only_when_worthwhile(scorer, held_out, n_copies):
    sessions_df = held_out.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(n_copies)))
    )
    scored_df = scorer.score(sessions_df, repeats_once=True)
    assert ("Join" in scored_df._jdf.queryExecution().executedPlan().toString()) == (
        n_copies > 1
    )
    assert to_sorted_rows(scored_df) == to_sorted_rows(scorer.score(sessions_df))


def test_apps_missing_from_mode_table_keep_their_rates(spark, scorer, held_out):
    modes = mode_lookup(fit_modes([held_out.where("session_id % 2 = 0")]))
    scorer = replace(
        scorer, builder=replace(scorer.builder, modes=replace(modes, n_bytes=20001))
    )
    with session_settings(spark, {BROADCAST_SETTING: "20000"}):
        single_join_df = scorer.score(held_out)
    assert to_sorted_rows(single_join_df) == to_sorted_rows(scorer.score(held_out))


def test_target_encoding_does_not_leak_own_label(spark):
    rng = random.Random(3)
    unique_app_sessions = (
        {"bundle": str(i), "segment": rng.choice([1, 2])} for i in range(600)
    )
    encoded_df = TrainingSet.of(make_examples(spark, *unique_app_sessions)).encoded
    bundle_rate = model_input(1)[MODEL_INPUTS.index("bundle")]
    assert encoded_df.agg(F.max(bundle_rate) - F.min(bundle_rate)).first()[0] < 1e-12


def test_training_without_labels_gives_null_aucs_and_scores_of_one_half(
    spark, tmp_path
):
    data_dir = made_up.write_tables(tmp_path / "in", test_sessions=made_up.sessions({}))
    output_dir = str(tmp_path / "out")
    report = training.run_training(
        spark, data_dir, output_dir, "v1", boosting=FAST_BOOSTING_PARAMS
    )
    assert [row[3:] for row in to_sorted_rows(report)] == [
        (0, 0, 0, None, None, None, None)
    ] * 5
    assert_rows_equal(
        run_scoring(spark, data_dir, output_dir, "v1", output_dir), [(1, *[0.5] * 5)]
    )
