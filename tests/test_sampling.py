"""Tests for samples, splits and folds: exact sizes, uniformity and independence of partitioning."""

from collections import Counter
from math import sqrt

import pytest
from pyspark.sql import functions as F

from sessionlens.operators import sampling
from sessionlens.queries import sampling as queries
from sessionlens.queries.cleaning import CLEAN_SNAPSHOT_SQL
from sessionlens.schemas import SEGMENTS
from tests.compare import to_sorted_rows, run_sql

SEGMENT_SIZES = {1: 1, 2: 3, 3: 7, 4: 1000, 5: 2002, 6: 5, None: 5}


@pytest.fixture(scope="module")
def log(spark):
    labels = [label for label, size in SEGMENT_SIZES.items() for _ in range(size)]
    rows = [(2**40 * i - 7, label) for i, label in enumerate(labels)]
    return spark.createDataFrame(rows, "session_id bigint, segment int").cache()


def assert_proportional(sample: list[tuple], population: list[tuple], fraction: float):
    assert len(set(sample)) == len(sample) and set(sample) <= set(population)
    median_id = sorted(row[0] for row in population)[len(population) // 2]
    for group_key in (lambda row: row[1], lambda row: row[0] < median_id):
        sample_counts = Counter(map(group_key, sample))
        for value, size in Counter(map(group_key, population)).items():
            assert abs(sample_counts[value] - fraction * size) <= 3 + 5 * sqrt(
                fraction * size
            )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.sample_fraction(df, 0.3, seed),
        lambda df, seed: sampling.sample_n(df, 500, seed),
        lambda df, seed: sampling.stratified_split(df, seed=seed),
        lambda df, seed: sampling.assign_stratified_folds(df, seed=seed),
    ],
    ids=["fraction", "size", "split", "folds"],
)
def test_result_depends_on_seed_but_not_on_partitioning(log, draw):
    baseline_rows = to_sorted_rows(draw(log, 1))
    assert baseline_rows == to_sorted_rows(
        draw(log.orderBy(F.desc("session_id")).repartition(3), 1)
    )
    assert baseline_rows != to_sorted_rows(draw(log, 2))


def test_sample_fraction_samples_every_group_proportionally(spark, medium_dir):
    population = to_sorted_rows(run_sql("FROM train_sessions", medium_dir))
    assert_proportional(
        to_sorted_rows(queries.sample_fraction(spark, medium_dir)), population, 0.05
    )


def test_sample_n_samples_cleaned_sessions_proportionally(spark, medium_dir):
    population = to_sorted_rows(run_sql(CLEAN_SNAPSHOT_SQL, medium_dir))
    sample = to_sorted_rows(queries.sample_n(spark, medium_dir, n=4000))
    assert len(sample) == 4000
    assert_proportional(sample, population, 4000 / len(population))


@pytest.mark.parametrize("n", [0, 1, 123_456, 299_999, 300_000, 1_000_000])
@pytest.mark.parametrize("max_ranked", [3, sampling.MAX_RANKED_ROWS])
def test_sample_n_matches_global_sort_and_limit(spark, monkeypatch, n, max_ranked):
    monkeypatch.setattr(sampling, "MAX_RANKED_ROWS", max_ranked)
    df = spark.range(300_000).toDF("session_id")
    expected_df = df.orderBy(sampling.draw("size", 3)).limit(n)
    checksum_aggs = F.count("*"), F.bit_xor(F.xxhash64("session_id"))
    assert (
        sampling.sample_n(df, n, 3).agg(*checksum_aggs).first()
        == expected_df.agg(*checksum_aggs).first()
    )


def test_stratified_split_holds_out_rounded_20_percent_per_segment(log):
    sizes = Counter(row[1:] for row in to_sorted_rows(sampling.stratified_split(log)))
    assert [sizes[s, "valid"] for s in SEGMENTS] == [0, 1, 1, 200, 400]
    assert [sizes[s, "train"] for s in SEGMENTS] == [1, 2, 6, 800, 1602]
    assert sizes.total() == 3013


@pytest.mark.parametrize("n_folds", [3, 4])
def test_stratified_folds_are_balanced_in_both_classes_of_every_target(log, n_folds):
    rows = to_sorted_rows(sampling.assign_stratified_folds(log, n_folds))
    assert len(rows) == 3013
    for segment in SEGMENTS:
        for is_positive in (True, False):
            sizes = Counter(
                row[1 + segment] for row in rows if (row[1] == segment) == is_positive
            )
            assert set(sizes) <= set(range(n_folds))
            assert (
                max(sizes.values()) - min(sizes[fold] for fold in range(n_folds)) <= 1
            )


def test_shared_folds_are_balanced_in_every_segment(log):
    sizes = Counter(
        row[1:] for row in to_sorted_rows(sampling.assign_shared_folds(log))
    )
    for segment in SEGMENTS:
        assert all(
            abs(sizes[segment, f] - SEGMENT_SIZES[segment] / 3) < 1 for f in range(3)
        )


def test_split_and_folds_are_uncorrelated_with_row_order(spark, medium_dir):
    split_df = queries.stratified_split(spark, medium_dir)
    assert (
        abs(split_df.selectExpr("corr(session_id, int(split = 'valid'))").first()[0])
        < 0.03
    )
    folds = [
        row[2]
        for row in sorted(to_sorted_rows(queries.stratified_folds(spark, medium_dir)))
    ]
    adjacent_match_rate = sum(
        a == b for a, b in zip(folds, folds[1:], strict=False)
    ) / len(folds)
    assert adjacent_match_rate == pytest.approx(1 / 3, abs=0.02)


@pytest.mark.parametrize(
    "query",
    [
        queries.sample_fraction,
        queries.sample_n,
        queries.stratified_split,
        queries.stratified_folds,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_rejects_invalid_sizes(log):
    for sampler, size in [
        (sampling.sample_fraction, 1.5),
        (sampling.sample_n, -1),
        (sampling.stratified_split, -0.1),
        (sampling.assign_stratified_folds, 1),
    ]:
        with pytest.raises(ValueError):
            sampler(log, size)
