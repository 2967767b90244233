"""Tests for per-stage row counts, from a dedicated query and from observed metrics."""

import pytest

from sessionlens.operators.sampling import stratified_split
from sessionlens.plans.training import fit_feature_builder
from sessionlens.queries.features import FUNNEL_COUNTS_SQL, training_funnel
from sessionlens.sources.tables import read_input
from tests.compare import assert_matches_sql, to_sorted_rows


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_funnel_matches_reference_sql_and_training_example_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    funnel = training_funnel(spark, data_dir).toArrow()
    assert_matches_sql(funnel.drop_columns("n_fitted"), FUNNEL_COUNTS_SQL, data_dir)
    train_df = stratified_split(read_input(spark, data_dir, "train_sessions")).filter(
        "split = 'train'"
    )
    expected_df = (
        fit_feature_builder(spark, data_dir)
        .examples(train_df)
        .groupBy("segment")
        .count()
    )
    actual = {
        cohort: n
        for cohort, n in to_sorted_rows(funnel.select(["cohort", "n_fitted"]))
        if n
    }
    assert actual == {f"segment_{segment}": n for segment, n in expected_df.collect()}


def test_funnel_does_not_shuffle_derived_features(spark, odd_dir):
    plan = (
        training_funnel(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert "osv_num" in plan and "latitude_dd" not in plan[: plan.index("LogicalRDD")]
