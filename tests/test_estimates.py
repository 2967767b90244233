"""Tests that sketch-based profiles match exact results within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from sessionlens.queries import audience, profiling
from sessionlens.queries.features import tagged_sessions_sql
from sessionlens.schemas import TEXT_COLUMNS
from tests.compare import to_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_uppercase_values(data_dir: str, column: str) -> list[str]:
    values = run_sql(f"SELECT {column} FROM train_sessions", data_dir)[
        column
    ].drop_null()
    return [value.upper() for value in values.to_pylist()]


def test_approx_cardinalities_are_within_error_bounds(spark, data_dir):
    rows = to_sorted_rows(profiling.approx_cardinalities(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(TEXT_COLUMNS)
    for column, n_values, estimate in rows:
        values = read_uppercase_values(data_dir, column)
        assert n_values == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.03)


def assert_heavy_hitters(reported: list[tuple], exact_counts: Counter):
    total = exact_counts.total()
    assert {name for name, n in exact_counts.items() if n >= 0.005 * total} <= {
        r[0] for r in reported
    }
    for name, estimate, n_rows in reported:
        assert n_rows == total and exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_approx_frequent_bundles_are_within_error_bounds(spark, data_dir):
    reported = to_sorted_rows(profiling.approx_frequent_bundles(spark, data_dir))
    assert_heavy_hitters(reported, Counter(read_uppercase_values(data_dir, "bundle")))


@pytest.mark.parametrize(
    "query",
    [
        profiling.approx_cardinalities,
        profiling.approx_frequent_bundles,
        audience.approx_feature_quantiles,
    ],
)
def test_sketches_preserve_scan_parallelism_and_merge_in_two_stages(
    spark, small_dir, query
):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan and plan.count("- Exchange") == 2


def test_approx_deciles_are_within_error_bounds(spark, data_dir):
    exact_table = run_sql(
        f"""
        SELECT segment, feature, list(value)
        FROM (
          SELECT segment, population::DOUBLE AS population, children::DOUBLE AS children,
                 if(os_ = 'ANDROID' AND osv_num <> -10, osv_num, NULL) AS android_version,
                 if(os_ = 'IOS' AND osv_num <> -10, osv_num, NULL) AS ios_version
          FROM ({tagged_sessions_sql("train_sessions")}) WHERE segment BETWEEN 1 AND 5
        )
        UNPIVOT (value FOR feature IN (population, children, android_version, ios_version))
        GROUP BY ALL
        """,
        data_dir,
    )
    values_by_group = {
        (segment, feature): np.array(values)
        for segment, feature, values in to_sorted_rows(exact_table)
    }
    rows = to_sorted_rows(audience.approx_feature_quantiles(spark, data_dir))
    expected_keys = [
        (*key, decile) for key in sorted(values_by_group) for decile in range(1, 10)
    ]
    assert sorted(row[:3] for row in rows) == expected_keys
    for segment, feature, decile, n_values, estimate in rows:
        group = values_by_group[segment, feature]
        assert n_values == len(group) and estimate in group
        assert (
            np.mean(group < estimate) - 0.01
            <= decile / 10
            <= np.mean(group <= estimate) + 0.01
        )
