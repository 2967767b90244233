"""Tests for single-pass value counts across all features, using synthetic data."""

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.labels import count_by_segment
from sessionlens.models.binning import compute_bin_edges
from sessionlens.models.encoding import fit_encoder
from sessionlens.models.value_counts import value_counts
from sessionlens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from sessionlens.operators.lookup import KEY_WEIGHT
from sessionlens.runtime import materialize
from tests.compare import to_sorted_rows


@pytest.fixture(scope="module")
def examples(spark):
    edge_case_col, null_col, integer_col, *other_cols = NUMERIC_FEATURES
    column_exprs = (
        "nullif(id % 290, 7) AS session_id",
        "int(nullif(id % 8, 0)) AS segment",
        f"double(array('nan', 'inf', '-inf', null, '0', '-2.5', '1e308')[id % 7]) AS {edge_case_col}",
        f"double(null) AS {null_col}",
        f"nullif(id * id, 4) AS {integer_col}",
        *(
            f"(id % {2 + 9 * index} - 5) / 3 AS {name}"
            for index, name in enumerate(other_cols)
        ),
        *(
            f"nullif(string(id % {2 + index}), '1') AS {name}"
            for index, name in enumerate(CATEGORICAL_FEATURES)
        ),
    )
    return materialize(spark.range(0, 300, 1, 2).selectExpr(*column_exprs))


def test_categories_are_counted_by_fold_and_segment(examples):
    fold = F.pmod(F.xxhash64("session_id"), F.lit(5))
    expected_df = (
        examples.withColumn("part", fold)
        .unpivot(
            ["segment", "part"], list(CATEGORICAL_FEATURES), "column_name", "value"
        )
        .groupBy("column_name", F.xxhash64("value").alias("key"), "part")
        .agg(*count_by_segment(), F.count("*").alias(KEY_WEIGHT))
    )
    counts_df, _ = value_counts(examples, fold)
    assert to_sorted_rows(counts_df.select(*expected_df.columns)) == to_sorted_rows(
        expected_df
    )


def test_fit_encoder_computes_bin_edges_from_all_examples_in_one_pass(spark, examples):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    encoder, _ = fit_encoder(examples.mapInArrow(count_rows, examples.schema))
    expected_edges = compute_bin_edges(examples, NUMERIC_FEATURES, F.lit(1))
    assert encoder.summary.edges == {
        name: expected_edges[name,] for name in NUMERIC_FEATURES
    }
    assert rows_read.value == 300
