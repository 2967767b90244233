"""Tests for training set preparation, using synthetic features."""

from unittest.mock import patch

from sessionlens.models import classifiers
from sessionlens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from sessionlens.runtime import materialize


def test_class_sizes_are_computed_without_extra_scan(spark):
    numeric_exprs = (f"double(id) AS {name}" for name in NUMERIC_FEATURES)
    categorical_exprs = (
        f"nullif(string(id % 3), '1') AS {name}" for name in CATEGORICAL_FEATURES
    )
    id_and_label_exprs = ("id AS session_id", "int(least(1 + id % 10, 4)) AS segment")
    examples_df = materialize(
        spark.range(0, 100, 1, 2).selectExpr(
            *id_and_label_exprs, *numeric_exprs, *categorical_exprs
        )
    )
    with patch.object(
        classifiers, "class_sizes", side_effect=AssertionError("a further pass")
    ):
        training_set = classifiers.TrainingSet.of(examples_df)
    assert training_set.class_sizes == {1: 10, 2: 10, 3: 10, 4: 70, 5: 0}
