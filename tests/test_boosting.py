"""Test histogram-based gradient boosting against MLlib on synthetic binned features."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from sessionlens.models import example_blocks
from sessionlens.models.classifiers import BoostingParams
from sessionlens.models.encoding import model_input
from sessionlens.models.trees import extract_trees
from tests.binned_examples import make_binned_examples
from tests.work import capture_job_metrics


@pytest.mark.parametrize("balanced", [False, True])
def test_trees_match_mllib_without_per_level_shuffle(spark, balanced):
    training_set = make_binned_examples(spark)
    params = BoostingParams(0.3, 5, depth=3)
    with capture_job_metrics(spark) as metrics:
        model = training_set.fit(1, params, balanced)
    assert metrics["shuffleWriteRecords"] < 5

    positive_weight, negative_weight = (
        training_set.balanced_weights(1) if balanced else (1.0, 1.0)
    )
    train_df = training_set.encoded.select(
        array_to_vector(model_input(1)).alias("features"),
        F.expr("double(segment = 1)").alias("label"),
        F.when(F.col("segment") == 1, positive_weight)
        .otherwise(negative_weight)
        .alias("weight"),
    )
    mllib_params = {
        "maxIter": 5,
        "stepSize": 0.3,
        "maxBins": 99,
        **params.tree_settings(),
    }
    mllib_model = GBTClassifier(weightCol="weight", **mllib_params).fit(train_df)
    for tree, mllib_tree in zip(
        extract_trees(model), extract_trees(mllib_model), strict=True
    ):
        assert tree.value == pytest.approx(mllib_tree.value, abs=1e-9)
    score_dfs = (
        m.transform(train_df).select(vector_to_array("probability"))
        for m in (model, mllib_model)
    )
    assert np.allclose(*(np.array(df.collect()) for df in score_dfs), rtol=0, atol=1e-9)


def test_model_is_independent_of_task_count_and_checkpointing(spark, monkeypatch):
    training_set = make_binned_examples(spark)
    params = BoostingParams(0.3, 4, depth=2)
    expected_dump = training_set.fit(1, params).toDebugString.splitlines()[1:]
    monkeypatch.setattr(example_blocks, "_TREES_PER_STORE", 1)
    monkeypatch.setattr(example_blocks, "_STORES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(example_blocks, "_MOST_DIRECT_RESULTS", 2)
    assert (
        replace(training_set, n_tasks=3).fit(1, params).toDebugString.splitlines()[1:]
        == expected_dump
    )


def test_early_stopping_evaluates_validation_loss_every_few_trees(spark):
    training_set = make_binned_examples(spark)
    params = BoostingParams(0.3, 20, depth=1)
    with patch.object(example_blocks.ExampleBlocks, "loss", side_effect=[0.9, 0.9]):
        early_stopped_trees = extract_trees(
            training_set.fit(1, params, held_out=training_set.encoded)
        )
    expected_trees = extract_trees(training_set.fit(1, replace(params, rounds=6)))
    assert [list(tree.value) for tree in early_stopped_trees] == [
        list(tree.value) for tree in expected_trees
    ]
