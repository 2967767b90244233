"""Tests that histograms over joint codes match a row-by-row reference, using synthetic bins."""

import gc
from contextlib import closing
from unittest.mock import patch

import numpy as np
import pytest

from sessionlens.models import example_blocks, joint_codes, packed_rows
from sessionlens.models.encoding import MODEL_INPUTS, model_input
from sessionlens.models.trees import Node, flatten_tree
from sessionlens.operators.features import FEATURE_FAMILIES
from sessionlens.runtime import session_settings
from tests.binned_examples import make_binned_examples


def random_node(rng, inputs, depth: int) -> Node:
    feature = int(rng.integers(len(inputs)))
    children = tuple(
        random_node(rng, inputs, depth - 1) for _ in range(2 if depth else 0)
    )
    threshold = rng.choice(inputs[feature]) + 0.5
    return Node(rng.normal(), feature=feature, threshold=threshold, children=children)


@pytest.mark.parametrize("n_combinations", [500, 50_000])
def test_joint_codes_are_lossless_and_group_correlated_features(n_combinations):
    rng = np.random.default_rng(1)
    combinations = rng.integers(
        1, 66, (len(MODEL_INPUTS), n_combinations), dtype=np.int16
    )
    inputs = combinations[:, rng.integers(n_combinations, size=50_000)]
    encoded_groups = list(joint_codes.build_joint_codes(inputs.__getitem__))
    decoded = {
        feature: bins[codes]
        for codebook, codes in encoded_groups
        for feature, bins in codebook.items()
    }
    assert np.array_equal([decoded[feature] for feature in range(len(inputs))], inputs)
    assert sum(len(codebook) for codebook, _ in encoded_groups) == len(MODEL_INPUTS)
    assert (len(encoded_groups) == len(FEATURE_FAMILIES)) == (n_combinations == 500)


def test_deep_tree_histograms_over_multiple_chunks_match_reference(spark, monkeypatch):
    monkeypatch.setattr(packed_rows, "PACKET_ROWS", 400)
    monkeypatch.setattr(example_blocks, "_PACKETS_PER_RUN", 3)
    monkeypatch.setattr(example_blocks, "_BLOCK_ROWS", 250)
    training_set = make_binned_examples(spark)
    rng = np.random.default_rng(2)
    quantization_step = 2.0**-30
    inputs, segments = zip(
        *training_set.encoded.select(model_input(2), "segment").collect()
    )
    inputs, labels = np.array(inputs, int).T, (np.array(segments) == 2).astype(int)
    previous_tree, tree = (
        flatten_tree(random_node(rng, inputs, 7), 1.0) for _ in range(2)
    )
    leaves = [path[-1] for path in tree.paths()][20:]
    with (
        session_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
        ),
        closing(training_set.blocks(2, [previous_tree])) as blocks,
    ):
        histograms = blocks.histograms(tree, leaves, quantization_step)
        loss = blocks.loss()

    log_odds = previous_tree.value[previous_tree.leaf_of(inputs)]
    row_stats = (
        np.rint((labels - 1 / (1 + np.exp(-log_odds))) * 4 / quantization_step)
        * quantization_step
        + 1j
    )
    expected = np.zeros((len(tree.left), *histograms.shape[1:]), complex)
    for feature, bins in enumerate(inputs):
        np.add.at(
            expected,
            (tree.leaf_of(inputs), labels, feature, bins - bins.min()),
            row_stats,
        )
    assert histograms.any() and np.array_equal(histograms, expected[leaves])
    assert loss == pytest.approx(
        2 * np.logaddexp(0, (1 - 2 * labels) * log_odds).mean()
    )


def test_examples_are_packed_once_for_all_segments(spark):
    training_set = make_binned_examples(spark, 100)
    with patch.object(
        packed_rows, "materialize", side_effect=packed_rows.materialize
    ) as materialize_spy:
        training_set.per_segment(
            lambda segment: training_set.blocks(segment).close(), [1, 2, 3]
        )
    assert materialize_spy.call_count == 1


def test_joint_codes_allow_higher_cardinality_for_large_inputs():
    rng = np.random.default_rng(3)
    combinations = rng.integers(1, 66, (len(MODEL_INPUTS), 20_000), dtype=np.int16)
    combination_ids = rng.integers(20_000, size=1_000_000)
    encoded_groups = list(
        joint_codes.build_joint_codes(
            lambda feature: combinations[feature, combination_ids]
        )
    )
    assert len(encoded_groups) == len(FEATURE_FAMILIES)
    for codebook, codes in encoded_groups:
        for feature, bins in codebook.items():
            assert np.array_equal(bins[codes], combinations[feature, combination_ids])


def test_workers_freeze_gc_to_avoid_rescanning_modules_after_each_level(spark):
    original_total = example_blocks.ExampleBlocks._total
    gc_stats = []

    def count_gc_objects(histograms):
        list(histograms)
        yield len(gc.get_objects()), gc.get_freeze_count()

    def total_with_gc_stats(blocks, histograms_rdd):
        gc_stats.extend(histograms_rdd.mapPartitions(count_gc_objects).collect())
        return original_total(blocks, histograms_rdd)

    with (
        patch.object(example_blocks.ExampleBlocks, "_total", total_with_gc_stats),
        closing(make_binned_examples(spark, 100).blocks(1)) as blocks,
    ):
        blocks.histograms(flatten_tree(Node(), 0), [0], 2.0**-30)
    ((n_tracked, n_frozen),) = gc_stats
    assert n_tracked < n_frozen
