"""MLlib-compatible gradient-boosted trees with logistic loss, fitted on Spark-aggregated histograms.

Splits and leaf values follow ``GBTClassifier``, and the result is a ``GBTClassificationModel``. Each
tree level takes a single pass over packed blocks and uses histogram subtraction: only the smaller
child of each split is aggregated, and its sibling is derived from the parent. Ties between splits
are broken by the lowest feature index, then the lowest threshold.
"""

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession

from sessionlens.models.encoding import MODEL_INPUTS
from sessionlens.models.example_blocks import ExampleBlocks
from sessionlens.models.trees import Node, flatten_tree
from sessionlens.runtime import create_literal_df, new_work_dir, run_steps_concurrently

# A variance reduction below this threshold is only floating-point noise.
_MIN_SPLIT_GAIN = 1e-24

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int,"
    " leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one classifier. A depth of five allows 32 leaves per tree."""

    learning_rate: float
    rounds: int
    depth: int = 5
    min_leaf_size: int = 20
    seed: int = 27

    def tree_settings(self) -> dict[str, int]:
        """Return the params shared by MLlib's GBT and decision tree models."""
        size_params = {
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf_size,
        }
        return {**size_params, "seed": self.seed}

    def tree_weight(self, index: int) -> float:
        """Return 1.0 for the first tree and the learning rate for later trees."""
        return float(self.learning_rate) if index else 1.0


def fit_regression_tree(
    blocks: ExampleBlocks,
    n_rows: int,
    boosting: BoostingParams,
    class_weights: Sequence[float] = (1.0, 1.0),
    is_first: bool = False,
) -> Node:
    """Fit a regression tree to the pseudo-residuals, using (negative, positive) ``class_weights``.

    A model's first tree is fitted to the labels -1 and 1, which equal half their pseudo-residuals.
    """
    quantization_step = 2.0 ** ((4 * n_rows).bit_length() - 53)
    weights = np.array(class_weights)[:, None, None]

    def compute_weighted_stats(
        histogram: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total, weight = (
            (part * weights).sum(axis=0) for part in (histogram.real, histogram.imag)
        )
        mean = np.divide(total, weight, out=np.zeros_like(total), where=weight > 0)
        return mean / 2 if is_first else mean, weight, histogram.imag.sum(axis=0)

    def try_split(node: Node, histogram: np.ndarray) -> bool:
        cumulative = histogram.cumsum(axis=2)
        child_stats = compute_weighted_stats(cumulative), compute_weighted_stats(
            cumulative[:, :, -1:] - cumulative
        )
        (left_mean, left_weight, n_left), (right_mean, right_weight, n_right) = (
            child_stats
        )
        gains = left_weight * right_weight * (left_mean - right_mean) ** 2
        gains[np.minimum(n_left, n_right) < boosting.min_leaf_size] = 0
        feature, split_bin = best_split = np.unravel_index(gains.argmax(), gains.shape)
        if gains[best_split] <= _MIN_SPLIT_GAIN * node.weight**2:
            return False
        next_bin_offset = 1 + is_populated[feature, split_bin + 1 :].argmax()
        node.feature, node.gain = int(feature), float(
            gains[best_split] / node.weight**2
        )
        node.threshold = float(blocks.lows[feature] + split_bin + next_bin_offset / 2)
        node.children = tuple(
            Node(*(float(stat[best_split]) for stat in stats)) for stats in child_stats
        )
        return True

    (root_hist,) = blocks.histograms(flatten_tree(Node(), 0), [0], quantization_step)
    is_populated = root_hist.imag.any(axis=0)
    root = Node(
        *(
            float(stat[0, 0])
            for stat in compute_weighted_stats(root_hist.sum(axis=2, keepdims=True))
        )
    )
    frontier = {root: root_hist}
    for depth in range(1, boosting.depth + 1):
        parents = {
            node: histogram
            for node, histogram in frontier.items()
            if try_split(node, histogram)
        }
        if not parents or depth == boosting.depth:
            break
        siblings = [
            sorted(node.children, key=lambda child: child.n_rows) for node in parents
        ]
        node_ids = root.numbered()
        small_hists = blocks.histograms(
            flatten_tree(root, 0),
            [node_ids[small] for small, _ in siblings],
            quantization_step,
        )
        frontier = {}
        for (small, large), parent_hist, small_hist in zip(
            siblings, parents.values(), small_hists, strict=True
        ):
            frontier |= {small: small_hist, large: parent_hist - small_hist}
    return root


def to_mllib_model(
    spark: SparkSession, roots: Sequence[Node], boosting: BoostingParams
) -> GBTClassificationModel:
    """Convert the trees to a JVM-backed model by writing and loading MLlib's persistence format."""
    model_dir = new_work_dir(spark, "trees")

    def build_metadata(class_name: str, params: dict, **extra_metadata: int) -> str:
        metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": f"{class_name.split('.')[-1]}_{uuid.uuid4().hex[:12]}",
            "paramMap": {"impurity": "variance", **boosting.tree_settings(), **params},
            "defaultParamMap": {},
        }
        return json.dumps(
            {**metadata, "numFeatures": len(MODEL_INPUTS), **extra_metadata}
        )

    def write_rows(
        name: str, rows: Sequence[tuple], schema: str, file_format: str = "parquet"
    ) -> None:
        create_literal_df(spark, rows, schema).coalesce(1).write.save(
            f"{model_dir}/{name}", file_format
        )

    params = {"maxIter": boosting.rounds, "stepSize": float(boosting.learning_rate)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, numTrees=len(roots)
    )
    tree_rows = [
        (
            index,
            build_metadata("regression.DecisionTreeRegressionModel", {}),
            boosting.tree_weight(index),
        )
        for index in range(len(roots))
    ]
    node_rows = [
        (index, node)
        for index, root in enumerate(roots)
        for node in _to_mllib_nodes(root)
    ]
    run_steps_concurrently(
        spark,
        lambda: write_rows("metadata", [(model_metadata,)], "value string", "text"),
        lambda: write_rows("treesMetadata", tree_rows, _TREES_SCHEMA),
        lambda: write_rows("data", node_rows, _NODES_SCHEMA),
    )
    return GBTClassificationModel.load(model_dir)


def _to_mllib_nodes(root: Node) -> list[tuple]:
    """Convert a tree to MLlib node rows. A node's impurity is the variance its subtree explains."""
    node_ids, rows = root.numbered(), []
    for node, node_id in node_ids.items():
        explained_sum_sq = sum(
            subtree_node.gain * subtree_node.weight for subtree_node in node.numbered()
        )
        weighted_sum = node.weight * node.value
        impurity_stats = [
            node.weight,
            weighted_sum,
            weighted_sum * node.value + explained_sum_sq,
        ]
        split_fields = (-1.0, -1, -1, (-1, [], -1))
        if node.children:
            split = (node.feature, [node.threshold], -1)
            split_fields = (node.gain, *map(node_ids.get, node.children), split)
        impurity = explained_sum_sq / (node.weight or 1)
        rows.append(
            (
                node_id,
                node.value,
                impurity,
                impurity_stats,
                int(node.n_rows),
                *split_fields,
            )
        )
    return rows
