"""Array representation of the trees of a fitted gradient-boosted classifier.

MLlib only scores with the full ensemble. Learning curves need the score after each tree, and
feature attributions need the branches a row does not follow, so both use this representation.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")

# MLlib's probability is the logistic function of twice the weighted sum of its trees.
_LOG_ODDS_PER_UNIT = 2.0


@dataclass(eq=False)
class Node:
    """A tree node during training: the mean, weight and count of its rows, and optional split."""

    value: float = 0.0
    weight: float = 0.0
    n_rows: float = 0.0
    feature: int = 0
    threshold: float = 0.0
    gain: float = 0.0
    children: tuple["Node", ...] = ()

    def numbered(self) -> dict["Node", int]:
        """Map this node and its descendants to their pre-order indices."""
        nodes = [self, *(node for child in self.children for node in child.numbered())]
        return {node: index for index, node in enumerate(nodes)}


@dataclass(frozen=True)
class Tree:
    """Node arrays in pre-order. A leaf is its own child, and its ``value`` is in log-odds."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def leaf_of(self, inputs: np.ndarray, node: int = 0) -> np.ndarray:
        """Return the leaf reached from ``node`` by each column of a features-by-rows matrix."""
        index_type = np.min_scalar_type(len(self.left)).type
        # Comparing integer bins directly is several times faster than casting them to doubles.
        is_integer = inputs.dtype.kind == "i"
        thresholds = (
            np.floor(self.threshold).astype(int) if is_integer else self.threshold
        ).tolist()
        leaves = self._descend(inputs, node, thresholds, index_type)
        return leaves if leaves.ndim else np.full(inputs.shape[1], leaves)

    def _descend(
        self, inputs: np.ndarray, node: int, thresholds: list, index_type: type
    ) -> np.ndarray:
        if self.left[node] == node:
            return index_type(node)
        left = self._descend(inputs, self.left[node], thresholds, index_type)
        right = self._descend(inputs, self.right[node], thresholds, index_type)
        return left + (right - left) * (
            inputs[self.feature[node]] > thresholds[node]
        ).view(np.uint8)

    def paths(self, prefix: tuple[int, ...] = (0,)) -> Iterator[tuple[int, ...]]:
        """Yield the node indices of each root-to-leaf path."""
        node = prefix[-1]
        if self.left[node] == node:
            yield prefix
        else:
            yield from self.paths((*prefix, self.left[node]))
            yield from self.paths((*prefix, self.right[node]))


def extract_trees(model: GBTClassificationModel) -> list[Tree]:
    """Extract the trees of a model with continuous features. Leaf values sum to its log-odds."""
    return _parse_trees(model.toDebugString, model.treeWeights)


def flatten_tree(root: Node, weight: float) -> Tree:
    """Convert a regression tree to arrays, scaling its leaves by its ensemble ``weight``."""
    indices = root.numbered()
    scale = _LOG_ODDS_PER_UNIT * weight
    nodes = (
        (
            (node.feature, node.threshold, *map(indices.get, node.children), 0.0)
            if node.children
            else (0, 0.0, index, index, scale * node.value)
        )
        for node, index in indices.items()
    )
    return Tree(*map(np.array, zip(*nodes, strict=True)))


def _parse_trees(debug_string: str, weights: Sequence[float]) -> list[Tree]:
    parsed_nodes = (match.groups() for match in _NODE_PATTERN.finditer(debug_string))

    def parse_subtree(nodes: list[tuple], scale: float) -> int:
        feature, threshold, prediction = next(parsed_nodes)
        index = len(nodes)
        nodes.append((0, 0.0, index, index, scale * float(prediction or 0)))
        if prediction is None:
            children = parse_subtree(nodes, scale), parse_subtree(nodes, scale)
            nodes[index] = (int(feature), float(threshold), *children, 0.0)
        return index

    trees = []
    for weight in weights:
        parse_subtree(nodes := [], _LOG_ODDS_PER_UNIT * weight)
        trees.append(Tree(*map(np.array, zip(*nodes, strict=True))))
    return trees
