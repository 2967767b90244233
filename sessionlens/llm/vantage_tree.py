"""A vantage-point tree (Yianilos, 1993) for batched maximum inner product search.

The inner product is not a metric, so each vector is mapped onto the unit sphere by adding one
coordinate (Bachrach et al., 2014). In that space, a larger inner product with a query corresponds
to a smaller distance, and the triangle inequality holds.
"""

import io
from dataclasses import dataclass

import numpy as np

from sessionlens.llm.ragged import concat_ranges

# Floating-point tolerances for distances and unit-vector inner products, so ties are not pruned.
_DISTANCE_TOLERANCE = 1e-6
_INNER_PRODUCT_TOLERANCE = 1e-12

_VANTAGE_CANDIDATES = 8
_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class VantageTree:
    """A complete binary tree whose vectors are ordered so each node covers a contiguous range.

    Node ``n`` has children ``2n`` (nearer half) and ``2n + 1`` (farther half). ``shells`` holds each
    child's minimum and maximum distance from the vantage point of ``n``.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int
    ) -> "VantageTree":
        """Build a tree of finite, non-zero vectors with at most ``max(leaf_size, 2)`` per leaf."""
        n_leaves = 1 << (-(-len(ids) // max(leaf_size, 2)) - 1).bit_length()
        points = _augment_to_unit_vectors(vectors)
        order = np.arange(len(ids))
        vantages = np.zeros((n_leaves, points.shape[1]))
        shells = np.zeros((2 * n_leaves, 2))

        def split_node(node: int, start: int, stop: int) -> None:
            if node >= n_leaves:
                return
            node_points = points[order[start:stop]]
            half = (stop - start) // 2
            candidates = node_points[:: -(-len(node_points) // _VANTAGE_CANDIDATES)]
            candidate_distances = _inner_product_to_distance(candidates @ node_points.T)
            vantage_index = np.argmax(candidate_distances.var(axis=1))
            distance_order = np.argsort(
                candidate_distances[vantage_index], kind="stable"
            )
            distances = candidate_distances[vantage_index, distance_order]
            order[start:stop], vantages[node] = (
                order[start:stop][distance_order],
                candidates[vantage_index],
            )
            shells[2 * node], shells[2 * node + 1] = (
                distances[[0, half - 1]],
                distances[[half, -1]],
            )
            split_node(2 * node, start, start + half)
            split_node(2 * node + 1, start + half, stop)

        split_node(1, 0, len(ids))
        return cls(ids[order], vectors[order], vantages, shells)

    @classmethod
    def from_bytes(cls, content: bytes) -> "VantageTree":
        """Deserialize a tree written by ``to_bytes``."""
        arrays = dict(np.load(io.BytesIO(content)))
        return cls(**arrays | {"vectors": arrays["vectors"].astype(np.float64)})

    def to_bytes(self) -> bytes:
        """Serialize the tree, storing vectors as float32 if the conversion is lossless."""
        with np.errstate(over="ignore"):
            vectors_f32 = self.vectors.astype(np.float32)
        vectors = (
            vectors_f32 if np.array_equal(vectors_f32, self.vectors) else self.vectors
        )
        np.savez(buffer := io.BytesIO(), **vars(self) | {"vectors": vectors})
        return buffer.getvalue()


class KnnSearch:
    """A batched tree search that tracks the top ``k`` neighbours of each query.

    A branch is pruned for a query if ``relaxation`` times its triangle-inequality lower bound
    exceeds the distance to the query's current ``k``-th nearest neighbour.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._ids = ids
        self._queries = queries
        self._relaxation = relaxation
        self._points = _augment_to_unit_vectors(tree.vectors)
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        self._units = np.pad(
            scaled / np.linalg.norm(scaled, axis=1)[:, None], ((0, 0), (0, 1))
        )
        self._found = np.full((len(ids), k), _SENTINEL_ID)
        self._scores, self._products = np.full((2, len(ids), k), -np.inf)
        self.n_compared = 0

        # Scan the leaf each query falls into first, to get an initial search radius.
        self._homes = self._home_leaves()
        all_queries = np.arange(len(ids))
        self._visit(1, 0, len(tree.ids), all_queries, bounds=None)
        self._visit(1, 0, len(tree.ids), all_queries, bounds=np.zeros(len(ids)))

    def neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, neighbour ids and inner products, nearest first for each query."""
        query_indices, ranks = np.nonzero(self._products > -np.inf)
        return (
            self._ids[query_indices],
            self._found[query_indices, ranks],
            self._scores[query_indices, ranks],
        )

    def _home_leaves(self) -> np.ndarray:
        tree = self._tree
        node = np.ones(len(self._ids), int)
        for _ in range(len(tree.vantages).bit_length() - 1):
            distance = _inner_product_to_distance(
                (self._units * tree.vantages[node]).sum(axis=1)
            )
            node = 2 * node + (distance > tree.shells[2 * node, 1])
        return node

    def _visit(
        self,
        node: int,
        start: int,
        stop: int,
        active_queries,
        bounds: np.ndarray | None,
    ) -> None:
        """Search a subtree: each query's own leaf if ``bounds`` is None, otherwise the other leaves."""
        if not len(active_queries):
            return
        if node >= len(self._tree.vantages):
            self._scan(
                start,
                stop,
                active_queries[
                    (self._homes[active_queries] == node) == (bounds is None)
                ],
            )
            return
        middle = (start + stop) // 2
        children = ((2 * node, start, middle), (2 * node + 1, middle, stop))
        if bounds is None:
            for child in children:
                self._visit(*child, active_queries, None)
            return
        distance = _inner_product_to_distance(
            self._units[active_queries] @ self._tree.vantages[node]
        )
        for child in children:
            inner, outer = self._tree.shells[child[0]]
            lower_bounds = np.maximum(
                bounds, np.maximum(inner - distance, distance - outer)
            )
            radius = _inner_product_to_distance(
                self._products[active_queries].min(axis=1)
            )
            should_visit = (
                lower_bounds - _DISTANCE_TOLERANCE
            ) * self._relaxation <= radius
            self._visit(
                *child, active_queries[should_visit], lower_bounds[should_visit]
            )

    def _scan(self, start: int, stop: int, active_queries: np.ndarray) -> None:
        k = self._found.shape[1]
        ids = self._tree.ids[start:stop]
        products = self._units[active_queries] @ self._points[start:stop].T
        self.n_compared += products.size
        products[self._ids[active_queries, None] == ids] = -np.inf
        thresholds = self._products[active_queries].min(axis=1)
        if len(ids) > k:
            is_unset = thresholds == -np.inf
            thresholds[is_unset] = np.partition(products[is_unset], -k, axis=1)[:, -k]
        row, column = np.nonzero(
            products > thresholds[:, None] - _INNER_PRODUCT_TOLERANCE
        )

        # Sum in a fixed order so identical vectors get identical scores regardless of position.
        query_indices = active_queries[row]
        scores = np.zeros(len(row))
        for query_coords, leaf_coords in zip(
            self._queries.T, self._tree.vectors[start:stop].T, strict=True
        ):
            scores += query_coords[query_indices] * leaf_coords[column]
        self._keep_best(query_indices, ids[column], scores, products[row, column])

    def _keep_best(self, query_indices: np.ndarray, *candidates: np.ndarray) -> None:
        k = self._found.shape[1]
        updated_queries = np.unique(query_indices)
        result_arrays = (self._found, self._scores, self._products)
        merged = [
            np.append(old[updated_queries], new)
            for old, new in zip(result_arrays, candidates, strict=True)
        ]
        query_indices = np.append(np.repeat(updated_queries, k), query_indices)
        order = np.lexsort((merged[0], -merged[1], query_indices))
        top_k = order[
            concat_ranges(
                np.searchsorted(query_indices[order], updated_queries),
                np.full(len(updated_queries), k),
            )
        ]
        for result_array, values in zip(result_arrays, merged, strict=True):
            result_array[updated_queries] = values[top_k].reshape(-1, k)


def _augment_to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Map ``vectors`` to unit vectors, preserving their inner product ranking for any query."""
    scaled = vectors / np.abs(vectors).max()
    squared_norms = np.square(scaled).sum(axis=1)
    return np.column_stack(
        [scaled, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())


def _inner_product_to_distance(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * products, 0))
