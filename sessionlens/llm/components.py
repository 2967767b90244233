"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only the minimum neighbour of each node, which is aggregated map-side before the
shuffle, and a join that adaptive query execution splits for skewed, high-degree nodes. A node's
edges never have to be collected in a single task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.runtime import materialize

EDGE_SCHEMA = "high long, low long"

_MAX_EDGES_IN_MEMORY = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the minimum id in its component.

    The minimum node of each component is omitted. ``edges`` has two id columns, in either order,
    and may contain duplicates. Edges with a null endpoint are ignored. Each iteration is
    checkpointed to the shared working directory.
    """
    endpoints = [F.col(name).cast("long") for name in ("a", "b")]
    edges = edges.toDF("a", "b").filter(endpoints[0] != endpoints[1])
    edges = _contract_partitions(
        edges.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
    )
    while not _is_star_forest(edges):
        edges = _contract_partitions(_large_star(_small_star(edges)))
    return edges.toDF("node", "component_id")


def contract_to_stars(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract ``(2, n)`` edge arrays to fewer edges with the same connectivity, in bounded memory."""
    buffer = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for edges in edge_arrays:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= _MAX_EDGES_IN_MEMORY:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = buffer[:1], 0
    yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = parent != np.arange(len(ids))
    return pa.record_batch({"high": ids[is_leaf], "low": ids[parent[is_leaf]]})


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Contract edges within each partition, which saves iterations without an extra shuffle."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            np.stack([batch["high"], batch["low"]]) for batch in batches
        )

    return materialize(edges.distinct().mapInArrow(contract, EDGE_SCHEMA))


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Spark splits a skewed join only if both sides come straight from a shuffle, hence the hint.
    return (
        edges.groupBy("high")
        .agg(F.min("low"))
        .toDF(join_key, "least")
        .hint("rebalance")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_find_min_neighbours(edges, "high"), "high")
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    node_stats = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return node_stats.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
