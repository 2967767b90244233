"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so shards stay balanced even if a third of the
vectors are identical. Each task searches one tree for one block of queries, and the top results are
merged across shards. Input DataFrames have the columns ``vec_id`` and ``embedding``.

Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or contains a null
or non-finite component. Duplicate ids are resolved by keeping the lexicographically smallest
vector. Only vectors of the same dimension are compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.blocks import count_blocks
from sessionlens.llm.vantage_tree import KnnSearch, VantageTree
from sessionlens.operators.ranking import top_k

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class NeighbourIndex:
    """A sharded index whose ``trees`` (width, shard, tree) can be persisted and reused."""

    trees: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_size: int = 16_384, leaf_size: int = 256
    ) -> "NeighbourIndex":
        """Build an index over all valid vectors."""

        def build_tree(shard: pa.Table) -> pa.Table:
            tree = VantageTree.build(*_extract_ids_and_vectors(shard), leaf_size)
            return shard.select(["width", "shard"])[:1].append_column(
                "tree", [[tree.to_bytes()]]
            )

        n_shards = count_blocks(vectors, F.lit(1), shard_size)
        trees = (
            _clean_vectors(vectors)
            .withColumn("shard", _hash_bucket(n_shards))
            .groupBy("width", "shard")
            .applyInArrow(build_tree, "width int, shard int, tree binary")
        )
        return cls(trees, n_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        relaxation: float = 1.0,
        block_size: int = 16_384,
    ) -> DataFrame:
        """Return the top ``k`` neighbours per query (``query_id``, ``rank``, ``vec_id``, ``score``).

        A query's own id is excluded. ``score`` is the double-precision inner product, ``rank``
        starts at 1, and ties go to the smaller id. With a ``relaxation`` of 1 the search is exact;
        larger values prune more branches and may miss neighbours (see ``compute_recall``). Only
        raise it for vectors of similar norm: one vector with a much larger norm makes all others
        in its shard equidistant from every query, and most neighbours are then missed.

        Each tree is replicated once per ``block_size`` queries, which does not affect the result.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and relaxation must be at least 1")

        def search_shard(trees: pa.Table, block: pa.Table) -> pa.Table:
            if not (len(trees) and len(block)):
                return _RESULT_SCHEMA.empty_table()
            tree = VantageTree.from_bytes(trees["tree"][0].as_py())
            batches = block.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
            searches = (
                KnnSearch(tree, *_extract_ids_and_vectors(pa.table(b)), k, relaxation)
                for b in batches
            )
            return pa.concat_tables(
                pa.table(list(s.neighbours()), schema=_RESULT_SCHEMA) for s in searches
            )

        n_blocks = count_blocks(queries, F.lit(1), block_size)
        group_keys = ("width", "shard", "block")
        trees = self.trees.withColumn("block", _explode_buckets(n_blocks))
        blocks = _clean_vectors(queries).withColumn("block", _hash_bucket(n_blocks))
        blocks = blocks.withColumn("shard", _explode_buckets(self.n_shards))
        candidates = (
            trees.groupBy(*group_keys)
            .cogroup(blocks.groupBy(*group_keys))
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        )
        ranked = top_k(candidates, k, [F.desc("score"), "vec_id"], within=["query_id"])
        return ranked.select(
            "query_id", F.col("position").alias("rank"), "vec_id", "score"
        )


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if ``exact`` is empty."""
    keys = ["query_id", "vec_id"]
    hits = exact.select(*keys).join(
        retrieved.select(*keys, F.lit(1).alias("hit")), keys, "left"
    )
    ((n_hits, n_exact),) = hits.agg(F.count("hit"), F.count("*")).collect()
    return n_hits / n_exact if n_exact else 1.0


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by id and dimension, so no id can skew a shard."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return (
        vectors.filter(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.size("embedding").alias("width"),
        )
        .agg(F.min("embedding").alias("embedding"))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _extract_ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)
