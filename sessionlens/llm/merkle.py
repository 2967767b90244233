"""Merkle manifest of a dataset: a root hash over all rows and an inclusion proof for each row.

Each partition of the dataset, such as a language, has a tree over its rows ordered by id. The roots
of these trees (subroots) are the leaves of a top-level tree. While a level has multiple nodes, each
group of ``arity`` nodes (the last may be smaller) is replaced by the SHA-256 of their hex digests.

A leaf's rank in base ``arity`` is its path through the tree. Successive aggregations each remove
the lowest digit and nest the children in their parent, until a block of leaves is a single struct.
Block roots are aggregated recursively in the same way. Each block's own path is unioned into its
group as an extra row, and exploding the block level by level gives every leaf its proof. No joins
are needed, and group size is bounded by the block size regardless of partition size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.operators.ranking import with_rank
from sessionlens.runtime import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One entry per level, from leaf to root: the concatenated sibling digests before and after the node.
PROOF_TYPE = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash the fields, each encoded as ``<byte length>:<value>``, or as ``-`` if null."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        size = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(size, F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf digest and the sibling digests in its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step.before, acc, step.after), 256),
    )


def concat_sibling_digests(proof: Column) -> Column:
    """Concatenate a proof's digests from leaf to root, and left to right within each level."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step.before, step.after)), ""
    )


@dataclass(frozen=True)
class MerkleManifest:
    """Builds and verifies Merkle proofs for the rows of a table with a ``doc_id`` column.

    Every row is a leaf, including duplicates. Null ids sort first, and rows that share an id are
    ordered by leaf digest. A single-row partition has that leaf as its subroot. Partitions are
    ordered by the UTF-8 bytes of their key, nulls first. An empty table produces no rows and
    therefore no root. Columns other than those named here are ignored.

    Attributes:
        fields: Columns hashed into each leaf.
        part: Partition column. Rows with the same value share a subroot.
        arity: Maximum number of children per node.
        block_levels: Number of tree levels nested in one row. Does not affect the result.
    """

    fields: Sequence[str] = DOCUMENT_FIELDS
    part: str = "lang"
    arity: int = 8
    block_levels: int = 4

    def __post_init__(self):
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs an arity of at least 2, and a block at least one level"
            )

    def proofs(self, df: DataFrame, **extra_columns: Column) -> DataFrame:
        """Return ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and extra columns per row.

        The texts are read once, and only their digests are shuffled.
        """
        partition_key = F.coalesce(
            F.concat(F.lit("="), F.col(self.part).cast("string")), F.lit("")
        )
        extra_columns = {"doc_id": F.col("doc_id").cast("long"), **extra_columns}
        payload = F.struct(
            *(value.alias(name) for name, value in extra_columns.items())
        )
        leaves = df.select(
            partition_key.alias("tree"),
            _make_leaf_node(leaf_digest(self.fields), payload),
        )
        return self._climbed(leaves, "node.load.doc_id", self._under_one_root).select(
            "node.load.*",
            F.col("node.digest").alias("leaf"),
            "above.crown.subroot",
            "above.crown.root",
            F.concat("above.path", "above.crown.path").alias("proof"),
        )

    def audit(self, df: DataFrame, received: Mapping[str, str]) -> DataFrame:
        """Return ``proofs`` plus ``folded_root`` and ``verified`` for a received copy of each row.

        ``received`` maps a subset of the fields to the columns that hold their received values.
        """
        received_digest = leaf_digest(
            [received.get(name, name) for name in self.fields]
        )
        return _verify_proofs(
            self.proofs(df, copy=received_digest), F.col("copy")
        ).drop("copy")

    def verify(self, df: DataFrame) -> DataFrame:
        """Add ``folded_root`` and ``verified`` to rows that already have ``proof`` and ``root``."""
        return _verify_proofs(df, leaf_digest(self.fields))

    def _under_one_root(self, partition_roots: DataFrame) -> DataFrame:
        """Build the top-level tree. Return each ``tree``'s subroot, path and root as ``crown``."""

        def select_root(root_df: DataFrame) -> DataFrame:
            return root_df.select("tree", F.col("node.top").alias("crown"))

        subroots = partition_roots.select(
            F.lit("").alias("tree"), _make_leaf_node(F.col("node.top"), F.col("tree"))
        )
        root_info = F.struct(
            F.col("node.digest").alias("subroot"),
            "above.path",
            F.col("above.crown").alias("root"),
        )
        subroot_paths = self._climbed(subroots, "node.load", select_root)
        return subroot_paths.select(
            F.col("node.load").alias("tree"), root_info.alias("crown")
        )

    def _climbed(
        self,
        leaves: DataFrame,
        sort_key: str,
        resolve_roots: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Rank the leaves and add ``above``: the proof ``path`` and root info (``crown``)."""
        # Identical leaves may rank in any order; a unique tiebreaker lets them span several tasks.
        leaves_with_id = materialize(leaves).withColumn(
            "copy", F.monotonically_increasing_id()
        )
        ranked = with_rank(
            leaves_with_id, "rank", [sort_key, "node.digest", "copy"], within=["tree"]
        )
        ranked = materialize(ranked.drop("copy"))
        ((max_rank,),) = ranked.agg(F.max("rank")).collect()
        return self._with_paths(ranked, max_rank or 0, resolve_roots)

    def _with_paths(
        self,
        nodes: DataFrame,
        max_rank: int,
        resolve_roots: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        digest_only_node = F.struct("node.digest", "node.top").alias("node")
        block_roots = materialize(
            self._rolled_up(nodes.withColumn("node", digest_only_node), nest=False)
        )
        block_size = self.arity**self.block_levels
        if max_block := max_rank // block_size:
            paths = self._with_paths(block_roots, max_block, resolve_roots).drop("node")
        else:
            root_context = F.struct(
                F.array().cast(PROOF_TYPE).alias("path"), "crown"
            ).alias("above")
            paths = resolve_roots(block_roots).select(
                "tree", F.lit(0).alias("rank"), root_context
            )
        paths = paths.withColumn("rank", F.col("rank") * block_size)
        nodes_and_paths = nodes.unionByName(paths, allowMissingColumns=True)
        return self._unrolled(self._rolled_up(nodes_and_paths, nest=True))

    def _rolled_up(self, nodes: DataFrame, nest: bool) -> DataFrame:
        """Aggregate each block into one ``node``, with its index as ``rank``, in one shuffle."""
        digits = {
            f"digit_{level}": _divide_rank(self.arity**level) % self.arity
            for level in range(self.block_levels)
        }
        nodes = nodes.withColumns(
            {**digits, "rank": _divide_rank(self.arity**self.block_levels)}
        )
        nodes = nodes.repartition("tree", "rank")
        remaining_digits = list(digits)
        children = F.col("children")
        digest = F.sha2(F.array_join(children["digest"], ""), 256)
        root_digest = F.when(F.size(children) > 1, digest).otherwise(children[0]["top"])
        parent = F.struct(
            digest.alias("digest"),
            root_digest.alias("top"),
            *([children] if nest else []),
        )
        path_aggs = [F.first("above", ignorenulls=True).alias("above")] if nest else []
        while remaining_digits:
            child = F.when(
                F.col("node").isNotNull(), F.struct(remaining_digits.pop(0), "node")
            )
            nodes = (
                nodes.groupBy("tree", "rank", *remaining_digits[::-1])
                .agg(
                    F.sort_array(F.collect_list(child))["node"].alias("children"),
                    *path_aggs,
                )
                .withColumn("node", parent)
                .drop("children")
            )
        return nodes

    def _unrolled(self, nodes: DataFrame) -> DataFrame:
        """Explode the blocks from ``_rolled_up``, prepending each level's siblings to the path."""
        children = F.col("node.children")
        path = F.col("above.path")
        digests = F.col("digests")

        def build_child_row(child: Column, index: Column) -> Column:
            step = F.struct(
                F.array_join(F.slice(digests, 1, index), "").alias("before"),
                F.array_join(F.slice(digests, index + 2, self.arity), "").alias(
                    "after"
                ),
            )
            # An only child with an empty path is the root of its tree and is not hashed again.
            is_root = (F.size(digests) == 1) & (F.size(path) == 0)
            child_path = F.when(is_root, path).otherwise(F.array_prepend(path, step))
            return F.struct(
                (F.col("rank") * self.arity + index).alias("rank"),
                child.alias("node"),
                F.struct(child_path.alias("path"), "above.crown").alias("above"),
            )

        for _ in range(self.block_levels):
            nodes = nodes.withColumn("digests", children["digest"])
            nodes = nodes.select(
                "tree", F.inline(F.transform(children, build_child_row))
            )
        return nodes


def _make_leaf_node(digest: Column, payload: Column) -> Column:
    """Build a leaf. A node's ``top`` is the root hash if the node covers all leaves of its tree."""
    return F.struct(
        digest.alias("digest"), digest.alias("top"), payload.alias("load")
    ).alias("node")


def _divide_rank(divisor: int) -> Column:
    return F.call_function("div", F.col("rank"), F.lit(divisor))


def _verify_proofs(df: DataFrame, leaf: Column) -> DataFrame:
    root_matches = (F.col("folded_root") == F.col("root")).eqNullSafe(True)
    recomputed_df = df.withColumn(
        "folded_root", compute_root_from_proof(leaf, F.col("proof"))
    )
    return recomputed_df.withColumn("verified", root_matches)
