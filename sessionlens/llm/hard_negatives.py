"""Hard negative mining: find rows with a different label that score almost as high as a positive.

Inputs have the columns ``vec_id``, ``label`` and ``embedding``; others are ignored. Components are
quantized by scaling and flooring, and scores are exact integer inner products, so results do not
depend on summation order. Rows are ranked by descending score, with ties broken by ascending id.

Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Duplicate
ids are resolved by keeping the smallest (label, vector). Only vectors of the same dimension are
compared; zero and empty vectors score 0. Components are clamped to 62 bits and scores to 63 bits.
An empty input produces an empty result.

Rows are hash-partitioned into shards by id, so frequent labels and duplicate vectors do not cause
skew. Each task searches one shard for one block of anchors and emits only its local top k. Rows
pruned by ``segment_bounds`` are never scored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sessionlens.llm.blocks import count_blocks
from sessionlens.llm.segment_bounds import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    Summaries,
    WindowSearch,
)
from sessionlens.operators.ranking import top_k
from sessionlens.runtime import materialize

_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("anchor_id", "name", "vec_id", "score"), pa.int64())
)
_SHARD_SCHEMA = "width int, shard int, ids binary, labels binary, summaries binary"
_MAX_COMPONENT = 2.0**62
_ANCHOR_BATCH_SIZE = 256


@dataclass(frozen=True)
class SegmentIndex:
    """A sharded index of vector summaries that can be reused across mining runs."""

    shards: DataFrame
    n_shards: int
    scale: int
    segment_lengths: Sequence[int]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        scale: int = 256,
        segment_lengths: Sequence[int] = (16, 4, 2),
        shard_components: int = 2**20,
    ) -> "SegmentIndex":
        """Index all valid rows. ``scale`` is the only setting that affects the results."""

        def build_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            serialized = {
                "ids": rows["vec_id"].to_numpy().tobytes(),
                "labels": rows["label"].to_numpy().tobytes(),
                "summaries": _build_summaries(rows, scale, segment_lengths).to_bytes(),
            }
            shard_key = {name: rows[name][:1] for name in ("width", "shard")}
            return pa.table(
                shard_key | {name: [content] for name, content in serialized.items()}
            )

        n_shards = count_blocks(
            vectors, F.array_size("embedding") + 1, shard_components
        )
        grouped = (
            _clean_vectors(vectors)
            .withColumn("shard", _hash_bucket(n_shards))
            .groupBy("width", "shard")
        )
        shards = materialize(grouped.applyInArrow(build_shard, _SHARD_SCHEMA))
        return cls(shards, n_shards, scale, segment_lengths)

    def mine(
        self,
        anchors: DataFrame,
        n_positives: int = 5,
        n_negatives: int = 5,
        percent: tuple[int, int] = (80, 100),
        block_size: int = 16_384,
    ) -> DataFrame:
        """Return the hard negatives for each (anchor, positive) pair, with a 1-based ``rank``.

        Positives are the top ``n_positives`` other rows with the anchor's label. Negatives are the
        top ``n_negatives`` rows with a different label whose score is in the inclusive ``percent``
        range of the positive's score; the upper bound excludes rows that are likely mislabelled.
        If fewer rows qualify, all are returned. A positive without negatives produces no row.

        Each shard is shuffled twice per ``block_size`` anchors; this does not affect the result.
        """
        if min(n_positives, n_negatives) < 1:
            raise ValueError("n_positives and n_negatives must be at least 1")
        anchors = materialize(_clean_vectors(anchors))
        n_blocks = count_blocks(anchors, F.lit(1), block_size)
        unbounded_window = _make_score_window(
            F.col("vec_id"), F.lit(LOWEST_SCORE), F.lit(HIGHEST_SCORE)
        )
        queries = anchors.withColumn("windows", F.array(unbounded_window))
        positives = materialize(
            self._search(queries, n_blocks, n_positives, same_label=True).select(
                "anchor_id",
                F.col("vec_id").alias("positive_id"),
                F.col("score").alias("positive_score"),
            )
        )

        low, high = (
            F.col("positive_score").cast("decimal(20)") * pct / 100 for pct in percent
        )
        score_window = _make_score_window(
            F.col("positive_id"), _clamp_score(F.ceil(low)), _clamp_score(F.floor(high))
        )
        positives_by_anchor = positives.groupBy(F.col("anchor_id").alias("vec_id"))
        queries = anchors.join(
            positives_by_anchor.agg(F.collect_list(score_window).alias("windows")),
            "vec_id",
        )
        negatives = self._search(
            queries, n_blocks, n_negatives, same_label=False
        ).select(
            "anchor_id",
            F.col("name").alias("positive_id"),
            F.col("position").alias("rank"),
            F.col("vec_id").alias("negative_id"),
            F.col("score").alias("negative_score"),
        )
        triplets = negatives.join(positives, ["anchor_id", "positive_id"])
        return triplets.select(
            *negatives.columns[:-1], "positive_score", "negative_score"
        )

    def _search(
        self, anchors: DataFrame, n_blocks: int, k: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``k`` rows across all shards for each of an anchor's score ``windows``."""
        scale = self.scale
        segment_lengths = self.segment_lengths

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            results = [_RESULT_SCHEMA.empty_table()]
            if len(shard):
                shard_row = shard.to_pylist()[0]
                ids, labels = (
                    np.frombuffer(shard_row[name], np.int64)
                    for name in ("ids", "labels")
                )
                candidates = Summaries.from_bytes(shard_row["summaries"])
                for batch in map(
                    pa.table, block.combine_chunks().to_batches(_ANCHOR_BATCH_SIZE)
                ):
                    anchor_ids, (window_ids, low, high) = batch[
                        "vec_id"
                    ].to_numpy(), _extract_score_windows(batch)
                    label_matches = batch["label"].to_numpy()[:, None] == labels
                    eligible = (label_matches == same_label) & (
                        anchor_ids[:, None] != ids
                    )
                    search = WindowSearch(
                        _build_summaries(batch, scale, segment_lengths), low, high, k
                    )
                    window_idx, row_idx, scores = search.run(candidates, eligible)
                    query_keys = [
                        anchor_ids[window_idx // low.shape[1]],
                        window_ids.flat[window_idx],
                    ]
                    results.append(
                        pa.table(
                            [*query_keys, ids[row_idx], scores], _RESULT_SCHEMA.names
                        )
                    )
            return pa.concat_tables(results)

        group_keys = ("width", "shard", "block")
        shards = self.shards.withColumn("block", _explode_buckets(n_blocks))
        blocks = anchors.withColumn("block", _hash_bucket(n_blocks))
        blocks = blocks.withColumn("shard", _explode_buckets(self.n_shards))
        matches = shards.groupBy(*group_keys).cogroup(blocks.groupBy(*group_keys))
        matches = matches.applyInArrow(search_shard, from_arrow_schema(_RESULT_SCHEMA))
        return top_k(
            matches, k, [F.desc("score"), "vec_id"], within=["anchor_id", "name"]
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    row = F.struct(F.col("label").cast("long").alias("label"), "embedding")
    return (
        vectors.where(
            F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(row).alias("row"))
        .select("vec_id", "row.*", F.array_size("row.embedding").alias("width"))
    )


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _make_score_window(window_id: Column, low: Column, high: Column) -> Column:
    return F.array(window_id, low, high).cast("array<long>")


def _clamp_score(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)).cast(
        "long"
    )


def _build_summaries(
    rows: pa.Table, scale: int, segment_lengths: Sequence[int]
) -> Summaries:
    values = rows["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    limit = _MAX_COMPONENT / scale
    quantized = np.floor(values.clip(-limit, limit) * scale).astype(np.int64)
    return Summaries.of(
        quantized.reshape(len(rows), len(quantized) // len(rows)), segment_lengths
    )


def _extract_score_windows(anchors: pa.Table) -> np.ndarray:
    """Return window ids, lower and upper bounds, one row per anchor, padded with empty windows."""
    windows = anchors["windows"].combine_chunks()
    counts = windows.value_lengths().to_numpy()
    padded = np.tile([0, HIGHEST_SCORE, LOWEST_SCORE], (len(counts), counts.max(), 1))
    is_present = np.arange(counts.max()) < counts[:, None]
    padded[is_present] = windows.flatten().flatten().to_numpy().reshape(-1, 3)
    return padded.transpose(2, 0, 1)
