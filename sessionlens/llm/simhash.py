"""Near-duplicate detection with SimHash and an anchor-points similarity join.

The anchors are the 2**26 codewords of the length-31 Hamming code, which has covering radius 1. A
bit string's home anchor is its nearest codeword. Anything within ``t`` bits of the string is within
``1 + t`` bits of that anchor, so each string is replicated to all anchors within ``1 + t`` bits.
Each anchor then compares the strings it is home to (the build side) with all strings it receives
(the probe side). See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce", 2014.

The code is applied to each half of the fingerprint. Fingerprints within ``d`` bits are within
``t = d // 2`` in at least one half, so no pair is missed. For ``d = 3`` this replicates a
fingerprint to 32 anchors, compared with about ten thousand for a code over all 64 bits.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.components import (
    EDGE_SCHEMA,
    contract_to_stars,
    connected_components,
)
from sessionlens.llm.corpus import (
    document_key,
    limit_arrow_batches,
    unnest_document_columns,
    nest_document_columns,
    text_or_empty,
    with_decision,
)
from sessionlens.llm.ragged import concat_ranges, find_run_bounds, slice_by_budget
from sessionlens.operators.lookup import Lookup
from sessionlens.runtime import materialize, get_shuffle_partitions

_SEED = 42
_CODE_LENGTH = 31
_CHECK_BITS = 5
_COVERING_RADIUS = 1

_SHINGLE_BATCH_SIZE = 2**16 - 1
_PAIR_BATCH_SIZE = 2**20


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash of UTF-8 text as a signed 64-bit integer.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in
    the XXH64 hash of more than half of the shingles, including duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, skip, None) for skip in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest id in the row's connected component. Null text is treated as
    empty. Duplicate rows are preserved, and sharing an id does not connect two rows. Rows with a
    null id create no edges and get a null ``component_id``.
    """
    keyed_df = _with_canonical_key(documents, shingle_words, max_distance, tile_size)
    component_id = F.col("keeper.doc_id").alias("component_id")
    return keyed_df.select("doc_id", "text_hash", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, plus all rows with a null id.

    The row with the smallest id is kept, with all its columns. Ties are broken by the text hash,
    then by the string representation of the other columns.
    """
    is_canonical = F.struct("doc_id", "text_hash") == F.col("keeper")
    duplicates_df = materialize(
        _with_canonical_key(documents, shingle_words, max_distance, tile_size)
        .dropna(subset="doc_id")
        .groupBy("doc_id", "text_hash", is_canonical.alias("stays_once"))
        .count()
        .filter(~F.col("stays_once") | (F.col("count") > 1))
    )
    flagged_df = with_decision(
        nest_document_columns(documents), duplicates_df, "stays_once"
    )
    deduped_df = flagged_df.filter(F.col("stays_once").isNull()).select("text", "row")
    if not duplicates_df.filter("stays_once").isEmpty():
        first_row = F.min_by("row", F.col("row").cast("string")).alias("row")
        canonical_df = (
            flagged_df.filter("stays_once").groupBy("doc_id", "text").agg(first_row)
        )
        deduped_df = deduped_df.union(canonical_df.select("text", "row"))
    return unnest_document_columns(deduped_df)


def _with_canonical_key(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's ``document_key``, ``fingerprint`` and minimum group key (``keeper``)."""
    if shingle_words < 1 or max_distance < 0 or tile_size < 1:
        raise ValueError(
            "shingle_words and tile_size must be positive, max_distance not negative"
        )
    limit_arrow_batches(documents.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64()
        )

    text = text_or_empty().cast("binary")
    hashed_df = materialize(
        documents.select(*document_key(), simhash_udf(text).alias("fingerprint"))
    )
    # Deduplicate fingerprints so that each is joined only once. Set the partition count explicitly,
    # because Spark would size partitions by the input and ignore the fan-out to anchors.
    n_partitions = get_shuffle_partitions(documents.sparkSession)
    distinct_df = hashed_df.dropna().select("fingerprint").distinct()
    distinct_df = materialize(distinct_df.repartition(n_partitions, "fingerprint"))
    roots_df = connected_components(
        build_near_duplicate_edges(distinct_df, max_distance, tile_size)
    )
    clustered_df = materialize(
        Lookup.of(roots_df.toDF("fingerprint", "root"), ["fingerprint"])
        .attach(hashed_df)
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    key = F.struct("doc_id", "text_hash")
    has_id = F.col("doc_id").isNotNull()
    groups_df = (
        clustered_df.filter(has_id).groupBy("root").agg(F.min(key), F.count("*"))
    )
    canonical_df = (
        groups_df.toDF("root", "keeper", "n_rows")
        .filter(F.col("n_rows") > 1)
        .drop("n_rows")
    )
    joined_df = Lookup.of(canonical_df, ["root"]).attach(clustered_df)
    return joined_df.withColumn("keeper", F.when(has_id, F.coalesce("keeper", key)))


def build_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return enough edges between distinct fingerprints to connect all near-duplicate pairs."""

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            pairs
            for tiles in _rebatch_by_tile(batches)
            for pairs in _find_near_pairs(tiles, max_distance)
        )

    return (
        _tile_skewed_anchors(explode_anchors(fingerprints, max_distance), tile_size)
        .repartition("anchor", "tile")
        .sortWithinPartitions("anchor", "tile")
        .mapInArrow(generate_edges, EDGE_SCHEMA)
    )


def explode_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and nearby ``anchor``; ``is_home`` flags home anchors."""
    # Flipping bit i XORs the syndrome with i + 1, and anchors are the words with syndrome zero.
    flip_masks = [[] for _ in range(2**_CHECK_BITS)]
    for n_bits in range(_COVERING_RADIUS + max_distance // 2 + 1):
        for bits in combinations(range(_CODE_LENGTH), n_bits):
            flip_masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    masks_by_syndrome = F.from_json(F.lit(json.dumps(flip_masks)), "array<array<long>>")

    def extract_half(index: int) -> Column:
        bits = F.shiftright("fingerprint", 32 * index).bitwiseAND(2**_CODE_LENGTH - 1)
        return bits + (index << _CODE_LENGTH)

    word, flip_mask = F.col("word"), F.col("flip")
    return (
        fingerprints.withColumn(
            "word", F.explode(F.array(extract_half(0), extract_half(1)))
        )
        .withColumn("flip", F.explode(masks_by_syndrome[_compute_syndrome(word)]))
        .select(
            word.bitwiseXOR(flip_mask).alias("anchor"),
            "fingerprint",
            (F.bit_count(flip_mask) <= _COVERING_RADIUS).alias("is_home"),
        )
    )


def _compute_syndrome(word: Column) -> Column:
    def compute_parity(check_bit: int) -> Column:
        mask = sum(
            1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) >> check_bit & 1
        )
        return F.shiftleft(F.bit_count(word.bitwiseAND(mask)) % 2, check_bit)

    return reduce(add, map(compute_parity, range(_CHECK_BITS)))


def _tile_skewed_anchors(anchors_df: DataFrame, tile_size: int) -> DataFrame:
    """Split each skewed anchor into a tile grid, with the build side by row and probe by column.

    The ``resides`` flag marks the build side and ``visits`` marks the probe side. Every build-side
    fingerprint is also on the probe side. Each build/probe pair occurs in exactly one tile, and a
    tile holds at most about ``tile_size`` fingerprints per side.
    """
    grid_sizes_df = anchors_df.groupBy("anchor").agg(
        F.greatest(F.ceil(F.count_if("is_home") / tile_size), F.lit(1)).alias("n_rows"),
        F.ceil(F.count("*") / tile_size).alias("n_columns"),
    )
    skewed_anchors = Lookup.of(grid_sizes_df.filter(F.col("n_columns") > 1), ["anchor"])
    n_rows, n_columns = (F.coalesce(name, F.lit(1)) for name in ("n_rows", "n_columns"))
    row, column = (F.pmod(F.xxhash64("fingerprint"), n) for n in (n_rows, n_columns))
    probe_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    build_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = F.when(F.col("is_home"), F.array_union(probe_tiles, build_tiles)).otherwise(
        probe_tiles
    )
    tile_column = F.col("tile") % n_columns
    return (
        skewed_anchors.attach(anchors_df)
        .withColumn("tile", F.explode(tiles))
        .select(
            "anchor",
            "tile",
            "fingerprint",
            (F.col("is_home") & (F.col("tile") - tile_column == row * n_columns)).alias(
                "resides"
            ),
            (tile_column == column).alias("visits"),
        )
    )


def _find_tile_bounds(table: pa.Table) -> np.ndarray:
    return find_run_bounds(table["anchor"].to_numpy(), table["tile"].to_numpy())


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        last_tile_start = _find_tile_bounds(table)[-2]
        yield table.slice(0, last_tile_start)
        pending = table.slice(last_tile_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_near_pairs(table: pa.Table, max_distance: int) -> Iterator[np.ndarray]:
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    build_rows, probe_rows = (
        np.flatnonzero(table[side].to_numpy()) for side in ("resides", "visits")
    )
    bounds = _find_tile_bounds(table)
    tile = np.searchsorted(bounds, build_rows, "right") - 1
    probe_bounds = np.searchsorted(probe_rows, bounds)
    probe_starts = probe_bounds[tile]
    probe_counts = np.diff(probe_bounds)[tile]
    for chunk in slice_by_budget(probe_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(build_rows[chunk], probe_counts[chunk])
        right = probe_rows[concat_ranges(probe_starts[chunk], probe_counts[chunk])]
        distance = np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        is_near = (distance <= max_distance) & (left != right)
        yield fingerprints[np.stack([left[is_near], right[is_near]])].view(np.int64)
