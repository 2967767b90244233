"""Dictionary-encoded blocks of binned examples, cached on the executors during boosting.

A boosting pass only needs gradient sums per node, feature and bin. Tasks first aggregate by joint
code, then add each code's sum to the bins of its features. Every task returns one histogram, whose
size is independent of the row count.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, groupby, islice
from math import ceil
from operator import add, itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from sessionlens.models.arrays import take_unchecked
from sessionlens.models.encoding import MODEL_INPUTS
from sessionlens.models.joint_codes import (
    LEAVES_PER_GROUP,
    Codebook,
    LeafMasks,
    LeafGroup,
    bit_positions,
    build_joint_codes,
    compute_leaf_bits,
    build_leaf_masks,
    build_leaf_group,
)
from sessionlens.models.packed_rows import (
    PACKET_ROWS,
    unpack_packet,
    select_segment_packets,
)
from sessionlens.models.trees import Tree
from sessionlens.runtime import gc_freeze_once, get_shared_dir

_BLOCK_ROWS = 50_000

# A run is a batch of packets that share codebooks. A task holds at most one run while encoding.
_PACKETS_PER_RUN = 2_200_000 // PACKET_ROWS

# How often updated margins are persisted, and how often they are checkpointed to the shared dir.
_TREES_PER_STORE = 3
_STORES_PER_CHECKPOINT = 16

# Above this many tasks, histograms are reduced on the executors before being collected.
_MOST_DIRECT_RESULTS = 3
_RESULTS_PER_SUM = 64

# Rows of a single class: the label (1 if positive), codebooks-by-rows codes, and log-odds.
# Within a partition, each run's blocks are preceded by a (codebooks, block count) header.
_Block = tuple[int, np.ndarray, np.ndarray | float]

# A group of tree leaves and each leaf's contribution to the log-odds.
_Step = tuple[LeafGroup, np.ndarray]


class ExampleBlocks:
    """Cached training examples for one segment, with their log-odds under the current ensemble.

    ``lows`` and ``highs`` hold the minimum and maximum bin of each feature in ``MODEL_INPUTS``.
    """

    def __init__(
        self,
        packets_df: DataFrame,
        segment: int,
        n_tasks: int,
        trees: Sequence[Tree] = (),
    ):
        get_shared_dir(packets_df.sparkSession)
        packets_df = select_segment_packets(packets_df, segment)
        partitioned_df = (
            packets_df.repartition(n_tasks) if n_tasks > 1 else packets_df.coalesce(1)
        )
        self._kept: list[RDD] = []
        self._pending = list(map(_tree_update_steps, trees))
        self._n_stores = 0
        self._store(
            partitioned_df.rdd.mapPartitions(lambda part: _encode_runs(part, segment))
        )
        bounds = self._kept[-1].mapPartitions(_bin_bounds).collect() or [
            [0] * len(MODEL_INPUTS)
        ]
        self.lows = np.min(bounds, axis=0)
        self.highs = np.max(bounds, axis=0)

    def add(self, tree: Tree) -> None:
        """Lazily add each row's leaf value in ``tree`` to its log-odds."""
        self._pending.append(_tree_update_steps(tree))

    def histograms(
        self, tree: Tree, leaves: Sequence[int], quantization_step: float
    ) -> np.ndarray:
        """Return ``gradient_sum + row_count * 1j`` per requested leaf, class, feature and bin.

        A single complex addition accumulates both. Gradients are rounded to multiples of
        ``quantization_step``, a power of two, so their sums are exact in any order.
        """
        leaf_groups = (
            build_leaf_group(tree, batch) for batch in batched(leaves, LEAVES_PER_GROUP)
        )
        return np.concatenate(
            [
                self._histograms(leaf_group, quantization_step)
                for leaf_group in leaf_groups
            ]
        )

    def loss(self) -> float:
        """Return twice the mean negative log-likelihood, matching MLlib's log loss."""
        cached_rdd, steps = self._state()

        def compute_partition_loss(part: Iterable) -> Iterator[np.ndarray]:
            totals = np.zeros(2)
            for _, _, updates, blocks in _iter_runs(part, steps):
                for label, codes, log_odds in blocks:
                    neg_margin = (1 - 2 * label) * _update_log_odds(
                        log_odds, codes, updates
                    )
                    losses = np.maximum(neg_margin, 0) + np.log1p(
                        np.exp(-np.abs(neg_margin))
                    )
                    totals += 2 * losses.sum(), len(losses)
            yield totals

        total_loss, n_rows = np.zeros(2) + self._total(
            cached_rdd.mapPartitions(compute_partition_loss)
        )
        return total_loss / max(n_rows, 1)

    def close(self) -> None:
        """Unpersist all cached blocks."""
        while self._kept:
            self._kept.pop().unpersist()

    def _histograms(
        self, leaf_group: LeafGroup, quantization_step: float
    ) -> np.ndarray:
        (cached_rdd, steps), min_bins, n_bins = (
            self._state(),
            self.lows,
            self.highs - self.lows + 1,
        )
        is_valid_bin = np.arange(n_bins.max()) < n_bins[:, None]
        shape = (2, leaf_group[0].bit_count(), *is_valid_bin.shape)

        def build_partition_histograms(part: Iterable) -> Iterator[np.ndarray]:
            gc_freeze_once()
            totals = np.zeros(shape, complex)
            for codebooks, _, updates, blocks in _iter_runs(part, steps):
                for label, codebook, sums in _sum_gradients_by_code(
                    codebooks, blocks, leaf_group, updates, quantization_step
                ):
                    _add_to_histograms(totals[label], sums, codebook, min_bins)
            yield totals[:, :, is_valid_bin].reshape(-1, is_valid_bin.sum())

        histograms = np.zeros(shape, complex)
        histograms.reshape(-1, *is_valid_bin.shape)[:, is_valid_bin] = self._total(
            cached_rdd.mapPartitions(build_partition_histograms)
        )
        return histograms.swapaxes(0, 1)

    def _state(self) -> tuple[RDD, list[_Step]]:
        """Return the latest cached RDD and the update steps not yet applied to its log-odds."""
        if len(self._pending) >= _TREES_PER_STORE:
            self._store(self._kept[-1])
        return self._kept[-1], [step for steps in self._pending for step in steps]

    def _store(self, runs_rdd: RDD) -> None:
        steps = [step for steps in self._pending for step in steps]

        def apply_updates(part: Iterable) -> Iterator[tuple]:
            for codebooks, n_blocks, updates, blocks in _iter_runs(part, steps):
                yield codebooks, n_blocks
                for label, codes, log_odds in blocks:
                    yield label, codes, (
                        _update_log_odds(log_odds, codes, updates)
                        if updates
                        else log_odds
                    )

        self._kept.append(
            runs_rdd.mapPartitions(apply_updates).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        )
        if self._n_stores % _STORES_PER_CHECKPOINT == 0:
            self._kept[-1].checkpoint()
        self._pending, self._n_stores = [], self._n_stores + 1

    def _total(self, partials_rdd: RDD) -> np.ndarray | int:
        if (n_tasks := partials_rdd.getNumPartitions()) <= _MOST_DIRECT_RESULTS:
            total = sum(partials_rdd.collect())
        else:
            sums_rdd = partials_rdd.flatMap(enumerate).reduceByKey(
                add, ceil(n_tasks / _RESULTS_PER_SUM)
            )
            total = np.array([value for _, value in sorted(sums_rdd.collect())])
        # This action materialized the latest cached RDD, so the older ones can be unpersisted.
        while len(self._kept) > 1:
            self._kept.pop(0).unpersist()
        return total


def _tree_update_steps(tree: Tree) -> list[_Step]:
    leaves = np.flatnonzero(tree.left == np.arange(len(tree.left))).tolist()
    return [
        (
            build_leaf_group(tree, batch),
            np.pad(tree.value.take(batch), (0, LEAVES_PER_GROUP)),
        )
        for batch in batched(leaves, LEAVES_PER_GROUP)
    ]


def _encode_runs(packets: Iterable[Sequence[bytes]], segment: int) -> Iterator[tuple]:
    unpacked = (unpack_packet(*packet) for packet in packets)
    while run := list(islice(unpacked, _PACKETS_PER_RUN)):
        is_positive = np.concatenate([labels == segment for labels, _, _ in run])
        joint_codes = build_joint_codes(
            lambda f: np.concatenate(
                [min_bins[f] + offsets[f] for _, min_bins, offsets in run]
            )
        )
        codebooks, codes = zip(*joint_codes, strict=True)
        run.clear()
        # Sort by the largest codebook's codes to avoid CPU cache misses when updating its sums.
        order = np.argsort(max(codes, key=np.max), kind="stable")
        is_positive = is_positive[order]
        blocks = [
            (label, row_indices[start : start + _BLOCK_ROWS])
            for label, row_indices in enumerate(
                (order[~is_positive], order[is_positive])
            )
            for start in range(0, len(row_indices), _BLOCK_ROWS)
        ]
        yield codebooks, len(blocks)
        for label, row_indices in blocks:
            yield label, np.stack(
                [take_unchecked(row_codes, row_indices) for row_codes in codes]
            ), 0.0


def _iter_runs(part: Iterable, steps: Sequence[_Step] = ()) -> Iterator[tuple]:
    """Yield each run's codebooks, block count, ``steps`` converted to leaf masks, and blocks."""
    part = iter(part)
    for codebooks, n_blocks in part:
        blocks = islice(part, n_blocks)
        yield codebooks, n_blocks, [
            (build_leaf_masks(leaf_group, codebooks), values)
            for leaf_group, values in steps
        ], blocks
        for _ in blocks:
            pass


def _bin_bounds(part: Iterable) -> Iterator[list[int]]:
    for codebooks, *_ in _iter_runs(part):
        bins = {
            feature: bin_by_code
            for codebook in codebooks
            for feature, bin_by_code in codebook.items()
        }
        for agg_fn in (np.min, np.max):
            yield [int(agg_fn(bins[feature])) for feature in sorted(bins)]


def _update_log_odds(
    log_odds: np.ndarray | float,
    codes: np.ndarray,
    updates: Sequence[tuple[LeafMasks, np.ndarray]],
) -> np.ndarray:
    updated = np.full(codes.shape[1], log_odds)
    codes = codes.astype(np.intp, copy=False)
    for masks, leaf_values in updates:
        updated += take_unchecked(
            leaf_values, bit_positions(compute_leaf_bits(masks, codes))
        )
    return updated


def _compute_gradients(
    label: int, log_odds: np.ndarray, quantization_step: float
) -> np.ndarray:
    """Return the quantized pseudo-residuals ``4 * (label - p)``. Overwrites ``log_odds``."""
    gradients = np.exp(np.negative(log_odds, out=log_odds), out=log_odds)
    gradients += 1
    np.divide(-4 / quantization_step, gradients, out=gradients)
    if label:
        gradients += 4 / quantization_step
    return np.multiply(
        np.rint(gradients, out=gradients), quantization_step, out=gradients
    )


def _sum_gradients_by_code(
    codebooks: Sequence[Codebook],
    blocks: Iterable[_Block],
    leaf_group: LeafGroup,
    updates: Sequence[tuple[LeafMasks, np.ndarray]],
    quantization_step: float,
) -> Iterator[tuple[int, Codebook, np.ndarray]]:
    """Yield ``gradient_sum + row_count * 1j`` by leaf and code, for each class and codebook.

    The buffer is reused, so a class's sums are only valid until the next class is requested.
    """
    *offsets, n_codes = accumulate(
        (max(map(len, codebook.values())) for codebook in codebooks), initial=0
    )
    sums = np.empty(leaf_group[0].bit_count() * n_codes, complex)
    sums_by_codebook = np.split(sums.reshape(-1, n_codes), offsets[1:], axis=1)
    masks = build_leaf_masks(leaf_group, codebooks)
    values = np.full(_BLOCK_ROWS, 1j)
    index_buffer = np.empty(len(codebooks) * _BLOCK_ROWS, np.intp)
    for label, class_blocks in groupby(blocks, itemgetter(0)):
        sums.fill(0)
        for _, codes, log_odds in class_blocks:
            if masks:
                leaf_bits = compute_leaf_bits(masks, codes)
                row_indices = np.flatnonzero(leaf_bits != 0)
                codes = [take_unchecked(row_codes, row_indices) for row_codes in codes]
                log_odds = (
                    take_unchecked(log_odds, row_indices)
                    if np.ndim(log_odds)
                    else log_odds
                )
            n_rows = len(codes[0])
            indices = np.stack(
                codes,
                out=index_buffer[: len(codebooks) * n_rows].reshape(
                    len(codebooks), n_rows
                ),
            )
            values.real[:n_rows] = _compute_gradients(
                label, _update_log_odds(log_odds, indices, updates), quantization_step
            )
            if len(sums) > n_codes:
                indices += bit_positions(
                    take_unchecked(leaf_bits, row_indices)
                ) * np.intp(n_codes)
            for offset, codebook_indices in zip(offsets, indices, strict=True):
                np.add.at(sums[offset:], codebook_indices, values[:n_rows])
        for codebook, codebook_sums in zip(codebooks, sums_by_codebook, strict=True):
            yield label, codebook, codebook_sums


def _add_to_histograms(
    histograms: np.ndarray, sums: np.ndarray, codebook: Codebook, min_bins: np.ndarray
) -> None:
    """Add ``sums``, indexed by leaf and code, to ``histograms``, indexed by leaf, feature, bin."""
    for leaf_sums, leaf_histogram in zip(sums, histograms, strict=True):
        codes = np.flatnonzero(leaf_sums.imag != 0)
        values = take_unchecked(leaf_sums, codes)
        for feature, bin_by_code in codebook.items():
            np.add.at(
                leaf_histogram[feature],
                take_unchecked(bin_by_code, codes) - min_bins[feature],
                values,
            )
