"""Joint dictionary encoding of related binned features, and tree evaluation on the codes.

Features derived from the same source, such as a date, take few of their possible combinations.
Indexing the observed combinations reduces each row to a few codes, and each pass to a few lookups
and additions per row. The encoding is lossless: high-cardinality families just use more codebooks.
"""

from collections.abc import Callable, Iterator, Sequence
from math import floor

import numpy as np

from sessionlens.models.arrays import take_unchecked
from sessionlens.models.encoding import MODEL_INPUTS
from sessionlens.models.trees import Tree
from sessionlens.operators.features import FEATURE_FAMILIES

_FAMILIES = [
    [MODEL_INPUTS.index(name) for name in family] for family in FEATURE_FAMILIES
]

# Codebook size is capped at one code per _ROWS_PER_CODE rows, with the cap clipped to _MAX_CODES.
_ROWS_PER_CODE = 40
_MAX_CODES = (2**14, 2**16)

LEAVES_PER_GROUP = 64

# Maps each jointly encoded feature to an array of its bins, indexed by code.
Codebook = dict[int, np.ndarray]

# A subset of a tree's leaves, one bit each: the bitmask of all of them, and their ancestor splits
# as (feature, highest bin on the left, left leaf bitmask, right leaf bitmask).
LeafGroup = tuple[int, list[tuple[int, int, int, int]]]

# For each codebook that a leaf group splits on, by index: the bitmask of reachable leaves per code.
LeafMasks = dict[int, np.ndarray]


def build_joint_codes(
    get_bins: Callable[[int], np.ndarray],
) -> Iterator[tuple[Codebook, np.ndarray]]:
    """Yield (codebook, row codes) pairs covering all features, given each feature's row bins."""
    for family in _FAMILIES:
        codebook, codes = {}, 0
        for feature in family:
            bins = get_bins(feature)
            if (extended := _extend_codebook(codebook, codes, feature, bins)) is None:
                yield codebook, codes
                extended = _extend_codebook({}, 0, feature, bins)
            codebook, codes = extended
        yield codebook, codes


def _extend_codebook(
    codebook: Codebook, codes: np.ndarray | int, feature: int, bins: np.ndarray
) -> tuple[Codebook, np.ndarray] | None:
    """Return the codebook and codes with ``feature`` added, or ``None`` if over the size limit."""
    min_bin = int(bins.min())
    n_bins = int(bins.max()) - min_bin + 1
    pair_ids = np.multiply(codes, n_bins, dtype=np.intp) + (bins - min_bin)
    is_observed = np.zeros((int(np.max(codes)) + 1) * n_bins, bool)
    is_observed[pair_ids] = True
    if len(distinct_ids := np.flatnonzero(is_observed)) > np.clip(
        len(bins) // _ROWS_PER_CODE, *_MAX_CODES
    ):
        return None
    code_by_pair = np.zeros(len(is_observed), np.uint16)
    code_by_pair[distinct_ids] = np.arange(len(distinct_ids))
    reindexed = {
        other: bin_by_code.take(distinct_ids // n_bins)
        for other, bin_by_code in codebook.items()
    }
    return reindexed | {
        feature: (distinct_ids % n_bins + min_bin).astype(np.int16)
    }, take_unchecked(code_by_pair, pair_ids)


def build_leaf_group(tree: Tree, leaves: Sequence[int]) -> LeafGroup:
    """Collect the bitmask and splits that route rows to up to ``LEAVES_PER_GROUP`` given leaves."""
    leaf_bits = {leaf: 1 << index for index, leaf in enumerate(leaves)}
    splits = []

    def visit_subtree(node: int) -> int:
        if tree.left[node] == node:
            return leaf_bits.get(node, 0)
        left = visit_subtree(tree.left[node])
        right = visit_subtree(tree.right[node])
        if left | right:
            splits.append(
                (int(tree.feature[node]), floor(tree.threshold[node]), left, right)
            )
        return left | right

    return visit_subtree(0), splits


def build_leaf_masks(leaf_group: LeafGroup, codebooks: Sequence[Codebook]) -> LeafMasks:
    """Build per-code leaf bitmasks by clearing each branch not taken (Lucchese et al., 2015)."""
    full_mask, splits = leaf_group
    mask_type = np.min_scalar_type(full_mask).type
    masks = {}
    index_by_feature = {
        feature: index
        for index, codebook in enumerate(codebooks)
        for feature in codebook
    }
    for feature, max_left_bin, left, right in splits:
        index = index_by_feature[feature]
        unreachable = (codebooks[index][feature] > max_left_bin) * mask_type(
            left | right
        ) ^ mask_type(right)
        masks[index] = masks.get(index, mask_type(full_mask)) & ~unreachable
    return masks


def compute_leaf_bits(masks: LeafMasks, codes: np.ndarray) -> np.ndarray:
    """Return each row's leaf bit from codebooks-by-rows ``codes``, or 0 if outside the group."""
    if not masks:
        return np.ones(codes.shape[1], np.uint8)
    bits, *other_masks = (
        take_unchecked(mask, codes[index]) for index, mask in masks.items()
    )
    for other_mask in other_masks:
        bits &= other_mask
    return bits


def bit_positions(bits: np.ndarray) -> np.ndarray:
    """Return the index of each value's single set bit, or the dtype's bit width for 0."""
    return np.bitwise_count(bits - 1)
