"""Speculative byte-pair encoding (BPE): tokenize greedily, verify, and re-encode invalid words.

A token sequence is a valid BPE encoding if and only if each token and each adjacent pair encodes to
itself in isolation (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Both the
proposal and verification steps are vectorized over all words in a batch.
"""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from sessionlens.llm.ragged import Ragged, concat_ranges

_NO_MERGE = np.iinfo(np.int64).max

# Longer words are proposed in parallel chunks of this many symbols, then verified as a whole.
_CHUNK_SIZE = 64


class _PairHashMap:
    """A map from pairs of small integers to integers, with vectorized lookups."""

    def __init__(self, entries: dict[tuple[int, int], int], default: int):
        keys = np.array([*(left << 32 | right for left, right in entries), _NO_MERGE])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = np.array([*entries.values(), default])[order]
        self._missing = default

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._values[indices], self._missing
        )


class MergeTable:
    """A vocabulary's BPE merge rules, as (left id, right id, merged id) in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], n_ids: int):
        self._left, self._right, self._born = np.full((3, n_ids), -1)
        for rank, (left, right, merged) in enumerate(merges):
            self._left[merged], self._right[merged], self._born[merged] = (
                left,
                right,
                rank,
            )
        self._merged = [merged for _, _, merged in merges]
        merged_ids = np.array(self._merged, int)
        max_child_ranks = np.maximum(
            self._born[self._left[merged_ids]], self._born[self._right[merged_ids]]
        )
        if (
            len(set(self._merged)) < len(merges)
            or (max_child_ranks >= self._born[merged_ids]).any()
        ):
            raise ValueError(
                "each token must be made by one merge, after both of its parts"
            )
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._ranks = _PairHashMap(self._rank_of, _NO_MERGE)
        self._build_trie(
            merges,
            self.compatible(
                self._left[merged_ids], self._right[merged_ids], merged_ids
            ),
        )

    def _build_trie(
        self, merges: Sequence[tuple[int, int, int]], compatible_mask: np.ndarray
    ) -> None:
        """Build the proposal trie, including only tokens whose symbols encode back to the token."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._born < 0).tolist()
        }
        for (left, right, merged), is_compatible in zip(
            merges, compatible_mask.tolist(), strict=True
        ):
            if is_compatible and left in token_symbols and right in token_symbols:
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
        edges, terminal_nodes = {}, []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault((node, symbol), len(edges) + 1)
            terminal_nodes.append(node)
        self._children = _PairHashMap(edges, 0)
        self._token_at = np.full(len(edges) + 1, -1)
        self._token_at[terminal_nodes] = list(token_symbols)

    def encode(self, words: Ragged) -> Ragged:
        """Encode words, given as sequences of base symbol ids, into token ids."""
        token_by_pos = self.propose(words)
        starts = np.flatnonzero(token_by_pos >= 0)
        tokens = token_by_pos[starts]
        word_idx = np.searchsorted(words.offsets, starts, "right") - 1
        pair_idx = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        is_invalid = np.zeros(len(words), bool)
        is_invalid[
            word_idx[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        ] = True

        positions = concat_ranges(
            words.offsets[:-1][is_invalid], words.lengths[is_invalid]
        )
        invalid_words = Ragged.of_lengths(
            words.values[positions], words.lengths[is_invalid]
        )
        symbols = invalid_words.values.tolist()
        for start, stop in pairwise(invalid_words.offsets.tolist()):
            symbols[start:stop] = self.merge(symbols[start:stop])
        token_by_pos[positions] = symbols
        starts = np.flatnonzero(token_by_pos >= 0)
        return Ragged(token_by_pos[starts], np.searchsorted(starts, words.offsets))

    def propose(self, words: Ragged) -> np.ndarray:
        """Tokenize by greedy longest match. Return the token starting at each position, or -1."""
        token_by_pos = np.full(len(words.values), -1)
        n_chunks = -(-words.lengths // _CHUNK_SIZE)
        chunk_offsets = _CHUNK_SIZE * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        start = words.offsets[:-1].repeat(n_chunks) + chunk_offsets
        stop = np.minimum(start + _CHUNK_SIZE, words.offsets[1:].repeat(n_chunks))
        while (unfinished := start < stop).any():
            start, stop = start[unfinished], stop[unfinished]
            match_end = np.empty_like(start)
            active_idx = np.arange(len(start))
            node = np.zeros_like(start)
            pos = start
            while len(active_idx):
                node = self._children.get(node, words.values[pos])
                pos = pos + 1
                token = self._token_at[node]
                matched = token >= 0
                token_by_pos[start[active_idx[matched]]] = token[matched]
                match_end[active_idx[matched]] = pos[matched]
                is_active = (node > 0) & (pos < stop[active_idx])
                active_idx = active_idx[is_active]
                node = node[is_active]
                pos = pos[is_active]
            start = match_end
        return token_by_pos

    def compatible(
        self, left: np.ndarray, right: np.ndarray, parents: np.ndarray | None = None
    ) -> np.ndarray:
        """Check that no merge crosses each pair's boundary (before its parent's merge, if given).

        The merges that built the two tokens are undone in reverse order. At each step, the two
        subtokens at the boundary must not have a merge that precedes the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = (
            np.full(len(left), _NO_MERGE) if parents is None else self._born[parents]
        )
        while len(pair_idx):
            crosses_boundary = self._ranks.get(left, right) < rank_limit
            is_compatible[pair_idx[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) >= 0
            )
            pair_idx = pair_idx[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = self._born[left] > self._born[right]
            # Equal-rank merges apply left to right, so a crossing merge precedes the right token's.
            rank_limit = np.where(
                left_is_later, self._born[left], self._born[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def merge(self, symbols: list[int]) -> list[int]:
        """Run exact BPE on one word. Return the token starting at each position, or -1."""
        get_rank = self._rank_of.get
        tokens = [*symbols, -1]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(symbols)))
        ranks = map(get_rank, pairwise(symbols))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank is not None]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_rank((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = self._merged[rank], -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for first, second in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := get_rank((tokens[first], tokens[second]))) is not None:
                    heapq.heappush(heap, (rank, first))
        return tokens[:-1]
