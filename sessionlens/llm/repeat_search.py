"""Stages of the distributed repeat search over document blocks and suffix array shards.

Blocks hold the texts. Shards hold the suffixes, partitioned by the anchor (minimizer) of their
first window, so suffixes with a long common prefix are always co-located. Blocks and shards
exchange packets in two rounds:

1. Each block sends its anchors to the shards and learns which ones occur more than once. This
   costs four bytes per anchor and prunes all text that cannot be repeated.
2. Each block sends the distinct fragments around the remaining anchors. Each shard builds an
   enhanced suffix array over them and returns the maximal repeats found in each block's fragments.

Blocks pre-aggregate duplicates, sending each anchor or fragment once with a count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sessionlens.llm.minimizers import Fragments, max_fragment_length
from sessionlens.llm.packets import (
    PacketRouter,
    filter_state_packets,
    read_state_packets,
    build_records,
    build_state_packet,
)
from sessionlens.llm.ragged import (
    Ragged,
    extract_padded_strings,
    lengths_to_offsets,
    concat_ranges,
    find_run_bounds,
    slice_by_budget,
)
from sessionlens.llm.suffix_array import EnhancedSuffixArray

_ANCHOR_DTYPE = np.dtype([("tag", "u4"), ("count", "u4")])
_VERDICT_DTYPE = np.dtype("u1")
_UNIQUE, _SHARED, _CROWDED = range(3)

_FIRST_OCCURRENCE_FIELDS = [
    ("count", "i8"),
    ("first_doc_id", "i8"),
    ("first_start", "u4"),
]
_COPY_DTYPE = np.dtype([("fragment", "u4"), ("row", "u4"), ("start", "u4")])
_MATCH_DTYPE = np.dtype(
    [("fragment", "u4"), ("offset", "u1"), ("length", "u1"), *_FIRST_OCCURRENCE_FIELDS]
)

_WINDOW_BATCH_SIZE = 2**18
_COPY_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class RepeatSearch:
    """Repeat search stages. Each public method processes all rows of one block or one shard."""

    min_length: int
    n_anchor_shards: int
    n_blocks: int
    crowded_above: int
    fan_out: int

    @property
    def anchors(self) -> PacketRouter:
        """Router from blocks to anchor shards."""
        return PacketRouter(_ANCHOR_DTYPE, self.n_anchor_shards, self.fan_out)

    @property
    def verdicts(self) -> PacketRouter:
        """Router from anchor shards back to blocks."""
        return PacketRouter(_VERDICT_DTYPE, self.n_blocks, self.fan_out)

    @property
    def offers(self) -> PacketRouter:
        """Router from blocks to suffix shards. The shard count equals the block count."""
        text_field = ("text", "u1", max_fragment_length(self.min_length) + 1)
        offer_dtype = np.dtype(
            [text_field, ("tag", "u4"), ("fragment", "u4"), *_FIRST_OCCURRENCE_FIELDS]
        )
        return PacketRouter(offer_dtype, self.n_blocks, self.fan_out)

    @property
    def matches(self) -> PacketRouter:
        """Router from suffix shards back to blocks."""
        return PacketRouter(_MATCH_DTYPE, self.n_blocks, self.fan_out)

    def announce_anchors(self, block: pa.Table) -> pa.Table:
        """Block stage: send each distinct anchor to its shard."""
        fragments = Fragments.of(_get_text_bytes(block), self.min_length)
        addresses, counts = np.unique(self._addresses(fragments), return_counts=True)
        anchors = build_records(_ANCHOR_DTYPE, addresses, counts)
        return self.anchors.send(anchors, addresses >> 32, _get_receiver_id(block))

    def judge_anchors(self, packets: pa.Table) -> pa.Table:
        """Shard stage: classify anchors as unique, shared or crowded (hot), in request order."""
        anchors, block_ids = self.anchors.receive(packets)
        _, inverse = np.unique(anchors["tag"], return_inverse=True)
        totals = np.bincount(inverse, anchors["count"])
        is_hot = totals > self.crowded_above
        verdicts = np.select([is_hot, totals > 1], [_CROWDED, _SHARED], _UNIQUE)
        return self.verdicts.send(
            verdicts.astype(_VERDICT_DTYPE)[inverse],
            block_ids,
            _get_receiver_id(packets),
        )

    def offer_fragments(self, block: pa.Table, packets: pa.Table) -> pa.Table:
        """Block stage: send fragments that may contain a repeat and record their source positions.

        The fragments around a hot anchor would overload a single shard, so they are split into
        windows, each partitioned by its own hash.
        """
        block = _sort_block(block)
        texts = _get_text_bytes(block)
        fragments = Fragments.of(texts, self.min_length)
        _, inverse = np.unique(self._addresses(fragments), return_inverse=True)
        verdicts = self.verdicts.receive(packets)[0][inverse]
        shared_fragments = fragments[verdicts == _SHARED]
        hot_fragments = fragments[verdicts == _CROWDED]

        offers = [self._offer(block, texts, shared_fragments, 0)]
        n_offered = len(shared_fragments.start)
        for batch in slice_by_budget(
            hot_fragments.length - self.min_length + 1, _WINDOW_BATCH_SIZE
        ):
            windows = hot_fragments[batch].single_windows(texts, self.min_length)
            offers.append(self._offer(block, texts, windows, n_offered))
            n_offered += len(windows.start)
        return pa.concat_tables(offers)

    def match_fragments(self, packets: pa.Table) -> pa.Table:
        """Shard stage: find the maximal repeats. Block state packets pass through unchanged."""
        offers, block_ids = self.offers.receive(packets)
        if not len(offers):
            return filter_state_packets(packets)
        distinct, inverse = _merge_duplicates(offers)
        offer_idx, matches = _join_matches(
            inverse, np.concatenate(list(self._repeats(distinct)))
        )
        matches["fragment"] = offers["fragment"][offer_idx]
        match_packets = self.matches.send(
            matches, block_ids[offer_idx], _get_receiver_id(packets)
        )
        return pa.concat_tables([match_packets, filter_state_packets(packets)])

    def list_occurrences(self, block: pa.Table, packets: pa.Table) -> pa.Table:
        """Block stage: return one row per repeat occurrence, with its source ``text_hash``."""
        block = _sort_block(block)
        doc_ids = _get_doc_ids(block)
        text_hashes = block["text_hash"].to_numpy()
        repeat_cols = ("first_doc_id", "first_start", "length", "count")
        return pa.concat_tables(
            pa.table(
                {name: matches[name].astype(np.int64) for name in repeat_cols}
                | {
                    "doc_id": doc_ids[row],
                    "start": start,
                    "text_hash": text_hashes[row],
                }
            )
            for row, matches, start in self._occurrences(packets)
        )

    def mark_spans(self, block: pa.Table, packets: pa.Table) -> pa.Table:
        """Block stage: add ``spans``, the merged repeats that also occur under a lower doc id."""
        block = _sort_block(block)
        doc_ids, span_batches = _get_doc_ids(block), []
        for row, matches, start in self._occurrences(packets):
            is_duplicate = doc_ids[row] > matches["first_doc_id"]
            span_batches.append(
                _merge_spans(
                    np.stack([row, start, start + matches["length"]])[:, is_duplicate]
                )
            )
        row, start, stop = _merge_spans(np.hstack(span_batches))
        spans = pa.StructArray.from_arrays([start, stop], ["start", "stop"])
        offsets = np.searchsorted(row, np.arange(len(block) + 1))
        return block.append_column("spans", pa.ListArray.from_arrays(offsets, spans))

    def _addresses(self, fragments: Fragments) -> np.ndarray:
        """Pack each anchor's shard id into the high 32 bits and its tag into the low 32 bits.

        Tag collisions are harmless: they only cause an extra fragment to be sent.
        """
        return (
            fragments.key % self.n_anchor_shards << 32 | fragments.key >> 32
        ).astype(np.int64)

    def _offer(
        self, block: pa.Table, texts: Ragged, fragments: Fragments, first_id: int
    ) -> pa.Table:
        row = np.searchsorted(texts.offsets, fragments.start, "right") - 1
        start = fragments.start - texts.offsets[row]
        width = max_fragment_length(self.min_length)
        strings = extract_padded_strings(
            texts.values, fragments.start, fragments.length, width
        )
        fields = (
            strings,
            fragments.key >> 32,
            np.arange(len(row)),
            1,
            _get_doc_ids(block)[row],
            start,
        )
        distinct, inverse = _merge_duplicates(build_records(self.offers.dtype, *fields))

        shard_ids = (fragments.key[distinct["fragment"]] % self.n_blocks).astype(
            np.int64
        )
        shard_order = np.argsort(shard_ids, kind="stable")
        distinct["fragment"][shard_order] = first_id + np.arange(len(distinct))
        copies = build_records(_COPY_DTYPE, distinct["fragment"][inverse], row, start)
        offers = self.offers.send(
            distinct[shard_order], shard_ids[shard_order], _get_receiver_id(block)
        )
        return pa.concat_tables(
            [offers, build_state_packet(copies, _get_receiver_id(block))]
        )

    def _repeats(self, fragments: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the repeats in distinct, tag-sorted fragments, one batch of anchors at a time."""
        bounds = find_run_bounds(fragments["tag"])
        group_sizes = np.diff(bounds)
        # If an anchor has only one distinct fragment, that fragment can only repeat in full.
        n_windows = fragments["text"][:, -1].astype(int) - self.min_length + 1
        n_suffixes = np.where(np.repeat(group_sizes, group_sizes) > 1, n_windows, 1)
        for anchor_batch in slice_by_budget(
            np.add.reduceat(n_suffixes, bounds[:-1]), _WINDOW_BATCH_SIZE
        ):
            batch = slice(bounds[anchor_batch.start], bounds[anchor_batch.stop])
            suffix_array = EnhancedSuffixArray.build(
                fragments["text"][batch], n_suffixes[batch]
            )
            interval_start, interval_size, length = suffix_array.maximal_repeats(
                self.min_length, fragments["count"][batch] > 1
            ).T
            suffix_idx = concat_ranges(interval_start, interval_size)
            repeat_idx = np.repeat(np.arange(len(interval_size)), interval_size)
            fragment_idx = batch.start + suffix_array.string[suffix_idx]
            offset = suffix_array.offset[suffix_idx]
            doc_id = fragments["first_doc_id"][fragment_idx]
            start = fragments["first_start"][fragment_idx] + offset
            earliest_idx = np.lexsort((start, doc_id, repeat_idx))[
                lengths_to_offsets(interval_size)[repeat_idx]
            ]
            count = np.bincount(repeat_idx, fragments["count"][fragment_idx])
            repeat_fields = (
                length[repeat_idx],
                count[repeat_idx],
                doc_id[earliest_idx],
                start[earliest_idx],
            )
            yield build_records(_MATCH_DTYPE, fragment_idx, offset, *repeat_fields)[
                np.argsort(fragment_idx)
            ]

    def _occurrences(self, packets: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a block's occurrences as (row, match, start) arrays, in at least one batch."""
        matches, _ = self.matches.receive(packets)
        matches = matches[np.argsort(matches["fragment"], kind="stable")]
        for copies in chain(
            [np.empty(0, _COPY_DTYPE)], read_state_packets(packets, _COPY_DTYPE)
        ):
            for batch in np.split(
                copies, range(_COPY_BATCH_SIZE, len(copies), _COPY_BATCH_SIZE)
            ):
                copy_idx, batch_matches = _join_matches(batch["fragment"], matches)
                start = (
                    batch["start"][copy_idx].astype(np.int64) + batch_matches["offset"]
                )
                yield batch["row"][copy_idx], batch_matches, start


def _get_receiver_id(table: pa.Table) -> int:
    return table["receiver"][0].as_py()


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort the block so that a row index refers to the same text in every stage."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _get_text_bytes(block: pa.Table) -> Ragged:
    """Return each row's text as bytes, treating rows with a null ``doc_id`` as empty."""
    return Ragged.from_binary(pc.if_else(block["doc_id"].is_valid(), block["text"], ""))


def _get_doc_ids(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(0).to_numpy()


def _merge_duplicates(offers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate offers by tag and text, keeping the earliest of each and summing the counts.

    Returns the distinct offers sorted by tag, and the index of each input offer among them.
    """
    texts = Ragged(
        offers["text"].ravel(), np.arange(len(offers) + 1) * offers["text"].shape[1]
    )
    text_codes = texts.to_binary().dictionary_encode().indices.to_numpy()
    dedup_key = offers["tag"].astype(np.uint64) << 32 | text_codes.astype(np.uint64)
    order = np.lexsort((offers["first_start"], offers["first_doc_id"], dedup_key))
    bounds = find_run_bounds(dedup_key[order])
    distinct = offers[order[bounds[:-1]]]
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(np.arange(len(distinct)), np.diff(bounds))
    distinct["count"] = np.bincount(inverse, offers["count"])
    return distinct, inverse


def _join_matches(
    fragment_ids: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner join ``fragment_ids`` to ``matches``, which must be sorted by fragment id.

    Returns the index into ``fragment_ids`` and the match record for each joined pair.
    """
    join_keys = np.ascontiguousarray(matches["fragment"])
    starts = np.searchsorted(join_keys, fragment_ids, "left")
    counts = np.searchsorted(join_keys, fragment_ids, "right") - starts
    return (
        np.repeat(np.arange(len(fragment_ids)), counts),
        matches[concat_ranges(starts, counts)],
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans, given as one (row, start, stop) column per span."""
    row, start, stop = spans[:, np.argsort(spans[0] << 32 | spans[1], kind="stable")]
    row_offset = row << 32
    running_max_stop = np.maximum.accumulate(stop + row_offset)
    bounds = find_run_bounds(
        np.cumsum(start + row_offset > np.append(-1, running_max_stop)[:-1])
    )
    first, last = bounds[:-1], bounds[1:] - 1
    return np.stack([row[first], start[first], (running_max_stop - row_offset)[last]])
