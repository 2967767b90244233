"""Exact substring deduplication across documents, using a sharded suffix array.

Texts are compared as UTF-8 bytes, null is treated as empty, and matches never cross a text
boundary. Rows with the same id count as one document, so they are not deduplicated against each
other. Rows with a null id are excluded from matching.

Rows are hash-partitioned into blocks by id and text in a single shuffle that every stage reuses.
Blocks are deterministic, so one recomputed after an executor failure has the same contents.
See ``RepeatSearch`` for the stages.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sessionlens.llm.blocks import assign_blocks
from sessionlens.llm.corpus import (
    bind_once,
    limit_arrow_batches,
    unnest_document_columns,
    nest_document_columns,
    text_or_empty,
)
from sessionlens.llm.packets import PACKET_SCHEMA, PacketRouter
from sessionlens.llm.repeat_extension import extend_repeats, merge_overlapping_repeats
from sessionlens.llm.repeat_search import RepeatSearch
from sessionlens.operators.lookup import row_bytes
from sessionlens.runtime import materialize

SHORTEST_WINDOW, LONGEST_WINDOW = 16, 170

_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_OCCURRENCE_SCHEMA = (
    "first_doc_id long, first_start long, length long, count long, doc_id long, start long,"
    " text_hash long"
)
_BLOCKS_PER_ANCHOR_SHARD = 4

# Minimum block bytes per packet, which caps the fan-out. With 4 MiB blocks, packets go directly to
# their shards for inputs up to 32 GiB. Inputs up to 256 TiB need one relay hop (an extra shuffle).
_BYTES_PER_PACKET = 512
_MIN_FAN_OUT = 4


def maximal_repeats(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = 2**22,
    crowded_above: int = 2**15,
) -> DataFrame:
    """Return every occurrence (``doc_id``, ``start``) of repeats of at least ``min_length`` bytes.

    A repeat is identified by its first occurrence and its length (``first_doc_id``,
    ``first_start``, ``length``). All ``count`` of its occurrences in the corpus are returned.

    Every repeat is maximal: its occurrences differ in both the preceding and the following byte.
    A repeat is always reported if it contains a ``min_length``-byte substring found nowhere else.
    One made up entirely of more frequent repeats may be omitted, which keeps the output size linear
    when there are many near-duplicates. Input rows are deduplicated by id and text.
    """
    texts = nest_document_columns(documents).drop("row").distinct()
    texts = materialize(texts.withColumn("text_hash", F.xxhash64("text")))
    search, cogrouped = _search(texts, min_length, block_bytes, crowded_above)
    occurrences = cogrouped.applyInArrow(
        lambda block, packets: search.list_occurrences(block, packets),
        _OCCURRENCE_SCHEMA,
    )
    return extend_repeats(
        merge_overlapping_repeats(materialize(occurrences)), texts
    ).drop("text_hash")


def dedup_passages(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = 2**22,
    crowded_above: int = 2**15,
) -> DataFrame:
    """Add each row's duplicate ``spans``, and the ``kept_bytes`` and ``kept_text`` outside them.

    Spans are byte ranges in ascending order. A byte is in a span if it is covered by a
    ``min_length``-byte substring that also occurs in a document with a smaller id. A span can end
    inside a multi-byte character, in which case ``kept_text`` drops the whole character.

    All columns are shuffled along with the text, so select only the required ones beforehand.
    ``block_bytes`` and ``crowded_above`` control task size and do not affect the spans.
    """
    rows = nest_document_columns(documents)
    search, cogrouped = _search(rows, min_length, block_bytes, crowded_above)
    schema = rows.select(
        "text", "row", F.lit(None).cast(_SPANS_TYPE).alias("spans")
    ).schema
    arrow_schema = to_arrow_schema(schema)
    with_spans = cogrouped.applyInArrow(
        lambda block, packets: search.mark_spans(block, packets)
        .select(arrow_schema.names)
        .cast(arrow_schema),
        schema,
    )
    data = text_or_empty().cast("binary")
    spans = F.col("spans")
    return unnest_document_columns(
        with_spans,
        spans=spans,
        kept_bytes=F.coalesce(_remove_spans(spans, data, False).cast("binary"), data),
        kept_text=F.coalesce(_remove_spans(spans, data, True), text_or_empty()),
    )


def _search(
    rows: DataFrame, min_length: int, block_bytes: int, crowded_above: int
) -> tuple[RepeatSearch, PandasCogroupedOps]:
    """Return the ``RepeatSearch`` and the blocks of ``rows`` cogrouped with their match packets."""
    if not SHORTEST_WINDOW <= min_length <= LONGEST_WINDOW:
        raise ValueError(
            f"min_length must be from {SHORTEST_WINDOW} to {LONGEST_WINDOW} bytes"
        )
    limit_arrow_batches(rows.sparkSession)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    partitioned, n_blocks = assign_blocks(
        rows, ["doc_id", "text"], row_bytes(rows), block_bytes, n_cores
    )
    n_anchor_shards = ceil(n_blocks / _BLOCKS_PER_ANCHOR_SHARD)
    fan_out = max(block_bytes // _BYTES_PER_PACKET, _MIN_FAN_OUT)
    search = RepeatSearch(min_length, n_anchor_shards, n_blocks, crowded_above, fan_out)

    def run_stage(grouped, router: PacketRouter, stage_fn) -> GroupedData:
        return router.deliver(grouped.applyInArrow(stage_fn, PACKET_SCHEMA))

    blocks = partitioned.withColumnRenamed("block", "receiver").groupBy("receiver")
    anchors = run_stage(
        blocks, search.anchors, lambda block: search.announce_anchors(block)
    )
    anchor_statuses = run_stage(
        anchors, search.verdicts, lambda packets: search.judge_anchors(packets)
    )
    blocks_with_statuses = blocks.cogroup(anchor_statuses)
    candidates = run_stage(
        blocks_with_statuses,
        search.offers,
        lambda block, packets: search.offer_fragments(block, packets),
    )
    matches = run_stage(
        candidates, search.matches, lambda packets: search.match_fragments(packets)
    )
    return search, blocks.cogroup(matches)


def _remove_spans(spans: Column, data: Column, align_to_chars: bool) -> Column:
    """Return ``data`` minus ``spans`` as a string (maybe invalid UTF-8), or null if no spans."""
    starts = F.array_prepend(spans["stop"], F.lit(0).cast("long"))
    stops = F.array_append(spans["start"], F.length(data).cast("long"))

    def concat_gaps(content: Column) -> Column:
        def extract_gap(start: Column, stop: Column) -> Column:
            if align_to_chars:
                start = _align_to_char_boundary(content, start, 1)
                stop = _align_to_char_boundary(content, stop, -1)
            length = F.greatest(stop - start, F.lit(0))
            return F.substring(content, start + 1, length).cast("string")

        return F.array_join(F.zip_with(starts, stops, extract_gap), "")

    return F.when(F.size(spans) > 0, bind_once(data, concat_gaps))


def _align_to_char_boundary(content: Column, position: Column, step: int) -> Column:
    """Move ``position`` in the direction of ``step`` past up to three UTF-8 continuation bytes."""

    def skip_continuation_byte(offset: Column) -> Column:
        byte = F.substring(content, offset + 1, 1)
        return F.when(
            byte.between(F.lit(b"\x80"), F.lit(b"\xbf")), offset + step
        ).otherwise(offset)

    return reduce(bind_once, [skip_continuation_byte] * 3, position)
