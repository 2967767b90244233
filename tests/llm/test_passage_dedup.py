"""Test passage deduplication against a brute-force reference that indexes every window."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sessionlens.llm import queries
from sessionlens.llm.corpus import read_table
from sessionlens.llm.passage_dedup import dedup_passages, maximal_repeats
from sessionlens.llm.ragged import extract_padded_strings, lengths_to_offsets
from sessionlens.llm.suffix_array import EnhancedSuffixArray
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    generate_text,
    with_edge_case_rows,
)


def reference_passage_dedup(rows, width=50):
    """Yield each row's ID, encoded text, removed byte spans and retained segments."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in rows:
        mask = bytearray(b"k" * len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + width]] < doc_id
            ):
                mask[start : start + width] = b"x" * width
        segments = [data[slice(*run.span())] for run in re.finditer(b"k+", mask)]
        yield doc_id, data, [run.span() for run in re.finditer(b"x+", mask)], segments


def make_corpus():
    rng = random.Random(3)
    source = generate_text(3, 300)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(30, 160)] + rng.choice(
            ["", "é", "è", "Щ", "\0"]
        )

    texts = [
        "".join(sample_excerpt() for _ in range(rng.randint(1, 5))) for _ in range(80)
    ]
    edge_cases = [
        "x" * 49,
        "x" * 50,
        "x" * 51,
        "ab" * 90,
        "ba" * 40,
        "\0" * 70,
        "\0" * 55 + "a",
    ]
    cross_document_cases = [
        "0123456789" * 3,
        "abcdefghij" * 3,
        "0123456789" * 3 + "abcdefghij" * 3,
    ]
    split_utf8_cases = [f"{a}{'=-' * 30}{b}" for a, b in ("é😀", "©😁", "Щ😂")]
    return list(
        enumerate(
            texts
            + edge_cases * 2
            + cross_document_cases
            + split_utf8_cases
            + [source] * 3
        )
    )


@pytest.mark.parametrize(
    ("width", "sizes"), [(50, ()), (50, (20_000, 3)), (17, (50_000, 20)), (170, ())]
)
def test_dedup_matches_reference(spark, width, sizes):
    rows = with_edge_case_rows(make_corpus())
    deduped_df = dedup_passages(documents(spark, rows), width, *sizes)
    assert_rows_equal(
        deduped_df.select("doc_id", "spans", "kept_bytes", "kept_text"),
        [
            (
                doc_id,
                [{"start": start, "stop": stop} for start, stop in spans],
                b"".join(segments),
                "".join(segment.decode(errors="ignore") for segment in segments),
            )
            for doc_id, _, spans, segments in reference_passage_dedup(rows, width)
        ],
    )


@pytest.mark.parametrize("crowded_above", [5, 10_000])
def test_each_repeat_lists_all_its_occurrences(spark, crowded_above):
    texts = {doc_id: text.encode() for doc_id, text in make_corpus()}
    occurrences_by_repeat = defaultdict(list)
    for row in maximal_repeats(
        documents(spark, make_corpus()), crowded_above=crowded_above
    ).collect():
        occurrences_by_repeat[row[:4]].append(row[4:])
    assert max(map(len, occurrences_by_repeat.values())) > 10
    for (doc_id, start, length, count), occurrences in occurrences_by_repeat.items():
        lookahead = re.compile(
            b"(?=%s)" % re.escape(texts[doc_id][start : start + length])
        )
        expected = [
            (i, match.start())
            for i, data in texts.items()
            for match in lookahead.finditer(data)
        ]
        assert sorted(occurrences) == expected
        assert (
            expected[0] == (doc_id, start)
            and count == len(expected) > 1
            and length >= 50
        )
        for offset in (-1, length):
            adjacent_bytes = {
                texts[i][max(pos + offset, 0) : pos + offset + 1]
                for i, pos in occurrences
            }
            assert len(adjacent_bytes) > 1 or adjacent_bytes == {b""}


@pytest.mark.parametrize("crowded_above", [2, 10_000])
def test_long_repeat_is_not_split_by_more_frequent_substring(spark, crowded_above):
    passage = generate_text(8, 500).encode("ascii", "ignore").decode()
    rows = [
        (1, f"a{passage}b"),
        (2, f"cd{passage}"),
        (3, f"{passage}e"),
        (4, passage[500:900]),
    ]
    repeats_df = maximal_repeats(documents(spark, rows), crowded_above=crowded_above)
    passage_rows = [
        (1, 1, len(passage), 3, *occurrence) for occurrence in [(1, 1), (2, 2), (3, 0)]
    ]
    substring_rows = [
        (1, 501, 400, 4, *occurrence)
        for occurrence in [(1, 501), (2, 502), (3, 500), (4, 0)]
    ]
    assert_rows_equal(repeats_df, passage_rows + substring_rows)


@settings(deadline=None)
@given(st.lists(st.text("ab\0", min_size=2, max_size=10), min_size=1, max_size=6))
def test_suffix_array_finds_exactly_the_maximal_repeats(texts):
    neighbours = defaultdict(list)
    for text_idx, text in enumerate(texts):
        padded = [text_idx, *text, text_idx]
        for start in range(len(text)):
            for stop in range(start + 2, len(text) + 1):
                neighbours[text[start:stop]].append((padded[start], padded[stop + 1]))
    expected = [
        s for s, pairs in neighbours.items() if all(len({*x}) > 1 for x in zip(*pairs))
    ]

    distinct = sorted(set(texts))
    lengths = np.array(list(map(len, distinct)))
    data = np.frombuffer("".join(distinct).encode(), np.uint8)
    strings = extract_padded_strings(
        data, lengths_to_offsets(lengths)[:-1], lengths, 10
    )
    suffix_array = EnhancedSuffixArray.build(strings, lengths - 1)
    repeats = suffix_array.maximal_repeats(
        2, np.array([texts.count(text) > 1 for text in distinct])
    )
    actual = [
        distinct[suffix_array.string[i]][suffix_array.offset[i] :][:length]
        for i, _, length in repeats
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")], [(1, generate_text(1, 50))]]
)
def test_input_without_duplicates_is_unchanged(spark, no_broadcast, rows):
    deduped_df = dedup_passages(documents(spark, rows)).select("doc_id", "kept_text")
    assert_rows_equal(deduped_df, [(doc_id, text or "") for doc_id, text in rows])


def test_handles_heavily_duplicated_rows(spark):
    rows = [*make_corpus(), *[(500, generate_text(3, 40))] * 300, *[(None, None)] * 300]
    deduped_df = dedup_passages(documents(spark, rows), block_bytes=20_000)
    expected = [
        (doc_id, b"".join(segments))
        for doc_id, _, _, segments in reference_passage_dedup(rows)
    ]
    assert_rows_equal(deduped_df.select("doc_id", "kept_bytes"), expected)


@pytest.mark.parametrize("block_bytes", [2500, 700])
def test_multi_stage_routing_matches_reference(spark, block_bytes):
    rows = [*make_corpus(), (None, generate_text(3, 40)), (900, None)]
    deduped_df = dedup_passages(
        documents(spark, rows), block_bytes=block_bytes, crowded_above=5
    )
    assert get_physical_plan(deduped_df).count("FlatMapGroupsInArrow") >= 6
    expected = [
        (doc_id, b"".join(segments))
        for doc_id, _, _, segments in reference_passage_dedup(rows)
    ]
    assert_rows_equal(deduped_df.select("doc_id", "kept_bytes"), expected)


def test_preserves_input_columns(spark):
    input_df = documents(spark, make_corpus()).selectExpr(
        "timestamp_seconds(doc_id) AS seen",
        "text",
        "map('price', array(1.25, NULL)) AS row",
        "CAST(doc_id AS INT) AS doc_id",
        "NULL AS block",
        "`a.b`",
    )
    deduped_df = dedup_passages(input_df).drop("spans", "kept_bytes", "kept_text")
    assert deduped_df.dtypes == input_df.dtypes and sorted(
        deduped_df.collect()
    ) == sorted(input_df.collect())


def test_texts_are_scanned_and_shuffled_once_without_broadcast(
    spark, small_dir, no_broadcast
):
    deduped_df = queries.deduplicate_passages(spark, small_dir)
    deduped_df.collect()
    plan = get_physical_plan(deduped_df).split("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (
        1,
        2,
    ) and "Join" not in plan


def test_query_matches_reference(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, segments in reference_passage_dedup(map(tuple, rows))
        for kept_bytes in [b"".join(segments)]
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(queries.deduplicate_passages(spark, small_dir), expected)
