"""Test line deduplication against an in-memory reference implementation."""

import random
from collections import defaultdict

import pytest

from sessionlens.llm import queries
from sessionlens.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    generate_text,
    with_edge_case_rows,
)

FOOTER = "All rights reserved by nobody"


def reference_line_dedup(rows, min_length=20, min_documents=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_length:
                doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            x
            for x in lines
            if doc_id is None or canonical_ids.get(normalize(x), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def make_corpus():
    rng = random.Random(2)
    footer_variants = [FOOTER, FOOTER.upper(), f" \t{FOOTER}\r", f"\u00a0{FOOTER}", ""]
    boundary_lines = ["é" * 19, "é" * 20, "É" * 20, " " * 5 + "x" * 19]
    pool = (
        footer_variants * 60
        + boundary_lines * 3
        + [generate_text(seed, 8) for seed in range(400)]
    )
    rows = [
        (doc_id, "\n".join(rng.choices(pool, k=rng.randint(1, 8))))
        for doc_id in range(400)
    ]
    return with_edge_case_rows(
        [*rows, (-9, "\n".join(rng.choices(pool, k=300))), (-8, FOOTER)]
    )


def result(df):
    return df.select("doc_id", "n_lines", "n_dropped", "kept_text")


@pytest.mark.parametrize("settings", [(20, 3), (0, 1), (5, 2)])
def test_matches_reference_implementation(spark, settings):
    deduped_df = dedup_lines(documents(spark, make_corpus()), *settings)
    assert_rows_equal(
        result(deduped_df), reference_line_dedup(make_corpus(), *settings)
    )


def test_matches_reference_with_broadcast_disabled(spark, no_broadcast):
    deduped_df = dedup_lines(documents(spark, make_corpus(), 7))
    assert "Broadcast" not in get_physical_plan(deduped_df)
    assert_rows_equal(result(deduped_df), reference_line_dedup(make_corpus()))
    assert deduped_df.filter("keep = 'extra' AND text_hash = 'extra'").count() == len(
        make_corpus()
    )


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    rows = [
        (1, "\n" * 191 + FOOTER + "\n" * 500),
        (2, FOOTER),
        (3, f"{FOOTER}\n{FOOTER}"),
    ]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows))
    assert dict(bitmaps_df.select("doc_id", "keep").collect()) == {
        1: {2: 2**63 - 1},
        2: {0: -2},
    }
    assert "rangepartitioning(line_hash" in get_physical_plan(bitmaps_df)
    assert "Python" not in get_physical_plan(bitmaps_df)


def test_empty_table(spark):
    assert_rows_equal(dedup_lines(documents(spark, [])), [])


def test_query_matches_sql(spark, medium_dir):
    deduped_df = queries.deduplicate_lines(spark, medium_dir)
    assert_matches_sql(deduped_df, queries.DEDUPLICATE_LINES_SQL, medium_dir)
