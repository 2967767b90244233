"""Test next-document pairing against a sort-based reference, and the similarity of the pairs."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sessionlens.llm import queries
from sessionlens.llm.successors import with_next_document
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    get_physical_plan,
    generate_text,
    with_edge_case_rows,
)

ROWS = with_edge_case_rows(
    [(i // 3 + 2**60, generate_text(10 + i, 40 + i)) for i in range(200)]
)


def reference_successors(rows):
    """Yield each row's ID and text, along with the next text in sort order."""
    sorted_rows = sorted(
        (doc_id is not None, doc_id or 0, text or "") for doc_id, text in rows
    )
    wraparound = [row for row in sorted_rows if row[0]][:1]
    for (has_id, doc_id, text), (*_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + wraparound, strict=True
    ):
        yield doc_id if has_id else None, text, next_text


@pytest.mark.parametrize("rows", [[], ROWS[:1], ROWS], ids=len)
def test_pairs_each_row_with_next_document(spark, rows):
    paired_df = with_next_document(
        documents(spark, rows), lambda texts: texts, ["text"]
    )
    assert_rows_equal(paired_df, reference_successors(rows))


def test_similarity_is_one_for_identical_texts_and_low_for_unrelated_texts(spark):
    pairs_df = queries.build_fingerprint_pairs(documents(spark, ROWS))
    similarity_df = queries.compute_fingerprint_similarity(
        pairs_df.withColumn("edited", F.col("next_text"))
    )
    assert "Python" not in get_physical_plan(similarity_df)
    rows = similarity_df.collect()
    expected = [
        (i, len(a), hashlib.sha256(b.encode()).hexdigest())
        for i, a, b in reference_successors(ROWS)
    ]
    assert sorted((row[:3] for row in rows), key=repr) == sorted(expected, key=repr)
    for row in rows:
        is_same = row.fingerprint == row.edited_fingerprint
        assert row.near_edited == row.near_next
        assert row.near_next == 1 if is_same else row.near_next < 0.2
