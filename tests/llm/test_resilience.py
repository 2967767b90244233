"""Test resilience to data skew from a hot key and to shuffle files lost with an executor."""

import pytest

from sessionlens.llm import line_dedup, packing, queries, simhash, token_store
from sessionlens.llm.tokenizing import resolve_tokenizer_path
from sessionlens.runtime import session_settings
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, generate_text

DUPLICATE_TEXT = generate_text(0, 12)
UNIQUE_ROWS = [(i, generate_text(i, 12)) for i in range(10, 110)]
ROWS = [
    (1, DUPLICATE_TEXT),
    *[(2, DUPLICATE_TEXT)] * 3000,
    (3, DUPLICATE_TEXT),
    *UNIQUE_ROWS,
]

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_line_dedup_handles_hot_key(spark):
    deduped_df = line_dedup.dedup_lines(documents(spark, ROWS)).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(
        deduped_df, [(doc_id, text if doc_id > 2 else "") for doc_id, text in ROWS]
    )


def test_near_dedup_emits_one_decision_per_hot_key(spark, monkeypatch):
    original_join = simhash.with_decision
    decision_counts = []

    def counting_join(df, decisions_df, name):
        decision_counts.append(decisions_df.count())
        return original_join(df, decisions_df, name)

    monkeypatch.setattr(simhash, "with_decision", counting_join)
    deduped_df = simhash.drop_near_duplicates(documents(spark, ROWS))
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, DUPLICATE_TEXT), *UNIQUE_ROWS]
    )
    assert decision_counts == [2]


def test_token_store_spreads_hot_key_across_write_tasks(spark, tmp_path):
    store_dir = str(tmp_path)
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    with session_settings(spark, NO_COALESCE_SETTINGS):
        token_store.write_tokens(
            documents(spark, ROWS), store_dir, tokenizer_path, 2, file_tokens=20_000
        )
    token_counts = [
        file.n_tokens for file in token_store.read_manifest(spark, store_dir).collect()
    ]
    assert max(token_counts) < sum(token_counts) / 3
    stored = token_store.read_tokens(spark, store_dir).toArrow().sort_by("start")
    assert stored["doc_id"].to_pylist() == [doc_id for doc_id, _ in ROWS]


def test_packing_spreads_hot_key_across_pools(spark):
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    packed_rows = packing.pack_examples(
        documents(spark, ROWS), tokenizer_path, 1, pool_bytes=100_000
    ).collect()
    assert sorted(row.doc_id for row in packed_rows) == [doc_id for doc_id, _ in ROWS]
    assert len({row.sequence_id >> 32 for row in packed_rows if row.doc_id == 2}) >= 10


@pytest.mark.parametrize(
    "query", [queries.deduplicate_passages, queries.get_document_packing_layout]
)
def test_lost_shuffle_files_are_recomputed_deterministically(spark, small_dir, query):
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    with session_settings(spark, NO_COALESCE_SETTINGS):
        result_df = query(spark, small_dir)
        expected = sorted(result_df.collect())
        map_output_tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))
        assert sorted(result_df.collect()) == expected
