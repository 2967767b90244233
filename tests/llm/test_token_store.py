"""Test token files for lossless round trips, random access and interrupted writes."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sessionlens.llm import queries, token_store
from sessionlens.llm.corpus import read_table
from sessionlens.llm.ragged import Ragged
from sessionlens.llm.token_file import CHUNK_BITS, TokenFile, encode_file
from sessionlens.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from sessionlens.runtime import create_literal_df, session_settings
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, generate_text, with_edge_case_rows


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(
        [*tokenizer.encode(text or "").ids, 2], TOKEN_ID_DTYPE
    ).tobytes()


def encode_token_file(ids, chunk_bits=CHUNK_BITS):
    return encode_file(pa.array([-7]), Ragged.of_lengths(ids, [len(ids)]), chunk_bits)


@pytest.mark.parametrize("chunk_bits", [CHUNK_BITS, (8, 8, 8, 8), (32,), (1, 5, 26)])
@pytest.mark.parametrize("count", [0, 1, 63, 64, 512, 513, 3000])
def test_random_access_to_every_token(chunk_bits, count):
    rng = np.random.default_rng(count)
    ids = (
        (2**32 - 1) >> rng.integers(0, 33, count) ^ rng.integers(0, 2, count)
    ).astype(TOKEN_ID_DTYPE)
    file = TokenFile(pa.BufferReader(encode_token_file(ids, chunk_bits)))
    assert (
        list(map(file.token, range(count)))
        == file.tokens(0, count).tolist()
        == ids.tolist()
    )
    assert (
        file.tokens(count // 3, count // 2).tolist()
        == ids[count // 3 : count // 2].tolist()
    )
    assert file.documents()[0].to_pylist() == [-7]
    with pytest.raises(IndexError):
        file.token(count)


def test_token_lookup_reads_few_bytes_and_file_is_compact():
    ids = np.minimum(np.random.default_rng(0).zipf(1.3, 200_000), 50_000).astype(
        TOKEN_ID_DTYPE
    )
    content, read_sizes = encode_token_file(ids), []

    class CountingReader:
        def read_at(self, size, start):
            read_sizes.append(size)
            return content[start : start + size]

    position = int(np.flatnonzero(ids == 50_000)[-1])
    assert TokenFile(CountingReader()).token(position) == 50_000
    assert sum(read_sizes) < 300 and len(content) < 1.6 * len(ids)


def test_rejects_corrupt_files():
    # Simulate corruption by truncating each end of a valid file.
    content = encode_token_file(np.arange(100, dtype=TOKEN_ID_DTYPE))
    for truncated in (content[8:], content[:-8]):
        with pytest.raises(ValueError, match="token file"):
            TokenFile(pa.BufferReader(truncated)).tokens(0, 100)


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path, path, ids_of):
    store_dir = str(tmp_path / "a é")
    rows = with_edge_case_rows([(i, generate_text(i, 50)) for i in range(60)])
    spark_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, spark_conf):
        token_store.write_tokens(
            documents(spark, rows), store_dir, path, 2, file_tokens=1000
        )
    assert token_store.read_manifest(spark, store_dir).count() > 5
    stored = token_store.read_tokens(spark, store_dir).toArrow().sort_by("start")
    assert_rows_equal(
        stored.select(["doc_id", "token_ids"]), [(i, ids_of(text)) for i, text in rows]
    )
    assert stored["doc_id"].to_pylist()[2:] == sorted(
        i for i, _ in rows if i is not None
    )
    assert stored["start"].to_pylist() == [0, *np.cumsum(stored["n_tokens"])[:-1]]

    stream = np.frombuffer(
        b"".join(stored["token_ids"].to_pylist()), TOKEN_ID_DTYPE
    ).tolist()
    valid_positions = [*range(0, len(stream), 997), len(stream) - 1]
    positions_df = create_literal_df(
        spark, zip([*valid_positions, 0, None, -1, len(stream)]), "position long"
    )
    assert_rows_equal(
        token_store.lookup_tokens(positions_df, store_dir),
        [(pos, stream[pos]) for pos in valid_positions],
    )


def test_only_committed_write_replaces_corpus(spark, tmp_path, path, monkeypatch):
    def write_and_read_ids(rows):
        token_store.write_tokens(documents(spark, rows), str(tmp_path), path, 2)
        return [
            row.doc_id
            for row in token_store.read_tokens(spark, str(tmp_path)).collect()
        ]

    assert write_and_read_ids([(1, "first")]) == [1]
    with monkeypatch.context() as patcher:
        patcher.setattr(token_store, "write_output", lambda *_: None)
        assert write_and_read_ids([(2, "second")]) == [1]
    assert write_and_read_ids([]) == []


def test_query_matches_tokenizers_library(spark, small_dir, ids_of):
    expected, start = [], 0
    for row in read_table(spark, small_dir, "documents").orderBy("doc_id").collect():
        ids = ids_of(row.text)
        expected.append((row.doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert_rows_equal(queries.build_token_store(spark, small_dir), expected)
