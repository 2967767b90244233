"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import json
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sessionlens.llm import bpe, queries
from sessionlens.llm.corpus import read_table
from sessionlens.llm.merge_table import MergeTable
from sessionlens.llm.ragged import Ragged
from sessionlens.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    WordCache,
    build_library_encoder,
    read_tokenizer_spec,
    resolve_tokenizer_path,
)
from sessionlens.runtime import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_edge_case_rows,
)

VOCABULARIES = [queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u2003\u0085'sa1.éΣ\u0301",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)


def pack_token_ids(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return pack_token_ids(ids), tokenizer.decode(ids, skip_special_tokens=False)


@cache
def build_encoders(name):
    spec = read_tokenizer_spec(resolve_tokenizer_path(name))
    small_cache = WordCache(bpe.WordEncoder(spec).encode, n_slots=20)
    return Tokenizer.from_str(spec), small_cache.encode, build_library_encoder(spec)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_round_trip_matches_reference_tokenizer(spark, name):
    path = resolve_tokenizer_path(name)
    rows = with_edge_case_rows([(i, generate_text(i, 60)) for i in range(20)])
    decoded_df = bpe.decode(bpe.encode(documents(spark, rows, 2), path), path)
    expected = [
        (doc_id, *reference_round_trip(build_encoders(name)[0], text))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        decoded_df.select("doc_id", "token_ids", "decoded_text"), expected
    )
    assert_rows_equal(bpe.decode(bpe.encode(documents(spark, []), path), path), [])


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokenizer, *word_encoders = build_encoders(name)
    for encode in word_encoders:
        ids = encode(pa.array(texts, pa.string())).to_binary().to_pylist()
        assert ids == [reference_round_trip(tokenizer, text)[0] for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=12),
    st.lists(
        st.lists(st.integers(0, 1), min_size=1, max_size=12), min_size=1, max_size=8
    ),
)
def test_compatibility_check_rejects_only_incorrect_proposals(merge_pairs, words):
    ranks = {}
    for left, right in merge_pairs:
        ranks.setdefault(
            (left % (len(ranks) + 2), right % (len(ranks) + 2)), len(ranks)
        )
    merge_table = MergeTable(
        [(*pair, rank + 2) for pair, rank in ranks.items()], len(ranks) + 2
    )
    for word in words:
        symbols, merged = Ragged.of_lengths(np.array(word), [len(word)]), list(word)
        while candidates := [
            (ranks[p], i) for i, p in enumerate(pairwise(merged)) if p in ranks
        ]:
            rank, pos = min(candidates)
            merged[pos : pos + 2] = [rank + 2]
        assert merge_table.encode(symbols).values.tolist() == merged
        proposal = merge_table.propose(symbols)
        proposal = proposal[proposal >= 0]
        assert merge_table.compatible(proposal[:-1], proposal[1:]).all() == (
            proposal.tolist() == merged
        )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_decode_handles_unknown_ids_and_invalid_utf8(spark, name):
    random_ids = np.random.default_rng(4).integers(0, 300, 99)
    rows = [[], [10**6, 5, 2**32 - 1], [127, 158, 222, 64], random_ids]
    df = create_literal_df(
        spark, [(None,), *((pack_token_ids(ids),) for ids in rows)], "token_ids binary"
    )
    expected = [
        (build_encoders(name)[0].decode(list(ids), False),) for ids in [[], *rows]
    ]
    assert_rows_equal(
        bpe.decode(df, resolve_tokenizer_path(name)).select("decoded_text"), expected
    )


def test_prefix_space_tokenizer_requires_library_encoder(spark, tmp_path):
    spec = json.loads(
        read_tokenizer_spec(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    )
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="white space"):
        bpe.encode(documents(spark, []), str(path))
    tokenizer = Tokenizer.from_file(str(path))
    ids = (
        build_library_encoder(path.read_text())(pa.array(EDGE_CASE_TEXTS))
        .to_binary()
        .to_pylist()
    )
    assert ids == [reference_round_trip(tokenizer, text)[0] for text in EDGE_CASE_TEXTS]


def test_query_matches_reference_tokenizer(spark, small_dir):
    expected = []
    for doc_id, text in read_table(spark, small_dir, "documents")[
        "doc_id", "text"
    ].collect():
        ids, decoded = reference_round_trip(
            build_encoders(queries.WORD_VOCABULARY)[0], text
        )
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, decoded.encode())]
        expected.append((doc_id, len(ids) // 4, *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, small_dir), expected)
