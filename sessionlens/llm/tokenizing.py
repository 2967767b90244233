"""Tokenization with a word-level cache to avoid re-encoding repeated words.

Token ids are stored in Spark as binary values of little-endian unsigned 32-bit integers, which
``np.frombuffer(value, TOKEN_ID_DTYPE)`` reads without copying.
"""

import json
import os
from collections.abc import Callable
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sessionlens.llm.corpus import ASCII_WHITESPACE, cache_per_worker
from sessionlens.llm.ragged import (
    Ragged,
    extract_padded_strings,
    hash_columns,
    concat_ranges,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

EncodeFn = Callable[[pa.Array], Ragged]

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
_IS_ASCII_SPACE = np.isin(np.arange(256), list(ASCII_WHITESPACE.encode()))
_WORDS_PER_CALL = 128
_KEY_WORDS, _IDS_PER_SLOT = 3, 8


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_spec(tokenizer_path: str) -> str:
    """Read a ``tokenizers`` JSON file, which only needs to exist on the driver."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


def make_encoder_factory(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], EncodeFn]:
    """Return a factory that tasks call to get their worker's cached encoder.

    The encoder produces the same ids as the ``tokenizers`` library. Null text yields no tokens.
    """
    return cache_per_worker(
        spark, build_library_encoder, read_tokenizer_spec(tokenizer_path)
    )


def build_library_encoder(spec: str) -> EncodeFn:
    """Build an encoder without special tokens, truncation or padding.

    Uses a ``WordCache`` when encoding word by word gives identical results.
    """
    encode_batch = build_word_encoder(spec)
    if is_plain_byte_level(json.loads(spec)):
        return WordCache(encode_batch).encode
    return lambda texts: encode_batch(texts.fill_null("").to_pylist())


def build_word_encoder(spec: str) -> Callable[[list[str]], Ragged]:
    """Build a function that encodes many short texts independently using ``tokenizers``."""
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> Ragged:
        ids, lengths = [], [np.empty(0, np.int64)]
        for chunk in batched(texts, _WORDS_PER_CALL):
            encoding = tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(chunk))
            )
        values = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)
        return Ragged.of_lengths(values, np.concatenate(lengths))

    return encode_batch


class WordCache:
    """Encodes texts word by word, storing token ids in a fixed-size, direct-mapped cache.

    A word is a run of whitespace plus the non-whitespace characters that follow it.
    ``encode_words`` must return the same ids for a word in isolation as within a text. Each word
    hashes to one slot and evicts the previous entry on a collision. Words too long for a slot are
    re-encoded in every batch.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], Ragged], n_slots: int = 2_000_000
    ):
        self._encode_words = encode_words
        self._keys = np.zeros((n_slots, _KEY_WORDS), np.uint64)
        self._ids = np.zeros((n_slots, _IDS_PER_SLOT), TOKEN_ID_DTYPE)
        self._n_ids = np.zeros(n_slots, np.uint8)

    def encode(self, column: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        texts = Ragged.from_binary(column)
        word_bounds = find_word_bounds(texts)
        words = Ragged(texts.values, word_bounds).to_binary().dictionary_encode()
        ids = Ragged.from_binary(
            self._ids_of(words.dictionary).take(words.indices), TOKEN_ID_DTYPE
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(word_bounds, texts.offsets)]
        )

    def _ids_of(self, column: pa.Array) -> pa.Array:
        words = Ragged.from_binary(column)
        width = 8 * _KEY_WORDS - 1
        lengths = np.where(words.lengths <= width, words.lengths, 0)
        keys = extract_padded_strings(
            words.values, words.offsets[:-1], lengths, width
        ).view(np.uint64)
        slots = (hash_columns(keys.T) % len(self._keys)).astype(np.intp)
        is_cached = (lengths > 0) & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)

        n_ids = self._n_ids[slots[hits]]
        cached_ids = self._ids.take(concat_ranges(slots[hits] * _IDS_PER_SLOT, n_ids))
        uncached_words = column.take(misses).to_numpy(zero_copy_only=False)
        encoded = self._encode_words(
            [word.decode(errors="replace") for word in uncached_words]
        )
        self._remember(slots[misses], keys[misses], encoded)
        id_arrays = [
            Ragged.of_lengths(cached_ids, n_ids).to_binary(),
            encoded.to_binary(),
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.append(hits, misses), kind="stable")
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: Ragged) -> None:
        _, to_cache = np.unique(slots, return_index=True)
        to_cache = to_cache[ids.lengths[to_cache] <= _IDS_PER_SLOT]
        slots = slots[to_cache]
        n_ids = ids.lengths[to_cache]
        self._keys[slots], self._n_ids[slots] = keys[to_cache], n_ids
        values = ids.values[concat_ranges(ids.offsets[to_cache], n_ids)]
        self._ids.put(concat_ranges(slots * _IDS_PER_SLOT, n_ids), values)


def has_plain_added_tokens(config: dict) -> bool:
    """Return whether every added token is matched literally and within a single word."""
    return not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or token["normalized"]
        or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )


def is_plain_byte_level(config: dict) -> bool:
    """Return whether splitting a text at ``find_word_bounds`` leaves its token ids unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and has_plain_added_tokens(config)
    )


def find_word_bounds(texts: Ragged) -> np.ndarray:
    """Return the offsets of text boundaries and of ASCII whitespace not preceded by whitespace."""
    data = texts.values
    is_space = _IS_ASCII_SPACE[data]
    candidates = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    preceding_bytes = data[candidates - 2].astype(np.uint16) << 8 | data[candidates - 1]
    is_bound = np.zeros(len(data) + 1, bool)
    is_bound[candidates[~np.isin(preceding_bytes, _UNICODE_SPACE_SUFFIXES)]] = True
    is_bound[texts.offsets] = True
    return np.flatnonzero(is_bound)
