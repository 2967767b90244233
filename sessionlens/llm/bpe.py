"""Byte-pair encoding and decoding of documents, without a shuffle.

The vocabulary is a byte-level BPE file from the ``tokenizers`` library, with or without end-of-word
suffixes. The library is used only for the file's Unicode normalizer and pre-tokenizer, so that the
character tables match those the vocabulary was trained with. ``MergeTable`` applies the merges.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sessionlens.llm.corpus import limit_arrow_batches, cache_per_worker, text_or_empty
from sessionlens.llm.merge_table import MergeTable
from sessionlens.llm.ragged import Ragged, lengths_to_offsets
from sessionlens.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    WordCache,
    has_plain_added_tokens,
    read_tokenizer_spec,
)

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte for index, byte in enumerate(_UNPRINTABLE)
}

# Test inputs that detect whether a pre-tokenizer attaches whitespace to the preceding text.
_PROBE_STRINGS = [
    (word, f"{space}{word}")
    for word in "a1."
    for space in (" ", "  ", "\n", "\r\n", "\t")
]


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column. Null or empty text yields no tokens.

    No special tokens are added, but any that appear literally in the text map to their own ids.
    Duplicate rows are each encoded, and an existing ``token_ids`` column is overwritten.
    """
    spark = documents.sparkSession
    spec = _read_validated_spec(tokenizer_path)
    limit_arrow_batches(spark)
    get_word_cache = cache_per_worker(
        spark, lambda spec_json: WordCache(WordEncoder(spec_json).encode), spec
    )

    @F.arrow_udf("binary")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return get_word_cache().encode(texts).to_binary()

    return documents.withColumn("token_ids", encode_batch(text_or_empty()))


def decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, including special tokens.

    If the vocabulary has no decoder, tokens are joined with spaces. Unknown ids are skipped, and
    null yields an empty string. Duplicate rows are each decoded, and an existing ``decoded_text``
    column is overwritten.
    """
    limit_arrow_batches(documents.sparkSession)
    get_decoder = cache_per_worker(
        documents.sparkSession, Decoder, _read_validated_spec(tokenizer_path)
    )

    @F.arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return get_decoder().decode(Ragged.from_binary(token_ids, TOKEN_ID_DTYPE))

    text = F.make_valid_utf8(decode_batch("token_ids").cast("string"))
    return documents.withColumn("decoded_text", text)


class WordEncoder:
    """Splits words into pre-tokens and applies BPE merges within each distinct pre-token."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        model = config["model"]
        self._splitter = _splitter(config)
        vocabulary = model["vocab"]
        end_of_word_suffix = model["end_of_word_suffix"] or ""
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(_CHAR_TO_BYTE)) + 1), np.int64
        )
        for symbol in _CHAR_TO_BYTE:
            self._inner_ids[ord(symbol)] = vocabulary[symbol]
            self._final_ids[ord(symbol)] = vocabulary[symbol + end_of_word_suffix]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.merge_table = MergeTable(merges, max(vocabulary.values()) + 1)

    def encode(self, words: list[str]) -> Ragged:
        """Return the token ids of each word."""
        pretoken_to_index = {
            token_id: index for index, token_id in enumerate(self._added.values())
        }
        indices, counts = [], []
        for pretokens in map(self._pieces, words):
            indices += [
                pretoken_to_index.setdefault(pretoken, len(pretoken_to_index))
                for pretoken in pretokens
            ]
            counts.append(len(pretokens))
        merged = self.merge_table.encode(
            self.symbols(list(pretoken_to_index)[len(self._added) :])
        )
        distinct_encodings = Ragged.of_lengths(
            np.append(list(self._added.values()), merged.values).astype(TOKEN_ID_DTYPE),
            np.append(np.ones(len(self._added), int), merged.lengths),
        )
        ids = Ragged.from_binary(
            distinct_encodings.to_binary().take(np.array(indices, int)), TOKEN_ID_DTYPE
        )
        return Ragged(ids.values, ids.offsets[lengths_to_offsets(counts)])

    def symbols(self, pretokens: list[str]) -> Ragged:
        """Convert byte-level pre-tokens to the token ids of their individual bytes."""
        code_points = np.frombuffer("".join(pretokens).encode("utf-16-le"), "<u2")
        symbols = Ragged.of_lengths(
            self._inner_ids[code_points], list(map(len, pretokens))
        )
        last_positions = symbols.offsets[1:] - 1
        symbols.values[last_positions] = self._final_ids[code_points[last_positions]]
        return symbols

    def _pieces(self, word: str) -> list[str | int]:
        """Split a word into byte-level pre-tokens, representing added tokens by their ids."""
        pretokens = []
        for part in self._added_pattern.split(word):
            pretokens += (
                [self._added[part]] if part in self._added else self._splitter(part)
            )
        return pretokens


class Decoder:
    """Decodes token ids back into text bytes."""

    def __init__(self, spec: str):
        config = json.loads(spec)
        has_decoder = config["decoder"] is not None
        id_to_bytes = {
            token_id: (
                bytes(map(_CHAR_TO_BYTE.get, token)) if has_decoder else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)
        self._separator = b"" if has_decoder else b" "

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids to bytes."""
        known_positions = np.flatnonzero(self._is_known.take(ids.values, mode="clip"))
        tokens = self._spellings.take(ids.values[known_positions])
        rows = pa.LargeListArray.from_arrays(
            np.searchsorted(known_positions, ids.offsets), tokens
        )
        return pc.binary_join(rows, self._separator)


def _splitter(config: dict):
    """Build a function that normalizes text and splits it into byte-level pre-tokens."""
    empty_vocab_overrides = {
        "added_tokens": [],
        "model": config["model"] | {"vocab": {}, "merges": []},
    }
    tokenizer = Tokenizer.from_str(json.dumps(config | empty_vocab_overrides))
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [pretoken for pretoken, _ in pre_tokenize(normalize(text))]


def _read_validated_spec(tokenizer_path: str) -> str:
    spec = read_tokenizer_spec(tokenizer_path)
    config = json.loads(spec)
    model = config["model"]
    if (
        model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or not has_plain_added_tokens(config)
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE vocabulary")
    split = _splitter(config)
    if any(
        split(head + tail) != split(head) + split(tail) for head, tail in _PROBE_STRINGS
    ):
        raise ValueError(
            f"the pieces of {tokenizer_path} do not end where white space begins"
        )
    return spec
