"""Split texts into pre-tokens: substrings that encode the same in isolation as in context."""

import json
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from sessionlens.llm.ragged import Ragged
from sessionlens.llm.tokenizing import (
    is_plain_byte_level,
    find_word_bounds,
    build_word_encoder,
)

# A model file is a protocol buffer, in which later fields override earlier ones. These bytes encode
# a normalizer_spec (field 3) with no character map (2), dummy prefix (3) or whitespace removal (4).
_NO_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")


class Frequencies(NamedTuple):
    """Sparse pre-token counts: ``distinct[code]`` occurs ``count`` times in the text at ``row``."""

    distinct: pa.Array
    row: np.ndarray
    code: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, bounds: np.ndarray) -> "Frequencies":
        """Count the pre-tokens delimited by ``bounds``, which must include the text boundaries."""
        encoded = Ragged(texts.values, bounds).to_binary().dictionary_encode()
        rows = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(bounds, texts.offsets))
        )
        pairs, count = np.unique(
            rows << 32 | encoded.indices.to_numpy(), return_counts=True
        )
        return cls(encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, count)


class SentencePiecePreTokenizer:
    """Pre-tokenizer for a ``sentencepiece`` model.

    These models have no word-splitting pattern, but every token is a vocabulary piece. Normalised
    text can therefore be split between any two characters that are never adjacent within a piece.
    """

    def __init__(self, model: bytes):
        self._whole = SentencePieceProcessor(model_proto=model)
        self._bare = SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)
        self._may_cut = _build_split_table(self._whole).ravel()

    def frequencies(self, column: pa.Array) -> Frequencies:
        """Count the pre-tokens in each text of a column of UTF-8 bytes."""
        decoded = (text.decode(errors="replace") for text in column.to_pylist())
        texts = Ragged.from_binary(
            pa.array(map(self._whole.normalize, decoded), pa.large_string())
        )
        is_split = np.ones(len(texts.values) + 1, bool)
        is_split[1:-1] = self._may_cut[
            texts.values[:-1].astype(np.uint16) << 8 | texts.values[1:]
        ]
        is_split[texts.offsets] = True
        return Frequencies.of(texts, np.flatnonzero(is_split))

    def count_pieces(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return np.fromiter(map(len, map(self._bare.encode, pre_tokens)), np.int64)


class ByteLevelPreTokenizer:
    """Pre-tokenizer for a byte-level ``tokenizers`` file. Words keep their leading whitespace."""

    def __init__(self, spec: bytes):
        if not is_plain_byte_level(json.loads(spec)):
            raise ValueError(
                "only a byte-level vocabulary without a normaliser has fixed words"
            )
        self._encode = build_word_encoder(spec.decode())

    def frequencies(self, column: pa.Array) -> Frequencies:
        """Count the pre-tokens in each text of a column of UTF-8 bytes."""
        texts = Ragged.from_binary(column)
        return Frequencies.of(texts, find_word_bounds(texts))

    def count_pieces(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        return self._encode(pre_tokens).lengths


def _build_split_table(model: SentencePieceProcessor) -> np.ndarray:
    """Build a lookup table that is true where no token spans two adjacent characters.

    It is indexed by the last byte of one character and the first byte of the next.
    """
    piece_ids = range(model.get_piece_size())
    if not any(map(model.is_byte, piece_ids)):
        raise ValueError(
            "without byte fallback, unknown characters merge across pre-tokens"
        )
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for piece_id in piece_ids:
        if not (model.is_byte(piece_id) or model.is_control(piece_id)):
            for left, right in pairwise(model.id_to_piece(piece_id)):
                can_split[left.encode()[-1], right.encode()[0]] = False
    return can_split
