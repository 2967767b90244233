"""Token id file format based on directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks, least significant bits first, and high-order zero chunks are omitted.
Level ``k`` stores the ``k``-th chunk of every id that has one, plus a continuation bitmap. An id's
index on the next level is its rank in the bitmap (the number of set bits before it), which a rank
directory provides in two small reads. Any token can thus be read without decoding its neighbours.

The file is a sequence of little-endian 64-bit words::

    header:       magic, document count, null-id document count (stored first), level count
    per level:    chunk width in bits, chunk count
    per document: document id
    per document: token start offset; followed by the total token count
    per level:    bit-packed chunks, never split across words;
                  on all but the last level, the bitmap and the rank of every 512th bit
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sessionlens.llm.ragged import Ragged, lengths_to_offsets
from sessionlens.llm.tokenizing import TOKEN_ID_DTYPE

# BPE vocabularies assign ids in descending order of frequency, so most ids fit in 12 bits.
CHUNK_BITS = (9, 3, 4, 16)

_WORD_DTYPE = np.dtype("<u8")
_MAGIC = int.from_bytes(b"TOKDAC01", "little")
_RANK_WORDS = 8
_FIXED_HEADER_WORDS = 4


def validate_chunk_bits(chunk_bits: Sequence[int]) -> None:
    """Raise ``ValueError`` unless the chunk widths are positive and sum to the token id width."""
    if min(chunk_bits) < 1 or sum(chunk_bits) != 8 * TOKEN_ID_DTYPE.itemsize:
        raise ValueError(
            f"chunk_bits must be positive and add up to 32, not {chunk_bits}"
        )


def encode_file(
    doc_ids: pa.Array, tokens: Ragged, chunk_bits: Sequence[int] = CHUNK_BITS
) -> bytes:
    """Serialize documents to the token file format. Null ids must come first."""
    validate_chunk_bits(chunk_bits)
    level_headers = []
    sections = []
    values = tokens.values
    for bits in chunk_bits:
        level_headers += [bits, len(values)]
        sections.append(_pack_bits(values & (2**bits - 1), bits))
        has_more = values > 2**bits - 1
        if not has_more.any():
            break
        bitmap = _pad_to_multiple(
            np.packbits(has_more, bitorder="little"), _WORD_DTYPE.itemsize
        ).view(_WORD_DTYPE)
        sections += [
            bitmap,
            lengths_to_offsets(np.bitwise_count(bitmap))[:-1:_RANK_WORDS],
        ]
        values = values.compress(has_more) >> bits
    header = np.array(
        [
            _MAGIC,
            len(doc_ids),
            doc_ids.null_count,
            len(level_headers) // 2,
            *level_headers,
        ]
    )
    parts = [header, doc_ids.fill_null(0).to_numpy(), tokens.offsets, *sections]
    return b"".join(part.astype(_WORD_DTYPE).tobytes() for part in parts)


@dataclass(frozen=True)
class _LevelLayout:
    """A level's chunk width and the word offsets of its three sections."""

    bits: int
    chunks: int
    bitmap: int
    ranks: int


class TokenFile:
    """Random-access reader for an open or memory-mapped token file. Reads only the words needed."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        header = self._words(0, _FIXED_HEADER_WORDS).tolist()
        magic, self.n_documents, self._n_without_id, n_levels = header
        if magic != _MAGIC:
            raise ValueError("not a token file")
        level_headers = (
            self._words(_FIXED_HEADER_WORDS, 2 * n_levels).reshape(-1, 2).tolist()
        )
        self.n_tokens = level_headers[0][1]
        self._index = _FIXED_HEADER_WORDS + 2 * n_levels
        self._levels, chunks_offset = [], self._index + 2 * self.n_documents + 1
        for bits, count in level_headers:
            bitmap_offset = chunks_offset + _ceil_div(count, 64 // bits)
            ranks_offset = bitmap_offset + _ceil_div(count, 64)
            self._levels.append(
                _LevelLayout(bits, chunks_offset, bitmap_offset, ranks_offset)
            )
            chunks_offset = ranks_offset + _ceil_div(count, 64 * _RANK_WORDS)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        index = self._words(self._index, 2 * self.n_documents + 1).astype(np.int64)
        is_null = np.arange(self.n_documents) < self._n_without_id
        return (
            pa.array(index[: self.n_documents], mask=is_null),
            index[self.n_documents :],
        )

    def token(self, position: int) -> int:
        """Return the token id at ``position``."""
        return int(self.tokens(position, position + 1)[0])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"tokens {start} to {stop} are not among {self.n_tokens}")
        return self._values(0, start, stop - start)

    def _values(self, depth: int, start: int, count: int) -> np.ndarray:
        if count == 0:
            return np.empty(0, TOKEN_ID_DTYPE)
        level = self._levels[depth]
        first_word, offset = divmod(start, 64 // level.bits)
        words = self._words(
            level.chunks + first_word, _ceil_div(offset + count, 64 // level.bits)
        )
        values = _unpack_bits(words, level.bits)[offset : offset + count]
        if depth + 1 < len(self._levels):
            block, offset = divmod(start, 64 * _RANK_WORDS)
            words = self._words(
                level.bitmap + block * _RANK_WORDS, _ceil_div(offset + count, 64)
            )
            has_more = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
            rank = int(self._words(level.ranks + block, 1)[0]) + int(
                has_more[:offset].sum()
            )
            continued = np.flatnonzero(has_more[offset : offset + count])
            values[continued] |= (
                self._values(depth + 1, rank, len(continued)) << level.bits
            )
        return values

    def _words(self, start: int, count: int) -> np.ndarray:
        data = self._source.read_at(
            count * _WORD_DTYPE.itemsize, start * _WORD_DTYPE.itemsize
        )
        if len(data) < count * _WORD_DTYPE.itemsize:
            raise ValueError("the token file is cut off")
        return np.frombuffer(data, _WORD_DTYPE)


def _ceil_div(count: int, size: int) -> int:
    return -(-count // size)


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))


def _bit_shifts(bits: int) -> np.ndarray:
    return np.arange(64 // bits, dtype=_WORD_DTYPE) * bits


def _pack_bits(chunks: np.ndarray, bits: int) -> np.ndarray:
    return _pad_to_multiple(chunks, 64 // bits).reshape(-1, 64 // bits) @ (
        1 << _bit_shifts(bits)
    )


def _unpack_bits(words: np.ndarray, bits: int) -> np.ndarray:
    return (words[:, None] >> _bit_shifts(bits)).astype(TOKEN_ID_DTYPE).ravel() & (
        2**bits - 1
    )
