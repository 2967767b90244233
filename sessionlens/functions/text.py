"""Text helpers for app ids and session descriptions: formatting, accent stripping and tokenizing."""

import unicodedata
from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sessionlens.functions.casing import lower

# Description format: "<prefix>.tag: <value> tag_t: <name>.tag: ...", with nulls written as "nan".
TAG_VALUE_PREFIX = ".tag: "
TAG_NAME_PREFIX = " tag_t: "
NULL_TEXT = "nan"


def build_tagged_text(prefix: Column, tags: Mapping[str, Column]) -> Column:
    """Concatenate ``prefix`` and one dot-separated part per tag. The result is never null."""

    def format_value(value: Column) -> Column:
        return F.coalesce(value.cast("string"), F.lit(NULL_TEXT))

    parts = [format_value(prefix)]
    for name, value in tags.items():
        parts += [
            F.lit(TAG_VALUE_PREFIX),
            format_value(value),
            F.lit(TAG_NAME_PREFIX + name),
        ]
    return F.concat(*parts)


def count_dots(text: Column) -> Column:
    """Count the dots in ``text``. For an app id, this is its depth."""
    return F.length(text) - F.length(F.replace(text, F.lit(".")))


def tokenize_on_dots(text: Column) -> Column:
    """Lower-case ``text`` and split it on dots, keeping spaces and empty tokens."""
    return F.split(lower(text), r"\.", -1)


def tokenize_without_accents(text: Column) -> Column:
    """Like ``tokenize_on_dots``, but strip accents. This is done first because NFKD can add dots."""
    return F.split(strip_accents(lower(text)), r"\.", -1)


def strip_accents(text: Column) -> Column:
    """Normalize ``text`` to NFKD and drop combining marks: й becomes и and é becomes e.

    Implemented as an Arrow UDF because Spark has no built-in Unicode normalization.
    """
    return F.arrow_udf(_strip_accents_batch, StringType())(text)


def dictionary_encode_tokens(lowercase_texts: pa.Array) -> pa.ListArray:
    """Dictionary-encoded Arrow version of ``tokenize_without_accents`` for non-null lower-cased text."""
    parts = pc.split_pattern(lowercase_texts.cast(pa.string()), ".")
    encoded = parts.values.dictionary_encode()
    normalized = pc.split_pattern(
        pa.array(map(_strip_accents_text, encoded.dictionary.to_pylist()), pa.string()),
        ".",
    )
    terms = normalized.values.dictionary_encode()
    term_ids_per_part = pa.ListArray.from_arrays(
        normalized.offsets, terms.indices
    ).take(encoded.indices)
    tokens = pa.DictionaryArray.from_arrays(term_ids_per_part.values, terms.dictionary)
    return pa.ListArray.from_arrays(
        term_ids_per_part.offsets.take(parts.offsets), tokens
    )


def _strip_accents_batch(texts: pa.Array) -> pa.Array:
    # Most parts repeat across descriptions, so normalize each distinct part only once.
    parts = pc.split_pattern(texts.cast(pa.string()), ".")
    encoded = parts.values.dictionary_encode()
    normalized = pa.array(
        map(_strip_accents_text, encoded.dictionary.to_pylist()), pa.string()
    ).take(encoded.indices)
    regrouped = pa.ListArray.from_arrays(
        parts.offsets, normalized, mask=parts.is_null()
    )
    return pc.binary_join(regrouped, ".")


def _strip_accents_text(text: str) -> str:
    if text.isascii():
        return text
    return "".join(
        c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c)
    )
