"""Count tokens per document without materializing the document's token ids.

A text's token count is the sum of the token counts of its pre-tokens. Each distinct pre-token in
the corpus is therefore encoded once, its piece count is joined to the per-document pre-token
frequencies, and the products are summed.

The most frequent pre-tokens occur in nearly every document and would skew a shuffle join. They are
identified from a sample and their counts are broadcast. Only the remaining pre-tokens are shuffled,
and none of them is a hot key. Sampling affects a pre-token's join strategy, never its count.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.corpus import (
    document_key,
    limit_arrow_batches,
    cache_per_worker,
    text_or_empty,
)
from sessionlens.llm.pre_tokens import ByteLevelPreTokenizer, SentencePiecePreTokenizer
from sessionlens.operators.lookup import row_bytes
from sessionlens.runtime import materialize

PreTokenizerFactory = Callable[[], SentencePiecePreTokenizer | ByteLevelPreTokenizer]

_PRE_TOKENIZERS_BY_SUFFIX = {
    ".model": SentencePiecePreTokenizer,
    ".json": ByteLevelPreTokenizer,
}
_DOCUMENT_KEY = ["doc_id", "text_hash"]


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    sample_size: int = 20_000,
    broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_copies`` for each document.

    Counts match the tokenizer's own library, excluding BOS, EOS and padding tokens. Null text is
    treated as empty and has zero tokens. Rows with the same id and text are deduplicated and
    counted in ``n_copies``; distinct texts with the same id, or a null id, produce separate rows.
    Other columns are ignored.

    Args:
        tokenizer_path: A ``sentencepiece`` model with byte fallback, or a byte-level ``tokenizers``
            file. It only needs to exist on the driver.
        sample_size: Approximate number of documents sampled to find frequent pre-tokens.
        broadcast_bytes: Maximum size of the broadcast table of frequent pre-token counts.
    """
    limit_arrow_batches(documents.sparkSession)
    file = Path(tokenizer_path)
    if file.suffix not in _PRE_TOKENIZERS_BY_SUFFIX:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(_PRE_TOKENIZERS_BY_SUFFIX)}, unlike {file.name}"
        )
    get_model = cache_per_worker(
        documents.sparkSession,
        _PRE_TOKENIZERS_BY_SUFFIX[file.suffix],
        file.read_bytes(),
    )
    texts_df = documents.select(
        *document_key(), text_or_empty().cast("binary").alias("text")
    )

    sample_df = texts_df.sample(
        min(sample_size / max(documents.count(), 1), 1.0), seed=0
    )
    frequent_df = _with_piece_counts(
        _select_frequent_pre_tokens(sample_df, get_model, broadcast_bytes), get_model
    )
    is_summary = F.col("pre_token").isNull()
    n_pieces = F.col("n_pieces")
    rare_entry = F.when(~is_summary & n_pieces.isNull(), F.struct("pre_token", "n"))
    partial_counts_df = materialize(
        _count_pre_tokens(texts_df, get_model)
        .join(F.broadcast(materialize(frequent_df)), "pre_token", "left")
        .groupBy(*_DOCUMENT_KEY, rare_entry.alias("rare"))
        .agg(
            F.sum(F.col("n") * n_pieces).alias("n_tokens"),
            F.max(F.when(is_summary, F.col("n"))).alias("n_bytes"),
            F.count_if(n_pieces.isNull()).alias("n_copies"),
        )
    )

    rare_df = partial_counts_df.filter(F.col("rare").isNotNull()).select(
        *_DOCUMENT_KEY, "rare.*"
    )
    rare_pieces_df = _with_piece_counts(
        rare_df.select("pre_token").distinct(), get_model
    )
    rare_counts_df = rare_df.join(rare_pieces_df.hint("merge"), "pre_token").select(
        *_DOCUMENT_KEY, (F.col("n") * n_pieces).alias("n_tokens")
    )
    frequent_counts_df = partial_counts_df.filter(F.col("rare").isNull()).withColumn(
        "n_tokens", _tokens_per_copy()
    )
    return (
        frequent_counts_df.unionByName(rare_counts_df, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("n_bytes", "n_tokens", "n_copies")))
        .drop("text_hash")
    )


def _tokens_per_copy() -> Column:
    return F.call_function("div", F.zeroifnull("n_tokens"), F.col("n_copies"))


def _count_pre_tokens(texts_df: DataFrame, get_model: PreTokenizerFactory) -> DataFrame:
    """Count the occurrences (``n``) of each ``pre_token`` in each text.

    Each text also gets a summary row with a null ``pre_token`` and its byte length in ``n``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.select(_DOCUMENT_KEY)
            freqs = get_model().frequencies(batch["text"])
            summaries = (keys, pa.nulls(len(batch), pa.binary()), batch["n_bytes"])
            entries = (
                keys.take(freqs.row),
                freqs.distinct.take(freqs.code),
                pa.array(freqs.count),
            )
            for rows, pre_tokens, n in (summaries, entries):
                yield rows.append_column("pre_token", pre_tokens).append_column("n", n)

    sized_df = texts_df.withColumn("n_bytes", F.length("text").cast("long"))
    return sized_df.mapInArrow(
        count_partition, "doc_id long, text_hash long, pre_token binary, n long"
    )


def _select_frequent_pre_tokens(
    sample_df: DataFrame, get_model: PreTokenizerFactory, n_bytes: int
) -> DataFrame:
    """Select the top pre-tokens by document frequency, using the lowest cutoff that fits ``n_bytes``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            freqs = get_model().frequencies(batch["text"])
            yield pa.record_batch(
                {"pre_token": freqs.distinct, "n": np.bincount(freqs.code)}
            )

    freq_df = sample_df.select("text").mapInArrow(
        count_partition, "pre_token binary, n long"
    )
    freq_df = materialize(freq_df.groupBy("pre_token").agg(F.sum("n").alias("n")))
    # Safe to collect: there is one row per frequency, and no frequency exceeds the sample size.
    bytes_by_freq = dict(
        sorted(
            freq_df.groupBy("n").agg(F.sum(row_bytes(freq_df))).collect(), reverse=True
        )
    )
    cumulative_bytes = zip(
        bytes_by_freq, accumulate(bytes_by_freq.values()), strict=True
    )
    cutoff = next((n for n, total in cumulative_bytes if total > n_bytes), 0)
    return freq_df.filter(F.col("n") > cutoff).select("pre_token")


def _with_piece_counts(
    pre_tokens_df: DataFrame, get_model: PreTokenizerFactory
) -> DataFrame:
    @F.arrow_udf("long")
    def count_pieces_udf(pre_tokens: pa.Array) -> pa.Array:
        texts = [
            pre_token.decode(errors="replace") for pre_token in pre_tokens.to_pylist()
        ]
        return pa.array(get_model().count_pieces(texts), pa.int64())

    return pre_tokens_df.withColumn("n_pieces", count_pieces_udf("pre_token"))
