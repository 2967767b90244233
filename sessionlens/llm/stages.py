"""Corpus preparation stages, each with the signature ``(spark, documents, data_dir) -> DataFrame``.

Every stage but the last preserves the input columns, including extra columns of any name. See the
underlying operators for how null or duplicate ids and null or empty texts are handled. Empty input
produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import line_dedup, passage_dedup, queries, simhash, toxicity
from sessionlens.llm.corpus import unnest_document_columns, nest_document_columns
from sessionlens.runtime import ensure_parallelism


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the ``labels`` in ``data_dir``."""
    return toxicity.drop_toxic(
        ensure_parallelism(documents), queries.fit_toxicity(spark, documents, data_dir)
    )


def drop_boilerplate_lines(
    _spark: SparkSession, documents: DataFrame, _data_dir: str
) -> DataFrame:
    """Remove boilerplate lines. All documents are kept, even if no lines remain."""
    return _apply_text_operator(documents, line_dedup.dedup_lines)


def drop_near_duplicates(
    _spark: SparkSession, documents: DataFrame, _data_dir: str
) -> DataFrame:
    """Keep a single row with the smallest id per SimHash group, even if that row is duplicated."""
    return simhash.drop_near_duplicates(ensure_parallelism(documents))


def drop_repeated_passages(
    _spark: SparkSession, documents: DataFrame, _data_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document. All documents are kept."""
    return _apply_text_operator(documents, passage_dedup.dedup_passages)


def pack_sequences(
    _spark: SparkSession, documents: DataFrame, _data_dir: str
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its position and token ids."""
    return queries.pack_documents(documents)


def _apply_text_operator(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace non-null ``text`` with the operator's ``kept_text`` and update any ``n_chars``."""
    transformed_df = operator(nest_document_columns(documents))
    result_df = unnest_document_columns(
        transformed_df, text=F.when(F.col("text").isNotNull(), F.col("kept_text"))
    )
    if "n_chars" not in documents.columns:
        return result_df
    return result_df.withColumn("n_chars", F.length("text").cast("long"))
