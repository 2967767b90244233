"""Fit a compression-based toxicity classifier on labelled documents and score a corpus with it."""

from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.compression_model import WINDOW_THRESHOLDS, CompressionModel
from sessionlens.llm.corpus import limit_arrow_batches, text_or_empty
from sessionlens.llm.dictionaries import count_ngrams, train_dictionary
from sessionlens.models.arrays import matrix_to_column, column_to_matrix
from sessionlens.runtime import materialize, map_concurrently

_CALIBRATION_DIVISOR = 4


def fit(
    documents: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 3000,
    dictionary_bytes: int = 2**18,
) -> CompressionModel:
    """Train and calibrate a model on the documents labelled 1 or 0 in ``labels`` (doc_id, toxic).

    Samples at most ``sample_per_class`` whole documents per class by id hash. A quarter of the
    sample is held out to calibrate thresholds against dictionaries trained on the rest. The final
    dictionaries are trained on the full sample. Each is limited to ``dictionary_bytes``.

    Other label values are ignored, and an id with both labels is treated as toxic. If the labels
    carry no signal (for example, if there are none), the model predicts every text as non-toxic.
    """
    spark = documents.sparkSession
    limit_arrow_batches(spark)
    labelled_df = materialize(
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("is_toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample_df = _sample_per_class(documents, labelled_df, sample_per_class)
    ngram_counts = materialize(count_ngrams(sample_df))

    def train_model(train_filter: Column) -> CompressionModel:
        def train_class_dictionary(class_filter: Column) -> bytes:
            train_dfs = (df.filter(train_filter) for df in (sample_df, ngram_counts))
            return train_dictionary(*train_dfs, class_filter, dictionary_bytes)

        class_filters = (F.col("is_toxic"), ~F.col("is_toxic"))
        return CompressionModel(
            *map_concurrently(spark, train_class_dictionary, class_filters)
        )

    calibration_model, final_model = map_concurrently(
        spark, train_model, (~F.col("calibrates"), F.lit(True))
    )

    @F.arrow_udf("array<long>")
    def evidence_udf(texts: pa.Array) -> pa.Array:
        return matrix_to_column(_compute_evidence(calibration_model, texts))

    calibration_table = (
        sample_df.filter("calibrates")
        .select("is_toxic", evidence_udf("text"))
        .toArrow()
    )
    is_toxic = calibration_table["is_toxic"].to_numpy()
    # Sampling balances the classes, so reweight to restore the original class distribution.
    class_sizes = dict(labelled_df.groupBy("is_toxic").count().collect())
    weights = [class_sizes[label] for label in is_toxic] / np.bincount(is_toxic)[
        is_toxic.astype(int)
    ]
    evidence = column_to_matrix(
        calibration_table[1].combine_chunks(), len(WINDOW_THRESHOLDS)
    )
    calibration_model = calibration_model.calibrated(evidence, is_toxic, weights)
    return replace(
        calibration_model, toxic=final_model.toxic, ordinary=final_model.ordinary
    )


def score(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] and ``predicted`` (1 if the score is at least 0.5, else 0).

    The score depends only on the text and covers all of its windows. Null text is treated as empty
    and gets the lowest score. Duplicate rows are each scored, and existing ``score`` and
    ``predicted`` columns are overwritten. Requires no shuffle.
    """
    limit_arrow_batches(documents.sparkSession)

    @F.arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            1 / (1 + np.exp(-model.log_odds(_compute_evidence(model, texts))))
        )

    # Mark the UDF nondeterministic so Spark won't evaluate it twice or push it below a repartition.
    scored_df = documents.withColumn(
        "score", toxicity_udf.asNondeterministic()(text_or_empty())
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving all columns unchanged."""
    nested_df = documents.select("text", F.struct("*").alias("row"))
    return score(nested_df, model).filter(F.col("predicted") == 0).select("row.*")


def _compute_evidence(model: CompressionModel, texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(model.measurer(), texts.to_pylist()), (int, len(WINDOW_THRESHOLDS))
    )


def _sample_per_class(
    documents: DataFrame, labelled_df: DataFrame, max_per_class: int
) -> DataFrame:
    id_hash = F.xxhash64("doc_id")
    class_dfs = (
        labelled_df.filter(F.col("is_toxic") == label) for label in (False, True)
    )
    sampled_ids = reduce(
        DataFrame.union, (df.orderBy(id_hash).limit(max_per_class) for df in class_dfs)
    )
    return materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id", "is_toxic")
        .agg(F.max(text_or_empty()).alias("text"))
        .withColumn(
            "calibrates", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_DIVISOR)) == 0
        )
    )
