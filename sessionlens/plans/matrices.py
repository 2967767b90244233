"""Build and store the feature matrices for app ids and session descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.cleaning import clean_sessions, keep_platform
from sessionlens.operators.corpus import build_corpus, with_description
from sessionlens.operators.matrices import (
    BundleMatrix,
    DescriptionMatrix,
    FeatureMatrix,
)
from sessionlens.operators.places import build_place_lookup
from sessionlens.runtime import (
    with_codegen_barrier,
    materialize,
    run_steps_concurrently,
)
from sessionlens.sources import files
from sessionlens.sources.tables import read_input, read_logs, store_output


def run_matrices(
    spark: SparkSession, input_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Fit both matrices on the labelled log, and store the train and test document vectors.

    The result maps each matrix name to its distinct non-null documents, with ``features``,
    ``n_ignored`` and an ``in_train`` flag. Feature indices and vectors are committed atomically.
    """
    train, test = read_logs(spark, input_dir, "train", "test").values()
    places = build_place_lookup(read_input(spark, input_dir, "settlements"))
    corpus = build_corpus(clean_sessions(train), places)
    described = with_description(keep_platform(test), places)
    with files.write_new_version(spark, f"{output_dir}/matrices", "fit") as folder:
        bundles, descriptions = run_steps_concurrently(
            spark,
            lambda: _store_matrix(BundleMatrix, train, test, folder),
            lambda: _store_matrix(DescriptionMatrix, corpus, described, folder),
        )
    return {BundleMatrix.name: bundles, DescriptionMatrix.name: descriptions}


def resolve_matrices_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the folder with the latest ``<name>_positions`` and ``<name>_vectors`` outputs."""
    return files.get_latest_version(spark, f"{output_dir}/matrices").path


def _store_matrix(
    matrix_cls: type[FeatureMatrix], train: DataFrame, test: DataFrame, folder: str
) -> DataFrame:
    splits = {
        True: with_codegen_barrier(train.select(matrix_cls.name)),
        False: with_codegen_barrier(test.select(matrix_cls.name)),
    }
    flagged = (
        df.select(matrix_cls.name, F.lit(in_train).alias("in_train"))
        for in_train, df in splits.items()
    )
    grouped = DataFrame.union(*flagged).dropna().groupBy(matrix_cls.name)
    documents = materialize(grouped.agg(F.bool_or("in_train").alias("in_train")))
    matrix_cls.fit(documents.filter("in_train")).save(folder)
    vectors = matrix_cls.load(train.sparkSession, folder).vectors(documents)
    return store_output(
        documents.join(vectors, matrix_cls.name), folder, f"{matrix_cls.name}_vectors"
    )
