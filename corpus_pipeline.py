"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

The input folder must contain ``documents.parquet`` and ``labels.parquet``. Each stage's output is
written to Parquet and read back by the next stage, which truncates lineage between stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from sessionlens.llm import stages
from sessionlens.llm.corpus import read_table
from sessionlens.runtime import build_session, new_work_dir
from sessionlens.sources.tables import store_output

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_boilerplate_lines),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("suffix_array_dedup", stages.drop_repeated_passages),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir`` and return the output of the packing stage.

    Each stage's output is written under the stage name in ``output_dir``, which defaults to a new
    folder in the cluster's shared working directory.
    """
    output_dir = output_dir or new_work_dir(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = store_output(stage(spark, df, sf_dir), output_dir, name)
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, tokenize and pack a corpus."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
