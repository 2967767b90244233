"""Spark helpers shared by the operators: text expressions and per-document joins."""

import string
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.lookup import Lookup

Spec = TypeVar("Spec")
Tool = TypeVar("Tool")

ASCII_WHITESPACE = " \t\n\v\f\r"

ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<directory>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to a string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def to_hex64(word: Column) -> Column:
    """Format a 64-bit word as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", word)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nest_document_columns(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the rest in a ``row`` struct to avoid name clashes."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.struct("*").withField("text", F.lit("")).alias("row"),
    )


def unnest_document_columns(nested_df: DataFrame, **columns: Column) -> DataFrame:
    """Reverse ``nest_document_columns``, and add or replace the given ``columns``."""
    fields = {
        name: F.col("row")[name] for name in nested_df.schema["row"].dataType.names
    }
    fields |= {"text": F.col("text"), **columns}
    return nested_df.select(*(value.alias(name) for name, value in fields.items()))


def document_key() -> list[Column]:
    """Return the join key for decisions. The hash distinguishes texts that share an id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def with_decision(documents: DataFrame, decisions: DataFrame, name: str) -> DataFrame:
    """Left join column ``name`` from ``decisions``, which must be unique on ``document_key``.

    The decisions are computed once and their size is measured. Within the broadcast limit they are
    broadcast, so the texts are not shuffled. Otherwise a shuffle hash join is used to avoid a sort.
    """
    lookup = Lookup.of(
        decisions.select("doc_id", "text_hash", name), ["doc_id", "text_hash"]
    )
    right_id_col, right_hash_col = (f"{key}_{uuid.uuid4().hex}" for key in lookup.keys)
    lookup_df = lookup.table.toDF(right_id_col, right_hash_col, name)
    join_condition = (F.col("doc_id") == F.col(right_id_col)) & (
        F.xxhash64("text") == F.col(right_hash_col)
    )
    return (
        documents.drop(name)
        .join(
            lookup_df.hint("broadcast" if lookup.is_small else "shuffle_hash"),
            join_condition,
            "left",
        )
        .drop(right_id_col, right_hash_col)
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already configures a size."""
    if spark.conf.get(ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONFIG_KEY, str(ARROW_BATCH_BYTES))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Spec], Tool], spec: Spec
) -> Callable[[], Tool]:
    """Return a getter for use in tasks that caches ``factory(spec)`` in each Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"spec": spec})

    def get_resource() -> Tool:
        state = broadcast_state.value
        if "tool" not in state:
            state["tool"] = factory(state["spec"])
        return state["tool"]

    return get_resource
