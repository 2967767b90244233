"""Spark session setup, shared storage and job execution helpers."""

import atexit
import gc
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SKETCH_MERGE_BUCKETS = 1000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("sessionlens")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="sessionlens-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{get_shared_dir(spark)}/sessionlens-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so that executor loss cannot change the data."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def with_codegen_barrier(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged behind a code generation barrier, without a shuffle.

    Whole-stage codegen fuses a long chain of projections and joins into one method, which the JVM
    interprets instead of JIT-compiling once it exceeds 8,000 bytes. Predicate pushdown also copies
    expressions into each pushed filter. Passing every row through a generator prevents both.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


def ensure_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a freshly read table if it has too few partitions to use the available cores.

    This is only worthwhile before expensive per-row work. A large table is returned unchanged.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(n_cores)
        if 2 * scan_df.rdd.getNumPartitions() < n_cores
        else scan_df
    )


def group_by_merge_bucket(rows: DataFrame, *keys: str) -> GroupedData:
    """Group ``rows`` for the first stage of a two-stage merge of per-task sketches.

    The scan keeps its parallelism, and with a million tasks each merge has at most 1,000 inputs.
    """
    return rows.withColumn(
        "_lane", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS
    ).groupBy(*keys, "_lane")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to the session for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such that the optimizer knows it is small."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@cache
def gc_freeze_once() -> None:
    """Exclude all existing objects from future garbage collection. Runs once per process.

    A Python worker runs garbage collection after every task, and traversing its loaded modules
    takes as long as a short task. Stages with thousands of tasks call this before reading rows.
    """
    gc.collect()
    gc.freeze()


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``func`` to the items in a thread pool so that their Spark jobs share the cluster.

    Uses one thread per item by default.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max_workers or max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_steps_concurrently(
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
