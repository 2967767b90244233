"""Parquet streaming source for the session feed, with exactly-once writes."""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sessionlens.runtime import session_settings, get_shuffle_partitions
from sessionlens.schemas import DELIVERIES_SCHEMA
from sessionlens.sources.batch_tables import AppendTable

# Retries can arrive weeks late, so state cannot be expired with a watermark. RocksDB stores it on
# executor disk instead of the heap, and changelog checkpointing writes only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_MIN_ROWS_PER_PARTITION = 10_000


@dataclass(frozen=True)
class Feed:
    """A streaming source over a landing directory of delivery files.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch.
        interval: Processing-time trigger interval, such as ``"1 minute"``. By default the query
            processes all available files and then stops.
        n_partitions: Number of state store partitions. Defaults to the session's shuffle
            partitions. It is fixed when the query first starts, so leave room for growth.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    n_partitions: int | None = None

    @classmethod
    def replay(
        cls, deliveries_df: DataFrame, landing_dir: str, n_batches: int = 3
    ) -> "Feed":
        """Write deliveries to a new directory, to be replayed in about ``n_batches`` batches."""
        spark = deliveries_df.sparkSession
        n_rows = deliveries_df.count()
        deliveries_df.write.option(
            "maxRecordsPerFile", ceil(n_rows / n_batches)
        ).parquet(landing_dir)
        n_files = len(
            spark.read.schema(DELIVERIES_SCHEMA).parquet(landing_dir).inputFiles()
        )
        n_partitions = min(
            2 + n_rows // _MIN_ROWS_PER_PARTITION, get_shuffle_partitions(spark)
        )
        return cls(
            spark, landing_dir, max(n_files // n_batches, 1), n_partitions=n_partitions
        )

    def deliveries(self) -> DataFrame:
        """Return the raw stream of deliveries, including retries."""
        reader = self.spark.readStream.schema(DELIVERIES_SCHEMA)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def first_deliveries(self) -> DataFrame:
        """Return the stream deduplicated by ``delivery_id``, with no limit on lateness."""
        return self.deliveries().dropDuplicates(["delivery_id"])

    def write(
        self,
        stream_df: DataFrame,
        table: AppendTable,
        transform: Callable[
            [DataFrame, str], DataFrame
        ] = lambda batch_df, batch_name: batch_df,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that appends ``transform(batch_df, batch_name)`` to ``table`` per batch.

        The checkpoint is stored under the table path, so a restarted query resumes. Spark replays
        uncommitted batches; skipping those already in the table keeps the write idempotent.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_name = f"batch-{batch_id}"
            if table.has_batch(batch_name):
                # Already written, but Spark must still evaluate the batch to rebuild its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                table.append(transform(batch_df, batch_name), batch_name)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_DEFAULTS.items()
        }
        if self.n_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.n_partitions)
        # A streaming query snapshots the session config when it starts.
        with session_settings(self.spark, settings):
            return (
                stream_df.writeStream.outputMode(output_mode)
                .option("checkpointLocation", f"{table.path}/_checkpoint")
                .foreachBatch(write_batch)
                .trigger(**trigger)
                .start()
            )
