"""Session log storage bucketed by app, so that later joins on app do not shuffle the log.

This helps when a log is joined to several per-app tables that are too large to broadcast, such as
the nightly modes and prior. Bucketing on the app alone would be skewed: a hot app with a third of
the log would land in one file. The bucket key ``app_slot`` is therefore a hash of the app and a
salt, with the number of salts chosen per app. Each lookup table row is replicated once per salt of
its app, and only the lookup side is shuffled.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.casing import upper
from sessionlens.operators.lookup import KEY_WEIGHT, Lookup, hot_key_splits
from sessionlens.runtime import create_literal_df, materialize, get_shuffle_partitions
from sessionlens.sources import files

BUCKET_KEY_COLUMN = "app_slot"


@dataclass(frozen=True)
class BucketedLog:
    """Stored ``sessions`` with their ``BUCKET_KEY_COLUMN``, and the salt count of each hot app."""

    sessions: DataFrame
    hot_apps: DataFrame

    @classmethod
    def store(
        cls, sessions: DataFrame, base_dir: str, n_buckets: int | None = None
    ) -> "BucketedLog":
        """Write a log with a single shuffle and one file per bucket.

        ``n_buckets`` defaults to the number of shuffle partitions. The new version supersedes the
        existing log in ``base_dir`` once the write is committed.
        """
        spark = sessions.sparkSession
        n_buckets = n_buckets or get_shuffle_partitions(spark)
        hot_apps = hot_key_splits(
            materialize(sessions.groupBy(_app_hash()).count()), n_buckets
        )
        salted_df = _with_bucket_key(
            sessions, hot_apps, F.pmod(F.xxhash64("session_id"), _salt_count())
        )
        layout_df = create_literal_df(
            spark, [(salted_df.schema.toDDL(), n_buckets)], "columns string, n int"
        )
        with files.write_new_version(spark, base_dir, "buckets") as path:
            hot_apps.write.parquet(f"{path}/hot_apps")
            layout_df.write.parquet(f"{path}/layout")
            writer = salted_df.repartition(n_buckets, BUCKET_KEY_COLUMN).write.bucketBy(
                n_buckets, BUCKET_KEY_COLUMN
            )
            location = files.qualify_path(spark, f"{path}/sessions")
            writer.sortBy(BUCKET_KEY_COLUMN).saveAsTable(
                _table_name(location), "parquet", path=location
            )
        return cls.open(spark, base_dir)

    @classmethod
    def open(cls, spark: SparkSession, base_dir: str) -> "BucketedLog":
        """Load the latest log in ``base_dir``, registering it in the session catalog if needed."""
        path = files.get_latest_version(spark, base_dir).path
        ((schema_ddl, n_buckets),) = spark.read.parquet(f"{path}/layout").collect()
        location = files.qualify_path(spark, f"{path}/sessions")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_table_name(location)} ({schema_ddl}) USING parquet"
            f" CLUSTERED BY ({BUCKET_KEY_COLUMN}) SORTED BY ({BUCKET_KEY_COLUMN}) INTO {n_buckets} BUCKETS"
            " LOCATION {location}",
            location=location,
        )
        return cls(
            spark.table(_table_name(location)), spark.read.parquet(f"{path}/hot_apps")
        )

    def lookup(self, table: DataFrame) -> Lookup:
        """Build a lookup for this log from a table with one row per raw or uppercase ``bundle``."""
        base_lookup = Lookup.of(table, ["bundle"])
        return _BucketedLookup(
            base_lookup.table, base_lookup.keys, base_lookup.n_bytes, self.hot_apps
        )


@dataclass(frozen=True)
class _BucketedLookup(Lookup):
    hot_apps: DataFrame

    def attach(self, df: DataFrame, needed: Column | None = None) -> DataFrame:
        if self.is_small:
            return super().attach(df, needed)
        all_salts = F.explode(F.sequence(F.lit(0).cast("long"), _salt_count() - 1))
        lookup_df = _with_bucket_key(
            self.table.drop(KEY_WEIGHT), self.hot_apps, all_salts
        )
        lookup_df = lookup_df.withColumnsRenamed(
            {BUCKET_KEY_COLUMN: "_their_slot", "bundle": "_their_app"}
        )
        # Using "=" would make the app a join key, so Spark would repartition and shuffle the log.
        same_app = F.col("bundle").between(F.col("_their_app"), F.col("_their_app"))
        same_bucket_key = F.col(BUCKET_KEY_COLUMN) == F.col("_their_slot")
        joined_df = df.join(lookup_df.hint("merge"), same_bucket_key & same_app, "left")
        return joined_df.drop("_their_slot", "_their_app")


def _app_hash() -> Column:
    return F.xxhash64(upper("bundle")).alias("_key_hash")


def _salt_count() -> Column:
    return F.coalesce("_n_splits", F.lit(1))


def _with_bucket_key(df: DataFrame, hot_apps: DataFrame, salt: Column) -> DataFrame:
    joined_df = df.select("*", _app_hash()).join(
        F.broadcast(hot_apps), "_key_hash", "left"
    )
    bucket_key = F.xxhash64("_key_hash", "_salt").alias(BUCKET_KEY_COLUMN)
    return joined_df.withColumn("_salt", salt).select(*df.columns, bucket_key)


def _table_name(location: str) -> str:
    return f"sessions_by_app_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
