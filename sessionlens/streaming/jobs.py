"""Streaming jobs that incrementally update tables from the session feed.

Each job has one function that returns its sink table and one that starts its query. Results are
independent of row order, retries, batch boundaries and restarts. Micro-batches use the same
operators as the batch jobs, so skew on app or location keys is handled the same way.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sessionlens.models.store import Scorer
from sessionlens.operators.deliveries import (
    DELIVERY_ORDER,
    hourly_activity,
    latest_deliveries,
)
from sessionlens.operators.features import FeatureBuilder, with_tags
from sessionlens.operators.imputation import impute
from sessionlens.operators.lookup import Lookup
from sessionlens.runtime import materialize
from sessionlens.schemas import DELIVERIES_SCHEMA, PROBABILITIES_SCHEMA
from sessionlens.sources.batch_tables import AppendTable, UpsertTable
from sessionlens.streaming.feed import Feed


def delivery_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of deduplicated raw deliveries."""
    return AppendTable(spark, f"{output_dir}/deliveries", DELIVERIES_SCHEMA)


def start_landing(feed: Feed, output_dir: str) -> StreamingQuery:
    """Start the query that populates ``delivery_table``."""
    return feed.write(feed.first_deliveries(), delivery_table(feed.spark, output_dir))


def tag_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of imputed categories and location, device and time tags per delivery."""
    schema = (
        "delivery_id bigint, session_id bigint, gamecategory string, subgamecategory string,"
        " type_city string, size_city string, timezone int, os_ string, new_phone string,"
        " loc_weekday_tag string, loc_is_weekend_tag string, loc_is_academic_year_tag string,"
        " loc_time_of_day_tag string"
    )
    return AppendTable(spark, f"{output_dir}/tags", schema)


def start_tagging(
    feed: Feed, builder: FeatureBuilder, output_dir: str
) -> StreamingQuery:
    """Start the query that populates ``tag_table`` using the builder's mode and place lookups."""

    def tag_batch(batch_df: DataFrame, batch_name: str) -> DataFrame:
        return with_tags(impute(materialize(batch_df), builder.modes), builder.places)

    return feed.write(
        feed.first_deliveries(), tag_table(feed.spark, output_dir), tag_batch
    )


def model_score_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of the boosted classifiers' five segment probabilities per delivery."""
    schema = (
        f"delivery_id bigint, session_id bigint, segment int, {PROBABILITIES_SCHEMA}"
    )
    return AppendTable(spark, f"{output_dir}/model_scores", schema)


def start_model_scoring(feed: Feed, scorer: Scorer, output_dir: str) -> StreamingQuery:
    """Start the query that populates ``model_score_table``."""

    def score_batch(batch_df: DataFrame, batch_name: str) -> DataFrame:
        return scorer.score(materialize(batch_df))

    return feed.write(
        feed.first_deliveries(), model_score_table(feed.spark, output_dir), score_batch
    )


def baseline_score_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of baseline probabilities for each session's latest delivery."""
    schema = f"session_id bigint, delivery_id bigint, {PROBABILITIES_SCHEMA}"
    return UpsertTable(spark, f"{output_dir}/baseline_scores", schema, ["session_id"])


def start_baseline_scoring(
    feed: Feed, prior: Lookup, output_dir: str
) -> StreamingQuery:
    """Start the query that populates ``baseline_score_table``.

    The state store tracks each session's latest delivery, so batches never read the sink table.
    """

    def score_batch(batch_df: DataFrame, batch_name: str) -> DataFrame:
        return prior.attach(materialize(batch_df))

    latest_df = latest_deliveries(
        feed.deliveries().select("session_id", *DELIVERY_ORDER, "bundle")
    )
    return feed.write(
        latest_df, baseline_score_table(feed.spark, output_dir), score_batch, "update"
    )


def activity_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the table of ``hourly_activity`` counts, upserted as late deliveries arrive."""
    schema = (
        "hour_start timestamp_ntz, n_deliveries bigint, n_late bigint, n_labelled bigint,"
        " n_no_category bigint"
    )
    return UpsertTable(
        spark, f"{output_dir}/hourly_activity", schema, ["hour_start"], n_buckets=1
    )


def start_activity_monitor(feed: Feed, output_dir: str) -> StreamingQuery:
    """Start the query that populates ``activity_table``."""
    hourly_df = hourly_activity(feed.first_deliveries())
    return feed.write(
        hourly_df, activity_table(feed.spark, output_dir), output_mode="update"
    )
