"""Audience segment profiles: activity by time, location, device and app."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions import device, labels
from sessionlens.functions.casing import lower, upper
from sessionlens.operators.cleaning import is_complete
from sessionlens.operators.features import with_tags
from sessionlens.operators.lookup import Lookup
from sessionlens.operators.ranking import top_k
from sessionlens.operators.times import with_time_features
from sessionlens.runtime import materialize, group_by_merge_bucket

PROFILE_TAGS = (
    "loc_is_weekend_tag",
    "loc_is_academic_year_tag",
    "loc_time_of_day_tag",
    "type_city",
    "size_city",
    "os_",
    "new_phone",
)


def tag_lift(
    sessions: DataFrame, places: Lookup, tags: Sequence[str] = PROFILE_TAGS
) -> DataFrame:
    """Compute each segment's share per tag value, and the lift over its overall share."""
    labelled = sessions.filter(labels.is_labelled())
    shares = labels.explode_segments(
        lambda s: {
            "n_sessions": labels.segment_count(s),
            "share": F.try_divide(labels.segment_count(s), labels.labelled_count()),
        }
    )
    overall_shares = (
        labelled.agg(*labels.count_by_segment())
        .select(shares)
        .select("segment", F.col("share").alias("overall_share"))
    )
    tag_counts = materialize(
        with_tags(labelled, places)
        .unpivot("segment", list(tags), "tag", "value")
        .groupBy("tag", "value")
        .agg(*labels.count_by_segment())
    )
    tag_shares = tag_counts.filter(F.col("value") != "").select("tag", "value", shares)
    lift = (F.col("share") / F.col("overall_share")).alias("lift")
    return (
        tag_shares.filter(F.col("n_sessions") > 0)
        .join(
            F.broadcast(overall_shares), "segment"
        )  # Safe to broadcast: always five rows
        .select("tag", "value", "segment", "n_sessions", "share", lift)
    )


def activity_by_hour(sessions: DataFrame) -> DataFrame:
    """Count sessions and distinct apps by segment, academic-year flag, local weekday and hour."""
    partition_cols = ["segment", "loc_is_academic_year"]
    total_sessions = F.sum("n_sessions").over(Window.partitionBy(*partition_cols))
    return (
        with_time_features(sessions.filter(labels.is_labelled()))
        .groupBy(*partition_cols, "loc_weekday", "loc_hour")
        .agg(
            F.count("loc_hour").alias("n_sessions"),
            F.count_distinct("bundle").alias("n_bundles"),
        )
        .filter(F.col("n_sessions") > 0)
        .withColumn("share", F.col("n_sessions") / total_sessions)
    )


def top_bundles(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` apps by session count for each region and segment, ignoring case.

    Within a region, ``reach`` is the app's share of the segment's sessions, and ``purity`` is the
    segment's share of the app's sessions.
    """
    counts = (
        sessions.filter(labels.is_labelled() & is_complete(["oblast", "bundle"]))
        .groupBy(lower("oblast").alias("oblast"), upper("bundle").alias("bundle"))
        .agg(*labels.count_by_segment())
    )
    audience_sizes = (
        counts.groupBy("oblast")
        .agg(*labels.sum_by_segment())
        .select(
            "oblast",
            labels.explode_segments(lambda s: {"size": labels.segment_count(s)}),
        )
    )
    segment_counts = counts.select(
        "oblast",
        "bundle",
        labels.labelled_count().alias("bundle_total"),
        labels.explode_segments(lambda s: {"n_sessions": labels.segment_count(s)}),
    ).filter(F.col("n_sessions") > 0)
    audience_keys = ["oblast", "segment"]
    return (
        top_k(segment_counts, k, [F.desc("n_sessions"), "bundle"], within=audience_keys)
        .join(audience_sizes, audience_keys)
        .select(
            *audience_keys,
            "position",
            "bundle",
            "n_sessions",
            (F.col("n_sessions") / F.col("size")).alias("reach"),
            (F.col("n_sessions") / F.col("bundle_total")).alias("purity"),
        )
    )


def feature_deciles(
    sessions: DataFrame, places: Lookup, rank_error: float = 0.001
) -> DataFrame:
    """Estimate per-segment deciles of settlement size and OS version, within ``rank_error``."""
    version = F.nullif("osv_num", F.lit(device.INVALID_VERSION))
    features = {
        "population": F.col("population").cast("double"),
        "children": F.col("children").cast("double"),
        "android_version": F.when(F.col("os_") == device.ANDROID, version),
        "ios_version": F.when(F.col("os_") == device.IOS, version),
    }
    sketches = (
        F.struct(
            F.lit(name).alias("feature"),
            F.count(value).alias("n_values"),
            F.kll_sketch_agg_double(value, ceil(3 / rank_error)).alias("sketch"),
        )
        for name, value in features.items()
    )
    probabilities = F.lit([decile / 10 for decile in range(1, 10)])
    deciles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), probabilities
    )
    return (
        group_by_merge_bucket(
            with_tags(sessions.filter(labels.is_labelled()), places), "segment"
        )
        .agg(F.array(*sketches).alias("sketches"))
        .select("segment", F.inline("sketches"))
        .filter(F.col("n_values") > 0)
        .groupBy("segment", "feature")
        .agg(F.sum("n_values").alias("n_values"), deciles.alias("deciles"))
        .select("*", F.posexplode("deciles").alias("index", "approx_value"))
        .withColumn("decile", F.col("index") + 1)
        .select("segment", "feature", "decile", "n_values", "approx_value")
    )
