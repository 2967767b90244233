"""The place dimension built from the settlement register, and place features for sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.casing import lower
from sessionlens.functions.clock import parse_moscow_offset
from sessionlens.functions.geography import classify_city_size
from sessionlens.operators.cleaning import drop_incomplete
from sessionlens.operators.lookup import Lookup

PLACE_KEYS = ("region", "settlement")
PLACE_ATTRIBUTES = ("type", "population", "children", "latitude_dd", "longitude_dd")
PLACE_TAGS = ("type_city", "size_city", "timezone")

# Maps the register's key columns to the corresponding session columns.
_SESSION_KEY_COLUMNS = {"region": "oblast", "settlement": "city"}


def build_place_dimension(settlements: DataFrame) -> DataFrame:
    """Aggregate the settlement register to one row per lower-cased region and settlement.

    Some places have one row per district, so counts are summed, while type and coordinates take the
    maximum. Names are lower-cased first so that case variants cannot duplicate sessions in a join.
    """
    return (
        settlements.filter(
            F.col("region").isNotNull() & F.col("settlement").isNotNull()
        )
        .groupBy(*(lower(name).alias(name) for name in PLACE_KEYS))
        .agg(
            F.max("type").alias("type"),
            F.coalesce(F.sum("population"), F.lit(0)).alias("population"),
            F.coalesce(F.sum("children"), F.lit(0)).alias("children"),
            F.max("latitude_dd").alias("latitude_dd"),
            F.max("longitude_dd").alias("longitude_dd"),
        )
    )


def build_place_lookup(settlements: DataFrame) -> Lookup:
    """Build a lookup of the place dimension, keyed by lower-cased ``oblast`` and ``city``."""
    dimension_df = build_place_dimension(settlements).withColumnsRenamed(
        _SESSION_KEY_COLUMNS
    )
    return Lookup.of(dimension_df, ["oblast", "city"])


def lower_case_places(sessions: DataFrame) -> DataFrame:
    """Lower-case ``oblast`` and ``city`` to match the place dimension's join keys."""
    return sessions.withColumns(
        {name: lower(name) for name in _SESSION_KEY_COLUMNS.values()}
    )


def enrich_places(sessions: DataFrame, places: Lookup) -> DataFrame:
    """Add ``PLACE_ATTRIBUTES`` and ``timezone`` (offset from Moscow in hours) to every session."""
    enriched_df = places.attach(lower_case_places(sessions))
    return enriched_df.withColumn("timezone", parse_moscow_offset(F.col("shift")))


def with_place_tags(sessions: DataFrame, places: Lookup) -> DataFrame:
    """Apply ``enrich_places`` and add the settlement's type and size class."""
    return enrich_places(sessions, places).withColumns(
        {
            "type_city": F.col("type"),
            "size_city": classify_city_size(F.col("population")),
        }
    )


def unmatched_places(sessions: DataFrame, settlements: DataFrame) -> DataFrame:
    """Return session places missing from the register, with columns to diagnose misspellings."""
    dimension_df = build_place_dimension(settlements).withColumnsRenamed(
        _SESSION_KEY_COLUMNS
    )
    known_regions = dimension_df.select(
        "oblast", F.lit(True).alias("region_known")
    ).distinct()
    region_counts_by_city = dimension_df.groupBy("city").agg(
        F.count("*").alias("n_other_regions")
    )
    unmatched_df = (
        lower_case_places(drop_incomplete(sessions.select("oblast", "city")))
        .groupBy("oblast", "city")
        .agg(F.count("*").alias("n_sessions"))
        .join(dimension_df, ["oblast", "city"], "left_anti")
    )
    return (
        unmatched_df.join(known_regions, "oblast", "left")
        .join(region_counts_by_city, "city", "left")
        .fillna({"region_known": False, "n_other_regions": 0})
        .select("oblast", "city", "n_sessions", "region_known", "n_other_regions")
    )
