"""Queries that join sessions to the settlement register."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import places
from sessionlens.operators.lookup import Lookup
from sessionlens.operators.ranking import top_k
from sessionlens.queries.times import TIMEZONE_SQL
from sessionlens.sources.tables import read_input


def read_places(spark: SparkSession, data_dir: str) -> Lookup:
    """Load the settlement register in ``data_dir`` as a lookup for enriching sessions."""
    return places.build_place_lookup(read_input(spark, data_dir, "settlements"))


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the settlement register to one row per (region, settlement)."""
    return places.build_place_dimension(read_input(spark, data_dir, "settlements"))


def place_dimension_sql(settlements: str) -> str:
    """Return SQL that aggregates ``settlements`` to one row per (region, settlement)."""
    return f"""
    SELECT lower(region) AS region, lower(settlement) AS settlement, max(type) AS type,
           sum(coalesce(population, 0))::BIGINT AS population,
           sum(coalesce(children, 0))::BIGINT AS children,
           max(latitude_dd) AS latitude_dd, max(longitude_dd) AS longitude_dd
    FROM {settlements} WHERE region IS NOT NULL AND settlement IS NOT NULL GROUP BY 1, 2
    """


CITY_DIMENSION_SQL = place_dimension_sql("settlements")


def located_sessions_sql(sessions: str) -> str:
    """Return SQL that adds the place attributes and tags to ``sessions``."""
    return f"""
    SELECT s.*, p.* EXCLUDE (region, settlement), p.type AS type_city,
      CASE WHEN population > 5000000 THEN 'very big city' WHEN population > 1000000 THEN 'big city'
           WHEN population > 60000 THEN 'medium city' WHEN region IS NOT NULL THEN 'small city'
           ELSE 'unknown city' END AS size_city,
      {TIMEZONE_SQL} AS timezone
    FROM {sessions} s
    LEFT JOIN ({CITY_DIMENSION_SQL}) p ON region = lower(oblast) AND settlement = lower(city)
    """


def enrich_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sessions with settlement population, type, coordinates and Moscow time offset."""
    sessions = read_input(spark, data_dir, "train_sessions")
    enriched = places.enrich_places(sessions, read_places(spark, data_dir))
    return enriched.select(
        "session_id", "oblast", "city", *places.PLACE_ATTRIBUTES, "timezone"
    )


ENRICH_CITIES_SQL = f"""
SELECT session_id, lower(oblast) AS oblast, lower(city) AS city, type, population, children,
       latitude_dd, longitude_dd, timezone
FROM ({located_sessions_sql("train_sessions")})
"""


def city_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each session with its settlement type, population bucket and time zone."""
    sessions = read_input(spark, data_dir, "train_sessions")
    tagged = places.with_place_tags(sessions, read_places(spark, data_dir))
    return tagged.select("session_id", *places.PLACE_TAGS)


CITY_TAGS_SQL = f"""
SELECT session_id, type_city, size_city, timezone FROM ({located_sessions_sql("train_sessions")})
"""


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions' (oblast, city) pairs that have no match in the settlement register."""
    sessions = read_input(spark, data_dir, "train_sessions")
    return places.unmatched_places(sessions, read_input(spark, data_dir, "settlements"))


UNMATCHED_PLACES_SQL = f"""
WITH register AS ({CITY_DIMENSION_SQL})
SELECT *, oblast IN (SELECT region FROM register) AS region_known,
       (SELECT count(*) FROM register WHERE settlement = city) AS n_other_regions
FROM (
  SELECT oblast, city, count(*) AS n_sessions FROM ({ENRICH_CITIES_SQL})
  WHERE oblast IS NOT NULL AND city IS NOT NULL AND population IS NULL GROUP BY ALL
)
"""


def ordered_preview(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` sessions by ID, with raw values and settlement population."""
    sessions = read_input(spark, data_dir, "train_sessions")
    preview = top_k(sessions, n_rows, ["session_id"])
    with_raw = preview.selectExpr(
        "position", "oblast", "city", "shift", "struct(*) AS session"
    )
    enriched = places.enrich_places(with_raw, read_places(spark, data_dir))
    return enriched.select(
        "position", *(f"session.{c}" for c in sessions.columns), "population"
    )


ORDERED_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY session_id) AS position, s.*, population
FROM train_sessions s JOIN ({ENRICH_CITIES_SQL}) USING (session_id) QUALIFY position <= 5
"""
