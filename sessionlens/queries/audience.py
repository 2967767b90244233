"""Queries that profile the audience segments."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import audience
from sessionlens.queries.features import tagged_sessions_sql
from sessionlens.queries.places import read_places
from sessionlens.queries.times import timed_sessions_sql
from sessionlens.sources.tables import read_input


def segment_tag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each segment's lift (over- or under-representation) by time, place and device tag."""
    sessions = read_input(spark, data_dir, "train_sessions")
    return audience.tag_lift(sessions, read_places(spark, data_dir))


SEGMENT_TAG_LIFT_SQL = f"""
WITH labelled AS (FROM train_sessions WHERE segment BETWEEN 1 AND 5), cells AS (
  SELECT tag, value, segment, count(*) AS n_sessions,
         count(*) / sum(count(*)) OVER (PARTITION BY tag, value) AS share
  FROM ({tagged_sessions_sql("labelled")})
  UNPIVOT (value FOR tag IN (
    loc_is_weekend_tag, loc_is_academic_year_tag, loc_time_of_day_tag, type_city, size_city,
    os_, new_phone
  ))
  WHERE value <> '' GROUP BY tag, value, segment
)
SELECT cells.*, share / overall AS lift
FROM cells JOIN (
  SELECT segment, count(*) / sum(count(*)) OVER () AS overall FROM labelled GROUP BY segment
) USING (segment)
"""


def segment_activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate segment activity by local weekday and hour, for the school year and holidays."""
    return audience.activity_by_hour(read_input(spark, data_dir, "train_sessions"))


SEGMENT_ACTIVITY_BY_HOUR_SQL = f"""
SELECT segment, loc_is_academic_year, loc_weekday, loc_hour, count(*) AS n_sessions,
       count(DISTINCT bundle) AS n_bundles,
       count(*) / sum(count(*)) OVER (PARTITION BY segment, loc_is_academic_year) AS share
FROM ({timed_sessions_sql("train_sessions")})
WHERE segment BETWEEN 1 AND 5 AND loc_hour IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def top_bundles_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten apps by session count for each region and segment."""
    return audience.top_bundles(read_input(spark, data_dir, "train_sessions"))


TOP_BUNDLES_PER_SEGMENT_SQL = """
SELECT oblast, segment,
       row_number() OVER (PARTITION BY oblast, segment ORDER BY n DESC, bundle) AS position,
       bundle, n AS n_sessions, n / sum(n) OVER (PARTITION BY oblast, segment) AS reach,
       n / sum(n) OVER (PARTITION BY oblast, bundle) AS purity
FROM (
  SELECT lower(oblast) AS oblast, segment, upper(bundle) AS bundle, count(*) AS n
  FROM train_sessions
  WHERE segment BETWEEN 1 AND 5 AND oblast IS NOT NULL AND bundle IS NOT NULL GROUP BY 1, 2, 3
)
QUALIFY position <= 10
"""


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deciles of town size and OS version per segment, to review binning thresholds."""
    sessions = read_input(spark, data_dir, "train_sessions")
    return audience.feature_deciles(sessions, read_places(spark, data_dir))
