"""Queries for session time features and time tags."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionlens.functions.clock import MOSCOW_TIMEZONE, TAG_LABELS
from sessionlens.operators import times
from sessionlens.operators.times import LOCAL_CLOCK, MOSCOW_CLOCK, SessionClock
from sessionlens.sources.tables import read_input

MOSCOW_TIME_SQL = """
CASE WHEN strftime(try_strptime(created, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = created
     THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END
"""

TIMEZONE_SQL = """
CASE WHEN shift = 'MSK' THEN 0
     WHEN regexp_full_match(shift, 'MSK[+-][0-9]{1,2}') THEN try_cast(shift[4:] AS INTEGER) END
"""

SHIFTED_TIME_SQL = f"({MOSCOW_TIME_SQL} + to_hours({TIMEZONE_SQL}))"


def timed_sessions_sql(
    sessions: str, prefix: str = "loc", time_expr: str = SHIFTED_TIME_SQL
) -> str:
    """Build SQL that adds the 16 time features and the four default tags to ``sessions``."""
    return f"""
    SELECT * EXCLUDE (t, unmasked),
      minute(t) AS {prefix}_minute, hour(t) AS {prefix}_hour, day(t) AS {prefix}_day,
      month(t) AS {prefix}_month, isodow(t) - 1 AS {prefix}_weekday,
      (isodow(t) IN (6, 7))::INT AS {prefix}_is_weekend,
      [5, 4, 3, 2, 1, 0, 0][isodow(t)] AS {prefix}_days_to_weekend,
      (month(t) NOT IN (6, 7, 8))::INT AS {prefix}_is_academic_year,
      (strftime(t, '%m-%d') = '09-01')::INT AS {prefix}_is_first_september,
      (strftime(t, '%m-%d') BETWEEN '08-25' AND '08-31')::INT
        AS {prefix}_is_week_before_first_september,
      (hour(t) IN (5, 6, 7))::INT AS {prefix}_is_early_morning,
      (hour(t) IN (8, 9, 10))::INT AS {prefix}_is_morning,
      (hour(t) BETWEEN 11 AND 17)::INT AS {prefix}_is_day,
      (hour(t) IN (18, 19, 20))::INT AS {prefix}_is_evening,
      (hour(t) > 20)::INT AS {prefix}_is_late_evening,
      (hour(t) < 5)::INT AS {prefix}_is_night,
      coalesce(['понедельник', 'вторник', 'среда', 'четверг', 'пятница', 'суббота',
                'воскресенье'][isodow(t)], '') AS {prefix}_weekday_tag,
      CASE WHEN isodow(t) > 5 THEN 'выходной' WHEN t IS NOT NULL THEN 'рабочий_день' ELSE '' END
        AS {prefix}_is_weekend_tag,
      CASE WHEN month(t) IN (6, 7, 8) THEN 'каникулы' WHEN t IS NOT NULL THEN 'учебный_год'
           ELSE '' END AS {prefix}_is_academic_year_tag,
      CASE WHEN hour(t) < 5 THEN 'ночь' WHEN hour(t) < 8 THEN 'раннее_утро'
           WHEN hour(t) < 11 THEN 'утро' WHEN hour(t) < 18 THEN 'день'
           WHEN hour(t) < 21 THEN 'вечер' WHEN hour(t) < 24 THEN 'поздний_вечер' ELSE '' END
        AS {prefix}_time_of_day_tag
    FROM (
      SELECT *, {time_expr} AS unmasked, CASE WHEN year(unmasked) <> 1970 THEN unmasked END AS t
      FROM {sessions}
    )
    """


def local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's Moscow and local time. A missing time zone defaults to Moscow."""
    sessions = read_input(spark, data_dir, "train_sessions")
    local_time_df = times.with_local_time(
        sessions, SessionClock(missing_shift=MOSCOW_TIMEZONE)
    )
    return local_time_df.select(
        "session_id", "msk_time", "shift_filled", "timezone", "loc_time"
    )


LOCAL_TIME_SQL = f"""
SELECT session_id, {MOSCOW_TIME_SQL} AS msk_time, shift_filled, {TIMEZONE_SQL} AS timezone,
       {SHIFTED_TIME_SQL} AS loc_time
FROM (
  SELECT * REPLACE (coalesce(shift, 'MSK') AS shift), shift IS NULL AS shift_filled
  FROM train_sessions
)
"""


def time_features(
    spark: SparkSession, data_dir: str, clock: SessionClock = LOCAL_CLOCK
) -> DataFrame:
    """Return the 16 calendar, school-year and time-of-day features for each session."""
    features_df = times.with_time_features(
        read_input(spark, data_dir, "train_sessions"), clock
    )
    return features_df.select("session_id", *clock.feature_names())


TIME_FEATURES_SQL = f"""
SELECT session_id, COLUMNS(lambda c: c LIKE 'loc%' AND c NOT LIKE '%tag')
FROM ({timed_sessions_sql("train_sessions")})
"""


def moscow_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time features in Moscow time, which also covers sessions with no time zone."""
    return time_features(spark, data_dir, MOSCOW_CLOCK)


MOSCOW_TIME_FEATURES_SQL = f"""
SELECT session_id, COLUMNS(lambda c: c LIKE 'msk%' AND c NOT LIKE '%tag')
FROM ({timed_sessions_sql("train_sessions", "msk", MOSCOW_TIME_SQL)})
"""


def time_tags(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = times.DEFAULT_TAGS,
    labels: Mapping[str, Mapping] = TAG_LABELS,
    clock: SessionClock = LOCAL_CLOCK,
) -> DataFrame:
    """Return readable local weekday, weekend, school-year and time-of-day tags for each session."""
    features_df = times.with_time_features(
        read_input(spark, data_dir, "train_sessions"), clock
    )
    return times.with_time_tags(features_df, clock, tags, labels).select(
        "session_id", *clock.tag_names(tags)
    )


TIME_TAGS_SQL = (
    f"SELECT session_id, COLUMNS('_tag$') FROM ({timed_sessions_sql('train_sessions')})"
)


def school_calendar_tags(
    spark: SparkSession,
    data_dir: str,
    tags: Sequence[str] = times.SCHOOL_CALENDAR_TAGS,
    labels: Mapping[str, Mapping] = TAG_LABELS,
) -> DataFrame:
    """Return month and start-of-school tags for each session, in Moscow time."""
    return time_tags(spark, data_dir, tags, labels, MOSCOW_CLOCK)


SCHOOL_CALENDAR_TAGS_SQL = f"""
SELECT session_id,
  CASE msk_month WHEN 7 THEN 'июль' WHEN 8 THEN 'август' WHEN 9 THEN 'сентябрь'
       ELSE coalesce(msk_month::VARCHAR, '') END AS msk_month_tag,
  if(msk_is_first_september = 1, 'первое_сентября', '') AS msk_is_first_september_tag,
  if(msk_is_week_before_first_september = 1, 'неделя_перед_учебным_годом', '')
    AS msk_is_week_before_first_september_tag
FROM ({MOSCOW_TIME_FEATURES_SQL})
"""
