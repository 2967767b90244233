"""Session time features and tags, in local or Moscow time."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions import clock

DEFAULT_TAGS = ("weekday", "is_weekend", "is_academic_year", "time_of_day")
SCHOOL_CALENDAR_TAGS = ("month", "is_first_september", "is_week_before_first_september")


@dataclass(frozen=True)
class SessionClock:
    """Configures the time zone and source columns used to derive a session's timestamp.

    Attributes:
        local: Convert the logged Moscow time to the session's time zone. If false, the time zone
            is ignored, so sessions without one still get a timestamp.
        missing_shift: Fallback for a null time zone, such as ``"MSK"``. By default, such sessions
            have a null local time.
        time_format: A Spark datetime pattern, for logs not written as ``yyyy-MM-dd HH:mm:ss``.
    """

    local: bool = True
    time_column: str = "created"
    shift_column: str = "shift"
    missing_shift: str | None = None
    time_format: str | None = None

    def name(self, feature: str) -> str:
        """Return the feature's column name, prefixed with ``loc_`` or ``msk_``."""
        return f"{'loc' if self.local else 'msk'}_{feature}"

    def feature_names(self) -> list[str]:
        """Return the names of the 16 columns added by ``with_time_features``."""
        return [
            self.name(feature)
            for feature in (*clock.CALENDAR_PARTS, *clock.CALENDAR_FLAGS)
        ]

    def tag_names(self, tags: Sequence[str] = DEFAULT_TAGS) -> list[str]:
        """Return the names of the columns added by ``with_time_tags``."""
        return [self.name(f"{tag}_tag") for tag in tags]

    def moscow_time(self) -> Column:
        """Parse the logged timestamp, which is in Moscow time."""
        return clock.parse_time(F.col(self.time_column), self.time_format)

    def offset(self) -> Column:
        """Return the session's time zone offset from Moscow in hours."""
        shift = F.coalesce(self.shift_column, F.lit(self.missing_shift))
        return clock.parse_moscow_offset(shift)

    def time(self) -> Column:
        """Return the timestamp in local time if ``local`` is set, otherwise in Moscow time."""
        moscow_time = self.moscow_time()
        return (
            clock.add_hours(moscow_time, self.offset()) if self.local else moscow_time
        )


LOCAL_CLOCK = SessionClock()
MOSCOW_CLOCK = SessionClock(local=False)


def with_local_time(sessions: DataFrame, on: SessionClock = LOCAL_CLOCK) -> DataFrame:
    """Add ``msk_time``, ``timezone``, ``loc_time`` and a flag for an imputed time zone."""
    is_shift_filled = F.col(on.shift_column).isNull() & F.lit(
        on.missing_shift is not None
    )
    return sessions.withColumns(
        {
            "msk_time": on.moscow_time(),
            "shift_filled": is_shift_filled,
            "timezone": on.offset(),
        }
    ).withColumn("loc_time", clock.add_hours(F.col("msk_time"), F.col("timezone")))


def with_usable_time(
    sessions: DataFrame, output_column: str, on: SessionClock = LOCAL_CLOCK
) -> DataFrame:
    """Add the session timestamp as ``output_column``; null if unparseable or from a reset clock."""
    timestamped_df = sessions.withColumn(output_column, on.time())
    return timestamped_df.withColumn(
        output_column, clock.nullify_reset_clock(F.col(output_column))
    )


def with_calendar_parts(
    sessions: DataFrame, on: SessionClock = LOCAL_CLOCK
) -> DataFrame:
    """Add minute, hour, day, month and weekday, from which all other time features are derived."""
    parts = clock.extract_calendar_parts(F.col("_time"))
    return (
        with_usable_time(sessions, "_time", on)
        .withColumns({on.name(part): value for part, value in parts.items()})
        .drop("_time")
    )


def with_calendar_flags(rows: DataFrame, on: SessionClock = LOCAL_CLOCK) -> DataFrame:
    """Add the weekend, school-year and time-of-day features to rows with calendar parts."""
    parts = {part: F.col(on.name(part)) for part in ("hour", "day", "month", "weekday")}
    flags = clock.derive_calendar_flags(**parts)
    return rows.withColumns({on.name(flag): value for flag, value in flags.items()})


def with_time_features(
    sessions: DataFrame, on: SessionClock = LOCAL_CLOCK
) -> DataFrame:
    """Add all 16 time features. They are null for sessions without a valid timestamp."""
    return with_calendar_flags(with_calendar_parts(sessions, on), on)


def with_time_tags(
    rows: DataFrame,
    on: SessionClock = LOCAL_CLOCK,
    tags: Sequence[str] = DEFAULT_TAGS,
    labels: Mapping[str, Mapping[int | str, str]] = clock.TAG_LABELS,
) -> DataFrame:
    """Add human-readable tags to rows with time features.

    Each tag is a time feature name or ``time_of_day``, which buckets the hour into a day part.
    """

    def get_tag_value(tag: str) -> Column:
        if tag == "time_of_day":
            return clock.classify_day_part(F.col(on.name("hour")))
        return F.col(on.name(tag))

    tag_columns = dict(zip(tags, on.tag_names(tags), strict=True))
    return rows.withColumns(
        {name: get_tag_value(tag) for tag, name in tag_columns.items()}
    ).withColumns(
        {
            name: clock.map_to_label(F.col(name), labels.get(tag, {}))
            for tag, name in tag_columns.items()
        }
    )
