"""Session timestamp helpers: parsing, time zone offsets, calendar features and tag labels.

All timestamps are ``timestamp_ntz``, so daylight saving and the cluster time zone have no effect.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MOSCOW_TIMEZONE = "MSK"

# Year reported by devices whose clock was reset.
RESET_CLOCK_YEAR = 1970

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_OFFSET_PATTERN = r"\AMSK[+-]\d\d?\z"

# Inclusive hour range of each day part.
DAY_PARTS = {
    "early_morning": (5, 7),
    "morning": (8, 10),
    "day": (11, 17),
    "evening": (18, 20),
    "late_evening": (21, 23),
    "night": (0, 4),
}

CALENDAR_PARTS = ("minute", "hour", "day", "month", "weekday")
CALENDAR_FLAGS = (
    "is_weekend",
    "days_to_weekend",
    "is_academic_year",
    "is_first_september",
    "is_week_before_first_september",
    *(f"is_{part}" for part in DAY_PARTS),
)

# Russian labels for the values of each time feature.
TAG_LABELS = {
    "month": {7: "июль", 8: "август", 9: "сентябрь"},
    "weekday": {
        0: "понедельник",
        1: "вторник",
        2: "среда",
        3: "четверг",
        4: "пятница",
        5: "суббота",
        6: "воскресенье",
    },
    "is_weekend": {0: "рабочий_день", 1: "выходной"},
    "is_academic_year": {0: "каникулы", 1: "учебный_год"},
    "is_first_september": {0: "", 1: "первое_сентября"},
    "is_week_before_first_september": {0: "", 1: "неделя_перед_учебным_годом"},
    "time_of_day": {
        "early_morning": "раннее_утро",
        "morning": "утро",
        "day": "день",
        "evening": "вечер",
        "late_evening": "поздний_вечер",
        "night": "ночь",
    },
}

_SATURDAY = 5


def parse_time(text: Column, time_format: str | None = None) -> Column:
    """Parse ``text`` as a ``timestamp_ntz``, returning null if it is invalid.

    The text must match ``yyyy-MM-dd HH:mm:ss`` exactly unless another Spark pattern is given.
    """
    if time_format is None:
        return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    # Parse as UTC, which has no daylight saving gaps, then drop the time zone.
    instant = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{time_format} X"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)


def parse_moscow_offset(offset: Column) -> Column:
    """Parse the hour offset: 0 for ``MSK``, 2 for ``MSK+2``, -1 for ``MSK-1``, null if invalid."""
    signed_hours = F.substring(offset, len(MOSCOW_TIMEZONE) + 1, 3).try_cast("int")
    return F.when(offset == MOSCOW_TIMEZONE, 0).when(
        offset.rlike(_OFFSET_PATTERN), signed_hours
    )


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add a signed number of hours to ``timestamp``."""
    return F.timestamp_add("HOUR", hours, timestamp)


def is_reset_clock(timestamp: Column) -> Column:
    """Check whether ``timestamp`` comes from a device whose clock was reset."""
    return F.year(timestamp) == RESET_CLOCK_YEAR


def nullify_reset_clock(timestamp: Column) -> Column:
    """Replace timestamps from a reset device clock with null."""
    return F.when(~is_reset_clock(timestamp), timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour. Unlike ``date_trunc``, this keeps ``timestamp_ntz``."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), F.hour(timestamp))


def extract_calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the ``CALENDAR_PARTS`` from a timestamp. Monday is weekday 0."""
    return {
        "minute": F.minute(timestamp),
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "month": F.month(timestamp),
        "weekday": F.weekday(timestamp),
    }


def derive_calendar_flags(
    hour: Column, day: Column, month: Column, weekday: Column
) -> dict[str, Column]:
    """Derive the ``CALENDAR_FLAGS`` from the calendar parts. Null parts yield null flags."""
    flags = {
        "is_weekend": weekday >= _SATURDAY,
        "days_to_weekend": F.when(weekday > _SATURDAY, 0).otherwise(
            _SATURDAY - weekday
        ),
        "is_academic_year": ~month.between(6, 8),
        "is_first_september": (month == 9) & (day == 1),
        "is_week_before_first_september": (month == 8) & (day >= 25),
        **{f"is_{part}": hour.between(*hours) for part, hours in DAY_PARTS.items()},
    }
    return {name: flag.cast("int") for name, flag in flags.items()}


def classify_day_part(hour: Column) -> Column:
    """Return the name of the day part that contains ``hour``."""
    return F.coalesce(
        *(F.when(hour.between(*hours), part) for part, hours in DAY_PARTS.items())
    )


def map_to_label(value: Column, labels: Mapping[int | str, str]) -> Column:
    """Map ``value`` to its label. Unmapped values are cast to string, and null becomes ``""``."""
    cases = (F.when(value == key, label) for key, label in labels.items())
    return F.coalesce(*cases, value.cast("string"), F.lit(""))
