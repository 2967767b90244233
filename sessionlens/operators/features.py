"""Model feature and session tag definitions shared by all jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.functions import device
from sessionlens.functions.casing import upper
from sessionlens.functions.clock import CALENDAR_PARTS, DAY_PARTS
from sessionlens.functions.labels import is_labelled
from sessionlens.operators import times
from sessionlens.operators.cleaning import deduplicate
from sessionlens.operators.imputation import impute, mode_lookup
from sessionlens.operators.lookup import Lookup
from sessionlens.operators.places import (
    PLACE_ATTRIBUTES,
    lower_case_places,
    build_place_lookup,
    with_place_tags,
)
from sessionlens.operators.times import LOCAL_CLOCK
from sessionlens.runtime import (
    with_codegen_barrier,
    materialize,
    run_steps_concurrently,
)
from sessionlens.schemas import NAME_COLUMNS, TEXT_COLUMNS

DEVICE_TAGS = ("os_", "new_phone")

FEATURES = (
    *NAME_COLUMNS,
    *PLACE_ATTRIBUTES,
    "timezone",
    *DEVICE_TAGS,
    "osv_digits",
    "osv_num",
    *LOCAL_CLOCK.feature_names(),
    *LOCAL_CLOCK.tag_names(),
)
CATEGORICAL_FEATURES = (*NAME_COLUMNS, "type", *DEVICE_TAGS, *LOCAL_CLOCK.tag_names())
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

# Features extracted directly from a session. The other 22 are derived from these and the
# settlement register.
BASE_FEATURES = (
    *NAME_COLUMNS,
    "timezone",
    "osv_digits",
    "osv_num",
    *map(LOCAL_CLOCK.name, CALENDAR_PARTS),
)

_TIME_OF_DAY = tuple(
    map(
        LOCAL_CLOCK.name,
        ("hour", *(f"is_{p}" for p in DAY_PARTS), "time_of_day_tag", "minute"),
    )
)
_CLOCK_FEATURES = (*LOCAL_CLOCK.feature_names(), *LOCAL_CLOCK.tag_names())

# Feature groups, in order: app, numeric place attributes, place names, device, date, time of day.
FEATURE_FAMILIES = (
    ("gamecategory", "subgamecategory", "bundle"),
    ("population", "children", "latitude_dd", "longitude_dd", "timezone"),
    ("type", "oblast", "city"),
    ("os", *DEVICE_TAGS, "osv_digits", "osv_num"),
    tuple(name for name in _CLOCK_FEATURES if name not in _TIME_OF_DAY),
    _TIME_OF_DAY,
)


def with_device_tags(sessions: DataFrame) -> DataFrame:
    """Add the upper-cased platform ``os_``, the version number and the age class ``new_phone``."""
    return _with_device_age(
        sessions.withColumn("osv_num", device.parse_version_number(F.col("osv")))
    )


def _with_device_age(rows: DataFrame) -> DataFrame:
    age_class = device.classify_device_age(F.col("os_"), F.col("osv_num"))
    return rows.withColumn("os_", upper("os")).withColumn("new_phone", age_class)


def with_tags(sessions: DataFrame, places: Lookup) -> DataFrame:
    """Add the place, device and local-time tags."""
    return (
        with_place_tags(sessions, places)
        .transform(with_device_tags)
        .transform(times.with_time_features)
        .transform(times.with_time_tags)
    )


@dataclass(frozen=True)
class FeatureBuilder:
    """Builds the 36 ``FEATURES`` for a labelled or unlabelled log from mode and place lookups.

    ``app_columns`` are extra mode table columns to include in the output alongside the ids.
    """

    modes: Lookup
    places: Lookup
    app_columns: Sequence[str] = ()

    @classmethod
    def of(cls, modes: DataFrame, settlements: DataFrame) -> "FeatureBuilder":
        """Create a builder from a mode table and the raw settlement register."""
        steps = (lambda: mode_lookup(modes), lambda: build_place_lookup(settlements))
        return cls(*run_steps_concurrently(modes.sparkSession, *steps))

    def features(self, sessions: DataFrame) -> DataFrame:
        """Return each session's ids and label, with its text columns replaced by ``FEATURES``."""
        return build_features_from_imputed(self._imputed(sessions), self.places)

    def examples(self, sessions: DataFrame) -> DataFrame:
        """Return labelled sessions deduplicated on label and features, with an ``n_copies`` count.

        Deduplication uses the base features, which keeps the derived ones out of the shuffle.
        """
        labelled_df = sessions.filter(is_labelled()).select(
            "session_id", "segment", *TEXT_COLUMNS
        )
        return _with_derived_features(
            deduplicate(materialize(_with_base_features(self._imputed(labelled_df)))),
            self.places,
        )

    def _imputed(self, sessions: DataFrame) -> DataFrame:
        return impute(sessions, self.modes, app_columns=self.app_columns)


def build_features_from_imputed(imputed_df: DataFrame, places: Lookup) -> DataFrame:
    """Replace the text columns of already imputed sessions with ``FEATURES``."""
    return _with_derived_features(
        with_codegen_barrier(_with_base_features(imputed_df)), places
    )


def _with_base_features(imputed_df: DataFrame) -> DataFrame:
    passthrough_columns = [
        name for name in imputed_df.columns if name not in TEXT_COLUMNS
    ]
    return (
        lower_case_places(imputed_df)
        .transform(times.with_calendar_parts)
        .withColumns(
            {
                "os": upper("os"),
                "timezone": LOCAL_CLOCK.offset().cast("double"),
                "osv_digits": device.parse_version_digits(F.col("osv")),
                "osv_num": device.parse_version_number(F.col("osv")),
            }
        )
        .select(*passthrough_columns, *BASE_FEATURES)
    )


def _with_derived_features(base_df: DataFrame, places: Lookup) -> DataFrame:
    passthrough_columns = [
        name for name in base_df.columns if name not in BASE_FEATURES
    ]
    return (
        places.attach(base_df)
        .transform(_with_device_age)
        .transform(times.with_calendar_flags)
        .transform(times.with_time_tags)
        .select(*passthrough_columns, *FEATURES)
    )
