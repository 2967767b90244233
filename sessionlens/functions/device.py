"""Platform version parsing and device age classification."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ANDROID = "ANDROID"
IOS = "IOS"

INVALID_VERSION = -10.0

# Minimum version numbers for the medium and new age classes, per platform.
AGE_THRESHOLDS = {ANDROID: (7.0, 9.0), IOS: (10.0, 10.03)}

_INTEGER_PATTERN = r" *+[+-]?\d++ *+"
_VERSION_PATTERN = rf"\A{_INTEGER_PATTERN}(?:\z|\.{_INTEGER_PATTERN}(?:\z|\.))"


def is_valid_version(version: Column) -> Column:
    """Check that the major version and the minor version, if present, are integers."""
    return version.rlike(_VERSION_PATTERN)


def parse_version_number(version: Column) -> Column:
    """Return major + minor / 100 (``8.1.0`` becomes 8.01), or ``INVALID_VERSION`` if invalid."""
    major = F.substring_index(version, ".", 1).try_cast("double")
    minor = F.substring_index(F.substring_index(version, ".", 2), ".", -1).try_cast(
        "double"
    )
    number = major + 0.01 * F.when(version.contains("."), minor).otherwise(0.0)
    return F.when(is_valid_version(version), number).otherwise(INVALID_VERSION)


def extract_version_digits(version: Column) -> Column:
    """Extract the ASCII digits as a string without trailing zeros: ``8.1.0`` becomes ``81``."""
    return F.rtrim(F.regexp_replace(version, "[^0-9]+", ""), F.lit("0"))


def parse_version_digits(version: Column) -> Column:
    """Return ``extract_version_digits`` as a number, or 0 if no digits remain."""
    return F.concat(F.lit("0"), extract_version_digits(version)).cast("double")


def classify_device_age(
    platform: Column,
    version: Column,
    thresholds: Mapping[str, tuple[float, float]] = AGE_THRESHOLDS,
) -> Column:
    """Classify device age by upper-cased platform and version number; null for other platforms."""
    platform_cases = (
        F.when(
            platform == name,
            F.when(version >= min_new_version, "new_phone")
            .when(version >= min_medium_version, "medium_phone")
            .otherwise("old_phone"),
        )
        for name, (min_medium_version, min_new_version) in thresholds.items()
    )
    return F.coalesce(*platform_cases)
