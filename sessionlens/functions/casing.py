"""Locale-independent Unicode case conversion.

Spark's built-in ``upper`` and ``lower`` use the JVM locale for non-ASCII strings, so an executor
with a Turkish locale would produce different keys. The root collation has no locale-specific
rules. Results are converted back to binary collation so that they compare by code point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper(text: Column | str) -> Column:
    """Convert ``text`` to upper case."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def lower(text: Column | str) -> Column:
    """Convert ``text`` to lower case."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")
