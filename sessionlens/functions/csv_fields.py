"""Strict parsing of individual CSV records.

Spark's CSV reader silently repairs malformed quoting. Ingestion has to detect it in order to accept
or quarantine each line, so fields are split with regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|[^",][^,]*+)?,)*+"(?:[^"]++|"")*+\z'
)


def count_quotes(line: Column) -> Column:
    """Count the double quotes in a line."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return (count_quotes(line) % 2 == 1) & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def parse_field(field: Column) -> Column:
    """Unquote a raw field. An empty field, quoted or not, becomes null."""
    return F.when(field != '""', parse_field_keep_empty(field))


def parse_field_keep_empty(field: Column) -> Column:
    """Unquote a raw field. An empty field becomes null, but ``""`` becomes an empty string."""
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)
