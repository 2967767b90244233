"""Input table schemas and shared column names."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEGMENTS = (1, 2, 3, 4, 5)

CATEGORY_COLUMNS = ("gamecategory", "subgamecategory")
TEXT_COLUMNS = (
    *CATEGORY_COLUMNS,
    "bundle",
    "created",
    "shift",
    "oblast",
    "city",
    "os",
    "osv",
)
VALUE_COLUMNS = ("segment", *TEXT_COLUMNS)

# Text columns that hold case-insensitive names.
NAME_COLUMNS = (*CATEGORY_COLUMNS, "bundle", "oblast", "city", "os")

# Key and ordering columns, which must not be null.
REQUIRED_COLUMNS = ("session_id", "delivery_id", "received_at", "line_id", "line_no")


def probability_column(segment: int) -> str:
    """Return the name of the probability column for ``segment``."""
    return f"segment_{segment}_proba"


PROBABILITY_COLUMNS = tuple(probability_column(segment) for segment in SEGMENTS)
PROBABILITIES_SCHEMA = ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT_COLUMN_TYPES = dict.fromkeys(TEXT_COLUMNS, StringType())

LABELLED_SESSIONS_SCHEMA = _build_schema(
    session_id=LongType(), segment=IntegerType(), **_TEXT_COLUMN_TYPES
)
UNLABELLED_SESSIONS_SCHEMA = _build_schema(session_id=LongType(), **_TEXT_COLUMN_TYPES)
DELIVERIES_SCHEMA = _build_schema(
    delivery_id=LongType(),
    session_id=LongType(),
    received_at=TimestampNTZType(),
    segment=IntegerType(),
    **_TEXT_COLUMN_TYPES,
)
SETTLEMENTS_SCHEMA = _build_schema(
    region=StringType(),
    settlement=StringType(),
    type=StringType(),
    population=LongType(),
    children=LongType(),
    latitude_dd=DoubleType(),
    longitude_dd=DoubleType(),
)
LINES_SCHEMA = _build_schema(
    line_id=LongType(), file_name=StringType(), line_no=LongType(), line=StringType()
)

INPUT_TABLES = {
    "train_sessions": LABELLED_SESSIONS_SCHEMA,
    "test_sessions": UNLABELLED_SESSIONS_SCHEMA,
    "holdout_sessions": LABELLED_SESSIONS_SCHEMA,
    "session_feed": DELIVERIES_SCHEMA,
    "session_lines": LINES_SCHEMA,
    "settlements": SETTLEMENTS_SCHEMA,
    "settlement_lines": LINES_SCHEMA,
}
