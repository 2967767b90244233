"""Parsing and line-level validation of raw CSV deliveries, using each file's own header.

Files are processed as a DataFrame of lines, so a single huge file is spread across many tasks and
the cost of many small files depends only on their total line count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.casing import lower
from sessionlens.functions.clock import parse_moscow_offset, parse_time
from sessionlens.functions.csv_fields import parse_field, split_raw_fields
from sessionlens.operators.lookup import Lookup
from sessionlens.operators.ranking import number_across_partitions
from sessionlens.runtime import materialize
from sessionlens.schemas import (
    LINES_SCHEMA,
    SEGMENTS,
    SETTLEMENTS_SCHEMA,
    VALUE_COLUMNS,
)

HEADER_LINE_NO = 1

SESSION_REJECTION_REASONS = (
    "empty",
    "malformed",
    "bad_segment",
    "bad_created",
    "bad_shift",
)

_COUNT_PATTERN = r"\A\d{1,18}\z"
_COORDINATE_PATTERN = r"\A-?\d++(?:\.\d++)?\z"


def read_lines(spark: SparkSession, path: str, as_one_file: bool = False) -> DataFrame:
    """Read text files into a DataFrame with ``LINES_SCHEMA``. Large files are read in parallel.

    With ``as_one_file``, ``line_no`` continues across files in file name order.
    """
    split_key = F.format_string(
        "%s %020d", "_metadata.file_path", "_metadata.file_block_start"
    )
    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            (split_key if as_one_file else F.col("_metadata.file_block_start")).alias(
                "_part"
            ),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("line"),
        )
    )
    group_keys = [] if as_one_file else ["file_name"]
    numbered_df = number_across_partitions(
        lines.withColumn("_slot", F.col("line_id")), "n", group_keys
    )
    return numbered_df.withColumn("line_no", F.col("n") + HEADER_LINE_NO).select(
        *LINES_SCHEMA.names
    )


def validate_lines(
    lines: DataFrame, columns: Sequence[str], parse_exprs: Mapping[str, Column]
) -> DataFrame:
    """Parse each data line into ``columns`` and add a rejection ``reason``, null for valid lines.

    The first applicable reason is used: ``empty``; ``malformed``, for invalid quoting, a missing
    header or a wrong field count; then ``bad_<column>``.

    Args:
        lines: A DataFrame with ``LINES_SCHEMA``.
        columns: Lowercase names of the columns to extract. Each maps to the first header field
            that matches case-insensitively, and is null if missing from the header.
        parse_exprs: The columns to validate, in order, each mapped to an expression that parses
            its text into a typed value and returns null for invalid input.
    """
    fields = F.col("_fields")
    raw_values = {name: F.get(fields, F.col(f"_at_{name}")) for name in columns}
    reason = F.when(F.col("line") == "", "empty").when(
        ~F.coalesce(F.array_size(fields) == F.col("_n_fields"), F.lit(False)),
        "malformed",
    )
    for name in parse_exprs:
        is_invalid = F.col(name).isNotNull() & F.col(f"_typed_{name}").isNull()
        reason = reason.when(is_invalid, f"bad_{name}")
    return (
        _parse_headers(lines, columns)
        .attach(lines.filter(F.col("line_no") != HEADER_LINE_NO))
        .withColumn("_fields", split_raw_fields(F.col("line")))
        .withColumns(raw_values)
        .withColumns({name: parse_field(F.col(name)) for name in columns})
        .withColumns({f"_typed_{name}": expr for name, expr in parse_exprs.items()})
        .select(
            *LINES_SCHEMA.names,
            reason.alias("reason"),
            *(
                F.col(f"_typed_{name}" if name in parse_exprs else name).alias(name)
                for name in columns
            ),
        )
    )


def _parse_headers(lines: DataFrame, columns: Sequence[str]) -> Lookup:
    """Build a per-file lookup of the field count and each column's index (-1 if absent)."""
    header = F.ltrim("line", F.lit("\N{BYTE ORDER MARK}"))
    field_names = F.transform(
        split_raw_fields(header), lambda field: lower(parse_field(field))
    )
    positions = (
        (F.array_position("names", c) - 1).cast("int").alias(f"_at_{c}")
        for c in columns
    )
    headers_df = (
        lines.filter(F.col("line_no") == HEADER_LINE_NO)
        .withColumn("names", field_names)
        .select("file_name", F.array_size("names").alias("_n_fields"), *positions)
    )
    return Lookup.of(headers_df, ["file_name"])


def validate_session_lines(lines: DataFrame) -> DataFrame:
    """Run ``validate_lines`` on session files. ``created`` becomes a timestamp; ``osv`` stays text."""
    segment, shift = F.col("segment"), F.col("shift")
    parse_exprs = {
        "segment": F.when(segment.isin(*map(str, SEGMENTS)), segment.try_cast("int")),
        "created": parse_time(F.col("created")),
        "shift": F.when(parse_moscow_offset(shift).isNotNull(), shift),
    }
    return validate_lines(lines, VALUE_COLUMNS, parse_exprs)


def validate_settlement_lines(lines: DataFrame) -> DataFrame:
    """Run ``validate_lines`` on settlement register files."""

    def parse_number(name: str, pattern: str) -> Column:
        text = F.col(name)
        return F.when(
            text.rlike(pattern), text.try_cast(SETTLEMENTS_SCHEMA[name].dataType)
        )

    parse_exprs = {
        name: parse_number(name, _COUNT_PATTERN) for name in ("population", "children")
    }
    parse_exprs |= {
        name: parse_number(name, _COORDINATE_PATTERN)
        for name in ("latitude_dd", "longitude_dd")
    }
    return validate_lines(lines, SETTLEMENTS_SCHEMA.names, parse_exprs)


def build_file_audit(
    lines: DataFrame,
    validated_df: DataFrame,
    reasons: Sequence[str] = SESSION_REJECTION_REASONS,
) -> DataFrame:
    """Count total, rejected (by reason) and accepted lines per file, including header-only files."""
    headers_df = lines.filter(F.col("line_no") == HEADER_LINE_NO).select("file_name")
    status = F.coalesce("reason", F.lit("accepted")).alias("verdict")
    status_counts = (
        F.count_if(F.col("verdict") == s).alias(f"n_{s}")
        for s in (*reasons, "accepted")
    )
    return (
        validated_df.select("file_name", status)
        .unionByName(headers_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(F.count("verdict").alias("n_lines"), *status_counts)
    )
