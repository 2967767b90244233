"""Queries that ingest and audit raw CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionlens.plans.ingest import ingest_sessions, ingest_settlements
from sessionlens.queries.times import MOSCOW_TIME_SQL, TIMEZONE_SQL
from sessionlens.runtime import new_work_dir
from sessionlens.schemas import SETTLEMENTS_SCHEMA, VALUE_COLUMNS
from sessionlens.sources.raw_lines import build_file_audit, validate_session_lines
from sessionlens.sources.tables import read_input


def _fields_sql(lines_table: str, columns: Sequence[str]) -> str:
    field_regex = '("(?:[^"]|"")*"|[^",]*)'
    projection = ", ".join(
        f"fields[list_position(names, '{name}')] AS {name}" for name in columns
    )
    return f"""
    WITH cut AS (
      SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:{field_regex},)+') THEN [
        nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(line || ',', '{field_regex},', 1)
      ] END AS fields
      FROM {lines_table}
    )
    SELECT line_id, file_name, line_no, line, {projection},
           CASE WHEN line = '' THEN 'empty'
                WHEN (len(fields) = len(names)) IS NOT TRUE THEN 'malformed' END AS damage
    FROM cut
    LEFT JOIN (
      SELECT file_name, [lower(f) FOR f IN fields] AS names FROM cut WHERE line_no = 1
    ) USING (file_name)
    WHERE line_no <> 1
    """


_CHECKED_SESSION_LINES_SQL = f"""
SELECT *, CASE WHEN damage IS NOT NULL THEN damage
               WHEN NOT regexp_full_match(segment, '[1-5]') THEN 'bad_segment'
               WHEN created IS NOT NULL AND {MOSCOW_TIME_SQL} IS NULL THEN 'bad_created'
               WHEN shift IS NOT NULL AND {TIMEZONE_SQL} IS NULL THEN 'bad_shift' END AS reason
FROM ({_fields_sql("session_lines", VALUE_COLUMNS)})
"""


def ingest_session_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the valid lines of the raw session files into a typed table and read it back."""
    lines = read_input(spark, data_dir, "session_lines")
    return ingest_sessions(lines, output_dir or new_work_dir(spark, "ingest")).accepted


INGEST_SESSION_FILES_SQL = f"""
SELECT line_id AS session_id, file_name, segment::INT AS segment, gamecategory, subgamecategory,
       bundle, created::TIMESTAMP AS created, shift, oblast, city, os, osv
FROM ({_CHECKED_SESSION_LINES_SQL}) WHERE reason IS NULL
"""


def session_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined session lines with their rejection reasons, for correction upstream."""
    lines = read_input(spark, data_dir, "session_lines")
    return ingest_sessions(lines, new_work_dir(spark, "ingest")).quarantine


SESSION_QUARANTINE_SQL = f"""
SELECT line_id, file_name, line_no, line, reason
FROM ({_CHECKED_SESSION_LINES_SQL}) WHERE reason IS NOT NULL
"""


def session_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each session file's accepted lines and its rejected lines by reason."""
    lines = read_input(spark, data_dir, "session_lines")
    return build_file_audit(lines, validate_session_lines(lines))


SESSION_FILE_AUDIT_SQL = f"""
SELECT file_name, count(line_id) AS n_lines, count(*) FILTER (reason = 'empty') AS n_empty,
       count(*) FILTER (reason = 'malformed') AS n_malformed,
       count(*) FILTER (reason = 'bad_segment') AS n_bad_segment,
       count(*) FILTER (reason = 'bad_created') AS n_bad_created,
       count(*) FILTER (reason = 'bad_shift') AS n_bad_shift,
       count(line_id) FILTER (reason IS NULL) AS n_accepted
FROM (SELECT DISTINCT file_name FROM session_lines)
LEFT JOIN ({_CHECKED_SESSION_LINES_SQL}) USING (file_name) GROUP BY file_name
"""


def read_settlement_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the settlement register CSV into typed rows, quarantining invalid lines."""
    lines = read_input(spark, data_dir, "settlement_lines")
    return ingest_settlements(
        lines, output_dir or new_work_dir(spark, "edition")
    ).accepted


READ_SETTLEMENT_FILE_SQL = f"""
SELECT line_id, region, settlement, type, try_cast(population AS BIGINT) AS population,
       try_cast(children AS BIGINT) AS children, try_cast(latitude_dd AS DOUBLE) AS latitude_dd,
       try_cast(longitude_dd AS DOUBLE) AS longitude_dd
FROM ({_fields_sql("settlement_lines", SETTLEMENTS_SCHEMA.names)})
WHERE damage IS NULL
  AND regexp_full_match(COLUMNS(['population', 'children']), '[0-9]{{1,18}}') IS NOT FALSE
  AND regexp_full_match(COLUMNS('_dd$'), '-?[0-9]+([.][0-9]+)?') IS NOT FALSE
"""
