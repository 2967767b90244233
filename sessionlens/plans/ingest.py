"""Ingest raw CSV files into a typed table and quarantine invalid lines.

Each load writes one output, partitioned into ``status=accepted`` and ``status=quarantined``. Every
line is parsed and written once, and a rerun replaces both partitions together, so it is idempotent.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.schemas import LINES_SCHEMA, SETTLEMENTS_SCHEMA, VALUE_COLUMNS
from sessionlens.sources.raw_lines import (
    validate_session_lines,
    validate_settlement_lines,
)
from sessionlens.sources.tables import read_output, write_output


class IngestResult(NamedTuple):
    """Typed rows parsed from valid lines, and quarantined lines with their rejection reasons."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_sessions(lines: DataFrame, output_dir: str) -> IngestResult:
    """Write the ``sessions`` output, using ``line_id`` as ``session_id``, and read it back."""
    validated = validate_session_lines(lines).withColumn("session_id", F.col("line_id"))
    accepted, quarantine = _store(validated, output_dir, "sessions")
    return IngestResult(
        accepted.select("session_id", "file_name", *VALUE_COLUMNS), quarantine
    )


def ingest_settlements(lines: DataFrame, output_dir: str) -> IngestResult:
    """Validate settlement lines, write them to the ``edition`` output and read it back."""
    accepted, quarantine = _store(
        validate_settlement_lines(lines), output_dir, "edition"
    )
    return IngestResult(
        accepted.select("line_id", *SETTLEMENTS_SCHEMA.names), quarantine
    )


def _store(validated: DataFrame, output_dir: str, name: str) -> IngestResult:
    is_rejected = F.col("reason").isNotNull()
    with_status = validated.withColumns(
        {
            "line": F.when(is_rejected, F.col("line")),
            "status": F.when(is_rejected, "quarantined").otherwise("accepted"),
        }
    )
    write_output(with_status, output_dir, name, partition_by="status")
    stored = read_output(validated.sparkSession, output_dir, name, with_status.schema)
    quarantine = stored.filter(F.col("status") == "quarantined").select(
        *LINES_SCHEMA.names, "reason"
    )
    return IngestResult(stored.filter(F.col("status") == "accepted"), quarantine)
