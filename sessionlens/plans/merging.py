"""Upsert corrections into the stored session log and place dimension.

Each merge atomically appends one batch, so an interrupted merge leaves the table unchanged and is
safe to retry. The ``action`` column records how each row changed relative to the initial load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sessionlens.operators.deliveries import (
    DELIVERY_ORDER,
    latest_deliveries,
    supersedes,
)
from sessionlens.operators.places import PLACE_KEYS, build_place_dimension
from sessionlens.plans.ingest import ingest_settlements
from sessionlens.runtime import materialize
from sessionlens.schemas import DELIVERIES_SCHEMA, SETTLEMENTS_SCHEMA
from sessionlens.sources.batch_tables import UpsertTable

_ACTION_FIELD = StructField("action", StringType())


def open_session_log(spark: SparkSession, folder: str) -> UpsertTable:
    """Open the session log table. Each row records its source delivery, if any."""
    schema = StructType([*DELIVERIES_SCHEMA, _ACTION_FIELD])
    return UpsertTable(spark, f"{folder}/session_log", schema, ["session_id"])


def init_session_log(sessions: DataFrame, folder: str) -> UpsertTable:
    """Create the merge target from a labelled log, unless it already exists in ``folder``."""
    table = open_session_log(sessions.sparkSession, folder)
    null_delivery_cols = {
        name: F.lit(None).cast(DELIVERIES_SCHEMA[name].dataType)
        for name in DELIVERY_ORDER
    }
    table.create(sessions.withColumns({**null_delivery_cols, "action": F.lit("kept")}))
    return table


def merge_deliveries(table: UpsertTable, deliveries: DataFrame) -> None:
    """Upsert each session's latest delivery, unless the table has the same or a newer one."""
    candidates = _join_stored_rows(
        table, materialize(latest_deliveries(deliveries)), *DELIVERY_ORDER
    )
    table.append(candidates.filter(supersedes(F.col("stored"))), "deliveries")


def open_place_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Open the place dimension table."""
    return UpsertTable(
        spark,
        f"{folder}/places",
        StructType([*SETTLEMENTS_SCHEMA, _ACTION_FIELD]),
        PLACE_KEYS,
    )


def init_place_table(settlements: DataFrame, folder: str) -> UpsertTable:
    """Create the merge target from ``settlements``, unless it already exists in ``folder``."""
    table = open_place_table(settlements.sparkSession, folder)
    table.create(build_place_dimension(settlements).withColumn("action", F.lit("kept")))
    return table


def merge_edition(table: UpsertTable, lines: DataFrame, output_dir: str) -> None:
    """Upsert the places in an edition of the settlements register. Unlisted places are unchanged.

    The edition's accepted and quarantined lines are written to ``output_dir``.
    """
    edition = build_place_dimension(ingest_settlements(lines, output_dir).accepted)
    table.append(_join_stored_rows(table, edition), "edition")


def _join_stored_rows(
    table: UpsertTable, updates: DataFrame, *columns: str
) -> DataFrame:
    """Add ``action`` and a ``stored`` struct with the ``columns`` of the existing row, if any."""
    stored = table.read(among=updates.select(*table.keys)).select(
        *table.keys, F.struct("action", *columns).alias("stored")
    )
    action = F.when(F.col("stored.action") != "inserted", "updated").otherwise(
        "inserted"
    )
    return updates.join(stored, table.keys, "left").withColumn("action", action)
