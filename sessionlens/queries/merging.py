"""Queries that upsert corrections into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.plans import merging
from sessionlens.queries.ingest import READ_SETTLEMENT_FILE_SQL
from sessionlens.queries.places import CITY_DIMENSION_SQL, place_dimension_sql
from sessionlens.runtime import new_work_dir
from sessionlens.schemas import VALUE_COLUMNS
from sessionlens.sources.tables import read_input

LATEST_DELIVERIES_SQL = """
SELECT * FROM session_feed
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY received_at DESC, delivery_id DESC) = 1
"""


def upsert_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected sessions into the stored training log and return it."""
    output_dir = output_dir or new_work_dir(spark, "session-log")
    table = merging.init_session_log(
        read_input(spark, data_dir, "train_sessions"), output_dir
    )
    merging.merge_deliveries(table, read_input(spark, data_dir, "session_feed"))
    return table.read().select("session_id", *VALUE_COLUMNS, "delivery_id", "action")


UPSERT_SESSIONS_SQL = f"""
SELECT * EXCLUDE (delivery_id, received_at), delivery_id,
       if(session_id IN (SELECT session_id FROM train_sessions), 'updated', 'inserted') AS action
FROM ({LATEST_DELIVERIES_SQL})
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM train_sessions ANTI JOIN session_feed USING (session_id)
"""


def merge_settlement_edition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a newer, partial register edition into the stored place dimension and return it."""
    output_dir = output_dir or new_work_dir(spark, "places")
    table = merging.init_place_table(
        read_input(spark, data_dir, "settlements"), output_dir
    )
    merging.merge_edition(
        table, read_input(spark, data_dir, "settlement_lines"), output_dir
    )
    return table.read()


MERGE_SETTLEMENT_EDITION_SQL = f"""
WITH stored AS ({CITY_DIMENSION_SQL}),
     edition AS ({place_dimension_sql(f"({READ_SETTLEMENT_FILE_SQL})")})
SELECT *, 'kept' AS action FROM stored ANTI JOIN edition USING (region, settlement)
UNION ALL SELECT *, 'updated' FROM edition SEMI JOIN stored USING (region, settlement)
UNION ALL SELECT *, 'inserted' FROM edition ANTI JOIN stored USING (region, settlement)
"""
