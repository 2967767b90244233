"""Incrementally update the per-app category modes as new logs arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.casing import upper
from sessionlens.operators import imputation
from sessionlens.runtime import materialize
from sessionlens.sources.batch_tables import UpsertTable

_COUNT_KEYS = ("bundle", "column_name", "value")


class ModeState:
    """Persisted per-app value counts and the modes derived from them.

    Unlike modes, counts are additive, so an update reads only the stored counts for the apps in the
    new log and never rescans earlier logs. Apps that have never reported a category have no row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.counts = UpsertTable(
            spark, f"{folder}/counts", imputation.COUNTS_SCHEMA, _COUNT_KEYS
        )
        self.modes = UpsertTable(
            spark, f"{folder}/modes", imputation.MODES_SCHEMA, ["bundle"]
        )

    def add_log(self, sessions: DataFrame, batch: str) -> None:
        """Update the counts and modes from a new log. Idempotent for a given ``batch`` name."""
        if self.counts.has_batch(batch):
            return
        new_counts = imputation.category_counts([sessions]).filter(
            F.col("value").isNotNull()
        )
        updated_counts = materialize(
            self.counts.read(among=sessions.select(upper("bundle").alias("bundle")))
            .union(new_counts)
            .groupBy(*_COUNT_KEYS)
            .agg(F.sum("n_sessions").alias("n_sessions"))
        )
        # Write the counts last: a failure between the two writes leaves them unchanged, so a
        # retry just rewrites the same modes.
        self.modes.append(imputation.modes_from_counts(updated_counts), batch)
        self.counts.append(updated_counts, batch)
