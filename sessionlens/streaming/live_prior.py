"""Incrementally update per-app segment shares as late labels and session corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sessionlens.functions import labels
from sessionlens.operators.baseline import segment_counts
from sessionlens.operators.deliveries import (
    DELIVERY_ORDER,
    latest_deliveries,
    supersedes,
)
from sessionlens.runtime import materialize
from sessionlens.schemas import DELIVERIES_SCHEMA, PROBABILITIES_SCHEMA
from sessionlens.sources.batch_tables import UpsertTable
from sessionlens.streaming.feed import Feed

_SESSION_COLUMNS = ("session_id", *DELIVERY_ORDER, "segment", "bundle", "created")
_SESSIONS_SCHEMA = StructType([DELIVERIES_SCHEMA[name] for name in _SESSION_COLUMNS])
_COUNTERS_SCHEMA = ", ".join(f"{name} bigint" for name in labels.COUNT_COLUMNS)
_PRIOR_SCHEMA = (
    f"bundle string, n_sessions bigint, {PROBABILITIES_SCHEMA}, {_COUNTERS_SCHEMA}"
)


class LivePrior:
    """Maintains two tables: the latest record per session, and the prior aggregated from them.

    A correction can change a session's app or segment, or remove its label. Each batch therefore
    retracts the previous counts of the changed sessions and adds their new counts.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.sessions = UpsertTable(
            spark, f"{output_dir}/prior_sessions", _SESSIONS_SCHEMA, ["session_id"]
        )
        self.prior = UpsertTable(
            spark, f"{output_dir}/prior", _PRIOR_SCHEMA, ["bundle"]
        )

    def start(self, feed: Feed) -> StreamingQuery:
        """Start or resume the streaming query over ``feed``."""
        return feed.write(
            feed.deliveries().select(*_SESSION_COLUMNS), self.sessions, self._apply
        )

    def read(self) -> DataFrame:
        """Return ``n_sessions`` and the five segment shares for each app with counted sessions."""
        return (
            self.prior.read()
            .filter(F.col("n_sessions") > 0)
            .drop(*labels.COUNT_COLUMNS)
        )

    def _apply(self, batch_df: DataFrame, batch_name: str) -> DataFrame:
        """Update the prior and return the sessions that changed.

        The sessions are committed after the prior, so a batch replayed after a failure still sees
        the previous session state. The batch name is checked to avoid double counting.
        """
        stored_df = self.sessions.read(among=batch_df.select("session_id"))
        changed_df = materialize(
            latest_deliveries(batch_df)
            .join(
                stored_df.select("session_id", F.struct("*").alias("stored")),
                "session_id",
                "left",
            )
            .filter(supersedes(F.col("stored")))
        )
        if not self.prior.has_batch(batch_name):
            retractions_df = segment_counts(changed_df.select("stored.*")).withColumns(
                {name: -F.col(name) for name in labels.COUNT_COLUMNS}
            )
            affected_keys_df = changed_df.select(
                F.explode(F.array("bundle", "stored.bundle")).alias("bundle")
            )
            current_df = self.prior.read(among=affected_keys_df).select(
                *retractions_df.columns
            )
            combined_df = current_df.union(retractions_df).union(
                segment_counts(changed_df)
            )
            counts_df = combined_df.groupBy("bundle").agg(*labels.sum_by_segment())
            n_sessions = labels.labelled_count().alias("n_sessions")
            self.prior.append(
                counts_df.select("*", n_sessions, *labels.segment_shares()), batch_name
            )
        return changed_df
