"""Refit the topic model on the corrected log while keeping topic ids stable."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.models import topic_reports
from sessionlens.models.topics import TopicModel
from sessionlens.operators.cleaning import (
    clean_sessions,
    drop_incomplete,
    keep_platform,
)
from sessionlens.operators.deliveries import corrected_log
from sessionlens.plans import clustering
from sessionlens.runtime import materialize
from sessionlens.sources.tables import read_input, store_output


def run_topic_refresh(spark: SparkSession, input_dir: str, model_dir: str) -> DataFrame:
    """Refit the topics in ``model_dir`` on ``train_sessions`` with ``session_feed`` applied.

    The fit is warm-started from the old model. Each new topic takes the id of an old one, matched
    to minimize total divergence. The new fit and its reports are committed atomically, leaving the
    old folder untouched. Returns the topic summary with each topic's ``drift``.
    """
    old_model = TopicModel.load(spark, clustering.resolve_fit_folder(spark, model_dir))
    log, feed = (
        read_input(spark, input_dir, name)
        for name in ("train_sessions", "session_feed")
    )
    # Cleaning scans its input three times, so materialize it to avoid recomputing the feed merge.
    cleaned = clean_sessions(
        materialize(drop_incomplete(keep_platform(corrected_log(log, feed))))
    )
    documents = clustering.build_documents(
        clustering.describe_sessions(cleaned, input_dir)
    )
    new_model = TopicModel.fit(documents, old_model.settings, start=old_model)

    n_new, n_lost, n_old, divergences = topic_reports.compare_fits(
        new_model.terms(), old_model.terms(), old_model.settings.n_topics
    )
    topic_order = match_topics(divergences)
    topic_divergences = F.lit([divergences[new_topic] for new_topic in topic_order])[
        F.col("topic")
    ]
    with clustering.stage_fit(spark, model_dir) as folder:
        summary = clustering.store_fit(
            new_model.reordered(topic_order), documents, folder
        )
        report = summary.filter(F.lit(n_old > 0)).select(
            *("topic", "n_documents", "n_terms"),
            F.lit(n_new).cast("long").alias("n_new_terms"),
            F.lit(n_lost).cast("long").alias("n_lost_terms"),
            *("coverage", "prevalence", "top_terms"),
            topic_divergences.alias("divergences"),
            topic_divergences[F.col("topic")].alias("drift"),
        )
        return store_output(report, folder, "topic_drift")


def match_topics(divergences: Sequence[Sequence[float]]) -> tuple[int, ...]:
    """Assign a distinct new topic (row) to each old topic (column), minimizing total divergence."""

    @cache
    def solve(unassigned: frozenset[int]) -> tuple[float, tuple[int, ...]]:
        old = len(divergences) - len(unassigned)
        candidates = ((new, *solve(unassigned - {new})) for new in unassigned)
        totals = (
            (divergences[new][old] + cost, (new, *matches))
            for new, cost, matches in candidates
        )
        return min(totals, default=(0.0, ()))

    return solve(frozenset(range(len(divergences))))[1]
