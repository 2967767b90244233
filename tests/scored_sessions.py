"""Synthetic scored sessions for the tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.schemas import SEGMENTS, probability_column


def with_scores(sessions_df: DataFrame) -> DataFrame:
    """Add mostly unique per-segment scores near 0.5, slightly higher for the true segment."""

    def build_score_column(segment: int):
        noise = F.pmod(F.xxhash64("session_id", F.lit(segment)), F.lit(10**7)) / 10**9
        return 0.493 + noise + F.when(F.col("segment") == segment, 0.004).otherwise(0)

    return sessions_df.withColumns(
        {probability_column(s): build_score_column(s) for s in SEGMENTS}
    )


def make_labelled_sessions(spark, n_rows: int) -> DataFrame:
    """Create sessions with segment labels assigned round-robin."""
    return spark.range(0, n_rows, 1, 2).selectExpr(
        "id AS session_id", "int(1 + id % 5) AS segment"
    )


def rank_based_auc(scored_pdf, segment: int) -> float:
    """Compute a segment's one-vs-rest AUC from score ranks in a pandas DataFrame of sessions."""
    positive_ranks = scored_pdf[probability_column(segment)].rank()[
        scored_pdf.segment == segment
    ]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(scored_pdf) - len(positive_ranks)
    )
