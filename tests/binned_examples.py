"""Synthetic encoded training examples for tests."""

from sessionlens.models.classifiers import TrainingSet, class_sizes
from sessionlens.runtime import materialize


def make_binned_examples(spark, n_rows: int = 3000) -> TrainingSet:
    """Generate random, non-contiguous bins. Two numeric features and a rate predict the segment."""
    bins_df = spark.range(0, n_rows, 1, 1).selectExpr(
        "id AS session_id",
        "transform(sequence(1, 23), i -> smallint(1 + 2 * pmod(hash(id, i), i))) AS numbers",
        "transform(sequence(1, 65), i -> smallint(9 * i + pmod(hash(i, id), 20))) AS rates",
    )
    is_segment_1 = (
        "numbers[4] * numbers[9] + 3 * rates[0] > pmod(xxhash64(session_id), 300)"
    )
    encoded_df = materialize(
        bins_df.selectExpr("*", f"if({is_segment_1}, 1, 2) AS segment")
    )
    return TrainingSet(encoded_df, encoded_df, None, class_sizes(encoded_df), 1)
