"""Tests for cross-validated hyperparameter tuning and resuming an interrupted run."""

import random

import pytest

from sessionlens.models import store
from sessionlens.models.classifiers import TrainingSet
from sessionlens.models.finished_fits import content_digest
from sessionlens.runtime import create_literal_df
from tests import brute_force, made_up


def log(seed: int) -> list[dict]:
    """Generate sessions in two segments mostly separable by hour and a third too small to validate."""
    rng, rows = random.Random(seed), [{"segment": 3}]
    for _ in range(400):
        hour = rng.randrange(24)
        minute = rng.randrange(60)
        segment = 1 + ((hour > 11) != (rng.random() < 0.2))
        rows.append(
            {"segment": segment, "created": f"2021-07-03 {hour:02}:{minute:02}:00"}
        )
    return made_up.sessions(*rows)


def test_content_digest_depends_on_rows_not_order_or_partitioning(spark):
    def compute_digest(*rows):
        df = create_literal_df(spark, rows, "a string, b string")
        return content_digest(df.repartition(len(rows)))

    row_a, row_b = ("x", None), (None, "x")
    assert compute_digest(row_a, row_b) == compute_digest(row_b, row_a)
    assert (
        len(
            {
                compute_digest(row_a),
                compute_digest(row_b),
                compute_digest(row_a, row_a),
                compute_digest(row_a, row_b),
            }
        )
        == 4
    )
