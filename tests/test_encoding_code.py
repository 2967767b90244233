"""Tests for Spark's whole-stage code generation of the feature encoding."""

import re

from sessionlens.models.encoding import ExampleSummary, RateEncoder
from sessionlens.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from sessionlens.operators.lookup import Lookup
from sessionlens.runtime import create_literal_df, materialize, session_settings


def test_generated_methods_stay_within_jit_size_limit(spark, capsys):
    numeric_exprs = (f"nullif(double(id), 1) AS {name}" for name in NUMERIC_FEATURES)
    categorical_exprs = (
        f"nullif(string(id), '1') AS {name}" for name in CATEGORICAL_FEATURES
    )
    features_df = materialize(
        spark.range(3).selectExpr(
            "id AS session_id", *numeric_exprs, *categorical_exprs
        )
    )
    rates_df = create_literal_df(
        spark, [(1, [1] * 5)], "key bigint, rates array<short>"
    )
    edges = dict.fromkeys(NUMERIC_FEATURES, [0.5])
    summary = ExampleSummary({}, edges, dict.fromkeys(CATEGORICAL_FEATURES, [1] * 5))
    lookups = dict.fromkeys(CATEGORICAL_FEATURES, Lookup(rates_df, ["key"], 0))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        RateEncoder(rates_df, lookups, summary).encode(features_df).explain("codegen")
    method_sizes = [
        int(n)
        for n in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) <= 8000
