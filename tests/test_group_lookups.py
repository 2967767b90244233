"""Tests for per-group lookups built from a single table."""

from sessionlens.operators.lookup import Lookup


def test_small_group_is_read_without_scanning_large_group(spark):
    df = spark.range(10_000).selectExpr(
        "if(id < 3, 'os', 'bundle') AS name", "id AS key"
    )
    lookups = Lookup.per_group(df, ["key"], "name", ["bundle", "os", "city"])
    keys_by_group = {
        name: sorted(key for (key,) in lookup.table.collect())
        for name, lookup in lookups.items()
    }
    assert keys_by_group == {
        "bundle": list(range(3, 10_000)),
        "os": [0, 1, 2],
        "city": [],
    }
    scan = (
        lookups["os"].table._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert scan.metrics().apply("numOutputRows").value() == 3
