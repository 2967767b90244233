"""Test URL rule matching against a linear scan of all rules. All URLs are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sessionlens.llm import queries
from sessionlens.llm.url_filter import RuleIndex, lookup_best_rules
from sessionlens.runtime import create_literal_df
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import documents, get_physical_plan

RULE_SCHEMA = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.EXAMPLE.ORG/es/A",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://É.org/é#x",
    "http://a.org./",
    "http://.org/",
    "x://org/",
    "http://a.net/?u=http://b.com/de/",
    "http://a.com/de/\nb",
    "http://a.com/de",
    "http://b.com/fr/",
    "http://" + "a." * 5000 + "example.org/en/1" + "x" * 50_000,
]

parametrize_join_strategy = pytest.mark.parametrize(
    "shipped_bytes", [2**30, 0], ids=["shipped", "shuffled"]
)


def reference_url_verdict(url, rules, default="allow"):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (-len(h + p), verdict != "block", h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return host, path, *(min(matching_rules)[2:] if matching_rules else (None, default))


def judge(spark, urls, rules, default="allow", **index_options):
    pages_df = documents(spark, enumerate(urls)).withColumn("url", F.col("text"))
    index = RuleIndex.build(
        create_literal_df(spark, rules, RULE_SCHEMA), **index_options
    )
    return index, index.judge(pages_df, default).select(
        "host", "path", "rule", "verdict"
    )


@parametrize_join_strategy
def test_edge_case_and_duplicate_urls(spark, shipped_bytes):
    _, verdicts_df = judge(
        spark, EDGE_CASE_URLS * 2, queries.URL_RULES, shipped_bytes=shipped_bytes
    )
    assert_rows_equal(
        verdicts_df,
        [reference_url_verdict(url, queries.URL_RULES) for url in EDGE_CASE_URLS * 2],
    )


@parametrize_join_strategy
def test_multi_file_index_matches_reference(spark, shipped_bytes):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randint(0, 5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(600)]
    index, verdicts_df = judge(
        spark, urls, rules, "block", file_bytes=2000, shipped_bytes=shipped_bytes
    )
    assert index.n_files > 2 and len(index.file_names) == (
        index.n_files if shipped_bytes else 0
    )
    assert_rows_equal(
        verdicts_df, [reference_url_verdict(url, rules, "block") for url in urls]
    )


def test_edge_case_rules(spark):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("A.net", None, "block"),
        ("org", "/", "?"),
    ]
    _, verdicts_df = judge(spark, [None, "http://a.net", "http://b.org/"], rules)
    allowed_rows = [("", "", None, "allow"), ("b.org", "/", None, "allow")]
    assert_rows_equal(verdicts_df, [*allowed_rows, ("a.net", "", "a.net", "block")])


@parametrize_join_strategy
@pytest.mark.parametrize(
    ("urls", "rules"), [([], queries.URL_RULES), (EDGE_CASE_URLS, [])]
)
def test_empty_tables(spark, urls, rules, shipped_bytes):
    _, verdicts_df = judge(spark, urls, rules, shipped_bytes=shipped_bytes)
    assert_rows_equal(verdicts_df, [reference_url_verdict(url, rules) for url in urls])


def test_shuffle_join_balances_skewed_urls_and_preserves_columns(
    spark, no_broadcast, many_tasks
):
    pages_df = spark.range(6000).selectExpr(
        "id AS `a.b`",
        "map('n', id) AS page",
        "'earlier' AS rule",
        "concat('http://example.org/es/', if(id % 3 = 0, 0, id)) AS url",
    )
    rules_df = create_literal_df(spark, queries.URL_RULES, RULE_SCHEMA)
    map_side_df, shuffled_df = (
        RuleIndex.build(rules_df, shipped_bytes=n).judge(pages_df) for n in (2**30, 0)
    )
    rows = shuffled_df.withColumn("task", F.spark_partition_id()).collect()
    assert shuffled_df.dtypes == map_side_df.dtypes
    assert sorted(row[:-1] for row in rows) == sorted(map_side_df.collect())
    assert max(Counter(row.task for row in rows).values()) < 2 * len(rows) / 32


def test_lookup_resolves_hash_collisions():
    index = pa.record_batch(
        {"digest": [7, 7, 9], "rule": ["a/", "b/", "c/"], "blocks": [True] * 3}
    )
    lookup_keys = pa.array([[{"digest": 7, "key": key}] for key in ("b/", "c/", "a/")])
    matches = lookup_best_rules(lookup_keys, {3: index}.get, n_files=4)
    assert matches.field("rule").to_pylist() == ["b/", None, "a/"]


def test_query_matches_sql_without_a_shuffle(spark, medium_dir):
    verdicts_df = queries.classify_urls(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(verdicts_df)
    assert get_physical_plan(verdicts_df).count("best_rule(") == 1
    assert_matches_sql(verdicts_df, queries.CLASSIFY_URLS_SQL, medium_dir)
