"""Queries that tokenize app ids and derive text features from them."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import bundles
from sessionlens.operators.cleaning import distinct_values
from sessionlens.sources.tables import read_input


def distinct_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct app ids, including null, with their session counts."""
    return distinct_values(read_input(spark, data_dir, "train_sessions"), "bundle")


DISTINCT_BUNDLES_SQL = (
    "SELECT bundle, count(*) AS n_sessions FROM train_sessions GROUP BY bundle"
)


def bundle_bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each frequent token in each app id."""
    return bundles.bag_of_words(read_input(spark, data_dir, "train_sessions"))


BUNDLE_BAG_OF_WORDS_SQL = f"""
SELECT bundle, token, count(*) AS n_occurrences, count(*) OVER (PARTITION BY token) AS n_bundles
FROM (
  SELECT bundle, unnest(string_split(lower(bundle), '.')) AS token FROM ({DISTINCT_BUNDLES_SQL})
)
GROUP BY bundle, token QUALIFY n_bundles >= 10
"""


def bundle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app id's dot count, one-hot index and frequent tokens."""
    return bundles.bundle_features(read_input(spark, data_dir, "train_sessions"))


BUNDLE_FEATURES_SQL = f"""
SELECT bundle, len(string_split(bundle, '.')) - 1 AS n_dots,
       CASE WHEN bundle IS NOT NULL THEN row_number() OVER (ORDER BY bundle NULLS LAST) - 1 END
         AS one_hot_index,
       coalesce(tokens, []) AS tokens
FROM ({DISTINCT_BUNDLES_SQL})
LEFT JOIN (
  SELECT bundle, list(token ORDER BY token) AS tokens
  FROM ({BUNDLE_BAG_OF_WORDS_SQL}) GROUP BY bundle
) USING (bundle)
"""


def bundle_token_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the segment distribution of sessions for each frequent app id token."""
    return bundles.token_segments(read_input(spark, data_dir, "train_sessions"))


BUNDLE_TOKEN_SEGMENTS_SQL = """
SELECT token, count(DISTINCT bundle) AS n_bundles, count(*) AS n_sessions,
       avg((segment = 1)::INT) AS segment_1_share, avg((segment = 2)::INT) AS segment_2_share,
       avg((segment = 3)::INT) AS segment_3_share, avg((segment = 4)::INT) AS segment_4_share,
       avg((segment = 5)::INT) AS segment_5_share
FROM (
  SELECT bundle, segment, unnest(list_distinct(string_split(lower(bundle), '.'))) AS token
  FROM train_sessions WHERE segment BETWEEN 1 AND 5
)
GROUP BY token HAVING n_bundles >= 10
"""
