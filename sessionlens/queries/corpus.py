"""Queries that build the text corpus and term counts for topic modelling."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.operators import corpus
from sessionlens.operators.cleaning import clean_sessions
from sessionlens.operators.terms import vocabulary
from sessionlens.plans.clustering import write_snapshot
from sessionlens.queries.cleaning import CLEAN_SNAPSHOT_SQL, FILTER_PLATFORM_SQL
from sessionlens.queries.features import tagged_sessions_sql
from sessionlens.queries.places import read_places
from sessionlens.runtime import new_work_dir
from sessionlens.sources.tables import read_input

DESCRIPTION_SQL = """
coalesce(bundle, 'nan')
|| '.tag: ' || coalesce(gamecategory, 'nan') || ' tag_t: Кат'
|| '.tag: ' || coalesce(subgamecategory, 'nan') || ' tag_t: ПодКат'
|| '.tag: ' || loc_is_weekend_tag || ' tag_t: weekend'
|| '.tag: ' || loc_is_academic_year_tag || ' tag_t: учебный год'
|| '.tag: ' || loc_time_of_day_tag || ' tag_t: время'
|| '.tag: ' || coalesce(type_city, 'nan') || ' tag_t: type_city'
|| '.tag: ' || size_city || ' tag_t: size_city'
|| '.tag: ' || coalesce(timezone::VARCHAR, 'nan') || ' tag_t: timezone'
|| '.tag: ' || coalesce(os_, 'nan') || ' tag_t: os_'
|| '.tag: ' || coalesce(new_phone, 'nan') || ' tag_t: new_phone'
"""


def session_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text description of each session: its app ID followed by ten named tags."""
    sessions = read_input(spark, data_dir, "train_sessions")
    descriptions = corpus.with_description(sessions, read_places(spark, data_dir))
    return descriptions.select("session_id", "description")


SESSION_DESCRIPTION_SQL = f"""
SELECT session_id, {DESCRIPTION_SQL} AS description FROM ({tagged_sessions_sql("train_sessions")})
"""


def clustering_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Parquet snapshot of the cleaned sessions and return their distinct descriptions."""
    output_dir = output_dir or new_work_dir(spark, "corpus")
    cleaned = write_snapshot(spark, data_dir, output_dir, "parquet")
    return corpus.build_corpus(cleaned, read_places(spark, data_dir))


CLUSTERING_CORPUS_SQL = f"""
SELECT {DESCRIPTION_SQL} AS description, count(*) AS n_sessions
FROM ({tagged_sessions_sql(f"({CLEAN_SNAPSHOT_SQL})")})
WHERE type_city IS NOT NULL AND timezone IS NOT NULL GROUP BY 1
"""

# DuckDB's strip_accents matches NFKD accent folding on letters, but does not decompose ligatures.
_TERM_COUNTS_SQL = f"""
SELECT description, term, count(*) AS n
FROM (
  SELECT description, unnest(string_split(strip_accents(lower(description)), '.')) AS term
  FROM ({CLUSTERING_CORPUS_SQL})
)
GROUP BY ALL
"""


def document_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse term counts per description, after lowercasing and stripping accents."""
    cleaned = clean_sessions(read_input(spark, data_dir, "train_sessions"))
    return corpus.document_terms(
        corpus.build_corpus(cleaned, read_places(spark, data_dir))
    )


DOCUMENT_TERMS_SQL = f"""
SELECT description, list(term ORDER BY term) AS terms, list(n::INT ORDER BY term) AS counts,
       sum(n)::INT AS n_tokens
FROM ({_TERM_COUNTS_SQL}) GROUP BY description
"""


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus term with its index, document frequency and total count."""
    return vocabulary(document_terms(spark, data_dir))


CORPUS_VOCABULARY_SQL = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS n_documents,
       sum(n)::BIGINT AS term_count
FROM ({_TERM_COUNTS_SQL}) GROUP BY term
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and dropped at each stage from the raw log to the corpus."""
    sessions = read_input(spark, data_dir, "train_sessions")
    return corpus.cleaning_funnel(sessions, read_places(spark, data_dir))


CLEANING_FUNNEL_SQL = f"""
WITH corpus AS ({CLUSTERING_CORPUS_SQL}), stages (stage_no, stage, n_rows) AS (
  SELECT 1, 'raw', count(*) FROM train_sessions
  UNION ALL SELECT 2, 'android', count(*) FROM ({FILTER_PLATFORM_SQL})
  UNION ALL SELECT 3, 'complete', count(*) FROM ({FILTER_PLATFORM_SQL}) WHERE COLUMNS(*) IS NOT NULL
  UNION ALL SELECT 4, 'distinct', count(*) FROM ({CLEAN_SNAPSHOT_SQL})
  UNION ALL SELECT 5, 'tagged', coalesce(sum(n_sessions), 0)::BIGINT FROM corpus
  UNION ALL SELECT 6, 'descriptions', count(*) FROM corpus
)
SELECT *, coalesce(lag(n_rows) OVER (ORDER BY stage_no) - n_rows, 0) AS n_dropped FROM stages
"""
