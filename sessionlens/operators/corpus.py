"""Convert sessions into short tagged documents so that a topic model can cluster them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.casing import upper
from sessionlens.functions.device import ANDROID
from sessionlens.functions.text import tokenize_without_accents, build_tagged_text
from sessionlens.operators.cleaning import clean_sessions, distinct_values, is_complete
from sessionlens.operators.features import with_tags
from sessionlens.operators.lookup import Lookup
from sessionlens.operators.terms import with_term_counts

# Tags that follow the app ID in a description, as a mapping of tag name to source column.
DESCRIPTION_TAGS = {
    "Кат": "gamecategory",
    "ПодКат": "subgamecategory",
    "weekend": "loc_is_weekend_tag",
    "учебный год": "loc_is_academic_year_tag",
    "время": "loc_time_of_day_tag",
    "type_city": "type_city",
    "size_city": "size_city",
    "timezone": "timezone",
    "os_": "os_",
    "new_phone": "new_phone",
}

FUNNEL_STAGES = ("raw", "android", "complete", "distinct", "tagged", "descriptions")


def with_description(sessions: DataFrame, places: Lookup) -> DataFrame:
    """Add the tag columns and ``description``: the app ID followed by the ``DESCRIPTION_TAGS``."""
    tags = {name: F.col(column) for name, column in DESCRIPTION_TAGS.items()}
    return with_tags(sessions, places).withColumn(
        "description", build_tagged_text(F.col("bundle"), tags)
    )


def _is_fully_tagged() -> Column:
    return F.col("type_city").isNotNull() & F.col("timezone").isNotNull()


def described_sessions(cleaned: DataFrame, places: Lookup) -> DataFrame:
    """Add descriptions to cleaned sessions, keeping those with a known settlement and time zone."""
    return with_description(cleaned, places).filter(_is_fully_tagged())


def build_corpus(cleaned: DataFrame, places: Lookup) -> DataFrame:
    """Return the distinct descriptions of ``described_sessions`` with their session counts."""
    return distinct_values(described_sessions(cleaned, places), "description")


def document_terms(corpus: DataFrame) -> DataFrame:
    """Count the terms of each description after case folding and accent stripping."""
    return with_term_counts(
        corpus.select("description"), tokenize_without_accents(F.col("description"))
    )


def cleaning_funnel(sessions: DataFrame, places: Lookup) -> DataFrame:
    """Count the rows retained and dropped at each stage from the raw log to the corpus."""
    is_android = upper("os") == ANDROID
    pre_dedup_counts = sessions.agg(
        F.count("*").alias("raw"),
        F.count_if(is_android).alias("android"),
        F.count_if(is_android & is_complete(sessions.columns)).alias("complete"),
    )
    is_tagged = F.col("description").isNotNull()
    post_dedup_counts = (
        with_description(clean_sessions(sessions), places)
        .groupBy(F.when(_is_fully_tagged(), F.col("description")).alias("description"))
        .count()
        .agg(
            F.sum("count").alias("distinct"),
            F.sum(F.when(is_tagged, F.col("count"))).alias("tagged"),
            F.count_if(is_tagged).alias("descriptions"),
        )
    )
    stage_counts = pre_dedup_counts.unionByName(
        post_dedup_counts, allowMissingColumns=True
    ).agg(*(F.coalesce(F.max(stage), F.lit(0)).alias(stage) for stage in FUNNEL_STAGES))
    stage_pairs = zip(
        (FUNNEL_STAGES[0], *FUNNEL_STAGES[:-1]), FUNNEL_STAGES, strict=True
    )
    rows = (
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("n_rows"),
            (F.col(previous) - F.col(stage)).alias("n_dropped"),
        )
        for stage_no, (previous, stage) in enumerate(stage_pairs, start=1)
    )
    return stage_counts.select(F.inline(F.array(*rows)))
