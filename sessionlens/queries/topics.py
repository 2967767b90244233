"""Queries that cluster sessions into topics and report on the topic model."""

from pyspark.sql import DataFrame, SparkSession

from sessionlens.models import topic_reports
from sessionlens.models.topics import Documents, TopicModel, fit_progress
from sessionlens.operators.cleaning import clean_sessions
from sessionlens.plans import clustering
from sessionlens.plans.topic_refresh import run_topic_refresh
from sessionlens.runtime import materialize, new_work_dir
from sessionlens.sources.tables import read_input, store_output


def _load_session_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_df = clean_sessions(read_input(spark, data_dir, "train_sessions"))
    return clustering.describe_sessions(cleaned_df, data_dir)


def _fit_topic_model(descriptions: DataFrame) -> tuple[TopicModel, Documents]:
    documents = clustering.build_documents(descriptions)
    return TopicModel.fit(documents), documents


def _fit_and_store_topics(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    model, documents = _fit_topic_model(_load_session_descriptions(spark, data_dir))
    return clustering.store_topics(model, documents, new_work_dir(spark, "topics"))


def _fit_and_save_model(spark: SparkSession, data_dir: str) -> str:
    model, _ = _fit_topic_model(_load_session_descriptions(spark, data_dir))
    with clustering.stage_fit(
        spark, model_dir := new_work_dir(spark, "topics")
    ) as staging_dir:
        model.save(staging_dir)
    return model_dir


def clustering_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster sessions into seven topics and return each topic's size and most probable terms."""
    output_dir = output_dir or new_work_dir(spark, "topics")
    return clustering.run_clustering(spark, data_dir, output_dir)


def topic_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a topic model, refit it on the corrected log, and report each topic's drift."""
    return run_topic_refresh(spark, data_dir, _fit_and_save_model(spark, data_dir))


def fit_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the topic model and return the weight and probability of each topic-term pair."""
    model, _ = _fit_topic_model(_load_session_descriptions(spark, data_dir))
    probabilities_df = topic_reports.term_probabilities(model.terms())
    return probabilities_df.select(
        "topic", "term", "term_count", "weight", "probability"
    )


def topic_fit_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the perplexity after each training pass, to check convergence within ten passes."""
    return fit_progress(
        clustering.build_documents(_load_session_descriptions(spark, data_dir))
    )


def topic_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution over the seven topics for each distinct description."""
    model, documents = _fit_topic_model(_load_session_descriptions(spark, data_dir))
    return (
        model.mixtures(documents)
        .withColumnRenamed("n_known", "n_tokens")
        .drop("n_unknown")
    )


def topic_terms(
    spark: SparkSession,
    data_dir: str,
    relevance_weight: float = topic_reports.RELEVANCE_WEIGHT,
) -> DataFrame:
    """Return each topic's top 30 terms by relevance, which balances frequency and exclusivity."""
    terms, _ = _fit_and_store_topics(spark, data_dir)
    return topic_reports.relevant_terms(terms, relevance_weight)


def term_saliency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most salient terms, which best distinguish between topics."""
    terms, topic_sizes = _fit_and_store_topics(spark, data_dir)
    return topic_reports.salient_terms(terms, topic_reports.prevalences(topic_sizes))


def term_topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each term's occurrences across topics."""
    model, documents = _fit_topic_model(_load_session_descriptions(spark, data_dir))
    topic_sizes = topic_reports.topic_sizes(model.mixtures(documents))
    return topic_reports.term_topic_shares(
        model.terms(), topic_reports.prevalences(topic_sizes)
    )


def topic_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise distances between topics, to help identify redundant clusters."""
    model, _ = _fit_topic_model(_load_session_descriptions(spark, data_dir))
    terms = store_output(
        model.terms(), new_work_dir(spark, "topics"), "term_probabilities"
    )
    return topic_reports.topic_distances(terms, model.settings.n_topics)


def assign_session_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign topics to unlabelled Android sessions using the saved model, without refitting."""
    return clustering.assign_topics(
        spark, data_dir, _fit_and_save_model(spark, data_dir)
    )


def topic_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prevalence of each topic within each audience segment."""
    descriptions = materialize(
        _load_session_descriptions(spark, data_dir).select("segment", "description")
    )
    model, documents = _fit_topic_model(descriptions)
    return topic_reports.segment_profile(descriptions, model.mixtures(documents))
