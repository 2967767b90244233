"""Topic clustering pipeline: fit topics on the raw log, summarize them and assign new sessions."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.models import topic_reports
from sessionlens.models.topics import Documents, TopicModel, TopicSettings
from sessionlens.operators.cleaning import (
    clean_sessions,
    distinct_values,
    keep_platform,
)
from sessionlens.operators.corpus import described_sessions, with_description
from sessionlens.operators.lookup import Lookup
from sessionlens.operators.places import build_place_lookup
from sessionlens.operators.sampling import sample_n
from sessionlens.runtime import materialize, map_concurrently
from sessionlens.schemas import LABELLED_SESSIONS_SCHEMA
from sessionlens.sources import files
from sessionlens.sources.tables import (
    read_input,
    read_output,
    store_output,
    write_output,
)

SNAPSHOT = "clean_sessions"
_FITS_DIR = "fits"


def write_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    file_format: str = "csv",
    sample_size: int | None = None,
) -> DataFrame:
    """Write a snapshot of the complete, deduplicated Android sessions and read it back.

    ``sample_size`` limits the snapshot to a sample of that many sessions, for quick experiments.
    """
    cleaned = clean_sessions(read_input(spark, input_dir, "train_sessions"))
    if sample_size is not None:
        cleaned = sample_n(materialize(cleaned), sample_size)
    return store_output(cleaned, output_dir, SNAPSHOT, file_format)


def describe_sessions(cleaned: DataFrame, input_dir: str) -> DataFrame:
    """Return the corpus sessions with descriptions built using ``settlements`` in ``input_dir``."""
    settlements = read_input(cleaned.sparkSession, input_dir, "settlements")
    return described_sessions(cleaned, build_place_lookup(settlements))


def build_documents(described: DataFrame) -> Documents:
    """Build one document per distinct session description."""
    return Documents.of(distinct_values(described, "description"))


def store_topics(
    model: TopicModel, documents: Documents, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the model's term probabilities and topic sizes, and read both back."""
    terms = store_output(model.terms(), output_dir, "term_probabilities")
    sizes = topic_reports.topic_sizes(model.mixtures(documents))
    return terms, store_output(sizes, output_dir, "topic_sizes")


def stage_fit(spark: SparkSession, output_dir: str) -> AbstractContextManager[str]:
    """Stage a folder for a new fit, committed as the latest when the ``with`` block completes."""
    return files.write_new_version(spark, f"{output_dir}/{_FITS_DIR}", "fit")


def resolve_fit_folder(spark: SparkSession, output_dir: str) -> str:
    """Return the folder of the latest committed fit."""
    return files.get_latest_version(spark, f"{output_dir}/{_FITS_DIR}").path


def store_fit(
    model: TopicModel,
    documents: Documents,
    folder: str,
    relevance_weight: float = topic_reports.RELEVANCE_WEIGHT,
) -> DataFrame:
    """Save the model and all of its reports, and read back the topic summary."""
    model.save(folder)
    terms, sizes = store_topics(model, documents, folder)
    reports = {
        "relevant_terms": topic_reports.relevant_terms(terms, relevance_weight),
        "salient_terms": topic_reports.salient_terms(
            terms, topic_reports.prevalences(sizes)
        ),
        "topic_distances": topic_reports.topic_distances(
            terms, model.settings.n_topics
        ),
        "topic_summary": topic_reports.topic_summary(terms, sizes),
    }
    spark = terms.sparkSession
    map_concurrently(
        spark, lambda name: write_output(reports[name], folder, name), reports
    )
    return read_output(spark, folder, "topic_summary", reports["topic_summary"].schema)


def run_clustering(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    from_snapshot: bool = False,
    snapshot_format: str = "parquet",
    sample_size: int | None = None,
    settings: TopicSettings = TopicSettings(),
    relevance_weight: float = topic_reports.RELEVANCE_WEIGHT,
) -> DataFrame:
    """Cluster the sessions into topics, and return one summary row per topic.

    The snapshot of cleaned sessions is written to ``output_dir``. The model is committed atomically
    with ``term_probabilities``, ``topic_sizes``, ``relevant_terms``, ``salient_terms``,
    ``topic_distances`` and the returned ``topic_summary``. Use ``resolve_fit_folder`` to find them.

    Args:
        input_dir: Directory containing ``train_sessions`` and ``settlements``.
        from_snapshot: Reuse the snapshot from a previous run instead of reading the log.
        sample_size: Cluster only this many cleaned sessions, for quick experiments.
    """
    if from_snapshot:
        cleaned = read_output(spark, output_dir, SNAPSHOT, LABELLED_SESSIONS_SCHEMA)
    else:
        cleaned = write_snapshot(
            spark, input_dir, output_dir, snapshot_format, sample_size
        )
    documents = build_documents(describe_sessions(cleaned, input_dir))
    model = TopicModel.fit(documents, settings)
    with stage_fit(spark, output_dir) as folder:
        return store_fit(model, documents, folder, relevance_weight)


def assign_topics(spark: SparkSession, input_dir: str, model_dir: str) -> DataFrame:
    """Assign topics to the Android sessions in ``test_sessions`` using the model in ``model_dir``.

    Topic mixtures are inferred once per distinct description, then joined back to the sessions.
    """
    places = build_place_lookup(read_input(spark, input_dir, "settlements"))
    sessions = keep_platform(read_input(spark, input_dir, "test_sessions"))
    described = materialize(
        with_description(sessions, places).select("session_id", "description")
    )
    model = TopicModel.load(spark, resolve_fit_folder(spark, model_dir))
    mixtures = model.mixtures(build_documents(described))
    topic = topic_reports.dominant_topic(F.col("mixture")).alias("topic")
    assigned = Lookup.of(mixtures, ["description"]).attach(described)
    return assigned.select("session_id", "n_known", "n_unknown", "mixture", topic)
