"""Tests for the topic model and its reports, using a per-document reference implementation."""

import math
import random
import shutil
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlens.functions.text import tokenize_without_accents
from sessionlens.models import topic_reports
from sessionlens.models.document_mixing import digamma
from sessionlens.models.topics import Documents, TopicModel, TopicSettings, fit_progress
from sessionlens.plans import clustering
from sessionlens.plans.topic_refresh import match_topics
from sessionlens.queries import topics as queries
from sessionlens.queries.cleaning import FILTER_PLATFORM_SQL
from sessionlens.queries.corpus import CLUSTERING_CORPUS_SQL, CORPUS_VOCABULARY_SQL
from sessionlens.runtime import materialize, session_settings
from sessionlens.sources.tables import read_output
from tests import made_up
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql
from tests.work import capture_job_metrics

THREE_TOPIC_SETTINGS = TopicSettings(n_topics=3)


def generate_descriptions() -> list[str]:
    """Generate documents of 1 to 14 words, each sampled from one of three disjoint vocabularies."""
    rng = random.Random(4)
    vocabularies = [[f"{prefix}{i}" for i in range(8)] for prefix in "abc"]
    samples = (
        rng.choices(rng.choice(vocabularies), k=rng.randrange(1, 15))
        for _ in range(150)
    )
    return sorted({".".join(words) for words in samples})


DESCRIPTIONS = generate_descriptions()
TERM_COUNTS = Counter(token for text in DESCRIPTIONS for token in text.split("."))


def make_documents(spark, descriptions) -> Documents:
    return Documents.of(
        spark.createDataFrame([(d,) for d in descriptions], "description string")
    )


def column_by_term(model: TopicModel, column: str) -> dict[str, np.ndarray]:
    return {row.term: np.array(row[column]) for row in model.terms().collect()}


def reference_token_topic_shares(
    description: str, weights: dict[str, np.ndarray]
) -> list[tuple[str, np.ndarray]]:
    """Return each token's topic shares for one document, using 200 iterations to converge."""
    totals = sum(weights.values())
    tokens = description.split(".")
    affinity = np.exp(
        digamma(np.array([weights[token] for token in tokens])) - digamma(totals)
    )
    topic_weights = np.ones(len(totals))
    for _ in range(200):
        shares = affinity * np.exp(digamma(topic_weights))
        shares /= shares.sum(axis=1, keepdims=True)
        topic_weights = 1 + shares.sum(axis=0)
    return list(zip(tokens, shares, strict=True))


@pytest.fixture(scope="module")
def documents(spark):
    return make_documents(spark, DESCRIPTIONS)


@pytest.fixture(scope="module")
def model(documents):
    return TopicModel.fit(documents, THREE_TOPIC_SETTINGS)


@pytest.fixture(scope="module")
def probabilities(model):
    return column_by_term(model, "probabilities")


def test_digamma_matches_numerical_derivative_of_log_gamma():
    points = [0.05, 0.5, 1.0, 3.3, 40.0, 1e6]
    slopes = [
        (math.lgamma(x * 1.00001) - math.lgamma(x * 0.99999)) / (x * 2e-5)
        for x in points
    ]
    assert digamma(np.array(points)) == pytest.approx(slopes, abs=1e-6)


def test_training_pass_sums_per_document_contributions(documents):
    before, after = (
        column_by_term(
            TopicModel.fit(documents, TopicSettings(n_topics=3, passes=n)), "weights"
        )
        for n in (2, 3)
    )
    expected = {term: np.full(3, 0.05) for term in TERM_COUNTS}
    for description in DESCRIPTIONS:
        for token, shares in reference_token_topic_shares(description, before):
            expected[token] += shares
    assert after.keys() == expected.keys()
    for term, weights in after.items():
        assert weights == pytest.approx(expected[term], abs=0.02)
        assert weights.sum() == pytest.approx(TERM_COUNTS[term] + 0.15)


def test_fit_recovers_ground_truth_topics(probabilities):
    assert len({(term[0], p.argmax()) for term, p in probabilities.items()}) == 3
    assert len({p.argmax() for p in probabilities.values()}) == 3
    assert sum(probabilities.values()) == pytest.approx([1, 1, 1])


def test_fit_is_independent_of_document_order_and_batching(
    spark, monkeypatch, probabilities
):
    monkeypatch.setattr("sessionlens.models.topics._MIN_PART_SIZE", 30)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        rebatched_model = TopicModel.fit(
            make_documents(spark, reversed(DESCRIPTIONS)), THREE_TOPIC_SETTINGS
        )
    for term, values in column_by_term(rebatched_model, "probabilities").items():
        assert values == pytest.approx(probabilities[term], rel=1e-6)


def test_documents_are_tokenized_within_partitions_in_one_python_step(
    spark, monkeypatch
):
    # Synthetic edge cases: normalization expands the ellipsis to dots and drops the lone accent.
    texts = [*DESCRIPTIONS, "", ".", "Й.é..É", "wait\u2026now.x", "\u0301", "ΟΔΟΣ.Α"]
    corpus_df = spark.createDataFrame(
        [(text,) for text in texts], "description string"
    ).coalesce(1)
    expected_df = (
        corpus_df.select(F.explode(tokenize_without_accents(F.col("description"))))
        .groupBy("col")
        .count()
    )
    monkeypatch.delattr(F, "arrow_udf")
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}
    with session_settings(spark, small_batch_conf), capture_job_metrics(
        spark
    ) as metrics:
        tokenized_docs = Documents.of(corpus_df)
    assert metrics["shuffleWriteRecords"] < 5 and tokenized_docs.blocks.count() > 1
    fitted_model = TopicModel.fit(tokenized_docs, TopicSettings(passes=1))
    assert_rows_equal(
        fitted_model.terms()["term", "term_count"], to_sorted_rows(expected_df)
    )
    assert sorted(
        row[0] for row in fitted_model.mixtures(tokenized_docs).collect()
    ) == sorted(texts)


def test_blocks_store_compressed_descriptions(spark):
    texts = [f"app{i}" + ".tag: made up for the test" * 10 for i in range(4000)]
    blocks_df = make_documents(spark, texts).blocks
    assert blocks_df.select("descriptions").toArrow().nbytes < sum(map(len, texts)) / 5


def test_fit_recovers_from_cache_eviction(spark, monkeypatch, documents, model):
    def evict_cache_and_materialize(df):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return materialize(df)

    monkeypatch.setattr(
        "sessionlens.models.topics.materialize", evict_cache_and_materialize
    )
    assert_rows_equal(
        TopicModel.fit(documents, THREE_TOPIC_SETTINGS).weights,
        to_sorted_rows(model.weights),
    )


def test_mixtures_likelihoods_and_fit_progress_are_consistent(
    model, documents, probabilities
):
    weights = column_by_term(model, "weights")
    rows = to_sorted_rows(model.mixtures(documents))
    assert sorted(row[0] for row in rows) == DESCRIPTIONS
    for description, n_known, n_unknown, mixture, log_likelihood in rows:
        tokens, shares = zip(
            *reference_token_topic_shares(description, weights), strict=True
        )
        assert (n_known, n_unknown) == (len(tokens), 0)
        assert mixture == pytest.approx((1 + sum(shares)) / (n_known + 3), abs=1e-3)
        likelihoods = [probabilities[token] @ mixture for token in tokens]
        assert log_likelihood == pytest.approx(np.log(likelihoods).sum())

    progress = sorted(to_sorted_rows(fit_progress(documents, THREE_TOPIC_SETTINGS)))
    n_tokens = TERM_COUNTS.total()
    unigram_perplexity = math.exp(
        -sum(n * math.log(n / n_tokens) for n in TERM_COUNTS.values()) / n_tokens
    )
    final_perplexity = math.exp(-sum(row[4] for row in rows) / n_tokens)
    assert [row[0] for row in progress] == list(range(1, 11))
    assert progress[-1][1:] == pytest.approx(
        (n_tokens, unigram_perplexity, final_perplexity)
    )
    assert final_perplexity < progress[0][3] < unigram_perplexity


def test_reloaded_model_ignores_unknown_tokens(spark, model, tmp_path):
    model.save(str(tmp_path))
    reloaded_model = TopicModel.load(spark, str(tmp_path))
    new_docs = make_documents(spark, ["a1.a2", "new.Á1.newer.a2", "nothing.known", ""])
    mixtures = {
        row[0]: row[1:] for row in to_sorted_rows(reloaded_model.mixtures(new_docs))
    }
    assert reloaded_model.settings == THREE_TOPIC_SETTINGS
    assert mixtures["new.Á1.newer.a2"][:2] == (2, 2)
    assert mixtures["new.Á1.newer.a2"][2] == pytest.approx(mixtures["a1.a2"][2])
    assert mixtures["nothing.known"] == (0, 2, pytest.approx([1 / 3] * 3), 0.0)
    assert mixtures[""][:2] == (0, 1)


def test_coverage_threshold_is_exclusive_and_prevalence_is_length_weighted(spark):
    mixtures_df = spark.createDataFrame(
        [("x", 1, [0.2, 0.8]), ("y", 3, [0.5, 0.5])],
        ["description", "n_known", "mixture"],
    )
    assert_rows_equal(
        topic_reports.topic_sizes(mixtures_df), [(0, 2, 0.5, 0.425), (1, 2, 1.0, 0.575)]
    )
    session_rows = [("x", 1), ("x", 1), ("x", 1), ("y", 1), ("y", 9)]
    sessions_df = spark.createDataFrame(session_rows, ["description", "segment"])
    assert_rows_equal(
        topic_reports.segment_profile(sessions_df, mixtures_df),
        [(1, 0, 4, 0.275, 0.25), (1, 1, 4, 0.725, 1.0)],
    )


def test_term_rankings_and_topic_distances_match_reference_formulas(
    model, probabilities
):
    def kl_divergence(p, q):
        return float(np.sum(p * np.log(p / q)))

    term_freq = {term: n / TERM_COUNTS.total() for term, n in TERM_COUNTS.items()}
    relevance = {
        t: np.log(p) - 0.7 * np.log(term_freq[t]) for t, p in probabilities.items()
    }
    top_terms = (
        sorted(term_freq, key=lambda t: -relevance[t][topic])[:5] for topic in range(3)
    )
    relevant_df = topic_reports.relevant_terms(model.terms(), weight=0.3, n_terms=5)
    assert_rows_equal(
        relevant_df["topic", "position", "term", "relevance"],
        [
            (k, i, t, relevance[t][k])
            for k, terms in enumerate(top_terms)
            for i, t in enumerate(terms, 1)
        ],
    )

    prevalence = [0.5, 0.3, 0.2]
    topic_given_term = {
        t: p * prevalence / (p @ prevalence) for t, p in probabilities.items()
    }
    assert_rows_equal(
        topic_reports.term_topic_shares(model.terms(), prevalence)[
            "term", "topic", "share"
        ],
        [
            (t, k, value)
            for t, shares in topic_given_term.items()
            for k, value in enumerate(shares)
        ],
    )
    saliency = {
        t: term_freq[t] * kl_divergence(shares, prevalence)
        for t, shares in topic_given_term.items()
    }
    assert_rows_equal(
        topic_reports.salient_terms(model.terms(), prevalence)[
            "position", "term", "saliency"
        ],
        [
            (i, t, saliency[t])
            for i, t in enumerate(sorted(term_freq, key=saliency.get)[::-1], 1)
        ],
    )

    topics = enumerate(np.array(list(probabilities.values())).T)
    assert_rows_equal(
        topic_reports.topic_distances(model.terms(), 3),
        [
            (
                a,
                b,
                24,
                (kl_divergence(p, (p + q) / 2) + kl_divergence(q, (p + q) / 2)) / 2,
            )
            for (a, p), (b, q) in combinations(topics, 2)
        ],
    )


def test_clustering_job_finds_distinct_topics_and_restarts_from_snapshot(
    spark, small_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    summary = to_sorted_rows(clustering.run_clustering(spark, small_dir, output_dir))
    vocabulary = run_sql(CORPUS_VOCABULARY_SQL, small_dir).select(
        ["term", "term_count"]
    )
    n_documents = len(run_sql(CLUSTERING_CORPUS_SQL, small_dir))
    assert [row[:3] for row in summary] == [
        (k, n_documents, len(vocabulary)) for k in range(7)
    ]
    assert all(0.02 < row[3] < 0.6 and len(row[5]) == 30 for row in summary)
    assert sum(row[4] for row in summary) == pytest.approx(1)

    def read_table(name):
        return read_output(
            spark, clustering.resolve_fit_folder(spark, output_dir), name
        )

    assert to_sorted_rows(
        read_table("term_probabilities")["term", "term_count"]
    ) == to_sorted_rows(vocabulary)
    assert (
        read_table("topic_distances")
        .filter("divergence BETWEEN 0.05 AND 0.6932")
        .count()
        == 21
    )
    assert (
        read_table("relevant_terms")
        .filter("lift > 2")
        .select("topic")
        .distinct()
        .count()
        == 7
    )
    assert read_table("salient_terms").filter("position = 1").first().saliency > 0.005

    (settlements_only_dir := tmp_path / "register_only").mkdir()
    shutil.copyfile(
        f"{small_dir}/settlements.parquet", settlements_only_dir / "settlements.parquet"
    )
    restarted_df = clustering.run_clustering(
        spark, str(settlements_only_dir), output_dir, from_snapshot=True
    )
    assert_rows_equal(restarted_df, summary)


def test_match_topics_minimizes_total_divergence_where_greedy_matching_fails():
    assert match_topics([[0.1, 0.2, 0.6], [0.2, 0.6, 0.6], [0.6, 0.5, 0.3]]) == (
        1,
        0,
        2,
    )


def test_assigns_topic_to_every_edge_case_android_session(spark, odd_dir):
    rows = to_sorted_rows(queries.assign_session_topics(spark, odd_dir))
    android_sessions = run_sql(FILTER_PLATFORM_SQL.replace("train_", "test_"), odd_dir)
    assert sorted(row[0] for row in rows) == sorted(
        android_sessions["session_id"].to_pylist()
    )
    for _, n_known, n_unknown, mixture, topic in rows:
        assert n_known + n_unknown >= 11 and sum(mixture) == pytest.approx(1)
        assert topic == np.argmax(mixture)


@pytest.mark.parametrize(
    "query",
    [
        queries.assign_session_topics,
        queries.clustering_job,
        queries.fit_topics,
        queries.term_saliency,
        queries.term_topic_share,
        queries.topic_distances,
        queries.topic_fit_progress,
        queries.topic_mixture,
        queries.topic_refresh_job,
        queries.topic_segment_profile,
        queries.topic_terms,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_model_fitted_on_empty_corpus_returns_uniform_mixture(spark, tmp_path):
    data_dir = made_up.write_tables(tmp_path, test_sessions=made_up.sessions({}))
    assert_rows_equal(
        queries.assign_session_topics(spark, data_dir), [(1, 0, 13, [1 / 7] * 7, 0)]
    )
