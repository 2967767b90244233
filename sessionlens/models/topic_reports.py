"""Topic model reports: topic sizes, top terms, inter-topic distances and segment profiles.

``terms`` is the output of ``TopicModel.terms`` and ``mixtures`` that of ``TopicModel.mixtures``.
Both store per-topic values in an array column, so no report needs a join across topics.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.functions.labels import is_labelled
from sessionlens.operators.ranking import top_k

# A topic covers a document when its share is strictly above this threshold.
COVERAGE_THRESHOLD = 0.2
N_TOP_TERMS = 30
RELEVANCE_WEIGHT = 0.6


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _weighted_mean(value: Column, weight: str) -> Column:
    return F.try_divide(F.sum(value * F.col(weight)), F.sum(weight))


def _divergence_term(p: Column, q: Column) -> Column:
    return F.when(p > 0, p * F.log(p / q)).otherwise(0.0)


def _jensen_shannon(p: Column, q: Column) -> Column:
    midpoint = (p + q) / 2
    divergence = (
        F.sum(_divergence_term(p, midpoint) + _divergence_term(q, midpoint)) / 2
    )
    return F.greatest(divergence, F.lit(0.0))


def term_probabilities(terms: DataFrame) -> DataFrame:
    """Explode ``terms`` to one row per term and ``topic``, with ``weight`` and ``probability``."""
    per_topic = terms.select(
        "*", F.posexplode("probabilities").alias("topic", "probability")
    )
    return per_topic.withColumn("weight", F.col("weights")[F.col("topic")])


def topic_sizes(
    mixtures: DataFrame, threshold: float = COVERAGE_THRESHOLD
) -> DataFrame:
    """Compute each topic's ``coverage`` (share of documents) and ``prevalence`` (of tokens)."""
    return (
        mixtures.select("n_known", F.posexplode("mixture").alias("topic", "share"))
        .groupBy("topic")
        .agg(
            F.count("*").alias("n_documents"),
            F.avg((F.col("share") > threshold).cast("int")).alias("coverage"),
            _weighted_mean(F.col("share"), "n_known").alias("prevalence"),
        )
    )


def prevalences(sizes: DataFrame) -> list[float]:
    """Collect the prevalences from the output of ``topic_sizes``, ordered by topic."""
    return [value for _, value in sorted(sizes.select("topic", "prevalence").collect())]


def topic_summary(
    terms: DataFrame, sizes: DataFrame, n_terms: int = N_TOP_TERMS
) -> DataFrame:
    """Add the vocabulary size and each topic's most probable terms to ``topic_sizes`` output."""
    ranked_terms = F.sort_array(F.collect_list(F.struct("position", "term")))["term"]
    top_terms = (
        top_k(
            term_probabilities(terms),
            n_terms,
            [F.desc("probability"), "term"],
            within=["topic"],
        )
        .groupBy("topic")
        .agg(ranked_terms.alias("top_terms"))
    )
    vocabulary_size = terms.agg(F.count("*")).scalar().alias("n_terms")
    return sizes.join(top_terms, "topic").select(
        "topic", "n_documents", vocabulary_size, "coverage", "prevalence", "top_terms"
    )


def relevant_terms(
    terms: DataFrame, weight: float = RELEVANCE_WEIGHT, n_terms: int = N_TOP_TERMS
) -> DataFrame:
    """Return each topic's top terms by relevance (Sievert and Shirley, 2014).

    A ``weight`` of 1 ranks by probability in the topic, and 0 by lift over the corpus.
    """
    if not 0 <= weight <= 1:
        raise ValueError(f"weight must lie between 0 and 1, not {weight}")
    scored = (
        term_probabilities(terms)
        .withColumn("lift", F.col("probability") / F.col("corpus_share"))
        .withColumn(
            "relevance", weight * F.log("probability") + (1 - weight) * F.log("lift")
        )
    )
    return top_k(
        scored, n_terms, [F.desc("relevance"), "term"], within=["topic"]
    ).select(
        "topic", "position", "term", "probability", "corpus_share", "lift", "relevance"
    )


def with_topic_shares(terms: DataFrame, prevalence: Sequence[float]) -> DataFrame:
    """Add ``prevalence`` and ``topic_shares``, each topic's probability given the term."""
    joint = F.zip_with("probabilities", "prevalence", lambda p, q: p * q)
    return (
        terms.withColumn("prevalence", F.lit(list(prevalence)).cast("array<double>"))
        .withColumn("joint", joint)
        .withColumn("marginal", _array_sum(F.col("joint")))
        .withColumn(
            "topic_shares", F.transform("joint", lambda p: p / F.col("marginal"))
        )
        .drop("joint", "marginal")
    )


def term_topic_shares(terms: DataFrame, prevalence: Sequence[float]) -> DataFrame:
    """Compute the ``share`` of each term's occurrences that is attributed to each topic."""
    return term_probabilities(with_topic_shares(terms, prevalence)).select(
        "term",
        "topic",
        "term_count",
        "probability",
        F.col("prevalence")[F.col("topic")].alias("prevalence"),
        F.col("topic_shares")[F.col("topic")].alias("share"),
    )


def salient_terms(
    terms: DataFrame, prevalence: Sequence[float], n_terms: int = N_TOP_TERMS
) -> DataFrame:
    """Return the top terms by saliency (Chuang, Manning and Heer, 2012).

    Salient terms are both frequent in the corpus and distinctive of a topic.
    """
    divergence = _array_sum(F.zip_with("topic_shares", "prevalence", _divergence_term))
    scored = with_topic_shares(terms, prevalence).withColumn(
        "saliency", F.col("corpus_share") * F.greatest(divergence, F.lit(0.0))
    )
    return top_k(scored, n_terms, [F.desc("saliency"), "term"]).select(
        "position", "term", "corpus_share", "prevalence", "topic_shares", "saliency"
    )


def topic_distances(terms: DataFrame, n_topics: int) -> DataFrame:
    """Compute the Jensen-Shannon divergence of every topic pair in one scan of the vocabulary."""

    def pair_distance(a: int, b: int) -> Column:
        p = F.col("probabilities")[a]
        q = F.col("probabilities")[b]
        return F.struct(
            F.lit(a).alias("topic_a"),
            F.lit(b).alias("topic_b"),
            F.count("*").alias("n_terms"),
            _jensen_shannon(p, q).alias("divergence"),
        )

    distances = F.array(
        *(pair_distance(a, b) for a, b in combinations(range(n_topics), 2))
    )
    return (
        terms.agg(distances.alias("all"))
        .select(F.inline("all"))
        .filter(F.col("n_terms") > 0)
    )


def compare_fits(
    new: DataFrame, old: DataFrame, n_topics: int
) -> tuple[int, int, int, list[list[float]]]:
    """Compare the vocabularies and topics of two fitted models.

    A term that is missing from a model has probability zero in that model.

    Returns:
        The number of added terms, the number of removed terms, the size of the old vocabulary,
        and the Jensen-Shannon divergence of each new topic from each old topic.
    """
    sides = {"new": new, "old": old}
    new, old = (
        terms.select("term", F.col("probabilities").alias(s))
        for s, terms in sides.items()
    )
    p = F.zeroifnull(F.col("new")[F.col("topic")])
    divergences = (
        _jensen_shannon(p, F.zeroifnull(F.col("old")[k])) for k in range(n_topics)
    )
    counts = (
        F.count("*") - F.count("old"),
        F.count("*") - F.count("new"),
        F.count("old"),
    )
    rows = sorted(
        new.join(old, "term", "full")
        .withColumn("topic", F.explode(F.lit(list(range(n_topics)))))
        .groupBy("topic")
        .agg(F.array(*divergences), *counts)
        .collect()
    )
    if not rows:
        return 0, 0, 0, [[0.0] * n_topics] * n_topics
    return *rows[0][2:], [row[1] for row in rows]


def segment_profile(
    sessions: DataFrame, mixtures: DataFrame, threshold: float = COVERAGE_THRESHOLD
) -> DataFrame:
    """Compute each topic's mean share and coverage over the labelled sessions of each segment."""
    return (
        sessions.filter(is_labelled())
        .groupBy("description", "segment")
        .count()
        .join(mixtures.hint("merge"), "description")
        .select("segment", "count", F.posexplode("mixture").alias("topic", "share"))
        .groupBy("segment", "topic")
        .agg(
            F.sum("count").alias("n_sessions"),
            _weighted_mean(F.col("share"), "count").alias("mean_share"),
            _weighted_mean((F.col("share") > threshold).cast("int"), "count").alias(
                "coverage"
            ),
        )
    )


def dominant_topic(mixture: Column) -> Column:
    """Return the topic with the largest share, breaking ties by lowest index."""
    return (F.array_position(mixture, F.array_max(mixture)) - 1).cast("int")
