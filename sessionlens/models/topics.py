"""Latent Dirichlet allocation over session descriptions, implemented with joins and aggregations.

MLlib's online optimizer resamples the corpus in every pass and keeps the whole topic-term matrix
on one machine, and its EM optimizer rejects priors of 1 or less. The vocabulary here grows with
the number of apps, so the matrix is kept as a distributed DataFrame:

1. Documents are packed into blocks once, and the blocks are not reshuffled between passes.
2. Each pass sends a block the weights of only the terms it contains. A term that occurs in every
   document is therefore shuffled once per block, and cannot become a hot key.
3. Each block computes its expected term counts per topic, and a ``groupBy`` on the term sums them
   into the new weights.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.casing import lower
from sessionlens.functions.text import dictionary_encode_tokens
from sessionlens.models.arrays import matrix_to_column, column_to_matrix
from sessionlens.models.document_mixing import TopicInference, infer_topic_mixtures
from sessionlens.runtime import (
    cached,
    create_literal_df,
    materialize,
    get_shuffle_partitions,
)
from sessionlens.sources.tables import read_output, write_output

# Sentinel term for the weight table's column totals; no dot-separated token can collide with it.
# The totals are joined to the blocks like any other term, so no pass has to wait for a collect.
_TOTALS_KEY = "."

_MIN_PART_SIZE = 4000
_BATCHES_PER_BLOCK = 4
_BLOCK_KEYS = ("part", "block")
_BLOCK_SCHEMA = (
    "descriptions binary, terms array<string>, tokens binary, lengths binary,"
    " n_documents bigint, turn bigint"
)
_WEIGHTS_SCHEMA = "term string, term_count bigint, weights array<double>"
_SETTINGS_SCHEMA = (
    "n_topics int, document_prior double, term_prior double, passes int, seed bigint,"
    " tolerance double, max_iterations int"
)
_MIXTURES_SCHEMA = "description string, n_known int, n_unknown int, mixture array<double>, log_likelihood double"


@dataclass(frozen=True)
class TopicSettings:
    """LDA hyperparameters: the number of topics, the two Dirichlet priors and solver settings.

    In each pass, inference for a document stops when the mean change in its topic weights falls
    below ``tolerance``, or after ``max_iterations`` iterations.
    """

    n_topics: int = 7
    document_prior: float = 1.0
    term_prior: float = 0.05
    passes: int = 10
    seed: int = 12345
    tolerance: float = 1e-3
    max_iterations: int = 100

    def __post_init__(self):
        must_be_positive = (
            self.passes,
            self.max_iterations,
            self.document_prior,
            self.term_prior,
        )
        if self.n_topics < 2 or min(must_be_positive) <= 0:
            raise ValueError(
                f"a fit needs two topics, iterations and positive priors: {self}"
            )


@dataclass(frozen=True)
class Documents:
    """Distinct descriptions, tokenised and packed into blocks: one row per few Arrow batches."""

    blocks: DataFrame
    n_parts: int

    @classmethod
    def of(cls, corpus: DataFrame) -> "Documents":
        """Pack the ``description`` column of ``corpus`` into blocks. It must not contain nulls."""
        ids = {"task": F.spark_partition_id(), "block": F.monotonically_increasing_id()}
        texts = corpus.select("description", lower("description").alias("lowered"))
        blocks = materialize(
            texts.mapInArrow(_pack_blocks, _BLOCK_SCHEMA).withColumns(ids)
        )
        per_task = (
            blocks.groupBy("task").agg(F.count("*"), F.sum("n_documents")).collect()
        )
        n_blocks = {task: n for task, n, _ in per_task}
        n_partitions = min(
            1 + sum(n_documents for *_, n_documents in per_task) // _MIN_PART_SIZE,
            max(sum(n_blocks.values()), 1),
            get_shuffle_partitions(corpus.sparkSession),
        )
        # Assign the blocks of all tasks round-robin to keep the partitions balanced.
        block_counts = (
            n_blocks.get(task, 0) for task in range(max(n_blocks, default=0))
        )
        index = F.lit(list(accumulate(block_counts, initial=0)))[F.col("task")] + F.col(
            "turn"
        )
        return cls(
            blocks.withColumn("part", (index % n_partitions).cast("int")), n_partitions
        )

    def placed(self, *columns: str) -> DataFrame:
        """Select the blocks' tokens and any extra ``columns``, repartitioned by ``part``."""
        selected = self.blocks.select(*_BLOCK_KEYS, "tokens", "lengths", *columns)
        return selected.repartitionById(self.n_parts, "part")

    def routes(self) -> DataFrame:
        """Return the term-to-block routing table; ``slot`` is the term's index within the block."""
        slots = F.posexplode(F.array_append("terms", _TOTALS_KEY)).alias("slot", "term")
        # Aliasing assigns new expression IDs, so routes can be cogrouped with their source blocks.
        keys = (F.col(name).alias(name, metadata={}) for name in _BLOCK_KEYS)
        return self.blocks.select(*keys, slots).repartition(self.n_parts, "term")


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model, holding each term's corpus count and its weight in each topic."""

    weights: DataFrame
    settings: TopicSettings

    @classmethod
    def fit(
        cls,
        documents: Documents,
        settings: TopicSettings = TopicSettings(),
        start: "TopicModel | None" = None,
    ) -> "TopicModel":
        """Fit by batch variational inference, from random topics or warm-started from ``start``.

        Every pass processes every document exactly once.
        """
        weights = _run_passes(documents, settings, settings.passes, start)[-1]
        return cls(weights.drop("log_likelihood"), settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TopicModel":
        """Load the model that ``save`` wrote to ``folder``."""
        (settings,) = read_output(
            spark, folder, "topic_settings", _SETTINGS_SCHEMA
        ).collect()
        weights = read_output(spark, folder, "topic_weights", _WEIGHTS_SCHEMA)
        return cls(weights, TopicSettings(*settings))

    def save(self, folder: str) -> None:
        """Write the settings and the term weights to ``folder``."""
        spark = self.weights.sparkSession
        settings = create_literal_df(spark, [astuple(self.settings)], _SETTINGS_SCHEMA)
        write_output(self.weights, folder, "topic_weights")
        write_output(settings, folder, "topic_settings")

    def reordered(self, topics: Sequence[int]) -> "TopicModel":
        """Return a copy of the model with its topics renumbered in the given order."""
        weights = F.array(*(F.col("weights")[topic] for topic in topics))
        return TopicModel(self.weights.withColumn("weights", weights), self.settings)

    def terms(self) -> DataFrame:
        """Return each term's count, corpus share, and topic ``weights`` and ``probabilities``."""
        is_total = F.col("term") == _TOTALS_KEY
        totals = self.weights.where(is_total).select(F.struct("term_count", "weights"))
        return (
            self.weights.where(~is_total)
            .withColumn("total", totals.scalar())
            .withColumn("corpus_share", F.col("term_count") / F.col("total.term_count"))
            .withColumn(
                "probabilities",
                F.zip_with("weights", "total.weights", lambda w, t: w / t),
            )
            .drop("total")
        )

    def mixtures(self, documents: Documents) -> DataFrame:
        """Infer each description's topic mixture and the log-likelihood of its tokens under it.

        Out-of-vocabulary tokens are counted in ``n_unknown`` and otherwise ignored.
        """
        settings = self.settings

        def infer_block(block: pa.Table, terms: pa.Table) -> pa.Table:
            inference, _, n_known = _infer_block_mixtures(
                block, terms.sort_by("slot"), settings
            )
            return pa.table(
                {
                    "description": _read_descriptions(block),
                    "n_known": n_known,
                    "n_unknown": _read_int_array(block, "lengths") - n_known,
                    "mixture": matrix_to_column(inference.mixtures),
                    "log_likelihood": inference.log_likelihoods,
                }
            )

        blocks = documents.placed("descriptions")
        cogrouped = _cogroup_blocks_with_weights(
            blocks, documents.routes(), self.weights, documents.n_parts
        )
        return cogrouped.applyInArrow(infer_block, _MIXTURES_SCHEMA)


def fit_progress(
    documents: Documents, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit a model and report the perplexity after each pass, alongside a unigram baseline."""
    # Each pass runs inference under the previous pass's topics, so its log-likelihood lags by one.
    first, *rest = _run_passes(documents, settings, settings.passes + 1)
    share = F.col("corpus_share")
    unigram = (
        TopicModel(first, settings).terms().agg(F.exp(-F.sum(share * F.log(share))))
    )
    numbered = (
        weights.withColumn("pass_no", F.lit(n))
        for n, weights in enumerate(rest, start=1)
    )
    return (
        reduce(DataFrame.union, numbered)
        .where(F.col("term") == _TOTALS_KEY)
        .select(
            "pass_no",
            F.col("term_count").alias("n_tokens"),
            unigram.scalar().alias("unigram_perplexity"),
            F.exp(-F.col("log_likelihood") / F.col("term_count")).alias("perplexity"),
        )
    )


def _run_passes(
    documents: Documents,
    settings: TopicSettings,
    n_passes: int,
    start: TopicModel | None = None,
) -> list[DataFrame]:
    """Return the materialised weights after each pass; the totals row holds the log-likelihood."""

    def compute_expected_counts(block: pa.Table, terms: pa.Table) -> pa.Table:
        terms = terms.sort_by("slot")
        inference, tokens, _ = _infer_block_mixtures(block, terms, settings)
        expected = inference.expected_counts
        return pa.table(
            {
                "term": terms["term"],
                "term_count": np.append(np.bincount(tokens), len(tokens)),
                "weights": matrix_to_column(
                    np.vstack([expected, expected.sum(axis=0)])
                ),
                "log_likelihood": np.append(
                    np.zeros(len(expected)), inference.log_likelihoods.sum()
                ),
            }
        )

    with cached(documents.placed()) as blocks, cached(documents.routes()) as routes:
        weights, n_terms = _initialize_weights(routes, settings, start)
        prior = settings.term_prior * F.when(
            F.col("term") == _TOTALS_KEY, n_terms
        ).otherwise(1)
        aggregations = [
            F.sum("term_count").alias("term_count"),
            _summed_weights(settings.n_topics, prior),
            F.sum("log_likelihood").alias("log_likelihood"),
        ]
        weights_per_pass = []
        for _ in range(n_passes):
            cogrouped = _cogroup_blocks_with_weights(
                blocks, routes, weights, documents.n_parts
            )
            counts = cogrouped.applyInArrow(
                compute_expected_counts, f"{_WEIGHTS_SCHEMA}, log_likelihood double"
            )
            weights = materialize(counts.groupBy("term").agg(*aggregations))
            weights_per_pass.append(weights)
    return weights_per_pass


def _initialize_weights(
    routes: DataFrame, settings: TopicSettings, previous_model: TopicModel | None
) -> tuple[DataFrame, int]:
    """Return the initial weights and the vocabulary size.

    Each weight is a hash of the seed, topic and term, scaled to between 0.5 and 1.5. For a warm
    start, the weights of ``previous_model`` are added.
    """
    seeds = (
        F.lit(f"topic:{settings.seed}:{topic}") for topic in range(settings.n_topics)
    )
    initial = (
        routes.select("term")
        .where(F.col("term") != _TOTALS_KEY)
        .distinct()
        .withColumn(
            "weights",
            F.array(*(1 + F.xxhash64(seed, "term") / 2.0**64 for seed in seeds)),
        )
    )
    if previous_model is not None:
        previous = previous_model.weights.select(
            "term", F.col("weights").alias("known")
        )
        combined = F.coalesce(
            F.zip_with("weights", "known", lambda a, b: a + b), "weights"
        )
        initial = initial.join(previous, "term", "left").select(
            "term", combined.alias("weights")
        )
    ((n_terms, totals),) = initial.agg(
        F.count("*"), _summed_weights(settings.n_topics)
    ).collect()
    return (
        initial.union(
            create_literal_df(
                initial.sparkSession, [(_TOTALS_KEY, totals)], initial.schema
            )
        ),
        n_terms,
    )


def _summed_weights(n_topics: int, prior: Column | float = 0.0) -> Column:
    return F.array(
        *(F.sum(F.col("weights")[t]) + prior for t in range(n_topics))
    ).alias("weights")


def _cogroup_blocks_with_weights(
    blocks: DataFrame, routes: DataFrame, weights: DataFrame, n_partitions: int
) -> PandasCogroupedOps:
    """Cogroup each block with the weights of the terms it contains."""
    block_weights = (
        routes.hint("merge")
        .join(weights.select("term", "weights"), "term")
        .repartitionById(n_partitions, "part")
    )
    return blocks.groupBy(*_BLOCK_KEYS).cogroup(block_weights.groupBy(*_BLOCK_KEYS))


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, dictionary-encoding and compressing the texts batch by batch."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for block_index, first in enumerate(batches):
        descriptions, encoded = pa.BufferOutputStream(), []
        with pa.ipc.new_stream(
            descriptions, first.select([0]).schema, options=options
        ) as writer:
            for batch in chain([first], islice(batches, _BATCHES_PER_BLOCK - 1)):
                writer.write_batch(batch.select([0]))
                encoded.append(dictionary_encode_tokens(batch["lowered"]))
        tokens = pa.concat_arrays([documents.values for documents in encoded])
        lengths = np.concatenate([documents.value_lengths() for documents in encoded])
        yield pa.record_batch(
            {
                "descriptions": [descriptions.getvalue().to_pybytes()],
                "terms": pa.ListArray.from_arrays(
                    [0, len(tokens.dictionary)], tokens.dictionary
                ),
                "tokens": [tokens.indices.to_numpy().tobytes()],
                "lengths": [lengths.tobytes()],
                "n_documents": [len(lengths)],
                "turn": [block_index],
            }
        )


def _read_descriptions(block: pa.Table) -> pa.ChunkedArray:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(
        block["descriptions"][0].as_py(), options=options
    ).read_all()[0]


def _read_int_array(block: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(block[column][0].as_py(), np.int32)


def _infer_block_mixtures(
    block: pa.Table, terms: pa.Table, settings: TopicSettings
) -> tuple[TopicInference, np.ndarray, np.ndarray]:
    """Infer the topic mixtures of a block's documents. ``terms`` must be sorted by slot.

    Returns:
        The inference result, the in-vocabulary tokens, and their count per document.
    """
    slots, lengths = (_read_int_array(block, name) for name in ("tokens", "lengths"))
    known_slots = terms["slot"].to_numpy()[:-1]
    slot_to_row = np.full(slots.max() + 1, -1)
    slot_to_row[known_slots] = np.arange(len(known_slots))
    rows = slot_to_row[slots]
    n_known = np.add.reduceat(rows >= 0, np.cumsum(lengths) - lengths, dtype=np.int32)
    weights = column_to_matrix(terms["weights"].combine_chunks(), settings.n_topics)
    # A model fitted on an empty corpus has no totals row.
    totals = weights[-1] if len(weights) else np.ones(settings.n_topics)
    tokens = rows[rows >= 0]
    solver_args = (settings.document_prior, settings.tolerance, settings.max_iterations)
    return (
        infer_topic_mixtures(tokens, n_known, weights[:-1], totals, *solver_args),
        tokens,
        n_known,
    )
