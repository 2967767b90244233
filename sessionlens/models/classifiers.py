"""The five one-vs-rest segment classifiers: MLlib gradient-boosted trees over encoded features."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass, field
from functools import cached_property, partial
from math import ceil, inf
from threading import Lock

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.labels import count_by_segment
from sessionlens.models.boosting import (
    BoostingParams,
    to_mllib_model,
    fit_regression_tree,
)
from sessionlens.models.encoding import RateEncoder, fit_encoder, input_columns
from sessionlens.models.example_blocks import ExampleBlocks
from sessionlens.models.finished_fits import FinishedFits
from sessionlens.models.packed_rows import materialize_packets
from sessionlens.models.trees import Node, Tree, flatten_tree
from sessionlens.operators.features import FEATURES
from sessionlens.operators.lookup import KEY_WEIGHT, Lookup
from sessionlens.runtime import (
    Item,
    Result,
    with_codegen_barrier,
    materialize,
    map_concurrently,
    run_steps_concurrently,
)
from sessionlens.schemas import SEGMENTS, probability_column

# Learning rate and number of boosting rounds for each segment's classifier.
BOOSTING = {
    1: BoostingParams(0.1, 30),
    2: BoostingParams(0.15, 30),
    3: BoostingParams(0.3, 38),
    4: BoostingParams(0.3, 37),
    5: BoostingParams(0.3, 38),
}

# Boosting runs one Spark job per tree level, so tasks must be large enough to amortize scheduling.
_MIN_ROWS_PER_TASK = 1_000_000
_MAX_ROWS_PER_TASK = 4_000_000
_TASKS_PER_CORE = 6

# Stop early once the relative improvement in validation loss per tree falls below this threshold.
# Computing the loss takes a Spark job, so it is only checked every few trees.
_MIN_GAIN = 1e-4
_TREES_PER_LOSS_CHECK = 3
_MIN_LOSS = 0.01

# Approximate cost of joining a score back to a row, relative to recomputing it.
_JOIN_COST = 0.5


@dataclass(frozen=True)
class TrainingSet:
    """Training examples encoded once for all segments, with the encoder required for scoring."""

    examples: DataFrame
    encoded: DataFrame
    encoder: RateEncoder
    class_sizes: Mapping[int, int]
    n_tasks: int
    _packing: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @classmethod
    def of(cls, examples: DataFrame) -> "TrainingSet":
        """Encode labelled feature rows. They are read twice, so materialize them first."""
        encoder, encoded_df = fit_encoder(
            examples.select("session_id", "segment", *FEATURES)
        )
        class_counts = encoder.summary.class_sizes
        n_rows = sum(class_counts.values())
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        # Several fits run concurrently, so a single fit does not need to saturate the cluster.
        n_small_tasks = min(ceil(n_rows / _MIN_ROWS_PER_TASK), ceil(n_cores / 2))
        n_tasks = max(n_small_tasks, ceil(n_rows / _MAX_ROWS_PER_TASK), 1)
        return cls(examples, encoded_df, encoder, class_counts, n_tasks)

    @property
    def n_rows(self) -> int:
        """The number of examples."""
        return sum(self.class_sizes.values())

    def per_segment(
        self, fit_fn: Callable[[Item], Result], segments: Sequence[Item]
    ) -> dict[Item, Result]:
        """Run ``fit_fn`` for each segment, with just enough concurrency to saturate the cluster.

        Higher concurrency would not be faster, and each running fit caches its own copy of the
        examples.
        """
        spark = self.encoded.sparkSession
        max_concurrency = ceil(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism / self.n_tasks
        )
        return dict(
            zip(
                segments,
                map_concurrently(spark, fit_fn, segments, max_concurrency),
                strict=True,
            )
        )

    def balanced_weights(self, segment: int) -> tuple[float | None, float | None]:
        """Return the (positive, negative) weights that give each class half of the total weight."""
        class_counts = (
            self.class_sizes[segment],
            self.n_rows - self.class_sizes[segment],
        )
        return tuple(
            self.n_rows / (2 * count) if count else None for count in class_counts
        )

    def fit(
        self,
        segment: int,
        boosting: BoostingParams,
        balanced: bool = False,
        held_out: DataFrame | None = None,
    ) -> GBTClassificationModel:
        """Fit the one-vs-rest classifier for a segment.

        If encoded ``held_out`` rows are given, training stops early when their loss plateaus.
        """
        spark = self.encoded.sparkSession
        if self.n_rows == 0:
            return to_mllib_model(spark, [Node()] * boosting.rounds, boosting)
        positive_weight, negative_weight = (
            self.balanced_weights(segment) if balanced else (1.0, 1.0)
        )
        class_weights = (negative_weight or 0.0, positive_weight or 0.0)
        roots = []
        previous_loss = inf
        with ExitStack() as stack:
            train_blocks = stack.enter_context(closing(self.blocks(segment)))
            if held_out is not None:
                validation_blocks = ExampleBlocks(
                    materialize_packets(held_out), segment, self.n_tasks
                )
                stack.callback(validation_blocks.close)
            for index in range(boosting.rounds):
                root = fit_regression_tree(
                    train_blocks,
                    self.n_rows,
                    boosting,
                    class_weights,
                    is_first=index == 0,
                )
                train_blocks.add(
                    tree := flatten_tree(root, boosting.tree_weight(index))
                )
                roots.append(root)
                if held_out is None:
                    continue
                validation_blocks.add(tree)
                if len(roots) % _TREES_PER_LOSS_CHECK == 0:
                    loss = validation_blocks.loss()
                    if (previous_loss - loss) / _TREES_PER_LOSS_CHECK < _MIN_GAIN * max(
                        loss, _MIN_LOSS
                    ):
                        break
                    previous_loss = loss
        return to_mllib_model(spark, roots, boosting)

    def blocks(self, segment: int, trees: Sequence[Tree] = ()) -> ExampleBlocks:
        """Return packed example blocks to continue boosting from ``trees``. Close them after use."""
        with self._packing:
            packets = self._packets
        return ExampleBlocks(packets, segment, self.n_tasks, trees)

    @cached_property
    def _packets(self) -> DataFrame:
        return materialize_packets(self.encoded)


def class_sizes(sessions: DataFrame) -> dict[int, int]:
    """Return the row count for each segment."""
    (counts,) = sessions.agg(*count_by_segment()).collect()
    return dict(zip(SEGMENTS, counts, strict=True))


@dataclass(frozen=True)
class SegmentClassifiers:
    """One independent classifier per segment, with a shared encoder."""

    encoder: RateEncoder
    models: Mapping[int, GBTClassificationModel]

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        boosting: Mapping[int, BoostingParams] = BOOSTING,
        balanced: bool = False,
        segments: Sequence[int] = SEGMENTS,
        finished: FinishedFits | None = None,
    ) -> "SegmentClassifiers":
        """Fit one classifier per segment. ``balanced`` gives both classes equal total weight.

        If a ``finished`` cache for these examples is given, models are stored there and reused
        instead of being refitted.
        """

        def get_or_fit_model(segment: int) -> GBTClassificationModel:
            fit_args = (segment, boosting[segment], balanced)
            fit_model = partial(training_set.fit, *fit_args)
            return finished.model(fit_args, fit_model) if finished else fit_model()

        return cls(
            training_set.encoder, training_set.per_segment(get_or_fit_model, segments)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SegmentClassifiers":
        """Load the classifiers that ``save`` wrote to ``folder``."""
        load_steps = (
            partial(GBTClassificationModel.load, f"{folder}/segment_{s}")
            for s in SEGMENTS
        )
        encoder, *models = run_steps_concurrently(
            spark, partial(RateEncoder.load, spark, folder), *load_steps
        )
        return cls(encoder, dict(zip(SEGMENTS, models, strict=True)))

    def save(self, folder: str) -> None:
        """Save the encoder and the five MLlib models to ``folder``. They must not already exist."""
        save_steps = (
            partial(self.models[s].save, f"{folder}/segment_{s}") for s in SEGMENTS
        )
        run_steps_concurrently(
            self.encoder.rates.sparkSession,
            partial(self.encoder.save, folder),
            *save_steps,
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Replace the feature columns with the five probabilities, which need not sum to 1."""
        return self._score_encoded(self.encoder.encode(features)).drop(
            "numbers", "rates"
        )

    def score_repeats_once(self, features: DataFrame) -> DataFrame:
        """Like ``score``, but optimized for data where many sessions have identical binned features.

        Materializes the encoded rows and estimates the number of distinct inputs. If deduplication
        saves more than a join costs, only the distinct inputs are scored and the results are joined
        back. The scores are the same either way.
        """
        encoded_df = materialize(self.encoder.encode(features))
        input_names = ["numbers", "rates"]
        counts_df = encoded_df.agg(
            F.count("*"), F.approx_count_distinct(F.xxhash64(*input_names))
        )
        ((n_rows, n_distinct),) = counts_df.collect()
        if n_distinct >= n_rows * (1 - _JOIN_COST):
            return self._score_encoded(encoded_df).drop(*input_names)
        distinct_df = encoded_df.groupBy(*input_names).agg(
            F.count("*").alias(KEY_WEIGHT)
        )
        return (
            Lookup.of(self._score_encoded(distinct_df), input_names)
            .attach(encoded_df)
            .drop(*input_names)
        )

    def _score_encoded(self, df: DataFrame) -> DataFrame:
        for segment, model in self.models.items():
            output_column = probability_column(segment)
            output_params = {
                model.probabilityCol: output_column,
                model.rawPredictionCol: "",
                model.predictionCol: "",
            }
            binned_features = F.array(
                *(column.cast("double") for column in input_columns(segment))
            )
            input_df = with_codegen_barrier(df).withColumn(
                "features", array_to_vector(binned_features)
            )
            # GBT probability vectors are always dense, so the UDT's values can be indexed directly.
            positive_probability = F.unwrap_udt(F.col(output_column))["values"][1]
            df = model.transform(input_df, output_params).withColumn(
                output_column, positive_probability
            )
        return df.drop("features")
