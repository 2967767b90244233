"""Target encoding and binning of the 36 features for the tree models.

App and town cardinality is unbounded, so categories are target-encoded rather than indexed. Each
value is replaced by the segment's rate among the examples with that value, smoothed towards the
global rate for rare values (Micci-Barreca, 2001). The rates stay in a DataFrame and are joined,
not collected. Both rates and numeric features are passed to the model as bin indices.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched, chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions import labels
from sessionlens.functions.casing import lower, upper
from sessionlens.models.binning import FIRST_BIN, compute_bin_edges, apply_bins
from sessionlens.models.value_counts import value_counts
from sessionlens.operators.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
)
from sessionlens.operators.hot_keys import HOT_KEYS, with_hot_keys
from sessionlens.operators.lookup import KEY_WEIGHT, Lookup
from sessionlens.operators.sampling import draw
from sessionlens.runtime import (
    with_codegen_barrier,
    create_literal_df,
    map_concurrently,
    run_steps_concurrently,
)
from sessionlens.schemas import CATEGORY_COLUMNS, SEGMENTS
from sessionlens.sources.tables import read_output, write_output

# Feature order in the model's input vector.
MODEL_INPUTS = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)

# Column holding the app's rates when an upstream join has already attached them.
APP_RATES = "_app_rates"

# The example count at which a value's observed rate and the global rate have equal weight.
SMOOTHING = 20
N_PARTS = 5

# Binning many more columns at once generates code too large for the JVM to compile.
_BINNING_BATCH_SIZE = 8

# Offset each feature's rates into a disjoint range, so one list of edges can bin all features.
_SHIFTS = {name: 2 * index for index, name in enumerate(CATEGORICAL_FEATURES)}
_RATE_COLUMNS = tuple(f"rate_{segment}" for segment in SEGMENTS)

_RATES_SCHEMA = (
    f"column_name string, key bigint, rates array<short>, {KEY_WEIGHT} bigint"
)
_SUMMARY_SCHEMA = (
    "class_sizes map<int, bigint>, edges map<string, array<double>>,"
    " unseen map<string, array<short>>"
)


class ExampleSummary(NamedTuple):
    """Example counts per segment, numeric bin edges, and default bins for unseen categories."""

    class_sizes: Mapping[int, int]
    edges: Mapping[str, Sequence[float]]
    unseen: Mapping[str, Sequence[int]]


@dataclass(frozen=True)
class RateEncoder:
    """Target encoder that maps each known categorical value to its five binned segment rates.

    Values are keyed by their 64-bit hash, so row size does not depend on the length of an app id.
    """

    rates: DataFrame
    lookups: Mapping[str, Lookup]
    summary: ExampleSummary

    @classmethod
    def of(cls, rates_df: DataFrame, summary: ExampleSummary) -> "RateEncoder":
        """Build an encoder from a table of ``column_name``, ``key``, ``rates`` and key weight."""
        lookups = Lookup.per_group(
            rates_df, ["key"], "column_name", CATEGORICAL_FEATURES
        )
        return cls(rates_df, lookups, summary)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RateEncoder":
        """Load the encoder that ``save`` wrote to ``path``."""
        (summary,) = read_output(
            spark, path, "example_summary", _SUMMARY_SCHEMA
        ).collect()
        rates_df = read_output(spark, path, "category_rates", _RATES_SCHEMA)
        return cls.of(rates_df, ExampleSummary(*summary))

    def save(self, path: str) -> None:
        """Write the encoder as two tables under ``path``."""
        summary_df = create_literal_df(
            self.rates.sparkSession, [self.summary], _SUMMARY_SCHEMA
        )
        write_output(self.rates, path, "category_rates")
        write_output(summary_df, path, "example_summary")

    def moved_to(self, apps_df: DataFrame) -> tuple[DataFrame, "RateEncoder"]:
        """Join ``APP_RATES`` onto ``apps_df``, which has one row per ``bundle``.

        Also return an encoder that looks up only the remaining apps, for use on rows that have
        already been joined to the returned table.
        """
        rates_df = self.lookups["bundle"].table
        join_condition = F.xxhash64("bundle") == F.col("key")
        remaining_lookup = Lookup.of(
            rates_df.join(apps_df.select("bundle").dropna(), join_condition, "anti"),
            ["key"],
        )
        apps_df = apps_df.join(
            rates_df.select("key", F.col("rates").alias(APP_RATES)),
            join_condition,
            "left",
        )
        return apps_df.drop("key"), replace(
            self, lookups={**self.lookups, "bundle": remaining_lookup}
        )

    def encode(self, features_df: DataFrame, fold: Column | None = None) -> DataFrame:
        """Replace the features with the ``numbers`` and ``rates`` arrays read by ``model_input``.

        Null is treated as a regular category, and unseen categories get the global rates. Pass
        ``fold`` for an encoder with per-fold rates, which already knows the examples' hot keys.
        Otherwise, if a lookup is too large to broadcast, the input is sampled for hot keys unless
        an upstream stage has already added them.
        """
        join_keys = {name: F.xxhash64(name) for name in CATEGORICAL_FEATURES}
        shuffle_keys = [
            join_keys[name]
            for name, lookup in self.lookups.items()
            if not lookup.is_small
        ]
        if fold is not None:
            join_keys = {name: F.xxhash64(key, fold) for name, key in join_keys.items()}
        elif shuffle_keys and HOT_KEYS not in features_df.columns:
            features_df = with_hot_keys(features_df, shuffle_keys)
        passthrough_cols = [
            name for name in features_df.columns if name not in FEATURES
        ]
        df = with_codegen_barrier(features_df).withColumns(join_keys)
        for edges in batched(self.summary.edges.items(), _BINNING_BATCH_SIZE):
            df = apply_bins(with_codegen_barrier(df), dict(edges))
        df = with_codegen_barrier(
            df.select(
                *passthrough_cols,
                F.array(*NUMERIC_FEATURES).alias("numbers"),
                *join_keys,
            )
        )
        for name, lookup in self.lookups.items():
            df = lookup.renamed({"key": name, "rates": f"{name}_rates"}).attach(df)
        if APP_RATES in passthrough_cols:
            df = df.withColumn("bundle_rates", F.coalesce(APP_RATES, "bundle_rates"))
        rates = (
            F.coalesce(
                f"{name}_rates",
                F.lit(list(self.summary.unseen[name])).cast("array<short>"),
            )
            for name in CATEGORICAL_FEATURES
        )
        encoded_df = df.select(
            *passthrough_cols, "numbers", F.concat(*rates).alias("rates")
        )
        return encoded_df.drop(APP_RATES, HOT_KEYS)


def with_hot_name_keys(sessions_df: DataFrame) -> DataFrame:
    """Add a raw log's hot keys, normalized to match the join keys of the mode and rate lookups."""
    app, *other_cols = map(upper, ("bundle", *CATEGORY_COLUMNS, "os"))
    name_cols = (app, *other_cols, lower("oblast"), lower("city"))
    return with_hot_keys(sessions_df, [app, *map(F.xxhash64, name_cols)])


def fit_encoder(
    examples_df: DataFrame, class_sizes: Mapping[int, int] | None = None
) -> tuple[RateEncoder, DataFrame]:
    """Fit an encoder for scoring, and return it with the examples encoded out of fold.

    A rare value's rate would leak the label of the example it was computed from. The examples are
    therefore split into ``N_PARTS`` folds, each encoded with the rates of the other folds.
    If omitted, ``class_sizes`` is derived from the value counts, which avoids an extra pass.
    """
    spark = examples_df.sparkSession
    fold = draw("encoding", 0) % N_PARTS
    category_counts_df, numeric_counts_df = value_counts(examples_df, fold)
    if class_sizes is None:
        first_feature_df = category_counts_df.filter(
            F.col("column_name") == CATEGORICAL_FEATURES[0]
        )
        (sizes,) = first_feature_df.agg(*labels.sum_by_segment()).fillna(0).collect()
        class_sizes = dict(zip(SEGMENTS, sizes, strict=True))
    global_rates = [
        class_sizes[s] / max(sum(class_sizes.values()), 1) for s in SEGMENTS
    ]
    all_folds_df = category_counts_df.groupBy("column_name", "key").agg(
        *labels.sum_by_segment(), F.sum(KEY_WEIGHT).alias(KEY_WEIGHT)
    )
    value_window = Window.partitionBy("column_name", "key")
    out_of_fold_df = category_counts_df.withColumns(
        {
            name: F.sum(name).over(value_window) - F.col(name)
            for name in labels.COUNT_COLUMNS
        }
    ).withColumn("key", F.xxhash64("key", "part"))
    all_folds_df, out_of_fold_df = (
        _with_rates(df, global_rates) for df in (all_folds_df, out_of_fold_df)
    )

    numeric_edges, edges_by_feature = run_steps_concurrently(
        spark,
        lambda: compute_bin_edges(
            numeric_counts_df, ["value"], F.col(KEY_WEIGHT), ["column_name"]
        ),
        lambda: compute_bin_edges(
            out_of_fold_df, _RATE_COLUMNS, F.col(KEY_WEIGHT), ["column_name"]
        ),
    )
    rate_edges = {
        rate: [
            edge + shift
            for name, shift in _SHIFTS.items()
            for edge in edges_by_feature[rate, name]
        ]
        for rate in _RATE_COLUMNS
    }
    numeric_edges = {name: numeric_edges["value", name] for name in NUMERIC_FEATURES}
    unseen_bins = {
        name: [
            FIRST_BIN + bisect_right(edges, rate + shift)
            for edges, rate in zip(rate_edges.values(), global_rates, strict=True)
        ]
        for name, shift in _SHIFTS.items()
    }

    def build_encoder(df: DataFrame) -> RateEncoder:
        shift = F.create_map(*map(F.lit, chain(*_SHIFTS.items())))[F.col("column_name")]
        df = df.withColumns({rate: F.col(rate) + shift for rate in _RATE_COLUMNS})
        rates = F.array(*_RATE_COLUMNS).alias("rates")
        df = apply_bins(df, rate_edges).select("column_name", "key", rates, KEY_WEIGHT)
        return RateEncoder.of(
            df, ExampleSummary(class_sizes, numeric_edges, unseen_bins)
        )

    scoring_encoder, training_encoder = map_concurrently(
        spark, build_encoder, (all_folds_df, out_of_fold_df)
    )
    return scoring_encoder, training_encoder.encode(examples_df, fold)


def model_input(segment: int) -> Column:
    """Build the ``MODEL_INPUTS`` array for the classifier of ``segment`` from encoded rows."""
    rates = F.transform(
        F.lit(_segment_rate_indices(segment)), lambda position: F.col("rates")[position]
    )
    return F.concat("numbers", rates).cast("array<double>")


def input_columns(segment: int) -> list[Column]:
    """Return the bins of ``model_input`` as small-integer columns named after their features."""
    numeric_bins = (F.get("numbers", index) for index in range(len(NUMERIC_FEATURES)))
    bins = (
        *numeric_bins,
        *(F.get("rates", position) for position in _segment_rate_indices(segment)),
    )
    return [column.alias(name) for column, name in zip(bins, MODEL_INPUTS, strict=True)]


def _segment_rate_indices(segment: int) -> list[int]:
    return [
        len(SEGMENTS) * i + SEGMENTS.index(segment)
        for i in range(len(CATEGORICAL_FEATURES))
    ]


def _with_rates(counts_df: DataFrame, global_rates: Sequence[float]) -> DataFrame:
    denominator = labels.labelled_count() + SMOOTHING
    rates = {
        name: (labels.segment_count(segment) + SMOOTHING * rate) / denominator
        for name, segment, rate in zip(
            _RATE_COLUMNS, SEGMENTS, global_rates, strict=True
        )
    }
    return counts_df.withColumns(rates)
