"""MLlib ``Pipeline`` stages that transform raw sessions into segment probabilities.

    model = build_segment_pipeline(settlements).fit(labelled_log)
    model.save(path)
    PipelineModel.load(path).transform(other_log)

The saved model is self-contained: modes, places and rates are stored as Parquet tables alongside
the MLlib trees, and are joined rather than collected. Its scores match those of a ``Scorer``
fitted on the same sessions.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.labels import is_labelled
from sessionlens.models.classifiers import (
    BOOSTING,
    BoostingParams,
    SegmentClassifiers,
    TrainingSet,
    class_sizes,
)
from sessionlens.models.encoding import (
    RateEncoder,
    fit_encoder,
    model_input,
    with_hot_name_keys,
)
from sessionlens.operators import imputation
from sessionlens.operators.cleaning import deduplicate
from sessionlens.operators.features import FEATURES, build_features_from_imputed
from sessionlens.operators.lookup import Lookup
from sessionlens.operators.places import build_place_lookup
from sessionlens.runtime import materialize
from sessionlens.schemas import SEGMENTS, probability_column
from sessionlens.sources import files


def input_column(segment: int) -> str:
    """Return the name of the feature vector column for the classifier of ``segment``."""
    return f"segment_{segment}_features"


class _TablePersistenceMixin(DefaultParamsReadable, DefaultParamsWritable):
    """Persistence for a stage that holds named ``tables`` in addition to its params."""

    tables: Mapping[str, DataFrame] = {}

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the stage's params and state."""
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads the stage's params and state."""
        return _StageReader(cls)

    def save_state(self, state_dir: str) -> None:
        """Save the state that is not stored in params."""
        for name, df in self.tables.items():
            df.write.parquet(f"{state_dir}/{name}")

    def load_state(self, spark: SparkSession, state_dir: str) -> None:
        """Restore the state written by ``save_state``."""
        table_names = files.list_subdirs(spark, state_dir)
        self.tables = {
            name: spark.read.parquet(f"{state_dir}/{name}") for name in table_names
        }


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_state(f"{path}/state")


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> _TablePersistenceMixin:
        stage = super().load(path)
        stage.load_state(self.sparkSession, f"{path}/state")
        return stage


class ModeImputer(Estimator, _TablePersistenceMixin):
    """Learns each app's most frequent categories from the training log and ``other_logs``."""

    def __init__(self, other_logs: Sequence[DataFrame] = ()):
        super().__init__()
        self.tables = (
            {"counts": imputation.category_counts(other_logs)} if other_logs else {}
        )

    def _fit(self, dataset: DataFrame) -> "ModeImputerModel":
        counts_df = imputation.category_counts([dataset])
        if self.tables:
            grouped = counts_df.unionByName(self.tables["counts"]).groupBy(
                *counts_df.columns[:-1]
            )
            counts_df = grouped.agg(F.sum("n_sessions").alias("n_sessions"))
        return ModeImputerModel(materialize(imputation.weighted_modes(counts_df)))


class ModeImputerModel(Model, _TablePersistenceMixin):
    """Upper-cases the app and its categories, and imputes missing categories with the modes.

    If the mode lookup is too large to broadcast, also adds the log's hot keys for later stages.
    """

    def __init__(self, modes: DataFrame | None = None):
        super().__init__()
        self.tables = {"modes": modes}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        modes = imputation.mode_lookup(self.tables["modes"])
        return imputation.impute(
            dataset if modes.is_small else with_hot_name_keys(dataset), modes
        )


class SessionFeaturizer(Transformer, _TablePersistenceMixin):
    """Replaces the string columns of imputed sessions with the 36 ``FEATURES``."""

    def __init__(self, settlements: DataFrame | None = None):
        super().__init__()
        self.tables = (
            {}
            if settlements is None
            else {"places": build_place_lookup(settlements).table}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return build_features_from_imputed(
            dataset, Lookup.of(self.tables["places"], ["oblast", "city"])
        )


class SegmentRateEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns bin edges and segment rates from the deduplicated labelled feature rows.

    The rates of rare values leak their rows' labels, so train downstream models on separate rows.
    ``SegmentClassifier`` needs no such split because it encodes its examples out of fold.
    """

    def _fit(self, dataset: DataFrame) -> "SegmentRateEncoderModel":
        examples_df = _prepare_examples(dataset)
        return SegmentRateEncoderModel(
            fit_encoder(examples_df, class_sizes(examples_df))[0]
        )


class SegmentRateEncoderModel(Model, _TablePersistenceMixin):
    """Replaces the features with one vector column per segment, named by ``input_column``."""

    def __init__(self, encoder: RateEncoder | None = None):
        super().__init__()
        self.encoder = encoder

    def save_state(self, state_dir: str) -> None:
        """Save the rates and bin edges."""
        self.encoder.save(state_dir)

    def load_state(self, spark: SparkSession, state_dir: str) -> None:
        """Restore the state written by ``save_state``."""
        self.encoder = RateEncoder.load(spark, state_dir)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors = {input_column(s): array_to_vector(model_input(s)) for s in SEGMENTS}
        return (
            self.encoder.encode(dataset).withColumns(vectors).drop("numbers", "rates")
        )


class SegmentProbabilities(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Extracts each classifier's positive-class probability and drops its feature vector."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scores = {
            name: vector_to_array(name)[1] for name in map(probability_column, SEGMENTS)
        }
        return dataset.withColumns(scores).drop(*map(input_column, SEGMENTS))


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class SegmentClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the encoder and five boosted classifiers on the deduplicated labelled feature rows."""

    learningRates = _param(
        "learningRates", "one rate per segment", TypeConverters.toListFloat
    )
    rounds = _param(
        "rounds", "the number of trees per segment", TypeConverters.toListInt
    )
    balanced = _param(
        "balanced", "whether both classes weigh the same", TypeConverters.toBoolean
    )
    heldOutCol = _param(
        "heldOutCol", "marks rows not to learn from", TypeConverters.toString
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            learningRates=[BOOSTING[segment].learning_rate for segment in SEGMENTS],
            rounds=[BOOSTING[segment].rounds for segment in SEGMENTS],
            balanced=False,
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        if self.isSet(self.heldOutCol):
            dataset = dataset.filter(
                ~F.col(self.getOrDefault(self.heldOutCol)).eqNullSafe(True)
            )
        boosting_params = map(
            BoostingParams, *map(self.getOrDefault, (self.learningRates, self.rounds))
        )
        classifiers = SegmentClassifiers.fit(
            TrainingSet.of(_prepare_examples(dataset)),
            dict(zip(SEGMENTS, boosting_params, strict=True)),
            self.getOrDefault(self.balanced),
        )
        gbt_models = (
            model.copy(
                {
                    model.featuresCol: input_column(segment),
                    model.probabilityCol: probability_column(segment),
                    model.rawPredictionCol: "",
                    model.predictionCol: "",
                }
            )
            for segment, model in classifiers.models.items()
        )
        encoder = SegmentRateEncoderModel(classifiers.encoder)
        return PipelineModel([encoder, *gbt_models, SegmentProbabilities()])


def build_segment_pipeline(
    settlements: DataFrame, other_logs: Sequence[DataFrame] = (), **params
) -> Pipeline:
    """Chain imputation, featurization and ``SegmentClassifier``, which receives ``params``."""
    stages = [
        ModeImputer(other_logs),
        SessionFeaturizer(settlements),
        SegmentClassifier(**params),
    ]
    return Pipeline(stages=stages)


def _prepare_examples(features_df: DataFrame) -> DataFrame:
    labelled_df = features_df.filter(is_labelled()).select(
        "session_id", "segment", *FEATURES
    )
    return materialize(deduplicate(materialize(labelled_df)))
