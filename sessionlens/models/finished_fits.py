"""Checkpoints of completed fits, so that an interrupted training run can resume.

Each result is keyed by a digest of the examples and all settings that produced it. Results from
other inputs or settings never match, so no cache invalidation is needed.
"""

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens import __version__
from sessionlens.operators.features import FEATURES
from sessionlens.sources import files

# Sits next to the version directories and is shared by all runs that use the same model directory.
FIT_CHECKPOINTS = "_finished_fits"

_HEX_DIGITS_PER_SUM = 15


def content_digest(df: DataFrame) -> str:
    """Hash a DataFrame's schema and rows, independent of row order and partitioning."""
    row_digest = F.md5(F.to_json(F.struct("*"))).alias("digest")
    hex_chunks = (
        F.substring("digest", start, _HEX_DIGITS_PER_SUM) for start in (1, 17)
    )
    sums = (F.sum(F.conv(chunk, 16, 10).cast("decimal(28)")) for chunk in hex_chunks)
    (totals,) = df.select(row_digest).agg(F.count("*"), *sums).collect()
    return _digest(df.dtypes, *totals)


@dataclass(frozen=True)
class FinishedFits:
    """Checkpointed metrics and models for one set of examples.

    ``settings`` arguments are tuples of numbers, strings and frozen dataclasses, keyed by their
    ``repr``.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def of(cls, examples_df: DataFrame, model_dir: str) -> "FinishedFits":
        """Open the checkpoints in ``model_dir`` for this data, package and Spark version."""
        spark = examples_df.sparkSession
        data_digest = content_digest(
            examples_df.select("session_id", "segment", *FEATURES)
        )
        cache_key = _digest(data_digest, __version__, spark.version)
        return cls(spark, f"{model_dir}/{FIT_CHECKPOINTS}/{cache_key}")

    def measures(self, settings: tuple) -> list | None:
        """Return the metrics saved for ``settings``, or ``None`` if there are none."""
        path = self._measures_file(settings)
        is_saved = files.exists(self.spark, path)
        return json.loads(files.read_bytes(self.spark, path)) if is_saved else None

    def keep_measures(self, settings: tuple, metrics: tuple) -> None:
        """Atomically write the metrics for ``settings`` to a JSON file."""
        files.write_bytes(
            self.spark, self._measures_file(settings), json.dumps(metrics).encode()
        )

    def model(
        self, settings: tuple, fit: Callable[[], GBTClassificationModel]
    ) -> GBTClassificationModel:
        """Load the model saved for ``settings``, or call ``fit`` and save the result."""
        versions_dir = f"{self.folder}/models/{_digest(settings)}"
        if versions := files.list_committed_versions(self.spark, versions_dir):
            return GBTClassificationModel.load(f"{versions[-1].path}/model")
        model = fit()
        with files.write_new_version(self.spark, versions_dir, "fit") as output_dir:
            model.save(f"{output_dir}/model")
        return model

    def _measures_file(self, settings: tuple) -> str:
        return f"{self.folder}/measures/{_digest(settings)}.json"


def _digest(*values) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()
