"""Tests for scoring encoded rows, using synthetic bins and a hand-built tree."""

from types import SimpleNamespace

from pyspark.ml.functions import array_to_vector, vector_to_array

from sessionlens.models.boosting import BoostingParams, to_mllib_model
from sessionlens.models.classifiers import SegmentClassifiers
from sessionlens.models.encoding import model_input
from sessionlens.models.trees import Node
from tests.binned_examples import make_binned_examples
from tests.compare import to_sorted_rows


def test_scores_match_mllib_without_converting_whole_arrays(spark, capsys):
    encoded_df = make_binned_examples(spark, 200).encoded
    saturated_node = Node(
        feature=9, threshold=8.0, children=(Node(-999.0), Node(999.0))
    )
    root = Node(feature=23, threshold=18.5, children=(Node(0.3), saturated_node))
    model = to_mllib_model(spark, [root], BoostingParams(0.3, 1))
    identity_encoder = SimpleNamespace(encode=lambda df: df)
    scored_df = SegmentClassifiers(identity_encoder, {1: model}).score(encoded_df)

    mllib_df = model.transform(
        encoded_df.withColumn("features", array_to_vector(model_input(1)))
    )
    expected = to_sorted_rows(
        mllib_df.select("session_id", "segment", vector_to_array("probability")[1])
    )
    assert to_sorted_rows(scored_df) == expected and {0.0, 1.0} < {
        score for *_, score in expected
    }
    scored_df.explain()
    plan = capsys.readouterr().out
    assert "as array<double>" not in plan and ".values[1]" in plan
