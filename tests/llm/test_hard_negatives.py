"""Test hard negative mining against brute force, and score bounds against exact scores."""

from math import floor, inf, isfinite, nan, sumprod

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlens.llm import queries
from sessionlens.llm.corpus import read_table
from sessionlens.llm.hard_negatives import SegmentIndex
from sessionlens.llm.segment_bounds import (
    HIGHEST_SCORE,
    LOWEST_SCORE,
    Summaries,
    WindowSearch,
)
from sessionlens.runtime import create_literal_df
from tests.compare import assert_rows_equal

COLLIDING_COLUMN_NAMES = (
    "width",
    "shard",
    "block",
    "windows",
    "score",
    "row",
    "anchor_id",
    "name",
    "a.b",
)


def reference_hard_negatives(
    rows, anchor_step: int, n_positives=5, n_negatives=5, percent=(80, 100)
):
    valid = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector, *(vector or ())) and all(
            map(isfinite, vector)
        ):
            valid[vec_id] = min(valid.get(vec_id, (inf,)), (label, vector))
    quantized = {
        i: (label, [floor(256 * x) for x in vector])
        for i, (label, vector) in valid.items()
    }
    for anchor_id, (anchor_label, anchor_vector) in quantized.items():
        if anchor_id % anchor_step:
            continue
        ranked = sorted(
            (
                -min(sumprod(anchor_vector, vector), HIGHEST_SCORE),
                i,
                label == anchor_label,
            )
            for i, (label, vector) in quantized.items()
            if i != anchor_id and len(vector) == len(anchor_vector)
        )
        for pos_score, pos_id in [(-s, i) for s, i, same_label in ranked if same_label][
            :n_positives
        ]:
            low, high = (pct * pos_score for pct in percent)
            negatives = [
                (-s, i)
                for s, i, same_label in ranked
                if not same_label and low <= -100 * s <= high
            ]
            for rank, (neg_score, neg_id) in enumerate(negatives[:n_negatives], 1):
                yield anchor_id, pos_id, rank, neg_id, pos_score, neg_score


def make_embeddings_df(spark, rows):
    df = create_literal_df(
        spark, rows, "vec_id long, label int, embedding array<double>"
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES}
    )


def make_edge_case_rows():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 11)) * rng.lognormal(sigma=0.3, size=(400, 1)) / 3
    vectors[::3] = vectors[0]
    rows = [(i - 20, i % 4, vector) for i, vector in enumerate(vectors.tolist())]
    valid_vec = rows[1][2]
    rows += [
        (None, 1, valid_vec),
        (1000, None, valid_vec),
        (1010, 1, None),
        rows[5],
        (0, -1, valid_vec),
    ]
    rows += [
        (1020 + 10 * i, 1, [invalid, *valid_vec[1:]])
        for i, invalid in enumerate([None, nan, inf, -inf])
    ]
    for start_id, vector in {
        2000: [0.0] * 11,
        3000: [],
        4000: [1e12, 3.5],
        5000: [2e5] * 3,
    }.items():
        rows += [(start_id + 5 * i, i // 2, vector) for i in range(4)]
    return [
        *rows,
        (6000, 0, [1.0]),
        (6001, 0, [-1.0]),
        (6002, 1, [-1.0]),
        (7000, 99, valid_vec),
    ]


@pytest.mark.parametrize(
    "layout, block_size, wanted",
    [
        ({}, 1000, {}),
        ({"shard_components": 600, "segment_lengths": (5, 1)}, 16, {}),
        (
            {"segment_lengths": ()},
            1000,
            {"n_positives": 2, "n_negatives": 9, "percent": (50, 120)},
        ),
    ],
)
def test_triples_match_brute_force(spark, layout, block_size, wanted):
    embeddings_df = make_embeddings_df(spark, make_edge_case_rows())
    anchors_df = embeddings_df.filter("vec_id % 10 = 0")
    triples_df = SegmentIndex.build(embeddings_df, **layout).mine(
        anchors_df, block_size=block_size, **wanted
    )
    assert_rows_equal(
        triples_df, reference_hard_negatives(make_edge_case_rows(), 10, **wanted)
    )


def test_empty_input_returns_no_triples(spark):
    empty_df = make_embeddings_df(spark, [])
    embeddings_df = make_embeddings_df(spark, make_edge_case_rows())
    assert_rows_equal(SegmentIndex.build(empty_df).mine(embeddings_df), [])
    assert_rows_equal(SegmentIndex.build(embeddings_df).mine(empty_df), [])


@pytest.mark.parametrize("size", [3, 10**7])
def test_bounds_contain_exact_scores_and_tighten_per_level(size):
    vectors = np.random.default_rng(1).integers(-size, size, (60, 37))
    summaries = Summaries.of(vectors, (16, 4, 2, 1))
    indices = np.arange(60)
    summaries = Summaries.from_bytes(summaries.to_bytes())
    exact = vectors @ vectors.T
    widths = []
    for level in range(4):
        lower, upper = summaries.bounds(indices, summaries, indices, level)
        assert (lower <= exact).all() and (exact <= upper).all()
        widths.append((upper - lower).mean())
    assert widths == sorted(widths, reverse=True)


def test_search_prunes_most_pairs():
    vectors = np.floor(np.random.default_rng(2).normal(size=(8000, 64)) * 32).astype(
        np.int64
    )
    anchors, candidates = (
        Summaries.of(subset, (16, 4, 2)) for subset in np.split(vectors, [20])
    )
    window_bounds = (np.full((20, 1), bound) for bound in (LOWEST_SCORE, HIGHEST_SCORE))
    search = WindowSearch(anchors, *window_bounds, k=5)
    _, _, scores = search.run(candidates, np.ones((20, 7980), bool))
    top_scores = -np.sort(-(anchors.vectors @ candidates.vectors.T))[:, :5]
    assert scores.tolist() == top_scores.ravel().tolist()
    assert search.n_scored < 20 * 7980 / 2


def test_query_matches_brute_force_on_full_table(spark, medium_dir):
    embeddings_df = read_table(spark, medium_dir, "embeddings")
    expected = list(
        reference_hard_negatives(
            embeddings_df.select("vec_id", "label", "embedding").collect(), 100
        )
    )
    assert expected
    assert_rows_equal(queries.mine_hard_negative_triples(embeddings_df), expected)
