"""Tests for batched topic mixture inference, using synthetic tokens."""

import tracemalloc
from dataclasses import astuple

import numpy as np
import pytest

from sessionlens.models import document_mixing


def run_mixing(n_documents: int) -> document_mixing.TopicInference:
    rng = np.random.default_rng(5)
    weights = rng.gamma(0.5, 50, (40, 7)) + 0.05
    tokens = rng.integers(40, size=12 * n_documents)
    doc_lengths = np.full(n_documents, 12)
    topic_totals = weights.sum(axis=0)
    return document_mixing.infer_topic_mixtures(
        tokens, doc_lengths, weights, topic_totals, 1.0, 1e-3, 100
    )


def test_batching_and_exp_digamma_approximation_preserve_results(monkeypatch):
    batched_result = run_mixing(4000)
    monkeypatch.setattr(document_mixing, "_TOKENS_PER_STACK", 10**9)
    digamma = document_mixing.digamma
    monkeypatch.setattr(document_mixing, "_exp_digamma", lambda x: np.exp(digamma(x)))
    for actual, expected in zip(
        astuple(batched_result), astuple(run_mixing(4000)), strict=True
    ):
        assert actual == pytest.approx(expected, rel=1e-10)


def test_peak_memory_stays_below_full_token_topic_matrix():
    tracemalloc.start()
    try:
        run_mixing(40_000)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40_000 * 12 * 7 * 8
