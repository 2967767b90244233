"""The E-step of variational LDA, run on one block of documents inside a Spark task.

Follows Blei, Ng and Jordan (2003), as formulated by Hoffman, Blei and Bach (2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from math import ceil

import numpy as np

_ITERATIONS_PER_CHECK = 5

# Documents are processed in batches small enough to fit in the CPU cache.
_TOKENS_PER_STACK = 20_000


@dataclass(frozen=True)
class TopicInference:
    """Topic mixtures and log-likelihoods per document, and expected counts per term and topic."""

    mixtures: np.ndarray
    log_likelihoods: np.ndarray
    expected_counts: np.ndarray


def infer_topic_mixtures(
    tokens: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
    topic_totals: np.ndarray,
    prior: float,
    tolerance: float,
    max_iterations: int,
) -> TopicInference:
    """Infer each document's topic mixture and accumulate the expected term-topic counts.

    Args:
        tokens: The concatenated documents, as row indices into ``weights``.
        lengths: The number of tokens in each document.
        weights: A terms-by-topics matrix, restricted to the terms in this block.
        topic_totals: Each topic's total weight over the whole vocabulary.
        prior: The Dirichlet prior on a document's topic mixture.
        tolerance: A document converges when its mean absolute topic weight change is below this.
        max_iterations: The iteration limit. Unconverged documents keep their last estimate.
    """
    n_terms, n_topics = weights.shape
    exp_elog_beta = np.ascontiguousarray(
        np.exp(digamma(weights) - digamma(topic_totals)).T
    )
    term_probs = np.ascontiguousarray((weights / topic_totals).T)
    result = TopicInference(
        np.empty((len(lengths), n_topics)),
        np.empty(len(lengths)),
        np.zeros_like(weights),
    )
    offsets = np.cumsum(lengths) - lengths
    counts = np.zeros((n_topics, n_terms))
    for length, doc_ids in _group_by_length(lengths):
        term_ids = tokens[offsets[doc_ids] + np.arange(length)[:, None]]
        batch_beta = exp_elog_beta.take(term_ids, axis=1)
        exp_elog_theta = _exp_digamma(
            _iterate_until_converged(batch_beta, prior, tolerance, max_iterations)
        )
        inv_phi_norm = 1 / np.einsum("ktd,kd->td", batch_beta, exp_elog_theta)
        doc_topic_counts = exp_elog_theta * np.einsum(
            "td,ktd->kd", inv_phi_norm, batch_beta
        )
        mixtures = (prior + doc_topic_counts) / (length + prior * n_topics)
        likelihoods = np.einsum(
            "ktd,kd->td", term_probs.take(term_ids, axis=1), mixtures
        )
        result.mixtures[doc_ids] = mixtures.T
        result.log_likelihoods[doc_ids] = np.log(likelihoods).sum(axis=0)
        for topic_counts, topic_theta in zip(counts, exp_elog_theta, strict=True):
            np.add.at(
                topic_counts, term_ids.ravel(), (inv_phi_norm * topic_theta).ravel()
            )
    result.expected_counts[:] = (counts * exp_elog_beta).T
    return result


def _group_by_length(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield batches of equal-length documents, which fit a topics-by-tokens-by-documents array."""
    for length in np.unique(lengths).tolist():
        doc_ids = np.flatnonzero(lengths == length)
        n_batches = ceil(len(doc_ids) / max(_TOKENS_PER_STACK // max(length, 1), 1))
        yield from ((length, batch) for batch in np.array_split(doc_ids, n_batches))


def _iterate_until_converged(
    exp_elog_beta: np.ndarray, prior: float, tolerance: float, max_iterations: int
) -> np.ndarray:
    """Iterate each document to its own convergence, so results do not depend on the batching."""
    n_topics, length, n_documents = exp_elog_beta.shape
    gamma = np.full((n_topics, n_documents), prior + length / n_topics)
    active_docs = np.arange(n_documents)
    active_beta = exp_elog_beta
    for iterations in batched(range(max_iterations), _ITERATIONS_PER_CHECK):
        new_gamma = gamma.take(active_docs, axis=1)
        for _ in iterations:
            prev_gamma = new_gamma
            exp_elog_theta = _exp_digamma(new_gamma)
            phi_norm = np.einsum("ktd,kd->td", active_beta, exp_elog_theta)
            new_gamma = np.einsum(
                "td,ktd->kd", np.reciprocal(phi_norm, out=phi_norm), active_beta
            )
            new_gamma *= exp_elog_theta
            new_gamma += prior
        gamma[:, active_docs] = new_gamma
        is_active = np.abs(new_gamma - prev_gamma).mean(axis=0) >= tolerance
        if not is_active.any():
            break
        if not is_active.all():
            active_docs = active_docs[is_active]
            active_beta = active_beta.compress(is_active, axis=2)
    return gamma


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))``, cancelling the log and merging the four reciprocals into one."""
    shifted, product = x + 4, x * (x + 3)
    inverse = 1 / shifted
    inv_square = inverse * inverse
    exponent = inv_square * (inv_square * (1 / 120 - inv_square * (1 / 252)) - 1 / 12)
    exponent -= 0.5 * inverse
    exponent -= (4 * x + 6) * (product + 1) / (product * (product + 2))
    shifted *= np.exp(exponent, out=exponent)
    return shifted


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma for positive inputs using the recurrence relation and asymptotic series."""
    shifted = x + 4
    inv_square = 1 / (shifted * shifted)
    series = (
        np.log(shifted)
        - 0.5 / shifted
        - inv_square * (1 / 12 - inv_square * (1 / 120 - inv_square / 252))
    )
    return series - (1 / x + 1 / (x + 1) + 1 / (x + 2) + 1 / (x + 3))
