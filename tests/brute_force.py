"""Brute-force reference implementations for validating the distributed metrics."""

import numpy as np


def auc(is_positive, scores) -> float:
    """Return the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    is_positive, scores = np.asarray(is_positive, dtype=bool), np.asarray(scores)
    neg_scores = scores[~is_positive]
    concordance = [
        np.mean(s > neg_scores) + np.mean(s == neg_scores) / 2
        for s in scores[is_positive]
    ]
    return float(np.mean(concordance))
