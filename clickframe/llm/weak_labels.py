"""Weak supervision: learn from noisy labeling functions without ground truth (Ratner et al., 2016).

A vote is 1 (positive), -1 (negative) or 0 (abstain). Examples with identical votes are interchangeable,
so fitting needs only the distinct vote patterns and their counts over the whole corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from clickframe.llm.linear import sigmoid

_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTE_COUNT = 20
_RELIABILITY_RANGE = (0.55, 0.99)

# Prior probability that an example is positive when every labeling function abstains.
_ALL_ABSTAIN_PRIOR = 0.15

_L2_PENALTY = 1.0
_STEPS = 300


def _logit(p: np.ndarray | float) -> np.ndarray:
    return np.log(p / (1 - p))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeling function's accuracy on its non-abstaining votes by expectation-maximisation.

    Agreement between functions is the only evidence, so one that never overlaps with another keeps the
    prior reliability. Every function is assumed to be better than random, which prevents label switching.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    for _ in range(_STEPS):
        p_positive = sigmoid(votes @ _logit(reliabilities))[:, None]
        expected_correct = counts @ (
            (votes > 0) * p_positive + (votes < 0) * (1 - p_positive)
        )
        accuracy = (expected_correct + _PRIOR_VOTE_COUNT * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTE_COUNT
        )
        reliabilities = np.clip(accuracy, *_RELIABILITY_RANGE)
    return reliabilities


@dataclass(frozen=True)
class SoftLabelClassifier:
    """Logistic model with a weight per labeling function, an all-abstain offset and a weight per context."""

    votes: np.ndarray
    silence: float
    contexts: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        contexts: np.ndarray,
        counts: np.ndarray,
        reliabilities: np.ndarray,
    ) -> SoftLabelClassifier:
        """Fit to the soft labels implied by `reliabilities`. Context ids start at 1; 0 means no context.

        Each vote pattern is also included with its votes masked, so the classifier learns to predict
        from the context alone and can classify examples that no labeling function covers.
        """
        prior_weights = _logit(reliabilities)
        abstain_logit = float(_logit(_ALL_ABSTAIN_PRIOR))
        inputs = np.concatenate([votes, np.zeros_like(votes)])
        offsets = abstain_logit * ~inputs.any(axis=1)
        labels = np.tile(sigmoid(inputs @ prior_weights + offsets)[: len(votes)], 2)
        contexts, counts = np.tile(contexts, 2), np.tile(counts, 2)

        # The second derivative of the log loss is at most 1/4, so these Newton steps cannot overshoot.
        hessian = inputs.T @ (inputs * counts[:, None]) / 4 + _L2_PENALTY * np.eye(
            len(prior_weights)
        )
        context_hessian = np.bincount(contexts, counts, 1) / 4 + _L2_PENALTY
        weights, context_weights = prior_weights.copy(), np.zeros(len(context_hessian))

        def compute_errors() -> np.ndarray:
            return counts * (
                sigmoid(inputs @ weights + offsets + context_weights[contexts]) - labels
            )

        for _ in range(_STEPS):
            context_weights[1:] -= (
                (
                    np.bincount(contexts, compute_errors(), 1)
                    + _L2_PENALTY * context_weights
                )
                / context_hessian
            )[1:]
            weights -= np.linalg.solve(
                hessian,
                compute_errors() @ inputs + _L2_PENALTY * (weights - prior_weights),
            )
        return cls(weights, abstain_logit, context_weights[1:])
