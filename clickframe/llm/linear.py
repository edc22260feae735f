"""Logistic regression on sparse hashed features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from clickframe.llm.words import sizes_to_offsets, get_ragged_indices

BATCH_ROWS = 256


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format. Row i has the entries `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> SparseRows:
        features, values = zip(*rows)
        sizes = [len(row) for row in features]
        return cls(
            sizes_to_offsets(sizes),
            np.concatenate(features, dtype=np.int64),
            np.concatenate(values),
        )

    def select(self, row_indices: np.ndarray) -> SparseRows:
        sizes = np.diff(self.offsets)[row_indices]
        output_rows, positions = get_ragged_indices(sizes)
        entry_indices = self.offsets[row_indices][output_rows] + positions
        return SparseRows(
            sizes_to_offsets(sizes),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Compute margins (logits) of shape (rows, outputs) from weights of shape (outputs, features)."""
        margins = np.zeros((len(self.offsets) - 1, len(weights)))
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        starts = self.offsets[nonempty_rows]
        for output, output_weights in enumerate(weights):
            margins[nonempty_rows, output] = np.add.reduceat(
                output_weights.take(self.features) * self.values, starts
            )
        return margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


class AdaGradOptimizer:
    """AdaGrad optimiser for log loss.

    `weights` has shape (outputs, features), and `squares` holds the accumulated squared gradients.
    With `sigmoid` as the link function, each target column is an independent binary problem. With
    `softmax`, the columns are the classes of a single multiclass problem.
    """

    def __init__(
        self,
        shape: tuple[int, int],
        link: Callable[[np.ndarray], np.ndarray],
        learning_rate: float,
    ):
        self.weights = np.zeros(shape, np.float32)
        self.squares = np.full(shape, 0.01, np.float32)
        self.link = link
        self.learning_rate = learning_rate

    def step(
        self,
        batch: SparseRows,
        targets: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
    ) -> np.ndarray:
        """Apply one gradient update, weighting rows by `sample_weight`, and return the pre-update margins."""
        margins = batch.margins(self.weights)
        errors = (self.link(margins) - targets).T * sample_weight
        is_active = np.zeros(self.weights.shape[1], bool)
        is_active[batch.features] = True
        active_features = np.flatnonzero(is_active)
        inverse_indices = is_active.cumsum().take(batch.features) - 1
        sizes = np.diff(batch.offsets)
        values = batch.values.astype(float)
        for output_weights, squared_grads, error in zip(
            self.weights, self.squares, errors
        ):
            gradient = np.bincount(
                inverse_indices, np.repeat(error, sizes) * values, len(active_features)
            )
            squared_grads[active_features] += gradient**2
            output_weights[active_features] -= (
                self.learning_rate * gradient / np.sqrt(squared_grads[active_features])
            )
        return margins


def fit_logistic(
    rows: SparseRows,
    targets: np.ndarray,
    num_features: int,
    link: Callable[[np.ndarray], np.ndarray],
    *,
    steps: int,
    learning_rate: float,
) -> np.ndarray:
    """Train with `AdaGradOptimizer` on seeded mini-batches and return weights of shape (outputs, features)."""
    optimizer = AdaGradOptimizer((targets.shape[1], num_features), link, learning_rate)
    rng = np.random.default_rng(0)
    for _ in range(steps):
        batch_indices = rng.choice(
            len(targets), min(BATCH_ROWS, len(targets)), replace=False
        )
        optimizer.step(rows.select(batch_indices), targets[batch_indices])
    return optimizer.weights
