"""A factorisation machine for binary classification (Rendle, 2010).

Each pairwise feature interaction is weighted by the dot product of the two factor vectors. The sum over all pairs
equals half of (square of the sum - sum of the squares), so the cost per row is linear in its non-zero features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerspark.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)

BATCH_SIZE = 64
LEARNING_RATE = 0.01
INIT_STDDEV = 0.01
# Adam decay rates for the first and second moment estimates (beta1 and beta2).
MEMORY, SQUARE_MEMORY = 0.9, 0.99


@dataclass(frozen=True)
class SparseRows:
    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        value_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.columns[value_indices],
            self.values[value_indices],
            lengths_to_offsets(lengths),
        )


def predict_proba(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the positive-class probability for each row.

    `parameters` has one row per feature: its linear weight, then its factors. A constant feature provides the bias.
    """
    return _forward(parameters, rows)[0]


def train(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    rank: int,
    steps: int,
    l2_penalty: float,
) -> np.ndarray:
    """Minimise log loss plus `l2_penalty` times half the squared L2 norm, using Adam on seeded mini-batches."""
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, INIT_STDDEV, (num_features, 1 + rank)).astype(np.float32)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        gradient = (
            compute_gradient(parameters, rows.take(batch), labels[batch])
            + l2_penalty * parameters
        )
        first_moment += (1 - MEMORY) * (gradient - first_moment)
        second_moment += (1 - SQUARE_MEMORY) * (gradient**2 - second_moment)
        step_size = LEARNING_RATE * min(1, 2 * (1 - step / steps)) / (1 - MEMORY**step)
        parameters -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - SQUARE_MEMORY**step)) + 1e-6)
        )
    return parameters


def compute_gradient(
    parameters: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    """Return the gradient of the mean log loss with respect to `parameters`."""
    probabilities, terms, sums = _forward(parameters, rows)
    row_indices = offsets_to_row_indices(rows.bounds)
    gradients = sums[row_indices] - terms
    gradients[:, 0] = 1
    gradients *= ((probabilities - labels)[row_indices] * rows.values / len(labels))[
        :, None
    ]
    feature_gradients = [
        np.bincount(rows.columns, gradient, len(parameters)) for gradient in gradients.T
    ]
    return np.stack(feature_gradients, axis=1, dtype=parameters.dtype)


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = parameters.take(rows.columns, axis=0) * rows.values[:, None]
    sums = row_sums(terms, rows.bounds)
    sum_of_squares = row_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.bounds
    )
    log_odds = sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares) / 2
    return (1 + np.tanh(log_odds / 2)) / 2, terms, sums
