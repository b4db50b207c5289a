"""A factorisation machine for binary classification (Rendle, 2010).

Each feature has a linear weight and a latent vector, and each pairwise interaction is the dot
product of two latent vectors. The sum over all pairs equals (square of sum - sum of squares) / 2,
so scoring a row takes linear time in its number of features.
"""

from dataclasses import dataclass

import numpy as np

from firstlight.llm.batches import lengths_to_offsets

_BATCH_ROWS = 32
_LEARNING_RATE = 0.1
_INITIAL_SPREAD = 0.01
_WEIGHT_DECAY = 1e-3
_INITIAL_SQUARED_GRADIENT = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``r`` spans ``bounds[r]:bounds[r + 1]`` in ``features`` and ``values``.

    Rows must be non-empty and contain no duplicate features.
    """

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        row_lengths = self.bounds[indices + 1] - self.bounds[indices]
        bounds = lengths_to_offsets(row_lengths)
        entries = np.arange(bounds[-1]) + np.repeat(
            self.bounds[indices] - bounds[:-1], row_lengths
        )
        return SparseRows(bounds, self.features[entries], self.values[entries])

    def per_row(self, terms: np.ndarray) -> np.ndarray:
        """Sum the per-entry ``terms`` within each row."""
        return np.add.reduceat(terms, self.bounds[:-1], axis=-1, dtype=np.float64)


@dataclass
class FactorisationMachine:
    """A model with a bias, linear weights, and latent ``factors`` (one column per feature)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        return self._forward(rows)[0]

    def gradients(self, rows: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean log loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(rows)
        logit_grads = (probabilities - labels) / len(labels)
        row_lengths = np.diff(rows.bounds)
        entry_grads = np.repeat(logit_grads, row_lengths) * rows.values

        def sum_by_feature(terms: np.ndarray) -> np.ndarray:
            return np.bincount(rows.features, terms, len(self.weights))

        all_pair_grads = np.array(
            [
                sum_by_feature(entry_grads * np.repeat(total, row_lengths))
                for total in factor_sums
            ]
        )
        self_pair_grads = self.factors * sum_by_feature(entry_grads * rows.values)
        return [
            logit_grads.sum(keepdims=True),
            sum_by_feature(entry_grads),
            all_pair_grads - self_pair_grads,
        ]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=1) * rows.values
        factor_sums = rows.per_row(terms)
        sum_of_squares = rows.per_row(np.einsum("ij,ij->j", terms, terms))
        pairwise = ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2
        logits = (
            self.bias
            + rows.per_row(self.weights[rows.features] * rows.values)
            + pairwise
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    steps: int,
    seed: int = 0,
) -> FactorisationMachine:
    """Train with AdaGrad on ``steps`` random mini-batches. With no rows, the model predicts 0.5."""
    model = FactorisationMachine(
        np.zeros(1), np.zeros(n_features), np.zeros((rank, n_features))
    )
    if not len(labels):
        return model
    rng = np.random.default_rng(seed)
    model.factors += rng.normal(0, _INITIAL_SPREAD, model.factors.shape)
    params = [model.bias, model.weights, model.factors]
    accumulators = [np.full_like(param, _INITIAL_SQUARED_GRADIENT) for param in params]
    for _ in range(steps):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        gradients = model.gradients(rows.take(batch_indices), labels[batch_indices])
        for param, gradient, accumulator in zip(
            params, gradients, accumulators, strict=True
        ):
            gradient += _WEIGHT_DECAY * param
            accumulator += gradient**2
            param -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model
