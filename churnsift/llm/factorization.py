"""A factorization machine for binary classification on sparse features (Rendle, 2010)."""

from dataclasses import dataclass

import numpy as np

from churnsift.llm.arrays import lengths_to_offsets, ranges, row_numbers, row_sums


@dataclass(frozen=True)
class SparseRows:
    """Rows of (feature, value) pairs in CSR layout: two ragged arrays with shared offsets."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> "SparseRows":
        """Return the rows at ``indices``, in the given order."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        positions = ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.features[positions],
            self.values[positions],
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class TrainingSchedule:
    """Adagrad hyperparameters. Training runs past ``epochs`` if needed to reach ``min_steps``."""

    epochs: int = 3
    min_steps: int = 200
    batch_rows: int = 32
    learning_rate: float = 1.0
    factor_learning_rate: float = 0.2
    seed: int = 0


@dataclass
class FactorizationMachine:
    """Models the log odds of class 1 as ``bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``.

    Each feature pair has an interaction weight, the dot product of their latent factors, so a pair
    can contribute more or less than the sum of its linear terms.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int,
        schedule: TrainingSchedule,
    ) -> "FactorizationMachine":
        """Fit a model by minimising logistic loss. Unseen features keep zero weights and factors."""
        rng = np.random.default_rng(schedule.seed)
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        model = cls(
            prior,
            np.zeros(n_features, np.float32),
            np.zeros((n_features, rank), np.float32),
        )
        seen_features = np.flatnonzero(np.bincount(rows.features, minlength=n_features))
        model.factors[seen_features] = rng.normal(0, 0.02, (len(seen_features), rank))

        bias_optimizer = _Adagrad((1,), schedule.learning_rate)
        weight_optimizer = _Adagrad(model.weights.shape, schedule.learning_rate)
        factor_optimizer = _Adagrad(model.factors.shape, schedule.factor_learning_rate)
        n_batches = -(-len(rows) // schedule.batch_rows)
        for _ in range(max(schedule.epochs, -(-schedule.min_steps // n_batches))):
            for batch_idx in np.array_split(rng.permutation(len(rows)), n_batches):
                batch = rows.take(batch_idx)
                features, bias_grad, weight_grads, factor_grads = model.gradient(
                    batch, labels[batch_idx]
                )
                model.bias -= float(bias_optimizer.step([0], bias_grad)[0])
                model.weights[features] -= weight_optimizer.step(features, weight_grads)
                model.factors[features] -= factor_optimizer.step(features, factor_grads)
        return model

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of class 1 for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
        """Return the rows' distinct features and the loss gradients for bias, weights and factors."""
        probabilities, scaled, sums = self._forward(rows)
        errors = (probabilities - labels).astype(np.float32)
        row_idx = row_numbers(np.diff(rows.offsets))
        weight_grads = errors[row_idx] * rows.values
        factor_grads = weight_grads[:, None] * (sums.take(row_idx, axis=0) - scaled)
        features, inverse = np.unique(rows.features, return_inverse=True)
        totals = np.column_stack(
            [np.bincount(inverse, grad) for grad in (weight_grads, *factor_grads.T)]
        )
        return features, errors.sum(), totals[:, 0], totals[:, 1:]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the forward pass in linear time using ``2 sum_{i<j} a_i a_j = (sum a_i)^2 - sum a_i^2``."""
        scaled = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = row_sums(scaled, rows.offsets)
        feature_terms = (
            self.weights[rows.features] * rows.values
            - np.einsum("ij,ij->i", scaled, scaled) / 2
        )
        logits = (
            self.bias
            + row_sums(feature_terms, rows.offsets, np.float64)
            + (sums**2).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, scaled, sums


class _Adagrad:
    """Adagrad optimizer: each parameter's step size decays with its accumulated squared gradients."""

    def __init__(self, shape: tuple[int, ...], learning_rate: float):
        self.rate = learning_rate
        # A positive initial accumulator keeps updates small for features with tiny gradients.
        self.squares = np.full(shape, 0.1, np.float32)

    def step(
        self, indices: np.ndarray | list[int], gradient: np.ndarray | float
    ) -> np.ndarray:
        self.squares[indices] = squares = (
            self.squares.take(indices, axis=0) + gradient**2
        )
        return self.rate * gradient / np.sqrt(squares)
