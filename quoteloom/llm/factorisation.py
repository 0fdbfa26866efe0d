"""Factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent vector, and pairwise interactions are dot products of
those vectors. The sum over all pairs equals half of (square of the sum minus sum of the squares),
so scoring a row is linear in its number of features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quoteloom.llm.batches import lengths_to_offsets, concat_ranges

# Minimum number of steps between the two losses compared for convergence, even with short epochs.
_CONVERGENCE_CHECK_STEPS = 100

_SCORING_BATCH_SIZE = 128


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in CSR format: the features and values of row ``k`` start at ``offsets[k]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> "SparseRows":
        """Build a matrix from one ``(features, values)`` pair per row."""
        features, values = zip(*rows, strict=True)
        offsets = lengths_to_offsets([len(row) for row in features])
        return cls(offsets, np.concatenate(features), np.concatenate(values))

    @classmethod
    def side_by_side(cls, *matrices: "SparseRows") -> "SparseRows":
        """Concatenate the entries of corresponding rows, storing values as float32."""
        offsets = sum(matrix.offsets for matrix in matrices)
        features = np.empty(offsets[-1], np.int32)
        values = np.empty(offsets[-1], np.float32)
        starts = offsets[:-1]
        for matrix in matrices:
            entry_indices = concat_ranges(starts, np.diff(matrix.offsets))
            features[entry_indices], values[entry_indices] = (
                matrix.features,
                matrix.values,
            )
            starts = starts + np.diff(matrix.offsets)
        return cls(offsets, features, values)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row along the last axis. Every row must be non-empty."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorisationMachine:
    """``parameters`` has one column per feature: its linear weight, then its latent vector."""

    bias: float
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        width: int,
        rank: int = 8,
        batch_size: int = 64,
        learning_rate: float = 0.1,
        l2_penalty: float = 1e-4,
        tolerance: float = 1e-3,
        max_epochs: int = 10_000,
        seed: int = 0,
    ) -> "FactorisationMachine":
        """Minimise the logistic loss with mini-batch AdaGrad, reshuffling the rows every epoch.

        Training stops when the loss improves by less than ``tolerance``. Raises ``RuntimeError`` if
        it has not converged within ``max_epochs``.

        Unseen features keep zero parameters, so an empty training set predicts 0.5 for every row.
        """
        parameters = np.zeros((1 + rank, width), np.float32)
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if not len(labels):
            return cls(bias, parameters)

        seen_features, features = np.unique(rows.features, return_inverse=True)
        rows = SparseRows(rows.offsets, features, rows.values)
        rng = np.random.default_rng(seed)
        weights = rng.normal(0, 0.01, (1 + rank, len(seen_features))).astype(np.float32)
        grad_sq_sum = np.full_like(weights, 1e-3)
        model = cls(bias, weights)
        steps_per_epoch = math.ceil(len(labels) / batch_size)
        patience = math.ceil(_CONVERGENCE_CHECK_STEPS / steps_per_epoch)
        losses = [model.loss(rows, labels)]
        while (
            len(losses) <= patience or losses[-1 - patience] - losses[-1] >= tolerance
        ):
            if len(losses) > max_epochs:
                raise RuntimeError(
                    f"the loss has not settled after {max_epochs} epochs"
                )
            for batch in np.array_split(rng.permutation(len(labels)), steps_per_epoch):
                grad = (
                    model.gradient(rows.take(batch), labels[batch])
                    + l2_penalty * weights
                )
                grad_sq_sum += grad**2
                weights -= learning_rate * grad / np.sqrt(grad_sq_sum)
            losses.append(model.loss(rows, labels))
        parameters[:, seen_features] = weights
        return cls(bias, parameters)

    def loss(self, rows: SparseRows, labels: np.ndarray) -> float:
        """Return the mean logistic loss."""
        batches = np.array_split(
            np.arange(len(labels)), len(labels) // _SCORING_BATCH_SIZE + 1
        )
        probs = np.concatenate(
            [self.probabilities(rows.take(batch)) for batch in batches]
        )
        return float(-np.log(np.where(labels, probs, 1 - probs).clip(1e-15)).mean())

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss with respect to ``parameters``."""
        probs, terms, row_sums = self._forward(rows)
        lengths = np.diff(rows.offsets)
        grads = np.repeat(row_sums, lengths, axis=1) - terms
        grads[0] = 1
        grads *= np.repeat((probs - labels) / len(labels), lengths) * rows.values
        width = self.parameters.shape[1]
        return np.array(
            [np.bincount(rows.features, grad, width) for grad in grads], np.float32
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1) * rows.values
        row_sums = rows.sums(terms)
        interactions = sum(row_sums[1:] ** 2 - rows.sums(terms[1:] ** 2)) / 2
        logits = self.bias + (row_sums[0] + interactions).astype(np.float64)
        return np.exp(-np.logaddexp(0, -logits)), terms, row_sums
