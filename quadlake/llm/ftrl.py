"""Sparse multinomial logistic regression, trained with follow-the-regularized-leader (FTRL).

The update is FTRL-Proximal with per-coordinate learning rates (McMahan et al., "Ad click
prediction: a view from the trenches", 2013). Its L1 penalty drives weights to exactly zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quadlake.llm import arrays


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with ``values`` in columns ``features``. Row ``i`` starts at ``offsets[i]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Select the rows at ``row_indices``, in the given order."""
        lengths = np.diff(self.offsets)[row_indices]
        entry_indices = arrays.ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            arrays.lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        products = weights.take(self.features, axis=0) * self.values[:, None]
        return arrays.segment_sums(products, self.offsets)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, rows: SparseRows, labels: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit a (features, classes) weight matrix in ``epochs`` passes, shuffled with a fixed seed."""
        z = np.zeros(shape, np.float32)
        squared_grad_sums = np.zeros(shape, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for row in rng.permutation(len(rows)):
                row_slice = slice(rows.offsets[row], rows.offsets[row + 1])
                features = rows.features[row_slice]
                values = rows.values[row_slice]
                prev_z = z.take(features, axis=0)
                prev_sums = squared_grad_sums.take(features, axis=0)
                weights = self._weights(prev_z, prev_sums)
                errors = arrays.softmax(values @ weights)
                errors[labels[row]] -= 1
                gradient = np.outer(values, errors)
                squared_grad_sums[features] = new_sums = prev_sums + gradient**2
                sigma = (np.sqrt(new_sums) - np.sqrt(prev_sums)) / self.alpha
                z[features] = prev_z + gradient - sigma * weights
        return self._weights(z, squared_grad_sums)

    def _weights(self, z: np.ndarray, squared_grad_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_grad_sums)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the softmax temperature that minimizes cross-entropy on held-out ``logits``.

    As in Platt scaling, targets are smoothed to allow for one unseen error. Otherwise a perfectly
    classified set would drive the temperature to zero. Returns 1 if there are no rows or fewer
    than two classes.
    """
    num_rows, num_classes = logits.shape
    if not num_rows or num_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_rows + 2) / (num_classes - 1))
    targets[np.arange(num_rows), labels] = (num_rows + 1) / (num_rows + 2)

    def loss(temperature: float) -> float:
        scaled = logits.astype(np.float64) / temperature
        return (
            targets * (np.logaddexp.reduce(scaled, axis=1, keepdims=True) - scaled)
        ).sum()

    return float(min(np.geomspace(0.02, 50, 201), key=loss))
