"""Sparse multinomial logistic regression by FTRL-Proximal (McMahan et al., KDD 2013)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# An example's distinct feature indices and their values.
SparseVector = tuple[np.ndarray, np.ndarray]

_TEMPERATURES = np.geomspace(0.02, 50, 321)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-coordinate learning rates and elastic-net regularization.

    A weight's learning rate is `alpha / (beta + sqrt(sum of squared gradients))`. The weight stays
    exactly 0 until the magnitude of its accumulated gradient exceeds `l1`.
    """

    alpha: float = 0.5
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.05
    epochs: int = 2

    def fit(
        self,
        examples: Sequence[SparseVector],
        labels: Sequence[int],
        num_features: int,
        num_classes: int,
    ) -> np.ndarray:
        """Train on the examples and return weights of shape `(num_features, num_classes)`."""
        z, grad_sq_sum = np.zeros((2, num_features, num_classes))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for example_idx in rng.permutation(len(examples)):
                indices, values = examples[example_idx]
                old_z = z[indices]
                old_sq_sum = grad_sq_sum[indices]
                weights = self._leader(old_z, old_sq_sum)
                errors = softmax(values @ weights)
                errors[labels[example_idx]] -= 1
                gradient = np.outer(values, errors)
                grad_sq_sum[indices] = new_sq_sum = old_sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha
                z[indices] = old_z + gradient - sigma * weights
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus regularization."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2)


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the softmax temperature that minimizes cross-entropy on held-out examples.

    Targets use Laplace smoothing. Otherwise a model that happened to make no errors would be
    calibrated to full confidence. Returns 1 if there are no examples.
    """
    if not len(labels):
        return 1.0
    num_examples, num_classes = logits.shape
    targets = (num_examples * np.eye(num_classes)[labels] + 1) / (
        num_examples + num_classes
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.logaddexp.reduce(scaled, axis=1).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=loss))
