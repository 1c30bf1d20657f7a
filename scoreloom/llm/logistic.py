"""In-memory logistic regression on a bounded sample. Training takes seconds and avoids a Spark job per iteration."""

from typing import NamedTuple

import numpy as np

MAX_NEWTON_STEPS, MAX_INNER_STEPS = 50, 40
GRADIENT_TOLERANCE = 1e-3


class SparseRows(NamedTuple):
    """A sparse matrix in COO format: the ``row``, ``column`` and ``value`` of each nonzero entry, plus ``shape``."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def with_column(self, values: np.ndarray) -> "SparseRows":
        """Return a copy of the matrix with ``values`` appended as the last column."""
        num_rows, num_cols = self.shape
        new_entries = (np.arange(num_rows), np.full(num_rows, num_cols), values)
        return SparseRows(
            *map(np.append, self[:3], new_entries), (num_rows, num_cols + 1)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product ``X @ weights``."""
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the transposed matrix-vector product ``X.T @ weights``."""
        return np.bincount(self.column, self.value * weights[self.row], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + np.tanh(logits / 2) / 2


def fit_logistic(
    x: SparseRows, labels: np.ndarray, mask: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an L2-regularised model on the rows selected by ``mask``, and return its intercept and weights.

    Minimises the log loss plus ``penalty / 2 * |weights| ** 2``. If either class is missing, the weights are 0 and the
    intercept is the smoothed log odds of label 1.
    """
    positives = labels[mask].sum()
    negatives = (1 - labels[mask]).sum()
    coefs = np.append(np.zeros(x.shape[1]), np.log((positives + 0.5) / (negatives + 1)))
    x, penalties = x.with_column(np.ones(len(labels))), np.append(
        np.full(x.shape[1], penalty), 0.0
    )

    def loss(candidate: np.ndarray) -> float:
        logits = x.times(candidate)
        return (
            mask @ (np.logaddexp(0, logits) - labels * logits)
            + penalties @ candidate**2 / 2
        )

    for _ in range(MAX_NEWTON_STEPS if positives and negatives else 0):
        probs = sigmoid(x.times(coefs))
        gradient = x.transposed_times(mask * (probs - labels)) + penalties * coefs
        if np.abs(gradient).max() < GRADIENT_TOLERANCE:
            break
        step = _newton_step(x, mask * probs * (1 - probs), penalties, gradient)
        current_loss = loss(coefs)
        while loss(coefs - step) > current_loss:
            step /= 2
        coefs = coefs - step
    return float(coefs[-1]), coefs[:-1]


def _newton_step(
    x: SparseRows, curvatures: np.ndarray, penalties: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Approximate the Newton step with the conjugate gradient method, without forming the Hessian."""
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient
    for _ in range(MAX_INNER_STEPS):
        if (residual_norm_sq := residual @ residual) <= 0.01 * (gradient @ gradient):
            break
        hessian_product = (
            x.transposed_times(curvatures * x.times(direction))
            + (penalties + 1e-9) * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
