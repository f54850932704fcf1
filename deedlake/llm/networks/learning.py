"""Shared neural network utilities: weight initialisation, activations and the optimiser."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return scale * rng.standard_normal(shape, np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


def softmax(values: np.ndarray, axis: int) -> np.ndarray:
    exp_values = np.exp(values - values.max(axis, keepdims=True))
    return exp_values / exp_values.sum(axis, keepdims=True)


def sum_by_row(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum the vectors in `values` by row index, giving the gradient of an embedding lookup."""
    columns = values.reshape(-1, values.shape[-1]).T
    sums = [np.bincount(row_indices.ravel(), column, num_rows) for column in columns]
    return np.stack(sums, axis=1).astype(values.dtype)


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019). Updates in place."""

    def __init__(self, weights: Weights, weight_decay: float = 0.01):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._means = {name: np.zeros_like(param) for name, param in weights.items()}
        self._squares = {name: np.zeros_like(param) for name, param in weights.items()}

    def step(self, gradients: Weights, lr: float) -> None:
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, param in self._weights.items():
            mean = self._means[name]
            mean_sq = self._squares[name]
            mean += 0.1 * (gradients[name] - mean)
            mean_sq += 0.01 * (gradients[name] ** 2 - mean_sq)
            param -= lr * (
                bias_correction * mean / (np.sqrt(mean_sq) + 1e-6) + self._decay * param
            )
