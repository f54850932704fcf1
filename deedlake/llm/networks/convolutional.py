"""Byte-level CNN classifier with multiple filter widths, max pooling and softmax (Kim, 2014)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from deedlake.llm.networks.learning import Weights, random_weights, softmax, sum_by_row

_EMBEDDING_SIZE = 8


class ByteNetwork:
    """CNN that classifies a batch of windows, given as a byte matrix with one row per window.

    All filters are zero-padded to the maximum width and stored in one matrix, so a single matrix
    multiplication applies them all.
    """

    def __init__(
        self,
        num_classes: int,
        widths: Sequence[int],
        filters_per_width: int,
        rng: np.random.Generator,
    ):
        self.reach = max(widths)
        tap_positions = np.arange(self.reach).repeat(_EMBEDDING_SIZE)
        self._is_tap = tap_positions[:, None] < np.repeat(widths, filters_per_width)
        num_filters = self._is_tap.shape[1]
        self.weights = {
            "embedding": random_weights(rng, 0.5, 256, _EMBEDDING_SIZE),
            "filters": random_weights(rng, 0.2, *self._is_tap.shape) * self._is_tap,
            "filter_bias": np.zeros(num_filters, np.float32),
            "output": random_weights(rng, 0.05, num_filters, num_classes),
            "output_bias": np.zeros(num_classes, np.float32),
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss against `labels`."""
        patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        features, d_logits = self._classify(feature_maps.max(axis=0))
        rows = np.arange(len(windows))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.weights["output"].T) * (features > 0)

        # Max pooling propagates the gradient only to each filter's argmax patch.
        patch_bytes = windows[
            rows[:, None, None], max_positions[..., None] + np.arange(self.reach)
        ]
        d_patches = d_pooled[..., None] * self.weights["filters"].T
        d_filters = np.einsum(
            "wft,wf->tf", patches[max_positions, rows[:, None]], d_pooled
        )
        return {
            "embedding": sum_by_row(
                patch_bytes, d_patches.reshape(-1, _EMBEDDING_SIZE), 256
            ),
            "filters": d_filters * self._is_tap,
            "filter_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded patches and the feature maps, both indexed by (position, window)."""
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = sliding_window_view(embedded, len(self._is_tap), axis=1)[
            :, ::_EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(patches.swapaxes(0, 1))
        feature_maps = patches.reshape(-1, len(self._is_tap)) @ self.weights["filters"]
        return patches, feature_maps.reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        logits = features @ self.weights["output"] + self.weights["output_bias"]
        return features, softmax(logits, axis=1)
