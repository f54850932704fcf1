"""Check the networks' analytic gradients against finite differences."""

from __future__ import annotations

import numpy as np
import pytest

from deedlake.llm.networks.convolutional import ByteNetwork
from deedlake.llm.networks.recurrent import AttentiveGru


def to_double_precision(network):
    network.weights = {
        name: value.astype(float) for name, value in network.weights.items()
    }
    return network


def assert_gradient_matches_numeric(loss_fn, values, gradient, direction):
    values += 1e-6 * direction
    loss_plus = loss_fn()
    values -= 2e-6 * direction
    loss_minus = loss_fn()
    values += 1e-6 * direction
    assert (gradient * direction).sum() == pytest.approx(
        (loss_plus - loss_minus) / 2e-6, rel=1e-4
    )


def test_recurrent_gradients():
    rng = np.random.default_rng(1)
    network = to_double_precision(AttentiveGru(3, 4, rng))
    inputs = rng.normal(size=(6, 5, 3))
    labels = np.array([0, 1, 1, 0, 1])
    token_mask = np.arange(6)[:, None] < [6, 1, 3, 6, 5]

    def compute_loss():
        logits = network.logits(inputs, token_mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients, d_inputs = network.gradients(inputs, token_mask, labels)
    for name, values in network.weights.items():
        assert_gradient_matches_numeric(
            compute_loss, values, gradients[name], rng.normal(size=values.shape)
        )
    assert_gradient_matches_numeric(
        compute_loss, inputs, d_inputs, rng.normal(size=inputs.shape)
    )


def test_padding_does_not_change_logits():
    rng = np.random.default_rng(2)
    network = AttentiveGru(3, 4, rng)
    inputs = rng.normal(size=(7, 1, 3))
    token_mask = np.arange(7)[:, None] < 4
    assert network.logits(inputs, token_mask) == pytest.approx(
        network.logits(inputs[:4], token_mask[:4])
    )


def test_convolutional_gradients():
    rng = np.random.default_rng(3)
    network = to_double_precision(ByteNetwork(3, (1, 2, 4), 3, rng))
    windows = rng.integers(256, size=(5, 12), dtype=np.uint8)
    labels = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    gradients = network.gradients(windows, labels)
    for name, values in network.weights.items():
        is_trainable = values != 0 if name == "filters" else True
        assert_gradient_matches_numeric(
            compute_loss,
            values,
            gradients[name],
            rng.normal(size=values.shape) * is_trainable,
        )
