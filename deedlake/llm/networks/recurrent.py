"""A bidirectional GRU (Cho et al., 2014) with attention pooling."""

from __future__ import annotations

import numpy as np

from deedlake.llm.networks.learning import Weights, random_weights, sigmoid, softmax


class AttentiveGru:
    """Binary classifier that outputs one logit per window of input vectors.

    `inputs` has shape (steps, windows, features). `mask` has shape (steps, windows) and is false
    for padding, which is excluded from state updates and attention. Both directions are computed
    together: weights and states have the direction as their first axis.
    """

    def __init__(self, input_size: int, size: int, rng: np.random.Generator):
        self._size = size
        self.weights = {
            "input": random_weights(rng, input_size**-0.5, 2, 3 * size, input_size),
            "recurrent": random_weights(rng, 0.5 * size**-0.5, 2, 3 * size, size),
            "bias": np.zeros((2, 3 * size, 1), np.float32),
            "attention": random_weights(rng, 0.1, 2 * size),
            "output": random_weights(rng, 0.1, 2 * size),
            "output_bias": np.zeros(1, np.float32),
        }

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        attention, step_logits = self._attend(self._read(inputs, mask), mask)
        return (attention * step_logits).sum(axis=0)

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean cross-entropy with respect to the weights and inputs."""
        tape: list[tuple[np.ndarray, ...]] = []
        states = self._read(inputs, mask, tape)
        attention, step_logits = self._attend(states, mask)
        logits = (attention * step_logits).sum(axis=0)
        d_step_logits = attention * (sigmoid(logits) - labels) / len(labels)
        d_scores = d_step_logits * (step_logits - logits)
        d_states = (
            d_step_logits[:, None] * self.weights["output"][:, None]
            + d_scores[:, None] * self.weights["attention"][:, None]
        )
        gradients, d_inputs = self._unwind(tape, d_states)
        gradients["attention"] = np.einsum("tsw,tw->s", states, d_scores)
        gradients["output"] = np.einsum("tsw,tw->s", states, d_step_logits)
        gradients["output_bias"] = d_step_logits.sum().reshape(1)
        return gradients, d_inputs

    def _read(
        self, inputs: np.ndarray, mask: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return the hidden states of both directions, with shape (steps, units, windows)."""
        size, (num_steps, num_windows) = self._size, mask.shape
        states = np.empty((num_steps, 2 * size, num_windows), inputs.dtype)
        state = np.zeros((2, size, num_windows), inputs.dtype)
        step_masks = np.stack([mask, mask[::-1]], axis=1)[:, :, None].astype(
            inputs.dtype
        )
        for step in range(num_steps):
            step_inputs = inputs[[step, -1 - step]]
            x_proj = self.weights["input"] @ step_inputs.swapaxes(1, 2)
            x_proj += self.weights["bias"]
            h_proj = self.weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, size:] + h_proj[:, size:])
            reset = gates[:, :size]
            update = gates[:, size:] * step_masks[step]
            candidate = np.tanh(x_proj[:, :size] + reset * h_proj[:, :size])
            if tape is not None:
                tape.append(
                    (step_inputs, state, h_proj[:, :size], reset, update, candidate)
                )
            state = state + update * (candidate - state)
            states[step, :size], states[-1 - step, size:] = state
        return states

    def _attend(
        self, states: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the attention weight and the unpooled logit for each time step."""
        scores = np.where(mask, self.weights["attention"] @ states, -np.inf)
        return (
            softmax(scores, axis=0),
            self.weights["output"] @ states + self.weights["output_bias"],
        )

    def _unwind(self, tape: list, d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Run backpropagation through time."""
        size = self._size
        gradients = {name: np.zeros_like(param) for name, param in self.weights.items()}
        d_inputs = np.zeros((len(tape), *tape[0][0].shape[1:]), d_states.dtype)
        d_state = np.zeros_like(tape[0][1])
        for step in reversed(range(len(tape))):
            step_inputs, prev_state, h_proj, reset, update, candidate = tape[step]
            d_state += np.stack([d_states[step, :size], d_states[-1 - step, size:]])
            d_candidate = d_state * update * (1 - candidate**2)
            d_reset = d_candidate * h_proj * reset * (1 - reset)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_x_proj = np.concatenate([d_candidate, d_reset, d_update], axis=1)
            d_h_proj = np.concatenate([d_candidate * reset, d_reset, d_update], axis=1)
            gradients["input"] += d_x_proj @ step_inputs
            gradients["bias"] += d_x_proj.sum(axis=2, keepdims=True)
            gradients["recurrent"] += d_h_proj @ prev_state.swapaxes(1, 2)
            d_forward, d_backward = d_x_proj.swapaxes(1, 2) @ self.weights["input"]
            d_inputs[step] += d_forward
            d_inputs[-1 - step] += d_backward
            d_state = (
                d_state * (1 - update)
                + self.weights["recurrent"].swapaxes(1, 2) @ d_h_proj
            )
        return gradients, d_inputs
