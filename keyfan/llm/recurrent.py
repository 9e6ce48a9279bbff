"""A bidirectional GRU with attention pooling, including backpropagation and an Adam optimizer.

Arrays have shape (step, direction, unit, window), so each gate is one contiguous block across all windows.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": np.zeros(2 * hidden_size),
        "output": rng.normal(0, hidden_size**-0.5, 2 * hidden_size),
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class ForwardPass:
    """A forward pass over ``inputs`` of shape (step, window, dimension). ``logits`` has one value per window."""

    def __init__(self, weights: Weights, inputs: np.ndarray):
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        n_steps, n_windows, _ = inputs.shape
        hidden_size = weights["state"].shape[-1]
        self._states = np.zeros((n_steps + 1, 2, hidden_size, n_windows), inputs.dtype)
        self._gates = []
        for step in range(n_steps):
            state = self._states[step]
            input_proj = weights["input"] @ self._inputs[step].mT + weights["gate_bias"]
            hidden_proj = weights["state"] @ state
            gates = sigmoid(input_proj[:, hidden_size:] + hidden_proj[:, hidden_size:])
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            candidate = np.tanh(
                input_proj[:, :hidden_size] + reset * hidden_proj[:, :hidden_size]
            )
            self._states[step + 1] = candidate + update * (state - candidate)
            self._gates.append((candidate, update, reset, hidden_proj[:, :hidden_size]))

        self._both = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = weights["attention"] @ self._both
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._attention = exp_scores / exp_scores.sum(axis=0)
        self._pooled = np.einsum("sw,suw->uw", self._attention, self._both)
        self.logits = weights["output"] @ self._pooled + weights["bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient ``d_logits`` through time and return the weight and input gradients."""
        weights = self._weights
        hidden_size = self._states.shape[2]
        d_pooled = np.outer(weights["output"], d_logits)
        d_scores = self._attention * ((self._both - self._pooled) * d_pooled).sum(
            axis=1
        )
        d_concat_states = (
            self._attention[:, None] * d_pooled
            + weights["attention"][:, None] * d_scores[:, None]
        )
        d_states = np.stack(
            [d_concat_states[:, :hidden_size], d_concat_states[::-1, hidden_size:]],
            axis=1,
        )

        d_input_proj, d_hidden_proj = np.empty(
            (2, len(d_states), 2, 3 * hidden_size, len(d_logits)), d_states.dtype
        )
        d_recurrent = 0
        for step, (candidate, update, reset, hidden_proj) in reversed(
            list(enumerate(self._gates))
        ):
            d_state = d_states[step] + d_recurrent
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_update = (
                d_state * (self._states[step] - candidate) * update * (1 - update)
            )
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj[step] = np.concatenate(
                [d_candidate, d_update, d_reset], axis=1
            )
            d_hidden_proj[step] = np.concatenate(
                [d_candidate * reset, d_update, d_reset], axis=1
            )
            d_recurrent = d_state * update + weights["state"].mT @ d_hidden_proj[step]

        gradients = {
            "input": (d_input_proj @ self._inputs).sum(axis=0),
            "state": (d_hidden_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sw,suw->u", d_scores, self._both),
            "output": self._pooled @ d_logits,
            "bias": d_logits.sum(keepdims=True),
        }
        d_inputs = d_input_proj.mT @ weights["input"]
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    _DECAYS = (0.9, 0.999)

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        beta1, beta2 = self._DECAYS
        learning_rate *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += (1 - beta1) * (gradient - first_moment)
            second_moment += (1 - beta2) * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
