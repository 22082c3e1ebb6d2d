"""NumPy forward and backward passes for a bidirectional GRU with attention pooling.

The cell follows Cho et al. (2014) and the pooling follows Yang et al. (2016). Arrays have shape
(step, feature, window), so each time step is one small matrix product over a batch of windows.
"""

from __future__ import annotations

import numpy as np

from salesmart.llm.training import Weights, sigmoid

_DIRECTIONS = slice(None), slice(None, None, -1)


def init_weights(
    input_size: int, hidden_size: int, attention_size: int, rng: np.random.Generator
) -> Weights:
    """Initialise random weights for a bidirectional GRU with ``hidden_size`` units per direction."""

    def sample_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "key": sample_normal(attention_size, 2 * hidden_size),
        "query": sample_normal(attention_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.tensordot(left, right, axes=([0, 2], [0, 2]))


class ForwardPass:
    """A forward pass of the network over a batch of input windows.

    ``mask`` is 1 for words and 0 for padding. Computing gradients requires ``learn=True``.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, mask: np.ndarray, learn: bool
    ) -> None:
        self._weights = weights
        self._inputs = inputs
        self._mask = mask
        self._learn = learn
        num_steps, _, num_windows = inputs.shape
        self._hidden = weights["recurrent"].shape[-1]
        states = np.empty((num_steps, 2, self._hidden, num_windows), inputs.dtype)
        self._traces = [
            self._sweep(direction, states[:, direction]) for direction in range(2)
        ]
        self._states = states.reshape(num_steps, -1, num_windows)

        self._keys = np.tanh(weights["key"] @ self._states)
        scores = np.where(mask > 0, weights["query"] @ self._keys, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        self.attention = attention / attention.sum(axis=0)
        self._votes = weights["output"] @ self._states
        self.logits = (self.attention * self._votes).sum(axis=0) + weights[
            "output_bias"
        ]

    def _sweep(
        self, direction: int, states: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Fill ``states`` for one direction and return the activations cached for backpropagation."""
        names = ("input", "recurrent", "gate_bias")
        w_input, w_recurrent, bias = (self._weights[name][direction] for name in names)
        state = np.zeros_like(states[0])
        cache = []
        gate_size = 2 * self._hidden
        for step in range(len(states))[_DIRECTIONS[direction]]:
            x_proj = w_input @ self._inputs[step] + bias
            h_proj = w_recurrent @ state
            update, reset = sigmoid(x_proj[:gate_size] + h_proj[:gate_size]).reshape(
                2, *state.shape
            )
            candidate = np.tanh(x_proj[gate_size:] + reset * h_proj[gate_size:])
            if self._learn:
                cache.append(
                    (step, state, update, reset, candidate, h_proj[gate_size:])
                )
            states[step] = state = state + update * self._mask[step] * (
                candidate - state
            )
        return cache

    def _sweep_back(
        self, direction: int, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of one direction's input projections and recurrent weights."""
        w_recurrent = self._weights["recurrent"][direction]
        grad_x_proj = np.empty(
            (len(grad_states), len(w_recurrent), grad_states.shape[2]),
            grad_states.dtype,
        )
        grad_recurrent = np.zeros_like(w_recurrent)
        grad_state = 0
        for step, state, update, reset, candidate, h_proj in reversed(
            self._traces[direction]
        ):
            grad_state = grad_state + grad_states[step]
            gated_grad = grad_state * update * self._mask[step]
            grad_candidate = gated_grad * (1 - candidate**2)
            grad_update = gated_grad * (candidate - state) * (1 - update)
            grad_reset = grad_candidate * h_proj * reset * (1 - reset)
            grad_x_proj[step] = np.concatenate(
                [grad_update, grad_reset, grad_candidate]
            )
            grad_h_proj = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset]
            )
            grad_recurrent += grad_h_proj @ state.T
            grad_state = grad_state - gated_grad + w_recurrent.T @ grad_h_proj
        return grad_x_proj, grad_recurrent

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` and return the weight gradients and input gradients."""
        weights = self._weights
        grad_step_logits = grad_logits * self.attention
        grad_scores = grad_step_logits * (
            self._votes - (self.logits - weights["output_bias"])
        )
        grad_keys = (
            weights["query"][:, None] * grad_scores[:, None] * (1 - self._keys**2)
        )
        grad_states = (
            weights["output"][:, None] * grad_step_logits[:, None]
            + weights["key"].T @ grad_keys
        )

        per_direction = enumerate(np.split(grad_states, 2, axis=1))
        grad_x_proj, grad_recurrent = zip(
            *(self._sweep_back(*args) for args in per_direction), strict=True
        )
        gradients = {
            "input": np.stack(
                [_sum_outer_products(grad, self._inputs) for grad in grad_x_proj]
            ),
            "recurrent": np.stack(grad_recurrent),
            "gate_bias": np.stack(
                [grad.sum(axis=(0, 2))[:, None] for grad in grad_x_proj]
            ),
            "key": _sum_outer_products(grad_keys, self._states),
            "query": _sum_outer_products(grad_scores[:, None], self._keys)[0],
            "output": _sum_outer_products(grad_step_logits[:, None], self._states)[0],
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return gradients, sum(
            weights["input"][direction].T @ grad_x_proj[direction]
            for direction in range(2)
        )
