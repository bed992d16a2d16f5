"""A bidirectional GRU with attention pooling that outputs one logit per sequence, with backpropagation and Adam.

Inputs have shape (steps, sequences, features). The mask has shape (steps, sequences) and is false at padded positions.
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for ``hidden_size`` units per direction. Gate order is reset, update, candidate."""

    def init_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape)

    weights = {
        "keys": init_normal(2 * hidden_size, hidden_size),
        "query": init_normal(hidden_size, 1),
        "output": init_normal(2 * hidden_size, 1),
    }
    weights["output_bias"] = np.zeros(1)
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = init_normal(3, input_size, hidden_size)
        weights[f"{direction}_state"] = init_normal(3, hidden_size, hidden_size)
        weights[f"{direction}_bias"] = np.zeros((3, 1, hidden_size))
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _gru(
    weights: Weights,
    direction: str,
    inputs: np.ndarray,
    mask: np.ndarray,
    training: bool,
) -> tuple[np.ndarray, Callable]:
    """Return the hidden state after each step and a function that backpropagates to the weights and inputs."""
    input_weights, state_weights, bias = (
        weights[f"{direction}_{suffix}"] for suffix in ("input", "state", "bias")
    )
    states = np.zeros((len(inputs) + 1, inputs.shape[1], bias.shape[-1]), inputs.dtype)
    # NumPy broadcasting is slow along such a short axis, so expand these once before the loop.
    bias = bias.repeat(mask.shape[1], axis=1)
    state_mask = mask[..., None].astype(inputs.dtype).repeat(bias.shape[-1], axis=2)
    activations = []
    for step, state in enumerate(states[:-1]):
        input_proj = inputs[step] @ input_weights + bias
        state_proj = state @ state_weights
        reset, update = sigmoid(input_proj[:2] + state_proj[:2])
        candidate = np.tanh(input_proj[2] + reset * state_proj[2])
        states[step + 1] = state + state_mask[step] * update * (candidate - state)
        if training:
            activations.append((reset, update, candidate, state_proj[2]))

    def backward(d_states: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_input_proj, d_state_proj = np.empty((2, 3, *d_states.shape), inputs.dtype)
        d_state = np.zeros_like(states[0])
        for step, (reset, update, candidate, candidate_state_proj) in reversed(
            list(enumerate(activations))
        ):
            d_state = d_state + d_states[step]
            d_gated = d_state * state_mask[step] * update
            d_candidate = d_gated * (1 - candidate**2)
            d_update = d_gated * (candidate - states[step]) * (1 - update)
            d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
            d_input_proj[:, step] = d_reset, d_update, d_candidate
            d_state_proj[:, step] = d_reset, d_update, d_candidate * reset
            d_state = (
                d_state
                - d_gated
                + (d_state_proj[:, step] @ state_weights.mT).sum(axis=0)
            )
        d_input_proj, d_state_proj = (
            values.reshape(3, mask.size, -1) for values in (d_input_proj, d_state_proj)
        )
        gradients = {
            f"{direction}_input": inputs.reshape(mask.size, -1).T @ d_input_proj,
            f"{direction}_state": states[:-1].reshape(mask.size, -1).T @ d_state_proj,
            f"{direction}_bias": d_input_proj.sum(axis=1, keepdims=True),
        }
        return gradients, (d_input_proj @ input_weights.mT).sum(axis=0).reshape(
            inputs.shape
        )

    return states[1:], backward


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, training: bool
) -> tuple[np.ndarray, Callable]:
    """Return per-sequence logits and a backward function for weight and input gradients (valid if ``training``)."""
    gru_outputs = {
        name: _gru(weights, name, inputs[order], mask[order], training)
        for name, order in _DIRECTIONS.items()
    }
    states = np.concatenate(
        [gru_outputs[name][0][order] for name, order in _DIRECTIONS.items()], axis=-1
    )
    keys = np.tanh(states @ weights["keys"])
    scores = np.where(mask, (keys @ weights["query"])[..., 0], -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", attention, states)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = d_logits[:, None] * weights["output"].T
        d_scores = attention * np.einsum("tbh,bh->tb", states - pooled, d_pooled)
        d_keys = d_scores[..., None] * weights["query"].T * (1 - keys**2)
        d_states = attention[..., None] * d_pooled + d_keys @ weights["keys"].T
        gradients = {
            "keys": states.reshape(mask.size, -1).T @ d_keys.reshape(mask.size, -1),
            "query": keys.reshape(mask.size, -1).T @ d_scores.reshape(-1, 1),
            "output": pooled.T @ d_logits[:, None],
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = np.zeros_like(inputs)
        for (name, order), d_gru_states in zip(
            _DIRECTIONS.items(), np.split(d_states, 2, axis=-1)
        ):
            gru_gradients, d_gru_inputs = gru_outputs[name][1](d_gru_states[order])
            gradients |= gru_gradients
            d_inputs += d_gru_inputs[order]
        return gradients, d_inputs

    return (pooled @ weights["output"])[:, 0] + weights["output_bias"], backward


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with default hyperparameters. Updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step using ``gradients``."""
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
