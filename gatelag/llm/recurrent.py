"""A bidirectional GRU (Cho et al., 2014) with attention pooling: forward and backward passes.

Inputs have shape (steps, windows, features). Internally, both directions are stacked on a leading axis of size two
and windows are on the last axis, so each time step takes only a few operations on long contiguous rows.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def init_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Initialise each direction's stacked reset, update and candidate weights, and its attention and output heads."""
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "hidden": (2, 3 * n_hidden, n_hidden),
        "heads": (2, 2, n_hidden),
    }
    weights = {
        name: rng.uniform(-1, 1, shape) / np.sqrt(shape[-1])
        for name, shape in shapes.items()
    }
    weights |= {"bias": np.zeros((2, 3 * n_hidden, 1)), "offset": np.zeros(1)}
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _sum_directions(sequence: np.ndarray) -> np.ndarray:
    return sequence[:, 0] + sequence[::-1, 1]


class ForwardPass:
    """A forward pass that computes each window's `logits`. Steps where `mask` is false get zero attention."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        remember: bool = False,
    ):
        self._weights = weights
        self._inputs = _stack_directions(inputs)
        self._steps = []
        n_hidden = weights["hidden"].shape[-1]
        state = np.zeros((2, n_hidden, inputs.shape[1]), inputs.dtype)
        heads = np.empty((len(inputs), 2, 2, inputs.shape[1]), inputs.dtype)
        for step_input, step_output in zip(self._inputs, heads):
            input_proj = weights["input"] @ step_input.mT + weights["bias"]
            hidden_proj = weights["hidden"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden]
            )
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            candidate_proj = hidden_proj[:, 2 * n_hidden :]
            candidate = np.tanh(input_proj[:, 2 * n_hidden :] + reset * candidate_proj)
            prev_state = state
            state = candidate + update * (state - candidate)
            np.matmul(weights["heads"], state, out=step_output)
            if remember:
                self._steps.append(
                    (prev_state, reset, update, candidate_proj, candidate, state)
                )
        heads = _sum_directions(heads)
        attention_scores = np.where(mask, heads[:, 0], -np.inf)
        self._verdicts = heads[:, 1]
        attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        self._pooled = (self._attention * self._verdicts).sum(axis=0)
        self.logits = self._pooled + weights["offset"]

    def backward(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Compute weight and input gradients by backpropagation through time. Requires `remember=True`."""
        weights = self._weights
        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        gradients["offset"] += d_logits.sum()
        d_step_logits = d_logits * self._attention
        d_heads = _stack_directions(
            np.stack(
                [d_step_logits * (self._verdicts - self._pooled), d_step_logits], axis=1
            )
        )
        d_inputs, d_state = np.empty_like(self._inputs), 0
        for t in reversed(range(len(self._steps))):
            prev_state, reset, update, candidate_proj, candidate, state = self._steps[t]
            d_state = d_state + weights["heads"].mT @ d_heads[t]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * candidate_proj * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_hidden_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            gradients["heads"] += d_heads[t] @ state.mT
            gradients["input"] += d_input_proj @ self._inputs[t]
            gradients["hidden"] += d_hidden_proj @ prev_state.mT
            gradients["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_inputs[t] = d_input_proj.mT @ weights["input"]
            d_state = d_state * update + weights["hidden"].mT @ d_hidden_proj
        return gradients, _sum_directions(d_inputs)


class Adam:
    """Adam optimiser (Kingma and Ba) with default decay rates. Clips the gradient norm to 1 and updates in place."""

    def __init__(self, weights: Weights):
        self._weights, self._count = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._count += 1
        clip_divisor = max(
            1.0,
            float(
                np.sqrt(
                    sum(np.square(gradient).sum() for gradient in gradients.values())
                )
            ),
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient / clip_divisor - first_moment)
            second_moment += 0.001 * (
                np.square(gradient / clip_divisor) - second_moment
            )
            denominator = np.sqrt(second_moment / (1 - 0.999**self._count)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._count) / denominator
            )
