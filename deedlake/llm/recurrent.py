"""A bidirectional GRU with attention pooling, including backpropagation.

Internal arrays keep the batch dimension last, so each gate is one contiguous block. Both directions are stacked
on a leading axis of size two and computed together.
"""

from dataclasses import dataclass, field

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


def initial_weights(n_inputs: int, n_hidden: int, rng: np.random.Generator) -> Weights:
    """Create random weights for `n_hidden` units per direction. Gates are stacked as reset, update and candidate."""

    def sample_weights(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "input": sample_weights(2, 3 * n_hidden, n_inputs),
        "state": sample_weights(2, 3 * n_hidden, n_hidden) / 2,
        "gate_bias": np.zeros((2, 3 * n_hidden, 1), np.float32),
        "attention": sample_weights(2 * n_hidden),
        "output": sample_weights(2 * n_hidden),
        "output_bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """Compute `logits` for a batch of sequences indexed as `inputs[step, example, feature]`."""

    def __init__(
        self, weights: Weights, inputs: np.ndarray, for_training: bool = False
    ):
        self._weights, self._gates = weights, []
        seq_len, batch_size, _ = inputs.shape
        n_hidden = weights["state"].shape[-1]
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._states = np.zeros((seq_len + 1, 2, n_hidden, batch_size), inputs.dtype)
        for step in range(seq_len):
            state = self._states[step]
            input_proj = weights["input"] @ self._inputs[step].mT + weights["gate_bias"]
            state_proj = weights["state"] @ state
            gates = sigmoid(input_proj[:, :-n_hidden] + state_proj[:, :-n_hidden])
            reset = gates[:, :n_hidden]
            update = gates[:, n_hidden:]
            candidate = np.tanh(
                input_proj[:, -n_hidden:] + reset * state_proj[:, -n_hidden:]
            )
            np.add(candidate, update * (state - candidate), out=self._states[step + 1])
            if for_training:
                self._gates.append(
                    (reset, update, candidate, state_proj[:, -n_hidden:])
                )

        self._outputs = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        attn_scores = weights["attention"] @ self._outputs
        attention = np.exp(attn_scores - attn_scores.max(axis=0))
        self._attention = attention / attention.sum(axis=0)
        # The output layer is linear, so applying it before pooling is equivalent and leaves fewer values to pool.
        self._votes = weights["output"] @ self._outputs
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient with respect to the logits, returning the weight and input gradients."""
        weights = self._weights
        n_hidden = self._states.shape[2]
        d_step_logits = self._attention * d_logits
        d_attn_scores = d_step_logits * (self._votes - self._pooled)
        d_outputs = d_step_logits[:, None] * weights["output"][:, None]
        d_outputs += d_attn_scores[:, None] * weights["attention"][:, None]
        d_upstream = np.stack(
            [d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1
        )

        d_input_proj = np.empty(
            (len(d_upstream), 2, 3 * n_hidden, len(d_logits)), d_upstream.dtype
        )
        d_state_proj = np.empty_like(d_input_proj)
        d_state = 0
        for step in reversed(range(len(d_upstream))):
            reset, update, candidate, state_proj = self._gates[step]
            d_state = d_state + d_upstream[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * state_proj * reset * (1 - reset)
            d_update = (
                d_state * (self._states[step] - candidate) * update * (1 - update)
            )
            np.concatenate(
                [d_reset, d_update, d_candidate], axis=1, out=d_input_proj[step]
            )
            np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1, out=d_state_proj[step]
            )
            d_state = d_state * update + weights["state"].mT @ d_state_proj[step]

        d_weights = {
            "input": (d_input_proj @ self._inputs).sum(axis=0),
            "state": (d_state_proj @ self._states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
            "attention": np.einsum("sue,se->u", self._outputs, d_attn_scores),
            "output": np.einsum("sue,se->u", self._outputs, d_step_logits),
            "output_bias": d_logits.sum(keepdims=True),
        }
        d_inputs = d_input_proj.mT @ weights["input"]
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]


@dataclass
class Adam:
    """The Adam optimiser (Kingma and Ba) with the default decay rates."""

    steps: int = 0
    moments: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def step(self, weights: Weights, gradients: Weights, learning_rate: float) -> None:
        """Update the weights in place."""
        self.steps += 1
        for name, gradient in gradients.items():
            m, v = self.moments.get(name, (0, 0))
            m, v = self.moments[name] = (
                0.9 * m + 0.1 * gradient,
                0.999 * v + 0.001 * gradient**2,
            )
            denominator = np.sqrt(v / (1 - 0.999**self.steps)) + 1e-8
            weights[name] -= learning_rate * m / (1 - 0.9**self.steps) / denominator
