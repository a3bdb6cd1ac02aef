"""A small bidirectional LSTM for sequence labelling, based on Graves and Schmidhuber (2005).

Sequences are concatenated into one matrix and processed as a packed batch, longest first, so no padding is needed.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from parcelreach.kernels.arrays import expand_ranges, lengths_to_offsets

_BATCH_SIZE = 24
_WEIGHT_DECAY = 0.02


class BiLstm:
    """A ReLU input projection, forward and backward LSTMs, and a logistic output layer over all three."""

    def __init__(
        self, features: int, embedding: int = 48, hidden: int = 24, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        shapes = {
            "project": (features, embedding),
            "input": (2, embedding, 4 * hidden),
            "recur": (2, hidden, 4 * hidden),
            "output": (embedding + 2 * hidden, 1),
        }
        weights = {
            name: rng.normal(0, shape[-2] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        # Gate order is input, forget, output, candidate. The forget gate bias is initialized to 1.
        gate_bias = np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], hidden), (2, 1, 1))
        weights |= {
            "project_bias": np.zeros(embedding),
            "gate_bias": gate_bias,
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def log_odds(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log-odds of label 1 for each item, conditioned on its entire sequence."""
        return self._forward(inputs, lengths)[0]

    def flat_weights(self) -> np.ndarray:
        """Return all weights flattened into one vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def load(self, flat_weights: np.ndarray) -> None:
        """Load weights in place from a vector produced by ``flat_weights``."""
        bounds = pairwise(
            lengths_to_offsets([values.size for values in self.weights.values()])
        )
        for values, (start, end) in zip(self.weights.values(), bounds):
            values[:] = flat_weights[start:end].reshape(values.shape)

    def fit(
        self,
        sequences: Sequence[np.ndarray],
        labels: Sequence[np.ndarray],
        learning_rates: np.ndarray,
    ) -> None:
        """Run one Adam step on a random mini-batch per learning rate. Items labelled NaN only provide context."""
        rng = np.random.default_rng(0)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in self.weights.items()}
            for _ in range(2)
        )
        for step, lr in enumerate(learning_rates.tolist(), 1):
            indices = rng.integers(len(sequences), size=_BATCH_SIZE)
            inputs = np.vstack([sequences[i] for i in indices])
            targets = np.concatenate([labels[i] for i in indices])
            gradients = self.gradients(
                inputs, np.array([len(labels[i]) for i in indices]), targets
            )
            for name, gradient in gradients.items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-5)
                )
                self.weights[name] -= lr * (update + _WEIGHT_DECAY * self.weights[name])

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
        w = self.weights
        logits, (order, steps, embedded, gates, cells, states, combined) = (
            self._forward(inputs, lengths)
        )
        d_logits = np.nan_to_num(_sigmoid(logits) - labels).astype(inputs.dtype)[
            :, None
        ] / len(inputs)
        embed_dim = embedded.shape[1]
        hidden_dim = states.shape[2]
        d_embedded, *d_outputs = np.split(
            d_logits @ w["output"].T, [embed_dim, embed_dim + hidden_dim], axis=1
        )
        d_states = np.stack(
            [d_output[indices] for d_output, indices in zip(d_outputs, order)]
        )
        d_gates = np.zeros_like(gates)
        d_cells = np.zeros_like(cells)
        d_recur = np.zeros_like(w["recur"])
        for curr, prev in reversed(steps):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[:, curr]
            )
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
                d_gates[:, curr]
            )
            cell_tanh = np.tanh(cells[:, curr])
            d_cell = d_cells[:, curr] + d_states[:, curr] * output_gate * (
                1 - cell_tanh**2
            )
            d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
            d_output_gate[:] = (
                d_states[:, curr] * cell_tanh * output_gate * (1 - output_gate)
            )
            d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
            if prev:
                d_forget_gate[:] = (
                    d_cell * cells[:, prev] * forget_gate * (1 - forget_gate)
                )
                d_cells[:, prev] = d_cell * forget_gate
                d_states[:, prev] += d_gates[:, curr] @ w["recur"].mT
                d_recur += states[:, prev].mT @ d_gates[:, curr]
        for indices, d_input in zip(order, d_gates @ w["input"].mT):
            d_embedded[indices] += d_input
        d_embedded *= embedded > 0
        return {
            "project": inputs.T @ d_embedded,
            "project_bias": d_embedded.sum(axis=0),
            "input": embedded[order].mT @ d_gates,
            "recur": d_recur,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": combined.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _forward(
        self, inputs: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        w = self.weights
        order, steps = _build_step_schedule(lengths)
        hidden_dim = w["recur"].shape[1]
        embedded = np.maximum(inputs @ w["project"] + w["project_bias"], 0)
        gates = embedded[order] @ w["input"] + w["gate_bias"]
        cells, states = np.zeros((2, 2, len(inputs), hidden_dim), gates.dtype)
        for curr, prev in steps:
            preactivation = (
                gates[:, curr] + states[:, prev] @ w["recur"]
                if prev
                else gates[:, curr]
            )
            gates[:, curr, :-hidden_dim] = _sigmoid(preactivation[..., :-hidden_dim])
            gates[:, curr, -hidden_dim:] = np.tanh(preactivation[..., -hidden_dim:])
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                gates[:, curr]
            )
            cells[:, curr] = (
                input_gate * candidate + forget_gate * cells[:, prev]
                if prev
                else input_gate * candidate
            )
            states[:, curr] = output_gate * np.tanh(cells[:, curr])
        combined = np.hstack(
            [
                embedded,
                *(state[np.argsort(indices)] for state, indices in zip(states, order)),
            ]
        )
        return (combined @ w["output"] + w["output_bias"])[:, 0], (
            order,
            steps,
            embedded,
            gates,
            cells,
            states,
            combined,
        )


def _build_step_schedule(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Return the packed item order for each direction and the (current, previous) slices for each time step."""
    longest_first = np.argsort(-lengths, stable=True)
    starts = lengths_to_offsets(lengths)[longest_first]
    lengths = lengths[longest_first]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    time_idx, seq_idx = expand_ranges(np.zeros_like(batch_sizes), batch_sizes)
    order = starts[seq_idx] + np.stack([time_idx, lengths[seq_idx] - 1 - time_idx])
    slices = [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(batch_sizes).tolist())
    ]
    prev_slices = [
        slice(prev.start, prev.start + curr.stop - curr.start)
        for prev, curr in pairwise(slices)
    ]
    return order, list(zip(slices, [None, *prev_slices]))


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_dim = gates.shape[-1] // 4
    return [gates[..., i * hidden_dim : (i + 1) * hidden_dim] for i in range(4)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
