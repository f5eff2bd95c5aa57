"""NumPy implementation of a bidirectional LSTM for binary sequence labelling."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from shadowsift.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

_SEQUENCES_PER_STEP = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02


class BiLstm:
    """Bidirectional LSTM over ragged batches: one row of `inputs` per element, with sequence `offsets`.

    Sequences are packed longest first and both directions are computed together, so no padding is needed.
    """

    def __init__(self, n_inputs: int, n_hidden: int, rng: np.random.Generator) -> None:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=0.1, size=shape).astype(np.float32)

        self.parameters = {
            "input": init_weights(2, n_inputs, 4 * n_hidden),
            "recurrent": init_weights(2, n_hidden, 4 * n_hidden),
            "bias": np.tile(np.repeat(np.float32([0, 1, 0, 0]), n_hidden), (2, 1, 1)),
            "output": init_weights(2, n_hidden, 1),
        }

    def probabilities(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the positive-class probability of each element, given its full sequence."""
        return _ForwardPass(self.parameters, inputs, offsets).probabilities

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the summed log loss with respect to each of `parameters`."""
        return _ForwardPass(self.parameters, inputs, offsets).backward(labels)

    def fit(
        self,
        inputs: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Run `steps` AdamW updates on random mini-batches of sequences, decaying the learning rate to zero."""
        exp_avg = {
            name: np.zeros_like(value) for name, value in self.parameters.items()
        }
        exp_avg_sq = {
            name: np.zeros_like(value) for name, value in self.parameters.items()
        }
        for step in range(1, steps + 1):
            sequence_ids = rng.integers(len(offsets) - 1, size=_SEQUENCES_PER_STEP)
            lengths = offsets[sequence_ids + 1] - offsets[sequence_ids]
            indices = concat_ranges(offsets[sequence_ids], lengths)
            learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / steps)
            for name, gradient in self.gradients(
                inputs[indices], lengths_to_offsets(lengths), labels[indices]
            ).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                update = (
                    exp_avg[name]
                    / (1 - 0.9**step)
                    / (np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-3)
                )
                self.parameters[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * self.parameters[name]
                )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> np.ndarray:
    """Return views of the input gate, forget gate, output gate and candidate cell state."""
    return gates.reshape(*gates.shape[:2], 4, gates.shape[2] // 4).transpose(2, 0, 1, 3)


class _ForwardPass:
    """Forward pass that caches activations for backpropagation. Axes are (direction, time-major element, unit)."""

    def __init__(
        self, parameters: dict[str, np.ndarray], inputs: np.ndarray, offsets: np.ndarray
    ) -> None:
        lengths = np.diff(offsets)
        sequence_ids = offsets_to_row_indices(offsets)
        timesteps = concat_ranges(np.zeros_like(lengths), lengths)
        forward_order = np.lexsort([-lengths[sequence_ids], timesteps])
        self._order = np.stack(
            [forward_order, (offsets[sequence_ids + 1] - 1 - timesteps)[forward_order]]
        )
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(np.bincount(timesteps)).tolist())
        ]
        self._parameters, self._inputs = parameters, inputs[self._order]

        self._gates = self._inputs @ parameters["input"] + parameters["bias"]
        in_gate, forget_gate, out_gate, candidate = _split_gates(self._gates)
        self._hidden, self._squashed, self._old_hidden, self._old_cell = np.zeros(
            (4, *forget_gate.shape), forget_gate.dtype
        )
        hidden, cell = self._old_hidden, self._old_cell
        for step in self._steps:
            hidden = hidden[:, : step.stop - step.start]
            cell = cell[:, : step.stop - step.start]
            self._old_hidden[:, step], self._old_cell[:, step] = hidden, cell
            preactivations = self._gates[:, step] + hidden @ parameters["recurrent"]
            self._gates[:, step] = _sigmoid(preactivations)
            candidate[:, step] = np.tanh(_split_gates(preactivations)[3])
            cell = forget_gate[:, step] * cell + in_gate[:, step] * candidate[:, step]
            self._squashed[:, step] = np.tanh(cell)
            self._hidden[:, step] = hidden = out_gate[:, step] * self._squashed[:, step]
        logits = np.bincount(
            self._order.ravel(),
            (self._hidden @ parameters["output"]).ravel(),
            len(inputs),
        )
        self.probabilities = _sigmoid(logits)

    def backward(self, labels: np.ndarray) -> dict[str, np.ndarray]:
        d_logits = (self.probabilities - labels).astype(self._gates.dtype)[self._order][
            :, :, None
        ]
        d_hidden = d_logits @ self._parameters["output"].mT
        d_cell = np.zeros_like(d_hidden)
        d_gates = self._gates * (1 - self._gates)
        in_gate, forget_gate, out_gate, candidate = _split_gates(self._gates)
        d_in_gate, d_forget_gate, d_out_gate, d_candidate = _split_gates(d_gates)
        for prev_step, step in reversed(list(pairwise([None, *self._steps]))):
            d_cell_total = d_cell[:, step] + d_hidden[:, step] * out_gate[:, step] * (
                1 - self._squashed[:, step] ** 2
            )
            d_in_gate[:, step] *= d_cell_total * candidate[:, step]
            d_forget_gate[:, step] *= d_cell_total * self._old_cell[:, step]
            d_out_gate[:, step] *= d_hidden[:, step] * self._squashed[:, step]
            d_candidate[:, step] = (
                d_cell_total * in_gate[:, step] * (1 - candidate[:, step] ** 2)
            )
            if prev_step:
                prev_active = slice(
                    prev_step.start, prev_step.start + step.stop - step.start
                )
                d_cell[:, prev_active] = d_cell_total * forget_gate[:, step]
                d_hidden[:, prev_active] += (
                    d_gates[:, step] @ self._parameters["recurrent"].mT
                )
        return {
            "input": self._inputs.mT @ d_gates,
            "recurrent": self._old_hidden.mT @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": self._hidden.mT @ d_logits,
        }
