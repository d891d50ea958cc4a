"""A NumPy bidirectional LSTM that outputs one logit per sequence element.

Sequences are packed without padding: step `t` holds element `t` of every sequence that is long enough, longest first.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from playlake.llm import arrays


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the packed row order for the forward and backward directions, and the slice for each time step."""
    bounds = np.r_[0, np.cumsum(lengths)]
    seq_idx = arrays.owners(bounds)
    step = np.arange(bounds[-1]) - bounds[seq_idx]
    forward = np.lexsort((seq_idx, -lengths[seq_idx], step))
    backward = (bounds[seq_idx + 1] - 1 - step)[forward]
    ends = np.cumsum(np.bincount(step)).tolist()
    return np.array([forward, backward]), list(map(slice, [0, *ends], ends))


@dataclass
class BiLstm:
    """Bidirectional LSTM with a linear output layer.

    Every array except `bias` has a leading direction axis. The gate order is input, forget, output, candidate.
    """

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_bias: np.ndarray
    output_weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_inputs: int, n_hidden: int, rng: np.random.Generator) -> "BiLstm":
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        gate_bias = np.zeros((2, 1, 4 * n_hidden), np.float32)
        weights = normal(0.1, 2, n_inputs, 4 * n_hidden), normal(
            0.1, 2, n_hidden, 4 * n_hidden
        )
        return cls(
            *weights, gate_bias, normal(0.3, 2, n_hidden, 1), np.zeros(1, np.float32)
        )

    def logits(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of `features`, which holds concatenated sequences of the given `lengths`."""
        return self._forward(features, *_pack_sequences(lengths))[0]

    def _forward(
        self, features: np.ndarray, orders: np.ndarray, steps: list[slice]
    ) -> tuple:
        dim = self.state_weights.shape[1]
        projections = [
            (features @ weights)[order]
            for weights, order in zip(self.input_weights, orders)
        ]
        gates = np.stack(projections) + self.gate_bias
        cells, states = (
            np.zeros((2, len(features), dim), gates.dtype) for _ in range(2)
        )
        cell = state = np.zeros((2, steps[0].stop if steps else 0, dim), gates.dtype)
        for step in steps:
            n, g_t = step.stop - step.start, gates[:, step]
            g_t += state[:, :n] @ self.state_weights
            g_t[..., : 3 * dim], g_t[..., 3 * dim :] = _sigmoid(
                g_t[..., : 3 * dim]
            ), np.tanh(g_t[..., 3 * dim :])
            cells[:, step] = cell = (
                g_t[..., dim : 2 * dim] * cell[:, :n]
                + g_t[..., :dim] * g_t[..., 3 * dim :]
            )
            states[:, step] = state = g_t[..., 2 * dim : 3 * dim] * np.tanh(cell)
        logits = np.repeat(self.bias, len(features))
        for order, direction_logits in zip(orders, states @ self.output_weights):
            logits[order] += direction_logits[:, 0]
        return logits, gates, cells, states

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in field order, using backpropagation through time."""
        orders, steps = _pack_sequences(lengths)
        logits, gates, cells, states = self._forward(features, orders, steps)
        d_logits = ((_sigmoid(logits) - labels) / len(features)).astype(gates.dtype)[
            orders
        ][..., None]
        d_states = d_logits @ self.output_weights.transpose(0, 2, 1)
        d_cells = np.zeros_like(cells)
        d_gates = np.zeros_like(gates)
        d_state_weights = np.zeros_like(self.state_weights)
        for step, prev_step in reversed(list(zip(steps, [None, *steps]))):
            input_gate, forget_gate, output_gate, candidate = np.split(
                gates[:, step], 4, axis=2
            )
            prev_rows = prev_step and slice(
                prev_step.start, prev_step.start + step.stop - step.start
            )
            tanh_cell = np.tanh(cells[:, step])
            d_cell = d_cells[:, step] + d_states[:, step] * output_gate * (
                1 - tanh_cell**2
            )
            gate_grads = [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell
                * (cells[:, prev_rows] if prev_rows else 0)
                * forget_gate
                * (1 - forget_gate),
                d_states[:, step] * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            d_gates[:, step] = d_step_gates = np.concatenate(gate_grads, axis=2)
            if prev_rows:
                d_cells[:, prev_rows] = d_cell * forget_gate
                d_states[:, prev_rows] += d_step_gates @ self.state_weights.transpose(
                    0, 2, 1
                )
                d_state_weights += (
                    states[:, prev_rows].transpose(0, 2, 1) @ d_step_gates
                )
        return [
            features[orders].transpose(0, 2, 1) @ d_gates,
            d_state_weights,
            d_gates.sum(axis=1, keepdims=True),
            states.transpose(0, 2, 1) @ d_logits,
            d_logits[0].sum(axis=0),
        ]


def train(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    n_hidden: int,
    n_epochs: int,
    seed: int,
    batch_size: int = 32,
) -> BiLstm:
    """Train on non-empty (features, labels) sequences using Adam, with the learning rate decaying linearly to zero."""
    rng = np.random.default_rng(seed)
    model = BiLstm.random(examples[0][0].shape[1], n_hidden, rng)
    parameters = list(vars(model).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(n_epochs)])
    batches = np.array_split(order, -(-len(order) // batch_size))
    for step, batch in enumerate(batches, 1):
        features, labels = zip(*(examples[i] for i in batch))
        gradients = model.gradients(
            np.concatenate(features),
            np.array([*map(len, features)]),
            np.concatenate(labels),
        )
        learning_rate = (
            0.03
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return model
