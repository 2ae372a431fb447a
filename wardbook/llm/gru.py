"""A NumPy bidirectional GRU for per-byte classification.

Input is a byte matrix of shape (time, sequence). Bidirectional arrays have shape
(direction, unit, sequence), so each time step takes only a few contiguous operations.

The activation is softsign, x / (1 + |x|), and gates use softsign rescaled to (0, 1). On some
processors, tanh and sigmoid would account for nearly half of the runtime.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Pads sequences to a common length. It leaves the hidden state unchanged and is not labelled.
PADDING_TOKEN = 256


class Network(NamedTuple):
    """GRU weights, or their gradients. Gates are stacked in the order update, reset, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, hidden_size: int, num_classes: int, rng: np.random.Generator
    ) -> "Network":
        """Create a network with randomly initialized weights."""
        inputs = rng.normal(0, 0.1, (2, PADDING_TOKEN + 1, 3 * hidden_size))
        inputs[:, :, :hidden_size] += 1
        # Saturate the update gate on padding: it rounds to exactly 1, so it also gets no gradient.
        inputs[:, PADDING_TOKEN, :hidden_size] = 2**25
        recurrent = rng.normal(0, hidden_size**-0.5, (2, 3 * hidden_size, hidden_size))
        outputs = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        weights = inputs, recurrent, outputs, np.zeros((num_classes, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, sequences: np.ndarray) -> np.ndarray:
        """Return the class probabilities at each position, with shape (time, class, sequence).

        Probabilities are 0 at padding positions.
        """
        return self._label(sequences, (step.state for step in self._run(sequences)))

    def gradients(self, sequences: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean per-position cross-entropy by backpropagation through time.

        Each sequence's label is the target for all of its positions.
        """
        steps = list(self._run(sequences))
        valid_mask = sequences != PADDING_TOKEN
        d_logits = self._label(sequences, (step.state for step in steps))
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= valid_mask.sum()
        d_logits = _stack_bidirectional(d_logits)

        d_outputs = self.outputs.transpose(0, 2, 1) @ d_logits
        recurrent_t = self.recurrent.transpose(0, 2, 1)
        d_input_proj, d_hidden_proj, d_carry = [], [], 0
        for step, d_output in zip(reversed(steps), d_outputs[::-1]):
            d_state = d_carry + d_output
            d_candidate = (
                d_state * (1 - step.update) * _softsign_derivative(step.candidate)
            )
            d_update = (
                d_state
                * (step.before - step.candidate)
                * _softsign_derivative(2 * step.update - 1)
                / 2
            )
            d_reset = (
                d_candidate
                * step.recalled
                * _softsign_derivative(2 * step.reset - 1)
                / 2
            )
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_proj.append(
                np.concatenate([d_update, d_reset, d_candidate * step.reset], axis=1)
            )
            d_carry = d_state * step.update + recurrent_t @ d_hidden_proj[-1]

        def sum_outer_products(left: np.ndarray, right: list[np.ndarray]) -> np.ndarray:
            return (left @ np.stack(right).swapaxes(2, 3)).sum(axis=0)

        unique_tokens, inverse = np.unique(
            _stack_bidirectional(sequences), return_inverse=True
        )
        one_hot = np.eye(len(unique_tokens), dtype=d_logits.dtype)[inverse]
        d_embeddings = np.zeros_like(self.inputs)
        d_embeddings[:, unique_tokens] = (
            (np.stack(d_input_proj[::-1]) @ one_hot).sum(axis=0).swapaxes(1, 2)
        )
        return Network(
            d_embeddings,
            sum_outer_products(
                np.stack(d_hidden_proj[::-1]), [step.before for step in steps]
            ),
            sum_outer_products(d_logits, [step.state for step in steps]),
            d_logits[:, 0].sum(axis=(0, 2))[:, None],
        )

    def _run(self, sequences: np.ndarray) -> Iterator["_Step"]:
        """Run the forward pass in both directions at once, yielding each step's activations."""
        hidden_size = self.recurrent.shape[2]
        embeddings = self.inputs.reshape(-1, 3 * hidden_size)
        state = np.zeros((2, hidden_size, sequences.shape[1]), self.inputs.dtype)
        for indices in _stack_bidirectional(sequences) + np.array(
            [[0], [PADDING_TOKEN + 1]]
        ):
            input_proj = embeddings.take(indices, axis=0).swapaxes(1, 2)
            hidden_proj = self.recurrent @ state
            gates = hidden_proj[:, : 2 * hidden_size]
            gates += input_proj[:, : 2 * hidden_size]
            gates = _softsign(gates)
            gates += 1
            gates *= 0.5
            update = gates[:, :hidden_size]
            reset = gates[:, hidden_size:]
            hidden_proj = hidden_proj[:, 2 * hidden_size :]
            candidate = reset * hidden_proj
            candidate += input_proj[:, 2 * hidden_size :]
            candidate = _softsign(candidate)
            prev_state, state = state, state - candidate
            state *= update
            state += candidate
            yield _Step(prev_state, update, reset, hidden_proj, candidate, state)

    def _label(self, sequences: np.ndarray, states: Iterator[np.ndarray]) -> np.ndarray:
        direction_logits = np.stack([self.outputs @ state for state in states])
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores *= (sequences != PADDING_TOKEN)[:, None] / scores.sum(
            axis=1, keepdims=True
        )
        return scores


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def descend(
    initial: Network,
    sequences: np.ndarray,
    labels: np.ndarray,
    learning_rates: np.ndarray,
    batch_size: int,
) -> Network:
    """Return a copy of `initial` trained with one Adam step per entry of `learning_rates`.

    Batches cycle through the sequences in order. `batch_size` is increased if needed so that every
    sequence is used at least once.
    """
    network = Network(*(weights.copy() for weights in initial))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    shape = len(learning_rates), max(batch_size, -(-len(labels) // len(learning_rates)))
    for step, batch_idx in enumerate(np.resize(np.arange(len(labels)), shape), start=1):
        gradients = network.gradients(sequences[:, batch_idx], labels[batch_idx])
        step_size = learning_rates[step - 1] * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network


def _stack_bidirectional(time_major: np.ndarray) -> np.ndarray:
    return np.stack([time_major, time_major[::-1]], axis=1)


def _softsign(values: np.ndarray) -> np.ndarray:
    result = np.abs(values)
    result += 1
    return np.divide(values, result, out=result)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output."""
    return (1 - np.abs(activations)) ** 2
