"""A bidirectional LSTM with a CRF output layer (Lample et al., 2016), implemented in NumPy.

Inputs are equal-length windows of symbols with shape (positions, windows). The batch axis is always
last, so each step operates on long contiguous rows. Tag 0 means "outside any span".
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

OUTSIDE_TAG = 0


@dataclass(frozen=True)
class Network:
    """BiLSTM-CRF parameters. `cells` holds the input, forget, output and candidate gate weights
    per direction, applied to the symbol embedding, a constant 1 (bias) and the previous hidden state.
    """

    embedding: np.ndarray
    cells: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def initial(
        cls,
        embedding: np.ndarray,
        hidden_dim: int,
        num_tags: int,
        rng: np.random.Generator,
    ) -> "Network":
        embed_dim = len(embedding)
        cells = rng.normal(
            0,
            (embed_dim + hidden_dim) ** -0.5,
            (2, 4 * hidden_dim, embed_dim + 1 + hidden_dim),
        )
        # Initialize the forget gate biases for memory timescales of about 2 to 20 steps.
        cells[:, hidden_dim : 2 * hidden_dim, embed_dim] = np.linspace(0, 3, hidden_dim)
        output = rng.normal(0, 0.1, (num_tags, 2 * hidden_dim))
        params = (
            embedding,
            cells,
            output,
            np.zeros((num_tags, 1)),
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(param.astype(embedding.dtype) for param in params))

    def arrays(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.cells,
            self.output,
            self.output_bias,
            self.transitions,
        ]

    def emissions(self, windows: np.ndarray) -> np.ndarray:
        """Return emission scores with shape (positions, tags, windows)."""
        inputs = self._inputs(windows)
        for _ in self._steps(inputs):
            pass
        return self._emit(self._hidden(inputs))

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window."""
        emissions = self.emissions(windows)
        transitions = self.transitions
        # Bound the transition score gained by using a tag other than OUTSIDE_TAG. If no emission is
        # within that margin of OUTSIDE_TAG's, the all-outside path is optimal and Viterbi is skipped.
        outside_score = transitions[OUTSIDE_TAG, OUTSIDE_TAG]
        max_gains = (
            transitions.max(axis=0)
            - outside_score
            + np.maximum(transitions[:, OUTSIDE_TAG] - outside_score, 0)
        )
        emissions -= emissions[:, :1].copy()
        to_decode = np.flatnonzero(
            (emissions.max(axis=0) + max_gains[:, None])[1:].max(axis=0) > 0
        )
        tags = np.zeros(windows.shape, np.uint8)
        if len(to_decode):
            tags[:, to_decode] = viterbi(emissions[:, :, to_decode], transitions)
        return tags

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the negative log-likelihood summed over windows, in `arrays` order."""
        inputs = self._inputs(windows)
        gates, prev_cell, cell_tanh = map(np.stack, zip(*self._steps(inputs)))
        hidden = self._hidden(inputs)
        d_emissions, d_transitions = _crf_gradients(
            self._emit(hidden), self.transitions, tags
        )

        d_forward, d_backward = np.split(self.output.T @ d_emissions, 2, axis=1)
        d_hidden = np.stack([d_forward, d_backward[::-1]], axis=1)
        d_gates = self._backpropagate(d_hidden, gates, prev_cell, cell_tanh)
        embed_dim, vocab_size = self.embedding.shape
        d_embedded = self.cells[:, :, :embed_dim].mT @ d_gates
        d_embedded = (d_embedded[:, 0] + d_embedded[::-1, 1]).swapaxes(0, 1)
        return [
            np.stack(
                [
                    np.bincount(windows.ravel(), row.ravel(), vocab_size)
                    for row in d_embedded
                ]
            ),
            (d_gates @ inputs[:-1].mT).sum(axis=0),
            (d_emissions @ hidden.mT).sum(axis=0),
            d_emissions.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]

    def _inputs(self, windows: np.ndarray) -> np.ndarray:
        """Build the gate inputs for each step and direction. `_steps` fills in the hidden states."""
        (seq_len, batch_size), embed_dim = windows.shape, len(self.embedding)
        inputs = np.empty(
            (seq_len + 1, 2, self.cells.shape[2], batch_size), self.cells.dtype
        )
        for step, symbols in enumerate(windows):
            inputs[step, 0, :embed_dim] = self.embedding.take(symbols, axis=1)
            inputs[seq_len - 1 - step, 1, :embed_dim] = inputs[step, 0, :embed_dim]
        inputs[:, :, embed_dim] = 1
        inputs[0, :, embed_dim + 1 :] = 0
        return inputs

    def _steps(
        self, inputs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Run both directions, yielding (gates, previous cell state, tanh of new state) per step."""
        hidden_dim = self.cells.shape[1] // 4
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call covers all four gates.
        weights = self.cells.copy()
        weights[:, : 3 * hidden_dim] /= 2
        cell = np.zeros((2, hidden_dim, inputs.shape[-1]), inputs.dtype)
        for step in range(len(inputs) - 1):
            gates = weights @ inputs[step]
            np.tanh(gates, out=gates)
            sigmoid_gates = gates[:, : 3 * hidden_dim]
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            prev_cell = cell
            cell = gates[:, hidden_dim : 2 * hidden_dim] * cell
            cell += gates[:, :hidden_dim] * gates[:, 3 * hidden_dim :]
            cell_tanh = np.tanh(cell)
            np.multiply(
                gates[:, 2 * hidden_dim : 3 * hidden_dim],
                cell_tanh,
                out=inputs[step + 1, :, -hidden_dim:],
            )
            yield gates, prev_cell, cell_tanh

    def _hidden(self, inputs: np.ndarray) -> np.ndarray:
        states = inputs[1:, :, len(self.embedding) + 1 :]
        return np.concatenate([states[:, 0], states[::-1, 1]], axis=1)

    def _emit(self, hidden: np.ndarray) -> np.ndarray:
        emissions = self.output @ hidden
        emissions += self.output_bias
        return emissions

    def _backpropagate(
        self,
        d_hidden: np.ndarray,
        gates: np.ndarray,
        prev_cell: np.ndarray,
        cell_tanh: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate the hidden state gradients through time to the gate pre-activations."""
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        local_gradients = [
            candidate * input_gate * (1 - input_gate),
            prev_cell * forget_gate * (1 - forget_gate),
            cell_tanh * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(local_gradients, axis=2)
        dh_dc = output_gate * (1 - cell_tanh**2)
        recurrent_weights = self.cells[:, :, len(self.embedding) + 1 :].mT.copy()
        d_state = d_cell = 0
        for step in reversed(range(len(gates))):
            d_state = d_state + d_hidden[step]
            d_cell = d_cell + d_state * dh_dc[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            d_state = recurrent_weights @ d_gates[step]
            d_cell = d_cell * forget_gate[step]
        return d_gates


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window."""
    scores = emissions.copy()
    for step in range(1, len(scores)):
        scores[step] += (scores[step - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.empty((len(scores), scores.shape[2]), np.intp)
    tags[-1] = scores[-1].argmax(axis=0)
    for step in reversed(range(len(scores) - 1)):
        tags[step] = (scores[step] + transitions[:, tags[step + 1]]).argmax(axis=0)
    return tags


def _crf_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed tag and transition counts, using scaled forward-backward."""
    unary = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    pairwise = np.exp(transitions)
    forward = np.empty_like(unary)
    backward = np.ones_like(unary)
    message = np.ones_like(unary[0])
    for step in range(len(unary)):
        unary[step] /= (message * unary[step]).sum(axis=0)
        forward[step] = message * unary[step]
        message = pairwise.T @ forward[step]
    for step in reversed(range(len(unary) - 1)):
        backward[step] = pairwise @ (unary[step + 1] * backward[step + 1])
    observed_tags = (tags[:, None] == np.arange(len(pairwise))[:, None]).astype(
        unary.dtype
    )
    expected_transitions = pairwise * (forward[:-1] @ (unary * backward)[1:].mT).sum(
        axis=0
    )
    observed_transitions = (observed_tags[:-1] @ observed_tags[1:].mT).sum(axis=0)
    return (
        forward * backward - observed_tags,
        expected_transitions - observed_transitions,
    )


def train(
    network: Network,
    windows: np.ndarray,
    tags: np.ndarray,
    num_steps: int,
    rng: np.random.Generator,
    batch_size: int = 32,
    learning_rate: float = 0.04,
) -> None:
    """Train the network in place using Adam with gradient clipping and learning rate decay."""
    first_moments = [np.zeros_like(param) for param in network.arrays()]
    second_moments = [np.zeros_like(param) for param in network.arrays()]
    for step in range(1, num_steps + 1):
        batch = rng.integers(windows.shape[1], size=batch_size)
        gradients = network.gradients(windows[:, batch], tags[:, batch])
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        step_size = learning_rate * min(1, 2 * (1 - step / (num_steps + 1)))
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, gradient, m, v in zip(
            network.arrays(), gradients, first_moments, second_moments
        ):
            gradient = gradient / max(norm, batch_size)
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
