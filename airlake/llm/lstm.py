"""A NumPy implementation of a bidirectional LSTM for binary sequence labelling."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from airlake.llm.ragged import lengths_to_offsets, segment_ids

_SEQUENCES_PER_BATCH = 24
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.02
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * values) + 0.5


class _PackedSequences:
    """Indices that pack concatenated sequences in time-major order, longest first, to avoid padding."""

    def __init__(self, lengths: np.ndarray):
        offsets = lengths_to_offsets(lengths)
        sequence_ids = segment_ids(lengths)
        timesteps = np.arange(offsets[-1]) - offsets[sequence_ids]
        forward_order = np.lexsort((sequence_ids, -lengths[sequence_ids], timesteps))
        self.rows = np.stack(
            [forward_order, (offsets[sequence_ids + 1] - 1 - timesteps)[forward_order]]
        )
        self.steps = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(np.bincount(timesteps)).tolist())
        ]

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        """Restore the packed values of both directions to input order."""
        values = np.empty_like(packed)
        values[np.arange(2)[:, None], self.rows] = packed
        return values


class BiLstm(NamedTuple):
    """A bidirectional LSTM that labels each timestep from its input embedding and both hidden states.

    The recurrent parameters store the forward direction first. Gate order is input, forget, output, candidate.
    """

    embedding: np.ndarray
    embedding_bias: np.ndarray
    gate_inputs: np.ndarray
    gate_states: np.ndarray
    gate_bias: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls, n_inputs: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Initialise a model with small random weights and a forget gate bias of 1."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        gate_bias = np.zeros((2, 1, 4 * hidden_size), np.float32)
        gate_bias[..., hidden_size : 2 * hidden_size] = 1
        gate_weights = init_weights(2, hidden_size, 4 * hidden_size), init_weights(
            2, hidden_size, 4 * hidden_size
        )
        return cls(
            init_weights(n_inputs, hidden_size) / 2,
            init_weights(hidden_size),
            *gate_weights,
            gate_bias,
            init_weights(3, hidden_size)
        )

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        hidden_size: int = 32,
        epochs: int = 8,
        seed: int = 0,
    ) -> "BiLstm":
        """Train with Adam on non-empty sequences, each given as an (inputs, boolean labels) pair."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(examples[0][0].shape[1], hidden_size, rng)
        first_moments, second_moments = (
            [np.zeros_like(param) for param in model] for _ in range(2)
        )
        lengths = np.array([len(labels) for _, labels in examples])
        n_batches = -(-len(examples) // _SEQUENCES_PER_BATCH)
        for epoch in range(epochs):
            # Bucket by approximate length, since a batch runs for as many timesteps as its longest sequence.
            batches = np.array_split(
                np.argsort(lengths * rng.uniform(0.5, 1.5, len(lengths))), n_batches
            )
            for step, batch_index in enumerate(
                rng.permutation(n_batches), epoch * n_batches + 1
            ):
                inputs, labels = (
                    np.concatenate(arrays)
                    for arrays in zip(*(examples[i] for i in batches[batch_index]))
                )
                bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (
                    1 - _MEAN_DECAY**step
                )
                step_size = (
                    _LEARNING_RATE
                    * bias_correction
                    * (1 - step / (epochs * n_batches + 1))
                )
                gradients = model.gradients(
                    inputs.astype(np.float32), lengths[batches[batch_index]], labels
                )
                for param, gradient, first_moment, second_moment in zip(
                    model, gradients, first_moments, second_moments
                ):
                    first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
                    second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
                    param -= step_size * (
                        first_moment / (np.sqrt(second_moment) + 1e-6)
                        + _WEIGHT_DECAY * param
                    )
        return model

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the positive-class logit for each timestep of the concatenated sequences."""
        return np.einsum(
            "knw,kw->n",
            self._read(inputs, _PackedSequences(lengths), None),
            self.output,
        )

    def _read(
        self, inputs: np.ndarray, packing: _PackedSequences, cache: list | None
    ) -> np.ndarray:
        """Return embeddings and both directions' hidden states, saving activations for backprop in `cache` if given."""
        embedded = np.maximum(inputs @ self.embedding + self.embedding_bias, 0)
        hidden_size = embedded.shape[1]
        input_proj = embedded[packing.rows] @ self.gate_inputs + self.gate_bias
        states = np.zeros((2, *embedded.shape), embedded.dtype)
        state = cell = np.zeros_like(states)
        for step in packing.steps:
            state = state[:, : step.stop - step.start]
            cell = cell[:, : step.stop - step.start]
            preactivation = input_proj[:, step] + state @ self.gate_states
            gates = _sigmoid(preactivation[..., : 3 * hidden_size])
            candidate = np.tanh(preactivation[..., 3 * hidden_size :])
            next_cell = (
                gates[..., hidden_size : 2 * hidden_size] * cell
                + gates[..., :hidden_size] * candidate
            )
            cell_tanh = np.tanh(next_cell)
            if cache is not None:
                cache.append((state, cell, gates, candidate, cell_tanh))
            state = gates[..., 2 * hidden_size :] * cell_tanh
            cell = next_cell
            states[:, step] = state
        return np.concatenate([embedded[None], packing.unpack(states)])

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> "BiLstm":
        """Compute the gradients of the mean logistic loss using backpropagation through time."""
        packing, cache = _PackedSequences(lengths), []
        activations = self._read(inputs, packing, cache)
        d_logits = (
            _sigmoid(np.einsum("knw,kw->n", activations, self.output)) - labels
        ) / len(labels)
        d_states = d_logits[packing.rows, None] * self.output[1:, None]

        hidden_size = activations.shape[2]
        d_input_proj = np.empty((2, len(labels), 4 * hidden_size), activations.dtype)
        prev_states = np.empty_like(d_states)
        d_state_next = np.zeros_like(d_states)
        d_cell_next = np.zeros_like(d_states)
        for step, (state, cell, gates, candidate, cell_tanh) in zip(
            reversed(packing.steps), reversed(cache)
        ):
            n_active = step.stop - step.start
            d_state = d_states[:, step] + d_state_next[:, :n_active]
            d_cell = (
                d_state * gates[..., 2 * hidden_size :] * (1 - cell_tanh**2)
                + d_cell_next[:, :n_active]
            )
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * cell, d_state * cell_tanh], axis=2
            )
            d_input_proj[:, step, : 3 * hidden_size] = d_gates * gates * (1 - gates)
            d_input_proj[:, step, 3 * hidden_size :] = (
                d_cell * gates[..., :hidden_size] * (1 - candidate**2)
            )
            d_state_next[:, :n_active] = d_input_proj[:, step] @ self.gate_states.mT
            d_cell_next[:, :n_active] = (
                d_cell * gates[..., hidden_size : 2 * hidden_size]
            )
            prev_states[:, step] = state

        d_embedded = d_logits[:, None] * self.output[0] + packing.unpack(
            d_input_proj @ self.gate_inputs.mT
        ).sum(axis=0)
        d_embedded *= activations[0] > 0
        return BiLstm(
            embedding=inputs.T @ d_embedded,
            embedding_bias=d_embedded.sum(axis=0),
            gate_inputs=activations[0][packing.rows].mT @ d_input_proj,
            gate_states=prev_states.mT @ d_input_proj,
            gate_bias=d_input_proj.sum(axis=1, keepdims=True),
            output=d_logits @ activations,
        )
