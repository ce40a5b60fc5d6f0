"""A hidden Markov model over symbol sequences, using the scaled forward-backward algorithm.

Every sequence ends with ``END``, which only state 0 emits. That state's transitions are the start
distribution, so sequences can be concatenated. To vectorise regardless of sequence length, the n symbols
are split into sqrt(n) lanes that are processed in parallel. The product of each lane's step matrices
first propagates the exact state distribution from lane to lane, so nothing is approximated.
"""

import math
from dataclasses import dataclass

import numpy as np

END = 0

_SELF_TRANSITION_PROB = 0.9
_RESCALE_INTERVAL = 8
# Total pseudocounts per state for smoothing the emissions and transitions.
_EMISSION_PRIOR = 2000.0
_TRANSITION_PRIOR = 1.0


@dataclass(frozen=True)
class HiddenMarkov:
    """An HMM with probability matrices ``transitions[state, next state]`` and ``emissions[state, symbol]``."""

    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, states: int, seed: int) -> "HiddenMarkov":
        """Initialise a model that favours self-transitions and emits symbols at randomly perturbed ``frequencies``."""
        rng = np.random.default_rng(seed)
        end_prob = frequencies[END] / frequencies.sum()
        transitions = np.full((states + 1, states + 1), (1 - end_prob) / states)
        transitions[1:, 1:] = (1 - end_prob) * (
            _SELF_TRANSITION_PROB * np.eye(states)
            + (1 - _SELF_TRANSITION_PROB) / states
        )
        transitions[:, 0] = end_prob
        return cls(
            transitions,
            _emission_table(
                frequencies * rng.lognormal(0, 1, (states + 1, len(frequencies)))
            ),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, frequencies: np.ndarray) -> "HiddenMarkov":
        """Estimate a model from summed :meth:`expected_counts`, smoothed towards the overall ``frequencies``."""
        transition_counts, emission_counts = np.split(counts, [len(counts)], axis=1)
        transition_counts = transition_counts + _TRANSITION_PRIOR / len(counts)
        emissions = _emission_table(
            emission_counts + _EMISSION_PRIOR * frequencies / frequencies.sum()
        )
        return cls(
            transition_counts / transition_counts.sum(axis=1, keepdims=True), emissions
        )

    def log10_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each symbol given the preceding symbols in its sequence."""
        likelihoods = self._likelihoods(_split_into_lanes(symbols))
        _, scales = self._forward(
            likelihoods, _forward_at_lane_starts(self._lane_matrices(likelihoods))
        )
        return np.log10(scales.T.ravel()[: len(symbols)])

    def expected_counts(self, symbols: np.ndarray) -> np.ndarray:
        """Return one row per state, holding its expected transition counts followed by its expected emission counts."""
        grid = _split_into_lanes(symbols)
        likelihoods = self._likelihoods(grid)
        matrices = self._lane_matrices(likelihoods)
        forward, scales = self._forward(likelihoods, _forward_at_lane_starts(matrices))
        backward = _backward_at_lane_ends(matrices)
        backward /= (backward * forward[-1]).sum(axis=0)
        transition_counts = np.zeros_like(self.transitions)
        for step in reversed(range(len(grid))):
            forward[step + 1] *= backward
            backward *= likelihoods[:, step] / scales[step]
            transition_counts += forward[step] @ backward.T
            backward = self.transitions @ backward
        transition_counts *= self.transitions
        posteriors = forward[1:].transpose(1, 0, 2)
        emission_counts = np.array(
            [
                np.bincount(grid.ravel(), p.ravel(), self.emissions.shape[1])
                for p in posteriors
            ]
        )
        transition_counts[0, 0] -= grid.size - len(symbols)
        emission_counts[0, END] -= grid.size - len(symbols)
        return np.maximum(np.hstack([transition_counts, emission_counts]), 0)

    def _likelihoods(self, grid: np.ndarray) -> np.ndarray:
        """Return the emission probability of each observed symbol as ``[state, time, lane]``."""
        return self.emissions.take(grid, axis=1)

    def _lane_matrices(self, likelihoods: np.ndarray) -> np.ndarray:
        """Return the transfer matrices as ``[lane, end state, start state]``, up to a scale factor per lane."""
        n_states, n_steps, n_lanes = likelihoods.shape
        product = np.repeat(np.eye(n_states)[:, :, None], n_lanes, axis=2)
        buffer = np.empty_like(product)
        for step in range(n_steps):
            np.matmul(
                self.transitions.T,
                product.reshape(n_states, -1),
                out=buffer.reshape(n_states, -1),
            )
            np.multiply(buffer, likelihoods[:, None, step], out=product)
            if step % _RESCALE_INTERVAL == 0:
                product /= product.sum(axis=(0, 1))
        return product.transpose(2, 0, 1).copy()

    def _forward(
        self, likelihoods: np.ndarray, start_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward distributions ``[time, state, lane]``, including the initial one, and per-step scales."""
        n_states, n_steps, n_lanes = likelihoods.shape
        forward = np.empty((n_steps + 1, n_states, n_lanes))
        scales = np.empty((n_steps, n_lanes))
        forward[0] = start_probs
        for step in range(n_steps):
            unscaled = self.transitions.T @ forward[step] * likelihoods[:, step]
            scales[step] = unscaled.sum(axis=0)
            np.divide(unscaled, scales[step], out=forward[step + 1])
        return forward, scales


def _split_into_lanes(symbols: np.ndarray) -> np.ndarray:
    """Split ``symbols`` into consecutive chunks as ``[time, lane]``, padded with empty sequences."""
    n_lanes = math.isqrt(len(symbols)) + 1
    padded = np.pad(
        symbols.astype(np.intp),
        (0, n_lanes * n_lanes - len(symbols)),
        constant_values=END,
    )
    return padded.reshape(n_lanes, n_lanes).T.copy()


def _forward_at_lane_starts(matrices: np.ndarray) -> np.ndarray:
    """Return the forward distribution at the start of each lane as ``[state, lane]``."""
    return _propagate(matrices, np.eye(matrices.shape[1])[0])


def _backward_at_lane_ends(matrices: np.ndarray) -> np.ndarray:
    """Return the backward weights at the end of each lane as ``[state, lane]``, up to a scale factor."""
    return _propagate(matrices[::-1].transpose(0, 2, 1), np.ones(matrices.shape[1]))[
        :, ::-1
    ].copy()


def _propagate(matrices: np.ndarray, vector: np.ndarray) -> np.ndarray:
    lane_vectors = np.empty((len(vector), len(matrices)))
    for lane, matrix in enumerate(matrices):
        lane_vectors[:, lane] = vector
        vector = matrix @ vector
        vector /= vector.sum()
    return lane_vectors


def _emission_table(weights: np.ndarray) -> np.ndarray:
    """Normalise ``weights`` into emission probabilities, reserving ``END`` for state 0."""
    table = weights.copy()
    table[0], table[:, END] = 0, 0
    table[0, END] = 1
    return table / table.sum(axis=1, keepdims=True)
