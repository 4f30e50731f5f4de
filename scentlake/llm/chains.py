"""Batched forward-backward algorithm for linear-chain models."""

from typing import NamedTuple

import numpy as np

from scentlake.llm.arrays import sizes_to_offsets, ranges
from scentlake.operators.workers import register_module_by_value

register_module_by_value(__name__)


class Marginals(NamedTuple):
    """Per-position label probabilities, and expected transition counts summed over all chains."""

    labels: np.ndarray
    transitions: np.ndarray


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Marginals:
    """Compute exact marginals for chains of the given lengths, whose log scores are concatenated in `emissions`.

    Positions are packed in time-major order, longest chain first, so one matrix multiplication advances every
    chain by one step. Messages are normalised at each step to prevent underflow on long chains.
    """
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    time_steps = ranges(np.zeros_like(lengths), lengths)
    step_offsets = sizes_to_offsets(np.bincount(time_steps))
    packed_indices = step_offsets[time_steps] + np.repeat(length_ranks, lengths)
    transition_potentials = np.exp(transitions - transitions.max()).astype(
        emissions.dtype
    )
    emission_potentials = np.empty_like(emissions)
    emission_potentials[packed_indices] = np.exp(
        emissions - emissions.max(axis=1, keepdims=True)
    )
    step_offsets = step_offsets.tolist()

    forward = emission_potentials.copy()
    for prev_start, start, stop in zip(
        step_offsets, step_offsets[1:], step_offsets[2:]
    ):
        forward[start:stop] *= (
            _normalise_rows(forward[prev_start : prev_start + stop - start])
            @ transition_potentials
        )

    backward = np.ones_like(emission_potentials)
    pair_weights = np.zeros_like(transition_potentials)
    for prev_start, start, stop in zip(
        step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
    ):
        prev_step = slice(prev_start, prev_start + stop - start)
        messages = _normalise_rows(
            emission_potentials[start:stop] * backward[start:stop]
        )
        backward[prev_step] = messages @ transition_potentials.T
        pair_weights += forward[prev_step].T @ (
            messages
            / np.einsum("ij,ij->i", forward[prev_step], backward[prev_step])[:, None]
        )
    forward *= backward
    return Marginals(
        _normalise_rows(forward)[packed_indices], pair_weights * transition_potentials
    )
