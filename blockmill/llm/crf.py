"""Forward-backward inference for a linear-chain conditional random field."""

from typing import NamedTuple

import numpy as np

from blockmill.llm import arrays


class Marginals(NamedTuple):
    """Per-position label probabilities and expected transition counts."""

    labels: np.ndarray
    transitions: np.ndarray


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> Marginals:
    """Compute exact marginals for a batch of sequences.

    `emissions` has one row of label scores per position, and `offsets` delimits the sequences.
    Positions are packed in time-major order, longest sequence first, so one matrix product advances
    all sequences active at a time step. Messages are rescaled at every step to prevent underflow.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    step_offsets = arrays.lengths_to_offsets(batch_sizes)
    positions = offsets[longest_first][
        arrays.concat_ranges(0, batch_sizes)
    ] + arrays.offsets_to_segment_ids(step_offsets)
    # For each step after the first: the active sequences' rows at the previous and current step.
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            *(step_offsets[n:].tolist() for n in range(3))
        )
    ]

    factors = emissions[positions]
    factors -= factors.max(axis=1, keepdims=True)
    np.exp(factors, out=factors)
    transition_factors = np.exp(transitions - transitions.max()).astype(factors.dtype)
    ones = np.ones((len(transition_factors), 1), factors.dtype)

    forward = factors / (factors @ ones)
    for prev_rows, rows in step_slices:
        message = forward[prev_rows] @ transition_factors * factors[rows]
        np.divide(message, message @ ones, out=forward[rows])

    backward = np.ones_like(factors)
    for prev_rows, rows in reversed(step_slices):
        factors[rows] *= backward[rows]
        message = factors[rows] @ transition_factors.T
        scale = (forward[prev_rows] * message) @ ones
        factors[rows] /= scale
        np.divide(message, scale, out=backward[prev_rows])

    prev_rows = arrays.concat_ranges(step_offsets[:-2], batch_sizes[1:])
    expected_counts = transition_factors * (
        forward[prev_rows].T @ factors[len(factors) - len(prev_rows) :]
    )
    forward *= backward
    backward[positions] = forward
    return Marginals(backward, expected_counts)
