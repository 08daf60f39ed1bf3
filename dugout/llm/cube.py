"""Balanced sampling on two totals using the cube method (Deville and Tillé, 2004).

Each unit has an inclusion probability, a word count and a row count. The *flight phase* runs an
unbiased random walk on the probabilities, preserving both expected totals, until at most two per
group are fractional. The *landing phase* rounds those to 0 or 1. Units must be sorted by group.
"""

import numpy as np

from dugout.llm.arrays import (
    counts_to_offsets,
    find_runs,
    splitmix64_mix,
    mark_run_starts,
)

_EPSILON = 1e-11
_DRIFT_TOLERANCE = 1e-3


def run_flight_phase(
    group_ids: np.ndarray,
    probs: np.ndarray,
    n_words: np.ndarray,
    n_rows: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Return the inclusion probabilities after the flight phase, seeded per unit by ``seeds``.

    Each step fixes at least one unit per group at 0 or 1. It moves the group's largest fractional
    unit towards a bound while the others compensate, leaving small units for the landing phase.
    """
    probs = probs.copy()
    seeds = seeds.astype(np.uint64)
    active = np.lexsort([-n_words, group_ids])
    while True:
        active = active[_is_fractional(probs[active])]
        _, sizes = find_runs(mark_run_starts(group_ids[active]))
        active = active[(sizes > 2).repeat(sizes)]
        sizes = sizes[sizes > 2]
        if not len(active):
            return probs
        seeds[active] = random_bits = splitmix64_mix(seeds[active] + 1)
        uniform = random_bits / 2.0**64
        largest_idx = counts_to_offsets(sizes)[:-1]
        # Perturb the other units so the walk can move even when the constraints fix the largest.
        raw_direction = _DRIFT_TOLERANCE * uniform
        raw_direction[largest_idx] = 1
        direction = _project_onto_null_space(
            raw_direction, [n_rows[active], n_words[active]], sizes
        )
        probs[active] = _random_walk_step(
            probs[active], direction, uniform[largest_idx], sizes
        )


def run_landing_phase(
    group_ids: np.ndarray, probs: np.ndarray, n_words: np.ndarray
) -> np.ndarray:
    """Round each group's fractional units (at most two) to minimize its word count error.

    Word balance takes priority over row balance, so one already decided unit may also be flipped.
    """
    rounded = probs.round()
    fractional = np.flatnonzero(_is_fractional(probs))
    run_starts, sizes = find_runs(mark_run_starts(group_ids[fractional]))
    pairs = fractional[run_starts[sizes == 2, None] + [0, 1]]
    choices = np.array([[0, 0], [0, 1], [1, 0], [1, 1]])
    delta = choices - probs[pairs][:, None]
    # The change in unit count is only a tiebreaker.
    cost = abs((delta * n_words[pairs][:, None]).sum(axis=2)) + 1e-6 * abs(
        delta.sum(axis=2)
    )
    rounded[pairs] = choices[cost.argmin(axis=1)]

    word_error = np.bincount(group_ids, (rounded - probs) * n_words)[group_ids]
    gain = abs(word_error) - abs(word_error + (1 - 2 * rounded) * n_words)
    best = np.lexsort([-gain, group_ids])[mark_run_starts(group_ids)]
    to_flip = best[gain[best] > 0.5]
    rounded[to_flip] = 1 - rounded[to_flip]
    return rounded


def _is_fractional(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def _project_onto_null_space(
    direction: np.ndarray, constraints: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Project each group's direction onto the null space of the constraints using Gram-Schmidt."""

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.add.reduceat(left * right, counts_to_offsets(sizes)[:-1])

    def orthogonalize(vector: np.ndarray) -> np.ndarray:
        for basis_vector in basis:
            vector = vector - dot(vector, basis_vector).repeat(sizes) * basis_vector
        return vector

    basis: list[np.ndarray] = []
    for constraint in map(np.float64, constraints):
        residual = orthogonalize(constraint)
        # The constraints are linearly dependent when word counts are proportional to row counts.
        is_independent = dot(residual, residual) > _EPSILON**2 * dot(
            constraint, constraint
        )
        basis.append(
            residual
            / np.where(is_independent, np.sqrt(dot(residual, residual)), np.inf).repeat(
                sizes
            )
        )
    return orthogonalize(direction)


def _random_walk_step(
    probs: np.ndarray, direction: np.ndarray, uniform: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Step along or against ``direction`` to the cube boundary, preserving the expected value."""

    def max_step(vector: np.ndarray) -> np.ndarray:
        slack = np.where(vector > 0, 1 - probs, probs)
        return 1 / np.maximum.reduceat(
            abs(vector) / slack, counts_to_offsets(sizes)[:-1]
        )

    forward = max_step(direction)
    backward = max_step(-direction)
    step = np.where(uniform * (forward + backward) < backward, forward, -backward)
    updated = probs + step.repeat(sizes) * direction
    return np.where(
        abs(updated - updated.round()) < _EPSILON, abs(updated.round()), updated
    )
