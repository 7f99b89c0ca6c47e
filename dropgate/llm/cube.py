"""The cube method (Deville and Tillé, "Efficient balanced sampling", 2004) with two constraints.

Inclusion probabilities follow a random walk that preserves the expected number of sampled units
and their expected total size, until they reach 0 or 1. The walk is a martingale, so every unit
is sampled with its original inclusion probability.
"""

from itertools import product

import numpy as np

_N_CONSTRAINTS = 2
_TOLERANCE = 1e-9


def find_undecided_units(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    sizes: np.ndarray, probs: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Update batches of disjoint triples until at most ``max_undecided`` units are undecided.

    Each triple moves along the direction that preserves both balancing constraints: the cross
    product of its sizes with the all-ones vector.
    """
    probs = probs.copy()
    while (
        n_excess := len(undecided := find_undecided_units(probs))
        - max(max_undecided, _N_CONSTRAINTS)
    ) > 0:
        n_triples = min(n_excess, len(undecided) // 3)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(-1, 3)
        directions = np.cross(sizes[triples].astype(float), np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _step_to_boundary(probs[triples], directions, rng)
    return probs


def run_landing_phase(
    sizes: np.ndarray, probs: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve the inclusion probabilities of a small number of units to 0 or 1.

    Continues the flight phase by balancing the largest unit against all others, so that small units
    are decided last. The final two are rounded to minimize the error in the expected total size.
    """
    probs = probs.copy()
    while len(undecided := find_undecided_units(probs)) > _N_CONSTRAINTS:
        units = undecided[np.argsort(-sizes[undecided], kind="stable")]
        direction = _project_largest_unit(sizes[units].astype(float), probs[units])
        probs[units] = _step_to_boundary(probs[units][None], direction[None], rng)[0]

    roundings = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    deltas = roundings - probs[undecided]
    errors = np.abs(deltas @ sizes[undecided]).round(6), np.abs(
        deltas.sum(axis=1)
    ).round(6)
    probs[undecided] = roundings[
        np.lexsort((rng.random(len(roundings)), *errors[::-1]))[0]
    ]
    return probs


def _project_largest_unit(sizes: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Project the first movable unit's axis onto the null space of the balancing constraints.

    Units are weighted by their distance from 0 or 1, so nearly decided units move only slightly.
    """
    scale = np.sqrt(np.maximum(np.minimum(probs, 1 - probs), 1e-4))
    normalized_sizes = (sizes - sizes.mean()) / max(np.ptp(sizes), 1)
    basis = scale[:, None] * np.column_stack([np.ones(len(sizes)), normalized_sizes])
    axes = np.eye(len(sizes), _N_CONSTRAINTS + 1)
    projections = axes - basis @ np.linalg.lstsq(basis, axes)[0]
    return scale * projections[:, np.argmax(np.linalg.norm(projections, axis=0) > 1e-6)]


def _step_to_boundary(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward to the cube's boundary with a zero-mean random step."""
    magnitudes = np.abs(directions)
    with np.errstate(divide="ignore"):
        forward = (np.where(directions > 0, 1 - probs, probs) / magnitudes).min(axis=1)
        backward = (np.where(directions > 0, probs, 1 - probs) / magnitudes).min(axis=1)
    step = np.where(
        rng.random(len(forward)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + step[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE,
        updated.round().clip(0, 1),
        updated,
    )
