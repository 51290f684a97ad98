"""Nearest codebook entries with norm-of-sum bounds (Newling and Fleuret, "Fast k-means with accurate bounds", 2016).

Each subvector stores two exact distances: to its assigned entry (upper bound) and to the second nearest (lower bound).
Both are stamped with the iteration in which they were computed, and are never adjusted afterwards. A later iteration
loosens a bound by the entries' net displacement since the stamped iteration. That displacement is the norm of the sum
of an entry's updates, so it never exceeds the sum of their norms, and is zero for an entry that has returned to its
earlier position. Only subvectors whose bounds are inconclusive are rescanned against the full codebook.
"""

from typing import NamedTuple

import numpy as np

# Squared distances are exact integers, but their square roots are rounded, so bounds must hold by this safety factor.
_ROUNDING_MARGIN = 1 + 1e-9

_NO_OTHER_ENTRY = np.iinfo(np.int64).max


class Assignment(NamedTuple):
    """Parallel arrays of each subvector's assigned ``entry``, squared distance bounds and their iteration stamps."""

    entry: np.ndarray
    upper: np.ndarray
    upper_stamp: np.ndarray
    lower: np.ndarray
    lower_stamp: np.ndarray


def assign_nearest_entries(
    subvectors: np.ndarray, history: np.ndarray, previous: Assignment | None = None
) -> Assignment:
    """Assign each subvector to its nearest entry in the latest codebook of ``history``; ties go to the lower index.

    ``subvectors`` has one integer row per subvector, and ``history`` one codebook per iteration. ``previous`` is an
    earlier iteration's assignment of the same subvectors. A subvector was rescanned if and only if its ``lower_stamp``
    equals the current iteration.
    """
    iteration = len(history) - 1
    codebook = history[-1]
    if previous is None:
        return _assign_by_full_scan(subvectors, codebook, iteration)
    state = Assignment(*(np.array(values, np.int64) for values in previous))
    displacement = np.sqrt(np.square(codebook - history).sum(axis=2))
    lower_bound = (
        np.sqrt(state.lower) / _ROUNDING_MARGIN
        - _max_other_displacement(displacement)[state.lower_stamp, state.entry]
    )
    # An assignment also cannot change within half the distance from its entry to the nearest other entry.
    safe_radius = (
        np.maximum(
            lower_bound,
            np.sqrt(_assign_by_full_scan(codebook, codebook, iteration).lower)[
                state.entry
            ]
            / 2,
        )
        / _ROUNDING_MARGIN
    )

    loose_rows = np.flatnonzero(
        np.sqrt(state.upper) + displacement[state.upper_stamp, state.entry]
        >= safe_radius
    )
    state.upper[loose_rows] = np.square(
        subvectors[loose_rows] - codebook[state.entry[loose_rows]]
    ).sum(axis=1)
    state.upper_stamp[loose_rows] = iteration

    rescan_rows = loose_rows[
        np.sqrt(state.upper[loose_rows]) >= safe_radius[loose_rows]
    ]
    for values, exact in zip(
        state,
        _assign_by_full_scan(subvectors[rescan_rows], codebook, iteration),
        strict=True,
    ):
        values[rescan_rows] = exact
    return state


def _max_other_displacement(displacement: np.ndarray) -> np.ndarray:
    """For each iteration and entry, return the maximum displacement among the other entries."""
    second_largest, largest = np.sort(np.pad(displacement, [(0, 0), (1, 0)]))[:, -2:].T
    return np.where(
        displacement == largest[:, None], second_largest[:, None], largest[:, None]
    )


def _assign_by_full_scan(
    subvectors: np.ndarray, codebook: np.ndarray, iteration: int
) -> Assignment:
    distances = (
        np.square(subvectors).sum(axis=1)[:, None]
        - 2 * (subvectors @ codebook.T)
        + np.square(codebook).sum(axis=1)
    )
    rows = np.arange(len(subvectors))
    entry = distances.argmin(axis=1)
    stamp = np.full(len(subvectors), iteration)
    upper = distances[rows, entry]
    distances[rows, entry] = _NO_OTHER_ENTRY
    return Assignment(entry, upper, stamp, distances.min(axis=1), stamp)
