"""Sort selected suffixes of a byte string with merge sort, using prefix hashes for comparisons.

Each comparison finds the longest common extension by binary search on substring hashes, then compares the next byte.
The resulting array is validated against the raw bytes; on a hash collision, the sort is retried with a different base.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from docketry.llm.arrays import ranges
from docketry.llm.polyhash import PRIME, PolynomialHash, PrefixHashes


@dataclass(frozen=True)
class Suffixes:
    """Suffix ``i`` is the ``lengths[i]`` bytes from ``positions[i]``, or if ``backward``, those before it, reversed."""

    data: np.ndarray
    positions: np.ndarray
    lengths: np.ndarray
    backward: bool = False

    def common(self, hashes: PrefixHashes, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        limits = np.minimum(self.lengths[a], self.lengths[b])
        return hashes.common_extension(
            self.positions[a], self.positions[b], limits, self.backward
        )

    def byte_at(self, suffix_ids: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Return the byte at the given depth of each suffix, or -1 if out of bounds."""
        indices = self.positions[suffix_ids] + (
            -1 - depths if self.backward else depths
        )
        return np.where(
            depths < self.lengths[suffix_ids],
            self.data.take(indices, mode="clip").astype(np.int16),
            -1,
        )

    def heads(self, suffix_ids: np.ndarray, width: int) -> np.ndarray:
        """Return the first ``width`` bytes of each suffix as a row. Bytes past the end of a suffix are undefined."""
        windows = sliding_window_view(np.pad(self.data, width), width)
        starts = self.positions[suffix_ids]
        return windows[starts][:, ::-1] if self.backward else windows[starts + width]


class SuffixSorter:
    """Suffix sorter that reuses a hash function until a collision is detected."""

    def __init__(self, modulus: int = PRIME):
        self._modulus = modulus
        self.n_collisions = 0
        self._hash = PolynomialHash(self.n_collisions, 1, modulus)

    def sort(
        self, group_offsets: np.ndarray, *suffix_sets: Suffixes
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the suffix array and LCP array of each suffix set over the same data, sorted within each group.

        An LCP entry is the longest common prefix length with the previous suffix, or -1 for the first in a group.
        """
        while True:
            hashes = self._hash.prefixes(suffix_sets[0].data)
            results = [
                _build_suffix_array(suffixes, hashes, group_offsets)
                for suffixes in suffix_sets
            ]
            if all(
                _is_valid_suffix_array(suffixes, *result)
                for suffixes, result in zip(suffix_sets, results, strict=True)
            ):
                return results
            self.n_collisions += 1
            self._hash = PolynomialHash(self.n_collisions, 1, self._modulus)


def _build_suffix_array(
    suffixes: Suffixes, hashes: PrefixHashes, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a bottom-up merge sort on all groups at once, merging each right run into the left by binary search."""
    sizes = np.diff(offsets)
    index_in_group = ranges(0, sizes)
    order = np.arange(offsets[-1])
    for width in (1 << level for level in range(int(sizes.max() - 1).bit_length())):
        is_right = index_in_group & width > 0
        right_indices = np.flatnonzero(is_right)
        right_start = right_indices - index_in_group[right_indices] % width
        low = right_start - width
        high = right_start.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            a, b = order[middle], order[right_indices[active]]
            depth = suffixes.common(hashes, a, b)
            sorts_after = suffixes.byte_at(a, depth) <= suffixes.byte_at(b, depth)
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        # Interleaving by sort key yields a valid permutation even if a hash collision corrupted a search result.
        sort_keys = 2 * np.arange(len(order)) + 1
        sort_keys[right_indices] = 2 * low
        order = order[np.argsort(sort_keys, kind="stable")]

    lcp = np.full(len(order), -1)
    non_first = np.flatnonzero(index_in_group)
    lcp[non_first] = suffixes.common(hashes, order[non_first - 1], order[non_first])
    return order, lcp


def _is_valid_suffix_array(
    suffixes: Suffixes, order: np.ndarray, lcp: np.ndarray
) -> bool:
    """Check that adjacent suffixes share exactly ``lcp`` bytes and are in order, which validates the whole array."""
    non_first = np.flatnonzero(lcp >= 0)
    a = order[non_first - 1]
    b = order[non_first]
    depth = lcp[non_first]
    prefixes = suffixes.heads(order, int(depth.max(initial=0)) + 1)
    mismatches = prefixes[non_first - 1] != prefixes[non_first]
    mismatches[:, -1] = True
    next_a = suffixes.byte_at(a, depth)
    next_b = suffixes.byte_at(b, depth)
    return bool(
        np.all(
            (mismatches.argmax(axis=1) >= depth) & ((next_a < next_b) | (next_a == -1))
        )
    )
