"""Polynomial prefix hashes for O(1) span hashing and O(log n) longest common extension queries."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# The largest prime below 2 ** 32: the product of two residues fits in 64 bits.
PRIME = 4_294_967_291


def longest_match_lengths(
    limits: np.ndarray, matches: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return, for each row, the largest ``n`` up to its limit for which ``matches(rows, n)`` holds, or 0.

    Uses a vectorized binary search that probes the limit first, so full-length matches resolve in one step.
    """
    low = np.zeros(len(limits), np.int64)
    high = limits.astype(np.int64)
    rows = np.flatnonzero(high > 0)
    probe = high[rows]
    while len(rows):
        is_match = matches(rows, probe)
        low[rows[is_match]] = probe[is_match]
        high[rows[~is_match]] = probe[~is_match] - 1
        rows = rows[low[rows] < high[rows]]
        probe = (low[rows] + high[rows] + 1) // 2
    return low


@dataclass(frozen=True)
class PrefixHashes:
    """Prefix sums of ``(symbol[i] + 1) * b ** i`` and powers of the modular inverse of ``b``, for each base ``b``."""

    sums: list[np.ndarray]
    inverse_powers: list[np.ndarray]
    modulus: np.uint64

    def of_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a position-independent hash of each span, with 32 bits per base."""
        hashes = np.uint64(0)
        for sums, inverse_powers in zip(self.sums, self.inverse_powers, strict=True):
            shifted = _mod_in_place(sums[starts + lengths] - sums[starts], self.modulus)
            hashes = hashes << 32 | _mod_in_place(
                shifted * inverse_powers[starts], self.modulus
            )
        return hashes

    def of_windows(self, start: int, count: int, length: int) -> np.ndarray:
        """Return 32-bit hashes (first base only) of up to ``count`` sliding windows of ``length`` from ``start``."""
        sums = self.sums[0][start : start + count + length]
        shifted = _mod_in_place(sums[length:] - sums[:-length], self.modulus)
        return _mod_in_place(
            shifted * self.inverse_powers[0][start : start + len(shifted)], self.modulus
        )

    def equal(self, a: np.ndarray, b: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return whether the spans at ``a`` and ``b`` have the same hash. Equal spans always do."""
        return self.of_spans(a, lengths) == self.of_spans(b, lengths)

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray, backward: bool = False
    ) -> np.ndarray:
        """Count matching symbols from ``a`` and ``b`` (before them if ``backward``). Collisions can only overcount."""
        return longest_match_lengths(
            limits,
            lambda rows, n: self.equal(
                a[rows] - n * backward, b[rows] - n * backward, n
            ),
        )


class PolynomialHash:
    """A polynomial hash with one or two bases drawn from ``seed``. Powers of the bases are cached between calls."""

    def __init__(self, seed: int, n_bases: int = 2, modulus: int = PRIME):
        self._bases = (
            np.random.RandomState(seed)
            .randint(2, modulus - 1, n_bases, np.int64)
            .tolist()
        )
        self._modulus = modulus
        self._powers = self._inverse_powers = [np.ones(1, np.uint64)] * n_bases

    def prefixes(self, symbols: np.ndarray) -> PrefixHashes:
        """Compute the prefix hashes of a sequence of bytes or code points."""
        n = len(symbols)
        modulus = np.uint64(self._modulus)
        if len(self._powers[0]) <= n:
            self._powers = [
                self._powers_of(base, n + n // 8 + 1) for base in self._bases
            ]
            inverses = (pow(base, -1, self._modulus) for base in self._bases)
            self._inverse_powers = [
                self._powers_of(inverse, n + n // 8 + 1) for inverse in inverses
            ]
        sums = [np.zeros(n + 1, np.uint64) for _ in self._bases]
        for prefix_sums, powers in zip(sums, self._powers, strict=True):
            np.cumsum(
                _mod_in_place((symbols + np.uint64(1)) * powers[:n], modulus),
                out=prefix_sums[1:],
            )
        return PrefixHashes(sums, self._inverse_powers, modulus)

    def _powers_of(self, base: int, n: int) -> np.ndarray:
        powers, n_computed = np.ones(n, np.uint32), 1
        while n_computed < n:
            next_powers = powers[: min(n_computed, n - n_computed)] * np.uint64(
                pow(base, n_computed, self._modulus)
            )
            powers[n_computed : 2 * n_computed] = _mod_in_place(
                next_powers, np.uint64(self._modulus)
            )
            n_computed *= 2
        return powers


def _mod_in_place(values: np.ndarray, modulus: np.uint64) -> np.ndarray:
    """Compute ``values % modulus`` in place. In NumPy, dividing by a constant is several times faster than ``%``."""
    values -= values // modulus * modulus
    return values
