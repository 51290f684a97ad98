"""Find candidate pairs of similar sets in a posting list, using only the metadata stored in the postings.

Two similar sets both appear in the posting list of their first common token. Their second common token is at most one
position past each set's prefix. Each posting therefore stores short signatures of the tokens up to that position (its
*followers*), and long lists are partitioned by signature (Wang, Li and Feng, "Can we beat the prefix filtering?",
2012).
"""

from typing import NamedTuple

import numpy as np

from docketry.llm.arrays import (
    parent_indices,
    chunk_slices,
    ranges,
    run_offsets,
    union_sets,
)
from docketry.llm.token_sets import JaccardThreshold

SIGNATURE_DTYPE = np.dtype("<u2")

# A set's signature count is quadratic in its prefix length, so longer prefixes match on the first common token only.
MAX_SIGNATURE_PREFIX = 32

# Up to this length, scanning a posting list is cheaper than splitting it.
MAX_UNSPLIT_LIST = 256

_POSTINGS_PER_SCAN = 250_000
_STEPS_BETWEEN_UNIONS = 16


class Postings(NamedTuple):
    """Postings sorted by ``token`` and ``size``, with each set's maximum overlap (``rest``) and token bitmap."""

    token: np.ndarray
    size: np.ndarray
    rest: np.ndarray
    low_bits: np.ndarray
    high_bits: np.ndarray


def token_signatures(tokens: np.ndarray) -> np.ndarray:
    """Return a 16-bit signature for each token, taken from bits that the bitmaps do not use."""
    return (tokens >> 8).astype(SIGNATURE_DTYPE)


def n_followers(
    size: np.ndarray, rest: np.ndarray, threshold: JaccardThreshold
) -> np.ndarray:
    """Return the number of follower signatures stored with each posting."""
    prefix = threshold.prefix_length(size)
    return np.where(
        prefix <= MAX_SIGNATURE_PREFIX,
        np.maximum(np.minimum(prefix, size - 1) - (size - rest), 0),
        0,
    )


def posting_list_starts(token: np.ndarray) -> np.ndarray:
    """Return the start index of each posting's list. The input must be sorted by token."""
    offsets = run_offsets(token)
    return offsets[:-1].repeat(np.diff(offsets))


def connect_candidates(
    postings: Postings,
    signatures: np.ndarray,
    signature_starts: np.ndarray,
    threshold: JaccardThreshold,
) -> np.ndarray:
    """Union the pairs of postings that pass all filters, and return each posting's component root.

    Each posting's follower signatures begin at its ``signature_starts`` offset in ``signatures``.
    """
    posting_idx, signature, n_skipped = _split_posting_lists(
        postings, signatures, signature_starts, threshold
    )
    offsets = run_offsets(signature, postings.token[posting_idx])
    lengths = np.diff(offsets)
    starts = offsets[:-1][lengths > 1]
    lengths = lengths[lengths > 1]

    roots = np.arange(len(postings.token))
    for chunk in chunk_slices(lengths, _POSTINGS_PER_SCAN):
        entries = ranges(starts[chunk], lengths[chunk])
        indices = posting_idx[entries]
        size, rest, *bits = (column[indices] for column in postings[1:])
        chunk_roots = _scan_posting_lists(
            Postings(
                parent_indices(lengths[chunk]), size, rest - n_skipped[entries], *bits
            ),
            threshold,
        )
        roots = union_sets(roots, indices, indices[chunk_roots])
    return roots


def _split_posting_lists(
    postings: Postings,
    signatures: np.ndarray,
    signature_starts: np.ndarray,
    threshold: JaccardThreshold,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition long posting lists by follower signature.

    Returns each entry's posting index, signature and number of preceding followers, sorted by signature, token and
    size. Signature 0 is used for postings that must be compared without a second token: those in short lists, sets so
    small that one common token may suffice, and sets that have no signatures or may match a set that has none.
    """
    token, size, rest, *_ = postings
    lengths = np.diff(run_offsets(token))
    is_split = (lengths > MAX_UNSPLIT_LIST).repeat(lengths)
    max_size = np.maximum(size, threshold.largest_partner(size, rest))
    needs_fallback = (threshold.least_partner(size) < 2) | (
        threshold.prefix_length(max_size) > MAX_SIGNATURE_PREFIX
    )
    n_fallback = (~is_split | needs_fallback).astype(np.int64)

    n_entries = n_fallback + n_followers(size, rest, threshold) * is_split
    posting_idx = parent_indices(n_entries)
    follower_idx = ranges(-n_fallback, n_entries).astype(np.int8)
    signature = np.zeros(len(posting_idx), SIGNATURE_DTYPE)
    has_signature = follower_idx >= 0
    signature[has_signature] = signatures[
        signature_starts[posting_idx[has_signature]] + follower_idx[has_signature]
    ]
    order = np.argsort(signature, kind="stable")
    return posting_idx[order], signature[order], np.maximum(follower_idx[order], 0)


def _scan_posting_lists(postings: Postings, threshold: JaccardThreshold) -> np.ndarray:
    """Like ``connect_candidates``, but compare all pairs in each list that pass the length filter.

    Each posting is compared with the shortest line in its list first, then all postings advance in lockstep through
    their longer candidates. Runs of candidates already in the same component are skipped, so the cost of a cluster of
    near-duplicates is linear in its size.
    """
    token, size, rest, low_bits, high_bits = postings

    def filter_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        # Each token flips one of 128 bits, so every differing bit implies a token found in only one of the two lines.
        hamming = np.bitwise_count(low_bits[a] ^ low_bits[b]) + np.bitwise_count(
            high_bits[a] ^ high_bits[b]
        )
        max_overlap = np.minimum(
            (size[a] + size[b] - hamming) // 2, np.minimum(rest[a], rest[b])
        )
        passes = threshold.is_met(max_overlap, size[a], size[b])
        return np.array([a[passes], b[passes]])

    n, starts = len(token), posting_list_starts(token)
    max_size = np.clip(threshold.largest_partner(size, rest), 0, size.max(initial=0))
    stop = np.searchsorted(starts << 32 | size, starts << 32 | max_size, side="right")
    roots, run_end = np.arange(n), np.arange(1, n + 1)
    a, b, edges, step = roots, run_end, [filter_pairs(starts, roots)], 0
    while len(a):
        within_length = b < stop[a]
        a, b, step = a[within_length], b[within_length], step + 1
        if (pairs := filter_pairs(a, b)).size or not edges:
            edges.append(pairs)
        if step.bit_count() == 1 or len(edges) > _STEPS_BETWEEN_UNIONS or not len(a):
            roots = union_sets(roots, *np.hstack(edges))
            edges = []
            runs = run_offsets(roots)
            run_end = runs[1:].repeat(np.diff(runs))
        b = np.where(roots[a] == roots[b], run_end[b], b + 1)
    return roots
