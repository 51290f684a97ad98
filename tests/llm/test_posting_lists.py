import random
from itertools import combinations

import numpy as np
import pytest

from docketry.llm.arrays import mix64, lengths_to_offsets
from docketry.llm.posting_lists import (
    MAX_UNSPLIT_LIST,
    Postings,
    connect_candidates,
    token_signatures,
)
from docketry.llm.token_sets import JaccardThreshold, TokenSets


class CountingThreshold(JaccardThreshold):
    n_pairs = 0

    def is_met(self, overlap, size, other_size):
        self.n_pairs += np.size(overlap)
        return super().is_met(overlap, size, other_size)


def find_posting_list_roots(token_id_sets, threshold):
    """Return each set's component root. Each set is token 0 followed by its hashed ids; sizes must be ascending."""
    tokens = [
        np.append(np.uint64(0), mix64(np.array(list(token_ids), np.uint64)))
        for token_ids in token_id_sets
    ]
    sets = TokenSets.of(
        np.concatenate(tokens),
        lengths_to_offsets([len(set_tokens) for set_tokens in tokens]),
    )
    bit = np.uint64(1) << (sets.tokens & 63)
    is_high = sets.tokens & 64 > 0
    bitmaps = (sets.parity(bit * mask).view(np.uint64) for mask in (~is_high, is_high))
    postings = Postings(
        np.zeros(len(tokens), np.uint64), sets.sizes, sets.sizes, *bitmaps
    )
    return connect_candidates(
        postings, token_signatures(sets.tokens), sets.offsets[:-1] + 1, threshold
    )


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.8, 1])
def test_split_posting_list_connects_all_similar_pairs(similarity):
    """Each generated pair has the minimum required overlap, with the shared tokens sorted as late as possible."""
    threshold = JaccardThreshold(similarity)
    rng = random.Random(1)
    token_id_sets = []
    for size in range(1, 200):
        for other_size in {size, threshold.largest_partner(size, size)}:
            n_shared = threshold.least_overlap(size, other_size)
            token_ids = np.array(
                rng.sample(range(10**9), size + other_size - n_shared - 1), np.uint64
            )
            token_ids = token_ids[np.argsort(mix64(token_ids))].tolist()
            n_first_only = size - n_shared
            n_unshared = size + other_size - 2 * n_shared
            token_id_sets += [
                frozenset(token_ids[:n_first_only] + token_ids[n_unshared:]),
                frozenset(token_ids[n_first_only:]),
            ]
    token_id_sets.sort(key=len)
    assert len(token_id_sets) > MAX_UNSPLIT_LIST

    roots = find_posting_list_roots(token_id_sets, threshold)
    for (a, first), (b, second) in combinations(enumerate(token_id_sets), 2):
        if threshold.is_met(len(first & second) + 1, len(first) + 1, len(second) + 1):
            assert roots[a] == roots[b]


@pytest.mark.parametrize("n_sets", [4_000, 16_000])
def test_long_posting_list_of_dissimilar_sets_needs_few_comparisons(n_sets):
    threshold = CountingThreshold(0.8)
    rng = random.Random(1)
    roots = find_posting_list_roots(
        [rng.sample(range(10**6), 19) for _ in range(n_sets)], threshold
    )
    assert roots.tolist() == list(range(n_sets))
    assert threshold.n_pairs < 10 * n_sets
