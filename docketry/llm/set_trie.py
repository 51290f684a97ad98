"""Cluster similar sets using a trie search and union-find.

Each set is stored as a path of its tokens in global order. Sets with a common prefix share nodes, so a search computes
the overlap along a shared edge only once. A subtree is pruned if the remainder of its longest path, or of the probe,
cannot reach the overlap required by its smallest set, or if all its sets are already in the probe's component.
"""

from dataclasses import dataclass, field

import numpy as np

from docketry.llm.arrays import lengths_to_offsets
from docketry.llm.token_sets import JaccardThreshold


@dataclass(slots=True)
class _Node:
    """Trie node with incoming ``edge``. A leaf holds the single set ``first``; an internal node has two children.

    A multi-way branch is stored as a small tree of nodes with empty edges, so its bounds can prune many paths at once.
    """

    edge: np.ndarray
    first: int
    least_size: int
    longest_rest: int
    children: list["_Node"] = field(default_factory=list)
    all_linked: bool = False


class SetTrie:
    """Similarity index over ``sets`` (ascending token arrays). Only the set ids in ``indexed_ids`` are indexed.

    Sets with equal ``labels`` start in the same component.
    """

    def __init__(
        self,
        sets: list[np.ndarray],
        labels: list[int],
        indexed_ids: list[int],
        threshold: JaccardThreshold,
    ):
        self._threshold = threshold
        self._sizes = [len(tokens) for tokens in sets]
        root_by_label: dict[int, int] = {}
        self._parents = [
            root_by_label.setdefault(label, set_id)
            for set_id, label in enumerate(labels)
        ]

        # Drop tokens unique to one set: they never add to an overlap and would prevent prefix sharing.
        _, token_ids, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[token_ids] > 1
        self._paths = np.split(
            token_ids[is_shared],
            lengths_to_offsets(is_shared)[lengths_to_offsets(self._sizes)[1:-1]],
        )
        self._in_probe = np.zeros(len(counts), bool)
        self._root = self._build(
            sorted(
                indexed_ids,
                key=lambda s: (self._paths[s].astype(">u4").tobytes(), self._sizes[s]),
            )
        )

    def leader(self, set_id: int) -> int:
        """Return the union-find root of the set's current connected component."""
        parents = self._parents
        while parents[set_id] != set_id:
            parents[set_id] = set_id = parents[parents[set_id]]
        return set_id

    def link(self, probe: int) -> None:
        """Union the probe set with every indexed set that meets the similarity threshold."""
        path = self._paths[probe]
        size = self._sizes[probe]
        find_root = self.leader
        self._in_probe[path] = True
        stack = [(self._root, 0, len(path))]
        while stack:
            node, overlap, probe_remaining = stack.pop()
            min_overlap = self._threshold.least_overlap(size, node.least_size)
            if overlap + min(probe_remaining, node.longest_rest) < min_overlap:
                continue
            if not node.all_linked:
                root = find_root(node.first)
                node.all_linked = all(
                    child.all_linked and find_root(child.first) == root
                    for child in node.children
                )
            if node.all_linked and find_root(node.first) == find_root(probe):
                continue
            if len(node.edge):
                overlap += np.count_nonzero(self._in_probe[node.edge])
                probe_remaining = len(path) - int(
                    path.searchsorted(node.edge[-1], "right")
                )
            if node.children:
                stack += [(child, overlap, probe_remaining) for child in node.children]
            elif overlap >= min_overlap:
                self._parents[find_root(probe)] = find_root(node.first)
        self._in_probe[path] = False

    def _build(self, set_ids: list[int]) -> _Node:
        """Build the trie from sets sorted by path, splitting each range at its shortest adjacent common prefix."""
        paths = [self._paths[set_id] for set_id in set_ids]
        lengths = np.array([len(path) for path in paths])
        sizes = np.array(self._sizes)[set_ids]
        lcp = np.array(
            [
                _common_prefix_length(a, b)
                for a, b in zip(paths, paths[1:], strict=False)
            ],
            np.int64,
        )
        roots: list[_Node] = []
        stack = [(roots, 0, len(set_ids), 0)]
        while stack:
            siblings, low, high, depth = stack.pop()
            end = lcp[low : high - 1].min(initial=lengths[low])
            remaining = int(lengths[low:high].max() - depth)
            siblings.append(
                node := _Node(
                    paths[low][depth:end],
                    set_ids[low],
                    int(sizes[low:high].min()),
                    remaining,
                )
            )
            if high - low > 1:
                split_points = np.flatnonzero(lcp[low : high - 1] == end)
                middle = low + 1 + split_points[len(split_points) // 2]
                stack += [
                    (node.children, low, middle, end),
                    (node.children, middle, high, end),
                ]
        return roots[0]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    return int(np.append(a[:n] != b[:n], True).argmax())
