"""Per-shard nearest-neighbour graph over unit vectors, with robust pruning (Subramanya et al., "DiskANN", 2019).

Searches and pruning are batched so that NumPy can vectorize them. Adjacency lists are padded with the node count as a
sentinel for "no node". Distances are computed from vector differences rather than cosines, which lack the
floating-point precision to distinguish the members of a dense cluster.
"""

from dataclasses import dataclass

import numpy as np

from docketry.llm.arrays import parent_indices, ranges, run_offsets
from docketry.settings import require

_ROWS_PER_BATCH = 256

# Nodes in a dense cluster only link within it, so searches start from this many entry points spread over the graph.
_N_ENTRY_POINTS = 64


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    Pruning keeps up to ``degree`` neighbours from the nodes visited by a search with beam width ``build_beam``. A
    candidate is dropped if an already selected neighbour is ``alpha`` times closer to it than the node itself is.
    """

    degree: int = 32
    build_beam: int = 64
    alpha: float = 1.2

    def __post_init__(self):
        require(
            self.degree > 0 and self.build_beam > 0 and self.alpha >= 1,
            "degree, beam and alpha must be 1 or more",
        )


def build_graph(
    vectors: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Build the graph and return its adjacency lists and entry points.

    The entry points are the medoid, a random sample, and any additional nodes needed to make every node reachable.
    """
    n = len(vectors)
    graph = np.full((n, settings.degree + settings.degree // 2), n, np.int32)
    medoid = np.array([np.argmax(vectors @ vectors.mean(axis=0))])
    pending = np.random.RandomState(0).permutation(np.delete(np.arange(n), medoid))
    entry_points = np.concatenate([medoid, pending[: _N_ENTRY_POINTS - 1]])
    while len(pending):
        n_added = n - len(pending)
        # Nodes inserted in the same batch cannot find each other, so keep batches small relative to the graph.
        nodes, pending = np.split(pending, [min(_ROWS_PER_BATCH, 1 + n_added // 8)])
        _, visited = _batched_beam_search(
            vectors, graph, entry_points[:n_added], vectors[nodes], settings.build_beam
        )
        graph[nodes, : settings.degree] = robust_prune(
            vectors, nodes, visited, settings
        )
        _add_reverse_edges(vectors, graph, nodes, settings)
    return graph, _select_entry_points(graph, entry_points)


def beam_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the ``width`` nearest nodes that a best-first search finds for each query, in no particular order."""
    batches = (
        queries[start : start + _ROWS_PER_BATCH]
        for start in range(0, len(queries), _ROWS_PER_BATCH)
    )
    return np.concatenate(
        [
            _batched_beam_search(vectors, graph, entry_points, batch, width)[0]
            for batch in batches
        ]
    )


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select each node's neighbours by repeatedly taking the nearest candidate and pruning those it occludes."""
    n, rows = len(vectors), np.arange(len(nodes))
    deltas = vectors[np.minimum(candidates, n - 1)] - vectors[nodes, None]
    sq_norms = np.einsum("ncd,ncd->nc", deltas, deltas)
    dot_products = deltas @ deltas.transpose(0, 2, 1)
    distances = np.where(candidates == n, np.inf, sq_norms)
    neighbours = np.full((len(nodes), settings.degree), n, np.int32)
    for slot in range(min(settings.degree, candidates.shape[1])):
        nearest = distances.argmin(axis=1)
        neighbours[:, slot] = np.where(
            np.isfinite(distances[rows, nearest]), candidates[rows, nearest], n
        )
        distances_to_nearest = (
            sq_norms + sq_norms[rows, nearest, None] - 2 * dot_products[rows, nearest]
        )
        distances[settings.alpha**2 * distances_to_nearest < distances] = np.inf
        distances[rows, nearest] = np.inf
    return neighbours


def _batched_beam_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the final beam and the expanded nodes for each query in a batch."""
    n = len(vectors)
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, n] = True
    beam = np.full((len(queries), width), n, np.int32)
    distances = np.full(beam.shape, np.inf)
    is_open = np.zeros(beam.shape, bool)
    candidates = np.tile(entry_points.astype(np.int32), (len(queries), 1))
    expanded = []
    while True:
        is_new = ~seen[rows, candidates]
        seen[rows, candidates] = True
        new_dists = np.full(candidates.shape, np.inf)
        deltas = vectors[candidates[is_new]] - queries[np.nonzero(is_new)[0]]
        new_dists[is_new] = np.einsum("id,id->i", deltas, deltas)
        distances = np.hstack([distances, new_dists])
        top_k = (
            np.argpartition(distances, width - 1, axis=1)[:, :width]
            + rows * distances.shape[1]
        )
        distances = distances.take(top_k)
        is_open = np.hstack([is_open, is_new]).take(top_k)
        beam = np.hstack([beam, np.where(is_new, candidates, n)]).take(top_k)
        if not is_open.any():
            return beam, np.hstack(expanded)
        nearest = np.where(is_open, distances, np.inf).argmin(axis=1, keepdims=True)
        nodes = np.where(is_open[rows, nearest], beam[rows, nearest], n)
        is_open[rows, nearest] = False
        expanded.append(nodes)
        candidates = np.where(nodes < n, graph[np.minimum(nodes[:, 0], n - 1)], n)


def _add_reverse_edges(
    vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, settings: GraphSettings
) -> None:
    """Add edges from the new nodes' neighbours back to them, and prune any adjacency list that overflows."""
    n, capacity = graph.shape
    rows, slots = np.nonzero(graph[nodes] < n)
    order = np.argsort(graph[nodes[rows], slots], kind="stable")
    sources = nodes[rows][order]
    targets = graph[nodes[rows], slots][order]
    offsets = run_offsets(targets)
    targets = targets[offsets[:-1]]
    counts = np.diff(offsets)
    incoming = np.full((len(targets), counts.max()), n, np.int32)
    incoming[parent_indices(counts), ranges(0, counts)] = sources
    merged = np.sort(np.hstack([graph[targets], incoming]), axis=1)
    graph[targets] = merged[:, :capacity]

    degrees = (merged < n).sum(axis=1)
    overflow_rows = np.argsort(degrees, kind="stable")[
        np.count_nonzero(degrees <= capacity) :
    ]
    for start in range(0, len(overflow_rows), _ROWS_PER_BATCH):
        batch = overflow_rows[start : start + _ROWS_PER_BATCH]
        neighbours = robust_prune(
            vectors, targets[batch], merged[batch, : degrees[batch].max()], settings
        )
        graph[targets[batch]] = np.pad(
            neighbours, [(0, 0), (0, capacity - settings.degree)], constant_values=n
        )


def _select_entry_points(graph: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    visited = np.append(np.zeros(len(graph), bool), True)
    entry_points = []
    while len(seeds):
        entry_points.append(frontier := seeds)
        while len(frontier):
            visited[frontier] = True
            neighbours = np.unique(graph[frontier])
            frontier = neighbours[~visited[neighbours]]
        seeds = np.flatnonzero(~visited)[:1]
    return np.concatenate(entry_points)
