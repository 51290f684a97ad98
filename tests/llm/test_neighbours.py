import math

import numpy as np
import pytest

from docketry.llm import queries
from docketry.llm.neighbours import build_index, search_index
from docketry.llm.pruned_graph import (
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
)
from docketry.operators.relational import create_small_dataframe
from tests.llm.corpora import sample_dir, sample_rows, untidy


def table(spark, vectors):
    return create_small_dataframe(
        spark, list(vectors.items()), "vec_id long, embedding array<double>"
    )


def exact_neighbours(vectors, query_id, k=5):
    query = np.array(vectors[query_id])
    candidates = [
        (i, np.array(vector))
        for i, vector in vectors.items()
        if i != query_id and len(vector) == len(query)
    ]
    scored = [
        (i, vector @ query / (np.linalg.norm(vector) * np.linalg.norm(query)))
        for i, vector in candidates
    ]
    return sorted(scored, key=lambda hit: (-hit[1], hit[0]))[:k]


def recall(results, vectors, query_ids):
    expected = {
        (query, i): score
        for query in query_ids
        for i, score in exact_neighbours(vectors, query)
    }
    hits = [row for row in results if (row.query_id, row.vec_id) in expected]
    assert len(results) == len(expected)
    assert [row.score for row in hits] == pytest.approx(
        [expected[row.query_id, row.vec_id] for row in hits], abs=1e-14
    )
    return len(hits) / len(expected)


def test_recall_on_sample_embeddings(spark):
    vectors = {row["vec_id"]: row["embedding"] for row in sample_rows("embeddings")}
    results = queries.nearest_embeddings(spark, sample_dir()).collect()
    assert recall(results, vectors, [i for i in vectors if i % 50 == 0]) >= 0.9


def test_search_across_shards_and_blocks_with_duplicate_vectors(spark):
    points = np.random.default_rng(1).normal(size=(1500, 16))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = table(spark, vectors)
    index_df = build_index(vectors_df, per_shard=500)
    assert sorted(i for node in index_df.collect() for i in node.vec_ids) == list(
        vectors
    )
    results = search_index(
        index_df, vectors_df.where("vec_id % 50 = 0"), per_block=10
    ).collect()
    assert recall(results, vectors, range(0, 1500, 50)) >= 0.99
    assert [row.vec_id for row in sorted(results) if row.query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        0: [1.0, 0.0],
        1: [2.0, 0.0],
        2: [1.0, 1.0],
        3: [-1.0, 0.0],
        4: [1.0, 2.0, 3.0],
    }
    invalid = {
        5: None,
        6: [],
        7: [0.0, -0.0],
        8: [1.0, None],
        9: [math.nan, 1.0],
        10: [1.0, -math.inf],
    }
    vectors_df = untidy(
        table(spark, valid | invalid | {2: [1e300, 1e300]}), "vec_id", "embedding"
    )
    results = sorted(search_index(build_index(vectors_df), vectors_df).collect())
    expected = [
        (q, rank, *hit)
        for q in valid
        for rank, hit in enumerate(exact_neighbours(valid, q), 1)
    ]
    assert np.allclose(results, expected)


def test_handles_empty_input(spark):
    assert search_index(build_index(table(spark, {})), table(spark, {})).collect() == []


@pytest.mark.parametrize("n_clusters", [1, 30])
def test_graph_search_has_high_recall_with_narrow_beam(n_clusters):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(n_clusters, 64)) * 3 * (n_clusters > 1)
    points = (
        centres[rng.integers(n_clusters, size=4100)] + rng.normal(size=(4100, 64))
    ).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index_vectors = points[:4000]
    query_vectors = points[4000:]
    beams = beam_search(
        index_vectors,
        *build_graph(index_vectors, GraphSettings()),
        query_vectors,
        width=64
    )
    nearest = np.argsort(-query_vectors @ index_vectors.T)[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected, beam)
                for expected, beam in zip(nearest, beams, strict=True)
            ]
        )
        >= 0.95
    )


def test_pruning_keeps_diverse_edges_and_higher_alpha_keeps_more():
    angles = np.radians([0, 10, 12, 100, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    strict, relaxed = (
        robust_prune(
            points,
            np.array([0]),
            np.array([[1, 2, 3, 4]]),
            GraphSettings(degree=3, alpha=alpha),
        )[0].tolist()
        for alpha in (1.0, 1.2)
    )
    assert (strict, relaxed) == ([1, 4, 5], [1, 4, 3])


@pytest.mark.parametrize("crowd", ["near", "scaled", "scaled in single precision"])
def test_recall_with_one_third_of_vectors_in_dense_cluster(spark, crowd):
    """A hit is correct if its cosine similarity is at least the fifth best, within floating-point tolerance."""
    rng = np.random.default_rng(3)
    points = rng.normal(size=(3000, 64))
    perturbed = points[0] + rng.normal(size=(1000, 64)) * 1e-5
    scaled = points[0] * rng.random((1000, 1))
    points[::3] = perturbed if crowd == "near" else scaled
    points = points.astype(np.float32 if "single" in crowd else float).astype(float)
    vectors_df = table(spark, dict(enumerate(points.tolist())))
    results = sorted(
        search_index(
            build_index(vectors_df), vectors_df.where("vec_id % 50 = 0")
        ).collect()
    )

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = {
        query: unit_vectors @ unit_vectors[query] for query in range(0, 3000, 50)
    }
    is_correct = [
        cosines[query][hit] >= np.sort(cosines[query])[-6] - 1e-15
        for query, _, hit, _ in results
    ]
    assert len(results) == 300 and np.mean(is_correct) >= 0.95
    if crowd == "scaled":
        assert [row[2:] for row in results if row.query_id == 150] == [
            (vec_id, 1.0) for vec_id in (0, 3, 6, 9, 12)
        ]
