"""Approximate nearest neighbour search by cosine similarity, using beam search over one pruned graph per shard.

Vectors are hash-partitioned by id, so shards are balanced regardless of the vector distribution. Rows are dropped if
the id is null, or if the vector is null, empty, zero, or has a null or non-finite component. Duplicate ids keep the
greatest vector. Only vectors with the same number of dimensions are compared, and other columns are ignored.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.arrays import (
    elements,
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_offsets,
)
from docketry.llm.corpus import deduplicate_by_key
from docketry.llm.pruned_graph import GraphSettings, beam_search, build_graph
from docketry.llm.scratch import save
from docketry.settings import require

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 65_536
SEARCH_BEAM = 128

# Counts per vector length are collected to the driver, so cap the number of distinct lengths.
MAX_DISTINCT_DIMENSIONS = 1000

# Unit vectors that match to this many bits differ only by rounding error and are treated as the same direction.
_DIRECTION_BITS = 46

_RESCORE_BATCH_SIZE = 128
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    per_shard: int = VECTORS_PER_SHARD,
) -> DataFrame:
    """Build an index of ``vec_id`` and ``embedding`` as a plain table that can be stored and searched repeatedly.

    Each row is a ``node`` in the graph for one (``dimensions``, ``shard``) pair, with its ``embedding``, ``neighbours``
    and ``is_entry`` flag. Within a shard, vectors with the same direction, such as scaled copies, share one node with
    multiple ``vec_ids``: they tie for every query, and as separate nodes they would displace all other edges.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        directions = np.rint(
            np.ldexp(_l2_normalize(_to_embedding_matrix(shard)), _DIRECTION_BITS)
        ).astype(np.int64)
        _, first_indices, node_ids = np.unique(
            directions, axis=0, return_index=True, return_inverse=True
        )
        embeddings = _to_embedding_matrix(shard)[first_indices]
        graph, entry_nodes = build_graph(_l2_normalize(embeddings), settings)
        n_nodes = len(embeddings)
        is_edge = graph < len(embeddings)
        vec_ids = shard["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")]
        return pa.table(
            {
                "dimensions": shard["dimensions"][:n_nodes],
                "shard": shard["shard"][:n_nodes],
                "node": np.arange(n_nodes, dtype=np.int32),
                "vec_ids": make_list_array(
                    vec_ids, lengths_to_offsets(np.bincount(node_ids))
                ),
                "embedding": make_list_array(
                    embeddings.ravel(), np.arange(n_nodes + 1) * embeddings.shape[1]
                ),
                "neighbours": make_list_array(
                    graph[is_edge], lengths_to_offsets(is_edge.sum(axis=1))
                ),
                "is_entry": np.isin(np.arange(n_nodes), entry_nodes),
            }
        )

    valid_df = _filter_valid_vectors(vectors)
    n_shards = _count_by_dimensions(valid_df, F.ceil(F.count("*") / per_shard))
    sharded = valid_df.withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), _lookup_by_dimensions(n_shards))
    )
    node_schema = "node int, vec_ids array<long>, embedding array<double>, neighbours array<int>, is_entry boolean"
    shards = _repartition_by_group(
        sharded, sum(n_shards.values()), "dimensions", "shard"
    ).groupBy("dimensions", "shard")
    return save(
        shards.applyInArrow(
            build_shard_index, f"dimensions int, shard long, {node_schema}"
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = SEARCH_BEAM,
    per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision cosine similarity of the
    original vectors. Ties go to the smaller ``vec_id``. If there are fewer than ``k`` other rows, all are returned.
    Each task holds one shard and one block of queries, so nothing is broadcast.
    """
    require(0 < k < beam_width, "k must be positive and smaller than the beam")
    query_df = _filter_valid_vectors(queries)
    n_shards = _count_by_dimensions(index, F.max("shard") + 1)
    n_blocks = _count_by_dimensions(query_df, F.ceil(F.count("*") / per_block))
    n_cells = sum(
        count * n_blocks.get(dimensions, 0) for dimensions, count in n_shards.items()
    )

    def explode_range(counts: dict[int, int]) -> Column:
        return F.explode(
            F.sequence(F.lit(0).cast("long"), _lookup_by_dimensions(counts) - 1)
        )

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        hits = (
            _search_shard(shard.sort_by("node"), block, k, beam_width)
            if len(shard) and len(block)
            else ()
        )
        return pa.Table.from_batches(hits, _HITS_SCHEMA)

    cell_keys = "dimensions", "shard", "block"
    query_df = query_df.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), _lookup_by_dimensions(n_blocks))
    )
    sides = index.withColumn("block", explode_range(n_blocks)), query_df.withColumn(
        "shard", explode_range(n_shards)
    )
    shards, blocks = (
        _repartition_by_group(side, n_cells, *cell_keys).groupBy(*cell_keys)
        for side in sides
    )
    hits = shards.cogroup(blocks).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int
) -> Iterator[pa.RecordBatch]:
    vectors = _to_embedding_matrix(shard)
    queries = _to_embedding_matrix(block)
    query_ids = block["vec_id"].to_numpy()
    vec_ids, id_offsets = elements(shard["vec_ids"])
    edges, edge_offsets = elements(shard["neighbours"])
    degrees = np.diff(edge_offsets)
    graph = np.full((len(vectors), max(1, degrees.max())), len(vectors), np.int32)
    graph[parent_indices(degrees), ranges(0, degrees)] = edges
    candidates = beam_search(
        _l2_normalize(vectors),
        graph,
        np.flatnonzero(shard["is_entry"]),
        _l2_normalize(queries),
        beam_width,
    )

    # Use extended precision so that equal cosines round to the same double and ties break by id, not rounding error.
    vectors = _scale_by_power_of_two(vectors).astype(np.longdouble)
    queries = _scale_by_power_of_two(queries).astype(np.longdouble)
    vector_norms = np.linalg.norm(vectors, axis=1)
    query_norms = np.linalg.norm(queries, axis=1)
    for start in range(0, len(queries), _RESCORE_BATCH_SIZE):
        query_idx, beam_idx = np.nonzero(
            candidates[start : start + _RESCORE_BATCH_SIZE] < len(vectors)
        )
        query_idx += start
        nodes = candidates[query_idx, beam_idx]
        dot_products = np.einsum("id,id->i", vectors[nodes], queries[query_idx])
        scores = (dot_products / (vector_norms[nodes] * query_norms[query_idx])).astype(
            np.float64
        )

        # Only a node's k + 1 smallest ids can reach the top k; the extra one allows for the query's own id.
        counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
        hits = [
            query_ids[query_idx].repeat(counts),
            vec_ids[ranges(id_offsets[nodes], counts)],
            scores.repeat(counts),
        ]
        ranked = pa.record_batch(hits, _HITS_SCHEMA).filter(hits[0] != hits[1])
        ranked = ranked.sort_by(
            [
                ("query_id", "ascending"),
                ("score", "descending"),
                ("vec_id", "ascending"),
            ]
        )
        yield ranked.filter(
            ranges(0, np.diff(run_offsets(ranked["query_id"].to_numpy()))) < k
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.selectExpr(
        "cast(vec_id AS long) AS vec_id",
        "cast(embedding AS array<double>) AS embedding",
    )
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_df = deduplicate_by_key(df, "vec_id", "embedding").where(
        is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return valid_df.withColumn("dimensions", F.size("embedding"))


def _count_by_dimensions(df: DataFrame, count_expr: Column) -> dict[int, int]:
    counts = df.groupBy("dimensions").agg(count_expr).take(MAX_DISTINCT_DIMENSIONS + 1)
    require(
        len(counts) <= MAX_DISTINCT_DIMENSIONS,
        f"the vectors have more than {MAX_DISTINCT_DIMENSIONS} different lengths",
    )
    return dict(counts)


def _lookup_by_dimensions(counts: dict[int, int]) -> Column:
    count_map = F.create_map(
        *(F.lit(value) for entry in counts.items() for value in entry)
    )
    return F.try_element_at(count_map.cast("map<int, long>"), "dimensions")


def _repartition_by_group(df: DataFrame, n_groups: int, *keys: str) -> DataFrame:
    """Repartition to an explicit count so Spark does not coalesce by size: groups are small but compute-heavy."""
    return df.repartition(max(1, 2 * n_groups - 1), *keys)


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return elements(table["embedding"])[0].reshape(len(table), -1)


def _scale_by_power_of_two(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosines stay bit-for-bit identical."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _scale_by_power_of_two(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
