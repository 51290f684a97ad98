"""Group near-duplicate documents with an exact, trie-based similarity join on their word n-gram (shingle) sets.

1. Deduplicate identical shingle sets, keeping the smallest document id as the representative.
2. Build candidate groups by prefix filtering: with shingles ordered rarest first, similar sets have their first common
   shingle within short prefixes. The *leader* of a shingle found in several prefixes is the first document with it in
   its prefix, and each document joins the group of each of its leaders. Only these candidates are joined to their
   text, once per group rather than once per shingle.
3. Index each group in a ``SetTrie`` and probe it with the group's members. A task emits one edge per document instead
   of every similar pair.
4. Split large groups into blocks. Members left outside the group's largest component then probe all of its blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.arrays import (
    make_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    text_chunk_slices,
)
from docketry.llm.corpus import deduplicate_by_key, select_texts, join_doc_results
from docketry.llm.groups import (
    assign_probe_cells,
    in_blocks,
    map_groups,
    apply_positional_filter,
)
from docketry.llm.scratch import leaving_only_its_result, save
from docketry.llm.set_trie import SetTrie
from docketry.llm.token_sets import (
    CHUNK_BYTES,
    JaccardThreshold,
    RarityOrder,
    TokenSets,
)
from docketry.llm.words import hashed_words
from docketry.operators.components import connected_components
from docketry.operators.relational import salted_join
from docketry.settings import require

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
SETS_PER_BLOCK = 1024

# A set's weight in its block grows by one per this many shingles, which bounds the block's memory use.
_SHINGLES_PER_WEIGHT = 1024

_TokenSetBuilder = Callable[[pa.Array], TokenSets]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's shingles are its distinct n-grams of ``shingle_words`` words; a shorter document has one shingle of all
    its words. Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. Two documents are
    connected if their Jaccard similarity is greater than or equal to ``similarity``. Null texts and texts without words
    match nothing, and an unmatched document is its own component. Rows with a null id are dropped, duplicate ids keep
    the greatest text, and other columns are ignored.
    """
    texts = select_texts(deduplicate_by_key(docs.select("doc_id", "text")))
    return _find_components(
        texts, shingle_words, JaccardThreshold(similarity), per_block
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_near_duplicates`` component, with all its columns."""
    docs = deduplicate_by_key(docs)
    components = _find_components(
        select_texts(docs), shingle_words, JaccardThreshold(similarity), SETS_PER_BLOCK
    )
    return join_doc_results(
        docs, components.where("component_id != doc_id"), "left_anti"
    ).select("row.*")


@leaving_only_its_result
def _find_components(
    texts: DataFrame, shingle_words: int, threshold: JaccardThreshold, per_block: int
) -> DataFrame:
    require(shingle_words > 0, "a shingle has at least one word")
    sets_of = RarityOrder(
        texts, partial(_hash_shingles, width=shingle_words)
    ).sets_function()
    schema = "doc_id long, n_shingles long, low long, high long, n_leading int, n_needed int, prefix array<long>"
    profiles = save(
        texts.mapInArrow(
            partial(_build_profiles, sets_of=sets_of, threshold=threshold), schema
        )
    )

    representatives = (
        profiles.where("n_shingles > 0")
        .groupBy("low", "high")
        .agg(F.min("doc_id").alias("first"))
    )
    id_mapping = salted_join(
        profiles.drop("prefix"), representatives, "low", "high", spread_by="doc_id"
    )
    id_mapping = save(
        id_mapping.selectExpr(
            "doc_id", "n_shingles", "coalesce(first, doc_id) AS first"
        )
    )
    distinct = profiles.join(
        id_mapping.where("first != doc_id").hint("shuffle_hash"), "doc_id", "left_anti"
    )
    members = _join_texts(
        texts,
        in_blocks(
            apply_positional_filter(_find_candidate_groups(distinct), threshold),
            per_block,
        ),
    )

    components = _link_members(
        members,
        partial(_find_links_in_cells, sets_of=sets_of, threshold=threshold),
        per_block,
    )
    labeled = salted_join(
        id_mapping,
        components.withColumnRenamed("doc_id", "first"),
        "first",
        spread_by="doc_id",
    )
    return labeled.selectExpr(
        "doc_id", "n_shingles", "coalesce(label, first) AS component_id"
    )


def _find_candidate_groups(profiles: DataFrame) -> DataFrame:
    """Return ``group`` and ``doc_id`` rows such that any two similar documents share a group."""
    postings = profiles.selectExpr(
        "doc_id", "n_leading", "posexplode(prefix) AS (position, token)"
    )
    postings = postings.selectExpr(
        "doc_id", "token", "IF(position < n_leading, position, NULL) AS position"
    )
    leader = F.expr("min(IF(position IS NULL, NULL, doc_id)) AS leader")
    leaders = save(
        postings.groupBy("token")
        .agg(leader, F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    shared_postings = salted_join(
        postings, leaders.hint("shuffle_hash"), "token", spread_by="doc_id", how="inner"
    )
    by_group = shared_postings.groupBy(
        "doc_id", F.expr("IF(position IS NULL, NULL, leader) AS group")
    )
    by_group = by_group.agg(
        F.min("position").alias("position"), F.count("*").alias("n")
    )
    groups = F.collect_list(F.struct("group", "position")).alias("groups")
    overlaps = by_group.groupBy("doc_id").agg(groups, F.sum("n").alias("n_shared"))
    candidates = overlaps.join(profiles.drop("prefix"), "doc_id").where(
        "n_shared >= n_needed"
    )
    members = candidates.selectExpr(
        "doc_id", "n_shingles AS size", "inline(groups)"
    ).where("group IS NOT NULL")
    weight = f"1 + size DIV {_SHINGLES_PER_WEIGHT} AS weight"
    return save(
        members.selectExpr(
            "group",
            "doc_id",
            "doc_id AS member",
            "size",
            "size - position AS rest",
            weight,
        )
    )


def _join_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    return save(texts.join(members.hint("shuffle_hash"), "doc_id"))


def _link_members(members: DataFrame, join_fn: Callable, per_block: int) -> DataFrame:
    """Return each linked ``doc_id`` with the smallest id in its connected component as ``label``."""

    def find_edges(rows: DataFrame, *cell_keys: str) -> DataFrame:
        rows = rows.select(
            *cell_keys, "label", "text", *{"is_probe"}.intersection(rows.columns)
        )
        return map_groups(rows, cell_keys, join_fn, "a long, b long")

    # Partition each split group a second time, independently of the first, so that edges connect across its blocks.
    split_groups = members.where("n_blocks > 1")
    rehashed = split_groups.withColumn(
        "block", F.expr("n_blocks + pmod(hash(doc_id), n_blocks)")
    )
    edges = find_edges(
        members.union(rehashed).withColumn("label", F.col("doc_id")), "group", "block"
    )
    labels = save(_label_components(edges))
    if split_groups.isEmpty():
        return labels

    split_groups = save(
        split_groups.join(labels, "doc_id", "left").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
    )
    sizes = split_groups.groupBy("group", "label").count()
    largest = sizes.groupBy("group").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest")
    )
    probes = (
        salted_join(split_groups, largest, "group", spread_by="doc_id")
        .where("label != largest")
        .drop("largest")
    )
    label_edges = find_edges(
        assign_probe_cells(split_groups, save(probes), per_block),
        "group",
        "block",
        "part",
    )

    # These edges connect component labels, so they form a separate, much smaller graph.
    merged = _label_components(label_edges)
    relabeled = salted_join(
        labels, merged.toDF("label", "new_label"), "label", spread_by="doc_id"
    )
    return (
        relabeled.selectExpr("doc_id", "coalesce(new_label, label) AS label")
        .union(merged)
        .distinct()
    )


def _label_components(edges: DataFrame) -> DataFrame:
    roots = connected_components(edges)
    labels = roots.groupBy("root").agg(F.min("node").alias("label"))
    return salted_join(roots, labels, "root", spread_by="node").selectExpr(
        "node AS doc_id", "label"
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit shingle hashes and per-text offsets. Short texts are zero-padded to fill one shingle."""
    words, offsets = hashed_words(texts)
    n_words = np.diff(offsets)
    padded = np.insert(words, offsets[1:].repeat(width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position, factor in enumerate(
        mix64(np.arange(width, dtype=np.uint64)) | np.uint64(1)
    ):
        hashes += padded[position : position + len(hashes)] * factor
    counts = np.maximum(n_words - width + 1, n_words > 0)
    starts = offsets[:-1] + width * np.arange(len(texts))
    return hashes[ranges(starts, counts)], lengths_to_offsets(counts)


def _build_profiles(
    batches: Iterator[pa.RecordBatch],
    sets_of: _TokenSetBuilder,
    threshold: JaccardThreshold,
) -> Iterator[pa.RecordBatch]:
    """Yield the size, 128-bit digest and prefix of each document's shingle set.

    The prefix extends past the ``n_leading`` tokens that must contain the first common token. Extending both prefixes
    by one token guarantees similar sets one more common token, so a set that shares fewer than ``n_needed`` tokens with
    all other sets combined cannot have a match.
    """
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES):
            sets = sets_of(batch["text"][chunk])
            n_leading = threshold.prefix_length(sets.sizes)
            min_match_size = threshold.least_partner(sets.sizes)
            lengths = n_leading + min_match_size // 20
            token_hashes = mix64(sets.tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_shingles": sets.sizes,
                    "low": sets.parity(token_hashes),
                    "high": sets.parity(mix64(token_hashes)),
                    "n_leading": n_leading.astype(np.int32),
                    "n_needed": (
                        1 + threshold.least_partner(min_match_size) // 20
                    ).astype(np.int32),
                    "prefix": make_list_array(
                        sets.prefixes(lengths).view(np.int64),
                        lengths_to_offsets(lengths),
                    ),
                }
            )


def _find_links_in_cells(
    rows: pa.RecordBatch,
    cells: np.ndarray,
    sets_of: _TokenSetBuilder,
    threshold: JaccardThreshold,
) -> pa.RecordBatch:
    """Find edges between labels in each cell. With ``is_probe``, only probes search and only non-probes are indexed."""
    labels = rows["label"].to_pylist()
    is_probe = (
        rows["is_probe"].to_pylist()
        if "is_probe" in rows.schema.names
        else [None] * len(rows)
    )
    edges = set()
    for start, stop in pairwise(cells.tolist()):
        sets, cell_labels, indices = (
            sets_of(rows["text"][start:stop]),
            labels[start:stop],
            range(stop - start),
        )
        if build_indices := [i for i in indices if not is_probe[start + i]]:
            trie = SetTrie(
                [sets[i] for i in indices], cell_labels, build_indices, threshold
            )
            for i in indices:
                if is_probe[start + i] is not False:
                    trie.link(i)
            min_label_by_root: dict[int, int] = {}
            for i in sorted(indices, key=cell_labels.__getitem__):
                edges.add(
                    (
                        min_label_by_root.setdefault(trie.leader(i), cell_labels[i]),
                        cell_labels[i],
                    )
                )
    a, b = (
        np.array([edge for edge in edges if edge[0] != edge[1]], np.int64)
        .reshape(-1, 2)
        .T
    )
    return pa.record_batch({"a": a, "b": b})
