"""Remove near-duplicates of earlier lines using an exact set-similarity join (Xiao et al., "PPJoin", 2008).

Each line is represented as a set of words, ordered rarest first. Similar lines share a token in their short prefixes.

1. Each prefix token emits a small posting, partitioned by token. Length, positional and bitmap filters prune almost all
   pairs, and long posting lists are first split by the second token their lines may share. Each connected component of
   the remaining pairs becomes a candidate group; the pairs themselves are never shuffled.
2. Text is joined only to lines in a candidate group. Each group is self-joined in corpus order to verify the Jaccard
   similarity, stopping at the first match for each line.
3. Large groups are split into blocks. The few lines with no match in their own block then probe all other blocks.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.arrays import (
    make_binary_array,
    get_byte_buffers,
    elements,
    mix64,
    lengths_to_offsets,
    ranges,
    pack_by_bucket,
    text_chunk_slices,
)
from docketry.llm.corpus import deduplicate_by_key, select_texts, join_doc_results
from docketry.llm.groups import (
    assign_probe_cells,
    in_blocks,
    map_groups,
    apply_positional_filter,
)
from docketry.llm.posting_lists import (
    SIGNATURE_DTYPE,
    Postings,
    connect_candidates,
    posting_list_starts,
    token_signatures,
    n_followers,
)
from docketry.llm.scratch import leaving_only_its_result, save
from docketry.llm.token_sets import (
    CHUNK_BYTES,
    JaccardThreshold,
    RarityOrder,
    TokenSets,
)
from docketry.llm.words import hashed_words
from docketry.operators.relational import evaluate_once

SIMILARITY_THRESHOLD = 0.8
LINES_PER_BLOCK = 2048
POSTINGS_PER_BUCKET = 250_000

_LINE_KEY = ["doc_id", "line_no"]
_POSTINGS_SCHEMA = (
    "bucket long, token array<long>, doc_id array<long>, line_no array<int>, size array<int>, position array<int>, "
    "low_bits array<long>, high_bits array<long>, followers binary"
)

_TokenSetBuilder = Callable[[pa.Array], TokenSets]


def remove_repeated_lines(
    docs: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Remove the lines reported by ``find_repeated_lines`` from each document's ``text``, preserving all columns.

    The text becomes empty if every line is removed. A null text stays null.
    """
    docs = deduplicate_by_key(docs)
    duplicates = _find_duplicate_lines(
        select_texts(docs),
        JaccardThreshold(similarity),
        LINES_PER_BLOCK,
        POSTINGS_PER_BUCKET,
    )
    joined = join_doc_results(
        docs, duplicates.groupBy("doc_id").agg(F.collect_list("line_no").alias("gone"))
    )
    with_lines = joined.withColumn(
        "lines", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n"))
    )
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), gone), line_no -> lines[line_no])"
    )
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        F.array_join(retained_lines, "\n")
    )
    return with_lines.select(
        evaluate_once(F.col("row").withField("text", text)).alias("row")
    ).select("row.*")


def find_repeated_lines(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    per_block: int = LINES_PER_BLOCK,
    per_bucket: int = POSTINGS_PER_BUCKET,
) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line_no`` for each line with at least this similarity to an earlier line.

    Lines are split on line feeds and ordered by ``doc_id``, then line number, so there are no ties. The earlier line
    may be in the same document and may itself be a duplicate. Words are split on ASCII whitespace, with A-Z lowercased.
    Null texts and lines without words never match, and lines are never truncated. Rows with a null ID are dropped,
    duplicate IDs resolve to the row with the greatest text, and other columns are ignored.
    """
    texts = select_texts(deduplicate_by_key(docs.select("doc_id", "text")))
    return _find_duplicate_lines(
        texts, JaccardThreshold(similarity), per_block, per_bucket
    )


@leaving_only_its_result
def _find_duplicate_lines(
    texts: DataFrame, threshold: JaccardThreshold, per_block: int, per_bucket: int
) -> DataFrame:
    order = RarityOrder(texts, hashed_words)
    match_lines = partial(
        _match_lines_in_cells, sets_of=order.sets_function(), threshold=threshold
    )

    def find_matches(rows: DataFrame, *cell_keys: str) -> DataFrame:
        rows = rows.select(
            *cell_keys, *_LINE_KEY, "line", *{"is_probe"}.intersection(rows.columns)
        )
        return save(
            map_groups(
                rows,
                cell_keys,
                match_lines,
                "doc_id long, line_no int",
                order=_LINE_KEY,
            )
        )

    members = _join_line_text(
        texts,
        in_blocks(
            _find_candidate_groups(texts, order, threshold, per_bucket), per_block
        ),
    )
    duplicates = find_matches(members, "group", "block")
    if (split_groups := members.where("n_blocks > 1")).isEmpty():
        return duplicates.distinct()

    # Each block of duplicates leaves its first line unmatched. Match those against each other while their count halves.
    unmatched, previous_count = split_groups, math.inf
    while True:
        unmatched = save(
            in_blocks(
                unmatched.join(duplicates, _LINE_KEY, "left_anti"),
                per_block,
                min_members=1,
            )
        )
        multi_block = unmatched.where("n_blocks > 1")
        if not 0 < (current_count := multi_block.count()) < previous_count / 2:
            break
        duplicates = duplicates.union(find_matches(multi_block, "group", "block"))
        previous_count = current_count
    return duplicates.union(
        find_matches(
            assign_probe_cells(split_groups, unmatched, per_block),
            "group",
            "block",
            "part",
        )
    ).distinct()


def _find_candidate_groups(
    texts: DataFrame, order: RarityOrder, threshold: JaccardThreshold, per_bucket: int
) -> DataFrame:
    """Return rows of ``group``, ``doc_id`` and ``line_no`` such that any two similar lines share a group."""
    n_buckets = math.ceil(
        (threshold.prefix_length(order.n_occurrences) + 1) / per_bucket
    )
    last_rare = order.last_rare_token(per_bucket)
    build_postings = partial(
        _build_postings,
        sets_of=order.sets_function(),
        threshold=threshold,
        n_buckets=n_buckets,
        rare=last_rare,
    )

    def group_bucket(postings: pa.Table) -> pa.Table:
        return _group_postings(postings, threshold, last_rare)

    # Sort so that the same copies of a line land in the same batch when a task is retried.
    buckets = (
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(build_postings, _POSTINGS_SCHEMA)
        .groupBy("bucket")
    )
    members = buckets.applyInArrow(
        group_bucket, "group long, doc_id long, line_no int, size long, rest long"
    )
    members = save(
        members.groupBy("group", *_LINE_KEY).agg(
            F.max("size").alias("size"), F.max("rest").alias("rest")
        )
    )
    return apply_positional_filter(
        members.withColumns({"member": F.hash(*_LINE_KEY), "weight": F.lit(1)}),
        threshold,
    )


def _join_line_text(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Add each member's text as ``line``. Each document is split once, no matter how many of its lines are needed."""
    member_cols = [name for name in members.columns if name != "doc_id"]
    requests = members.groupBy("doc_id").agg(
        F.collect_list(F.struct(*member_cols)).alias("wanted")
    )
    docs = join_doc_results(texts, requests, "inner").select(
        "doc_id", "wanted", F.split("row.text", "\n").alias("lines")
    )
    rows = docs.selectExpr("doc_id", "lines", "inline(wanted)")
    return save(rows.withColumn("line", F.expr("lines[line_no]")).drop("lines"))


def _build_postings(
    batches: Iterator[pa.RecordBatch],
    sets_of: _TokenSetBuilder,
    threshold: JaccardThreshold,
    n_buckets: int,
    rare: int,
) -> Iterator[pa.RecordBatch]:
    """Emit a posting for each prefix token of each line. Documents must be sorted by ID.

    Among exact duplicates within a chunk, only the first emits prefix postings. The others get a single posting of size
    0, whose token is the first line's hash and serves as their group ID. These postings and those of frequent tokens,
    which are also group IDs, need no filtering and can go to any bucket.
    """
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES):
            docs = batch[chunk]
            lines = pc.split_pattern(docs["text"], "\n")
            n_lines = pc.list_value_length(lines).to_numpy()
            doc_id = docs["doc_id"].to_numpy().repeat(n_lines)
            line_no = ranges(0, n_lines).astype(np.int32)
            line_ids = _hash_line_keys(doc_id, line_no)
            encoded = lines.flatten().dictionary_encode()
            sets, set_ids = sets_of(encoded.dictionary), encoded.indices.to_numpy()
            _, first_idx, n_copies = np.unique(
                set_ids, return_index=True, return_counts=True
            )

            prefix_lengths = threshold.prefix_length(sets.sizes)
            duplicate_idx = np.flatnonzero(
                ((n_copies > 1) & (prefix_lengths > 0))[set_ids]
            )
            line_idx = np.concatenate([first_idx.repeat(prefix_lengths), duplicate_idx])
            token = np.concatenate(
                [
                    sets.prefixes(prefix_lengths),
                    line_ids[first_idx[set_ids[duplicate_idx]]],
                ]
            )
            size, position = (
                np.pad(values, (0, len(duplicate_idx))).astype(np.int32)
                for values in (
                    sets.sizes.repeat(prefix_lengths),
                    ranges(0, prefix_lengths),
                )
            )
            bit, is_high = np.uint64(1) << (sets.tokens & 63), sets.tokens & 64 > 0
            low_bits, high_bits = (
                sets.parity(bit * mask)[set_ids[line_idx]]
                for mask in (~is_high, is_high)
            )
            bucket = np.where(
                (token > rare) | (size == 0), line_ids[line_idx], token
            ) % np.uint64(n_buckets)
            columns = {
                "token": token.view(np.int64),
                "doc_id": doc_id[line_idx],
                "line_no": line_no[line_idx],
                "size": size,
            }
            columns |= {
                "position": position,
                "low_bits": low_bits,
                "high_bits": high_bits,
            }
            packed = pack_by_bucket(
                bucket, **columns, set_start=sets.offsets[set_ids[line_idx]]
            )
            yield pa.record_batch(_add_follower_signatures(packed, sets, threshold))


def _add_follower_signatures(
    packed: dict[str, pa.Array], sets: TokenSets, threshold: JaccardThreshold
) -> dict[str, pa.Array]:
    """Replace each posting's ``set_start`` with its follower token signatures, as one binary value per packed row."""
    columns = dict(packed)
    set_start, offsets = elements(columns.pop("set_start"))
    size, position = (
        elements(columns[name])[0].astype(np.int64) for name in ("size", "position")
    )
    lengths = n_followers(size, size - position, threshold)
    signatures = token_signatures(sets.tokens)[
        ranges(set_start + position + 1, lengths)
    ]
    return columns | {
        "followers": make_binary_array(
            signatures.view(np.uint8),
            lengths_to_offsets(lengths)[offsets] * SIGNATURE_DTYPE.itemsize,
        )
    }


def _group_postings(
    postings: pa.Table, threshold: JaccardThreshold, rare: int
) -> pa.Table:
    columns = {
        name: elements(postings[name])[0]
        for name in set(postings.column_names) - {"bucket", "followers"}
    }
    group = columns["token"].view(np.uint64).copy()
    size = columns["size"].astype(np.int64)
    is_member = (group > rare) | (size == 0)
    rest = size - columns["position"]
    signatures = get_byte_buffers(postings["followers"].combine_chunks())[0].view(
        SIGNATURE_DTYPE
    )
    signature_offsets = lengths_to_offsets(n_followers(size, rest, threshold))

    rows = np.flatnonzero(~is_member)
    rows = rows[np.lexsort((size[rows], group[rows]))]
    rows = rows[
        threshold.is_met(
            rest[rows], size[rows], size[rows][posting_list_starts(group[rows])]
        )
    ]
    bitmaps = (
        columns[name][rows].view(np.uint64) for name in ("low_bits", "high_bits")
    )
    roots = connect_candidates(
        Postings(group[rows], size[rows], rest[rows], *bitmaps),
        signatures,
        signature_offsets[rows],
        threshold,
    )

    # Key each group by a line ID rather than its token, so lines sharing many prefix tokens still form one group.
    min_line_ids = np.full(len(rows), np.iinfo(np.uint64).max)
    np.minimum.at(
        min_line_ids,
        roots,
        _hash_line_keys(columns["doc_id"][rows], columns["line_no"][rows]),
    )
    group[rows], is_member[rows] = min_line_ids[roots], np.bincount(roots)[roots] > 1
    line_keys = {name: columns[name] for name in _LINE_KEY}
    return pa.table(
        {"group": group.view(np.int64), **line_keys, "size": size, "rest": rest}
    ).filter(is_member)


def _match_lines_in_cells(
    rows: pa.RecordBatch,
    cells: np.ndarray,
    sets_of: _TokenSetBuilder,
    threshold: JaccardThreshold,
) -> pa.RecordBatch:
    """Return lines that match an earlier line in their cell. With ``is_probe``, only match probes to non-probes."""
    sets = sets_of(rows["line"])
    line_ids = _hash_line_keys(
        rows["doc_id"].to_numpy(), rows["line_no"].to_numpy()
    ).tolist()
    is_probe = (
        rows["is_probe"].to_pylist()
        if "is_probe" in rows.schema.names
        else [None] * len(rows)
    )
    duplicates = []
    for start, stop in pairwise(cells.tolist()):
        index = defaultdict(list)
        for row in range(start, stop):
            tokens = sets[row].tolist()
            size, token_set = len(tokens), frozenset(tokens)
            n_strong = size - threshold.least_overlap(size, size) + 1
            prefix = [
                (tokens[i], size - i, i < n_strong)
                for i in range(threshold.prefix_length(size))
            ]
            if is_probe[row] is not False and _has_match(
                line_ids[row], prefix, token_set, index, threshold
            ):
                duplicates.append(row)
            if not is_probe[row] and row + 1 < stop:
                for token, rest, is_strong in prefix:
                    index[token, is_strong].append((line_ids[row], rest, token_set))
    return rows.select(_LINE_KEY).take(pa.array(duplicates, pa.int64()))


def _has_match(
    line_id: int,
    prefix: list[tuple],
    tokens: frozenset,
    index: dict,
    threshold: JaccardThreshold,
) -> bool:
    """Return whether the inverted index contains another line similar to this one.

    The first token two similar lines share is *strong* in at least one: early enough to match a set of equal size.
    """
    size, seen = len(tokens), {line_id}
    for token, rest, is_strong in prefix:
        weak_postings = index.get((token, False), ()) if is_strong else ()
        for other_id, other_rest, other_tokens in chain(
            index.get((token, True), ()), weak_postings
        ):
            if other_id not in seen and threshold.is_met(
                min(rest, other_rest), size, len(other_tokens)
            ):
                if threshold.is_met(
                    len(tokens & other_tokens), size, len(other_tokens)
                ):
                    return True
                seen.add(other_id)
    return False


def _hash_line_keys(doc_id: np.ndarray, line_no: np.ndarray) -> np.ndarray:
    return mix64(mix64(doc_id.view(np.uint64)) + line_no.astype(np.uint64))
