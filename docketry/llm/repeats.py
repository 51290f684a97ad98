"""Exact substring deduplication of a corpus (Lee et al., 2022), using sparse suffix arrays.

1. Each window of the target length belongs to one piece with one anchor; see ``docketry.llm.anchors``. Equal windows
   have equal anchors, so bytes are only fetched for pieces whose anchor occurs more than once.
2. ``docketry.llm.suffix_sort`` sorts each anchor's pieces twice: by the suffix starting at the anchor, and by the
   preceding bytes. A window starting ``d`` bytes before the anchor is a duplicate if and only if another piece shares
   ``d`` bytes in the second array and the rest of the window in the first.
3. A skewed anchor with too many pieces for one sort is partitioned into blocks. Each block emits its local repeats,
   splits its pieces into narrower ones, whose windows share more bytes to group by, and forwards one copy of each to
   the next iteration. Eventually a piece is a single window and a group holds its duplicates, of which each block
   forwards only one.
"""

from collections.abc import Mapping
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.llm import anchors
from docketry.llm.arrays import (
    make_binary_array,
    get_byte_buffers,
    elements,
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
)
from docketry.llm.corpus import deduplicate_by_key, join_doc_results
from docketry.llm.groups import in_blocks, map_groups
from docketry.llm.scratch import leaving_only_its_result, save
from docketry.llm.suffix_sort import Suffixes, SuffixSorter
from docketry.operators.relational import evaluate_once
from docketry.settings import require

MIN_REPEAT_BYTES = 400

# Fifty words of typical prose exceed this many bytes, even if the words are short.
MIN_PASSAGE_BYTES = 200

PIECES_PER_BLOCK = 1024

_NARROWING_FACTOR = 8
_SORTED_SCHEMA = "doc_id long, repeat_start long, repeat_end long, group long, start long, anchor int, context binary"


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    per_block: int = PIECES_PER_BLOCK,
) -> DataFrame:
    """Find all bytes covered by a substring of length ``min_bytes`` that occurs more than once.

    Returns ``doc_id``, ``n_bytes``, the maximal duplicate ``spans`` as ``start`` and ``end``, and the ``kept`` bytes.
    Full texts are compared as UTF-8, with nulls treated as empty. Substrings never cross document boundaries, but
    occurrences may be in the same document and may overlap. All occurrences are removed, so no tie-breaking is needed.
    Rows with a null id are dropped, duplicate ids resolve to the greatest text, and other columns are ignored.
    """
    return find_repeats_by_length(docs, {"cut": min_bytes}, per_block).select(
        "doc_id", "n_bytes", "cut.*"
    )


def find_repeats_by_length(
    docs: DataFrame, lengths: Mapping[str, int], per_block: int = PIECES_PER_BLOCK
) -> DataFrame:
    """Run ``find_repeats`` for several named ``min_bytes``, returning a struct of ``spans`` and ``kept`` for each."""
    texts = deduplicate_by_key(docs.selectExpr("cast(doc_id AS long)", "text"))
    with_cuts = _add_cuts_column(texts, lengths, per_block, whole_characters=False)
    return with_cuts.select(
        "doc_id",
        F.length(_text_to_binary("row.text")).cast("long").alias("n_bytes"),
        "cuts.*",
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    per_block: int = PIECES_PER_BLOCK,
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each document's ``text``, preserving all other columns.

    Partially covered characters are removed too, so texts remain valid UTF-8. Null texts stay null.
    """
    with_cuts = _add_cuts_column(
        deduplicate_by_key(docs), {"cut": min_bytes}, per_block, whole_characters=True
    )
    text = F.when(F.col("row.text").isNotNull(), F.col("cuts.cut.kept").cast("string"))
    return with_cuts.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _text_to_binary(text_col: str) -> Column:
    return F.coalesce(text_col, F.lit("")).cast("binary")


def _add_cuts_column(
    docs: DataFrame, windows: Mapping[str, int], per_block: int, whole_characters: bool
) -> DataFrame:
    is_valid = (
        all(2 <= window <= 10_000 for window in windows.values()) and per_block >= 2
    )
    require(is_valid, "a repeat has 2 to 10,000 bytes, and a block at least 2 pieces")

    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return _remove_spans(texts, starts, ends, whole_characters)

    texts = docs.select(
        F.col("doc_id").cast("long"), _text_to_binary("text").alias("text")
    )
    remove_spans_udf = F.arrow_udf(
        remove_spans, "spans array<struct<start: long, end: long>>, kept binary"
    )
    spans = (
        _find_repeated_spans(texts, window, per_block).toDF("doc_id", name)
        for name, window in windows.items()
    )
    with_spans = join_doc_results(
        docs, reduce(lambda left, right: left.join(right, "doc_id", "full"), spans)
    )
    text = _text_to_binary("row.text")
    cut_cols = (
        remove_spans_udf(text, f"{name}.repeat_start", f"{name}.repeat_end").alias(name)
        for name in windows
    )
    return with_spans.withColumn("cuts", evaluate_once(F.struct(*cut_cols)))


@leaving_only_its_result
def _find_repeated_spans(texts: DataFrame, window: int, per_block: int) -> DataFrame:
    """Return ``spans`` for each ``doc_id`` with repeats. Spans may overlap; the text length bounds their count."""
    pieces = save(
        texts.mapInArrow(
            partial(anchors.find_pieces, window=window), anchors.PIECES_SCHEMA
        )
    )
    span_dfs = [
        pieces.selectExpr(
            "doc_id", "start AS repeat_start", "periodic_end AS repeat_end"
        )
    ]

    metadata = F.struct("group", "block", "n_blocks", "start", "length", "anchor")
    candidates = (
        _assign_piece_blocks(pieces, per_block)
        .groupBy("doc_id")
        .agg(F.collect_list(metadata).alias("pieces"))
    )
    with_text = join_doc_results(texts, candidates, "inner").selectExpr(
        "doc_id", "row.text", "inline(pieces)"
    )
    blocks = with_text.withColumn(
        "context", F.expr("substring(text, cast(start + 1 AS int), length)")
    )

    sort_fn = partial(_sort_blocks, window=window, sorter=SuffixSorter())
    width = window - anchors.anchor_length(window) + 1
    while True:
        width = -(-width // _NARROWING_FACTOR)
        blocks = blocks.select(
            "group", "block", "n_blocks", "doc_id", "start", "anchor", "context"
        )
        block_results = save(
            map_groups(
                blocks,
                ["group", "block"],
                partial(sort_fn, width=width),
                _SORTED_SCHEMA,
            )
        )
        span_dfs.append(block_results.select("doc_id", "repeat_start", "repeat_end"))
        forwarded = block_results.where("context IS NOT NULL")
        if forwarded.isEmpty():
            break
        blocks = _assign_piece_blocks(
            _refine_groups(forwarded, window, width), per_block
        )

    spans = reduce(DataFrame.union, span_dfs).where("repeat_end IS NOT NULL")
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("repeat_start", "repeat_end")).alias("spans")
    )


def _assign_piece_blocks(pieces: DataFrame, per_block: int) -> DataFrame:
    members = pieces.withColumns(
        {"member": F.hash("doc_id", "start"), "weight": F.lit(1)}
    )
    return in_blocks(members, per_block, crowds_stay=True)


def _refine_groups(pieces: DataFrame, window: int, width: int) -> DataFrame:
    """Rehash the group key with the bytes common to all windows in a step, so equal windows stay in one group."""
    common_bytes_sql = f"substring(context, anchor % {width} + 1, {window - width + 1})"
    return pieces.withColumn(
        "group", F.expr(f"xxhash64(group, anchor DIV {width}, {common_bytes_sql})")
    )


def _sort_blocks(
    pieces: pa.RecordBatch,
    blocks: np.ndarray,
    window: int,
    width: int,
    sorter: SuffixSorter,
) -> pa.RecordBatch:
    """Emit a span row for each piece with repeated windows, and a context row for each forwarded piece."""
    data, offsets = get_byte_buffers(pieces["context"])
    anchor = pieces["anchor"].to_numpy().astype(np.int64)
    starts = offsets[:-1] + anchor
    before, after = sorter.sort(
        blocks,
        Suffixes(data, starts, anchor, backward=True),
        Suffixes(data, starts, offsets[1:] - starts),
    )
    min_distance, max_distance = _find_repeated_windows(blocks, before, after, window)
    repeated = np.flatnonzero(max_distance >= 0)
    position = pieces["start"].to_numpy() + anchor

    parents, next_anchors, contexts = _narrow_pieces(
        pieces, parent_indices(np.diff(blocks)), window, width
    )
    rows = np.concatenate([repeated, parents])
    is_forwarded = np.arange(len(rows)) >= len(repeated)
    next_anchors = np.pad(next_anchors, (len(repeated), 0))
    return pa.record_batch(
        {
            "doc_id": pieces["doc_id"].take(rows),
            "repeat_start": pa.array(
                (position - max_distance)[rows], mask=is_forwarded
            ),
            "repeat_end": pa.array(
                (position - min_distance + window)[rows], mask=is_forwarded
            ),
            "group": pieces["group"].take(pa.array(rows, mask=~is_forwarded)),
            "start": pa.array(position[rows] - next_anchors, mask=~is_forwarded),
            "anchor": next_anchors.astype(np.int32),
            "context": pa.concat_arrays(
                [pa.nulls(len(repeated), pa.binary()), contexts]
            ),
        }
    )


def _narrow_pieces(
    pieces: pa.RecordBatch, block_ids: np.ndarray, window: int, width: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Split the pieces of multi-block groups by the distance from window start to anchor, in steps of ``width``.

    Returns the source row, anchor and context of each narrower piece. Near-duplicates share most of these pieces, so
    they are deduplicated within each block before being forwarded.
    """

    def dedup_per_block(rows: np.ndarray, contexts: pa.Array) -> np.ndarray:
        return np.unique(
            block_ids[rows] << 32 | contexts.dictionary_encode().indices.to_numpy(),
            return_index=True,
        )[1]

    (data, offsets), split_rows = get_byte_buffers(pieces["context"]), np.flatnonzero(
        pieces["n_blocks"].to_numpy() > 1
    )
    split_rows = split_rows[
        dedup_per_block(split_rows, pieces["context"].take(split_rows))
    ]
    anchor = pieces["anchor"].to_numpy().astype(np.int64)
    min_distance = anchor - (np.diff(offsets) - window)
    n_steps = (anchor // width - min_distance // width + 1)[split_rows]
    rows = split_rows.repeat(n_steps)
    step = ranges(min_distance[split_rows] // width, n_steps) * width
    step_min = np.maximum(min_distance[rows], step)
    step_max = np.minimum(anchor[rows], step + width - 1)
    starts = offsets[rows] + anchor[rows] - step_max
    content = data.tobytes()
    spans = zip(
        starts.tolist(), (starts + window + step_max - step_min).tolist(), strict=True
    )
    contexts = pa.array([content[start:end] for start, end in spans], pa.binary())
    unique_idx = dedup_per_block(rows, contexts)
    return rows[unique_idx], step_max[unique_idx], contexts.take(unique_idx)


def _find_repeated_windows(
    blocks: np.ndarray,
    before: tuple[np.ndarray, np.ndarray],
    after: tuple[np.ndarray, np.ndarray],
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's minimum and maximum distance from the start of a repeated window to the anchor.

    The maximum is -1 if no window is repeated. All windows of a piece overlap, so these two distances define their
    union. Both windows start or end at a common-prefix boundary, so only the distances in a block's two longest common
    prefix (LCP) arrays are checked.
    """
    sizes = np.diff(blocks)
    distances = np.concatenate([before[1], window - after[1]])
    candidates = (np.tile(parent_indices(sizes), 2) * window + distances)[
        (distances >= 0) & (distances < window)
    ]
    block_ids, distance = np.divmod(np.unique(candidates), window)
    pieces = ranges(blocks[block_ids], sizes[block_ids])
    distance = distance.repeat(sizes[block_ids])

    def rank_prefixes(
        order: np.ndarray, lcp: np.ndarray, depth: np.ndarray
    ) -> np.ndarray:
        sorted_ranks = np.cumsum(lcp[pieces] < depth)
        return sorted_ranks[np.arange(len(pieces)) - pieces + np.argsort(order)[pieces]]

    window_keys = pa.array(
        rank_prefixes(*before, distance) << 32
        | rank_prefixes(*after, window - distance)
    )
    window_ids = window_keys.dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(window_ids)[window_ids] > 1
    min_distance = np.full(blocks[-1], window)
    max_distance = np.full(blocks[-1], -1)
    np.minimum.at(min_distance, pieces[is_repeated], distance[is_repeated])
    np.maximum.at(max_distance, pieces[is_repeated], distance[is_repeated])
    return min_distance, max_distance


def _remove_spans(
    texts: pa.Array, starts: pa.Array, ends: pa.Array, whole_characters: bool
) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text."""
    data, offsets = get_byte_buffers(texts)
    (starts, span_offsets), (ends, _) = elements(starts), elements(ends)
    rows = parent_indices(np.diff(span_offsets))
    starts = starts + offsets[rows]
    ends = ends + offsets[rows]
    for _ in range(3 if whole_characters and len(rows) else 0):
        starts -= (starts > offsets[rows]) & (data[starts] >> 6 == 0b10)
        ends += (ends < offsets[rows + 1]) & (data.take(ends, mode="clip") >> 6 == 0b10)

    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(rows), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]

    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    )
    keep_mask = (np.arange(len(boundaries) - 1) % 2 == 0).repeat(np.diff(boundaries))
    first_span = np.searchsorted(rows, np.arange(len(offsets)))
    deduped_texts = make_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[first_span]
    )
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    return pa.StructArray.from_arrays(
        [make_list_array(spans, first_span), deduped_texts], ["spans", "kept"]
    )
