"""Pack documents into training sequences, splitting only those that exceed the sequence length (Ding et al., 2024).

``tokenize_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns the pieces to sequences, and
``assemble_sequences`` concatenates their token ids.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docketry.llm.arrays import (
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    ranges,
    text_chunk_slices,
)
from docketry.llm.corpus import deduplicate_by_key, select_texts
from docketry.llm.scratch import save
from docketry.llm.tokenizing import CHUNK_BYTES, WordCache, cache_per_worker, read_model
from docketry.llm.words import TokenizedTexts
from docketry.settings import require

SEQUENCE_LENGTH = 2048
PIECES_PER_SHARD = 32_768

_WORDS_PER_CALL = 128
_WORD_SEPARATOR = "^"
_WHITESPACE_PROBE = " Two  words,\tit's 12 .\r\nA  b\x0b\x0cc \n"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each text without truncation, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``, ``ids_crc32`` (over
    the ids as little-endian 32-bit integers) and ``ids``. A null or empty text yields only ``eos_id``. Rows with a null
    ``doc_id`` are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    """
    require(capacity > 0, "a sequence must hold at least one token")
    get_tokenizer = cache_per_worker(
        docs.sparkSession, _TextTokenizer, read_model(tokenizer_path)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES):
                ids, offsets = get_tokenizer().encode(batch["text"][chunk])
                ids, doc_lengths = (
                    np.insert(ids, offsets[1:], eos_id).astype("<i4", copy=False),
                    np.diff(offsets) + 1,
                )
                n_pieces = -(-doc_lengths // capacity)
                row_indices = parent_indices(n_pieces)
                piece_indices = ranges(0, n_pieces)
                lengths = np.minimum(
                    doc_lengths[row_indices] - piece_indices * capacity, capacity
                )
                piece_offsets = lengths_to_offsets(lengths)
                checksums = [
                    zlib.crc32(ids[start:stop])
                    for start, stop in pairwise(piece_offsets.tolist())
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(row_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": piece_indices * capacity,
                        "length": lengths,
                        "ids_crc32": pa.array(checksums, pa.int64()),
                        "ids": make_list_array(ids, piece_offsets),
                    }
                )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
    return select_texts(deduplicate_by_key(docs)).mapInArrow(tokenize_batches, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` using best-fit decreasing bin packing on ``length``.

    Pieces are hash-partitioned by ``doc_id`` and ``piece`` into shards of about ``per_shard`` rows, so each shard has
    the corpus's length distribution, even with skewed lengths or very long documents. Packing shards independently
    costs about one extra partially filled sequence per shard. Length ties are broken by ``doc_id``, then ``piece``.
    Packing tasks receive only lengths, never token ids.

    All rows and other columns are preserved; existing ``sequence_id`` and ``offset`` columns are replaced. Both are
    null for rows whose length is null, not positive or greater than ``capacity``.
    """
    struct_df = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("row"))
    rows = save(struct_df.withColumn("number", F.monotonically_increasing_id()))
    n_shards = max(1, math.ceil(rows.count() / per_shard))
    lengths = rows.select(
        "number",
        "row.doc_id",
        "row.piece",
        F.col("row.length").cast("long").alias("length"),
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins, offsets = np.array(best_fit(shard["length"].to_pylist(), capacity)).T
        return pa.table(
            {
                "number": shard["number"],
                "sequence_id": bins * n_shards + key[0].as_py(),
                "offset": offsets,
            }
        )

    sharded = lengths.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards))
    )
    shards = sharded.where(F.col("length").between(1, capacity)).groupBy("shard")
    assignments = shards.applyInArrow(
        pack_shard, "number long, sequence_id long, offset long"
    )
    return rows.join(assignments.hint("shuffle_hash"), "number", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, keeping the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = (
        packed.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    columns = (
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
    return sequences.selectExpr("sequence_id", *columns)


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to the fullest bin it fits in or to a new bin. Return (bin, offset) pairs."""
    bins_by_remaining: dict[int, list[int]] = defaultdict(list)
    capacity_tree = _CapacitySegmentTree(capacity)
    assignments, n_bins = [], 0
    for length in lengths:
        if remaining := capacity_tree.tightest(length):
            bin_id = bins_by_remaining[remaining].pop()
            capacity_tree.mark(remaining, bool(bins_by_remaining[remaining]))
        else:
            bin_id = n_bins
            remaining = capacity
            n_bins = n_bins + 1
        assignments.append((bin_id, capacity - remaining))
        bins_by_remaining[remaining - length].append(bin_id)
        capacity_tree.mark(remaining - length, True)
    return assignments


class _CapacitySegmentTree:
    """A segment tree over remaining bin capacities. Each node stores the maximum available in its range, or 0."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._first_leaf)

    def mark(self, remaining: int, available: bool) -> None:
        tree = self._largest
        node = self._first_leaf + remaining
        tree[node] = remaining if available else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])

    def tightest(self, length: int) -> int:
        """Return the smallest available capacity of at least ``length``, or 0 if there is none."""
        tree, node = self._largest, 1
        if tree[node] < length:
            return 0
        while node < self._first_leaf:
            node = 2 * node + (tree[2 * node] < length)
        return node - self._first_leaf


class _TextTokenizer:
    """A ``tokenizers.Tokenizer`` wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _WHITESPACE_PROBE.split() for token in self._ids(word)
        ]
        drops_whitespace = (
            per_word_ids == self._ids(_WHITESPACE_PROBE)
            and len(self._ids(_WORD_SEPARATOR)) == 1
        )
        self._cache = WordCache() if drops_whitespace else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._cache:
            return self._cache.ids_of(TokenizedTexts.split(texts), self._encode_words)
        encoded = [np.array(self._ids(text), np.int32) for text in texts.to_pylist()]
        return np.concatenate(encoded), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[str]) -> list[bytes]:
        starts = range(0, len(words), _WORDS_PER_CALL)
        return [
            ids
            for start in starts
            for ids in self._encode_as_one_text(words[start : start + _WORDS_PER_CALL])
        ]

    def _encode_as_one_text(self, words: list[str]) -> list[bytes]:
        """Encode the words in one tokenizer call, with a separator after each, to amortize the call overhead.

        If a word itself produces the separator token, split the list in half and encode each half recursively.
        """
        ids = np.array(self._ids(f" {_WORD_SEPARATOR} ".join([*words, ""])), np.int32)
        separator_indices = np.flatnonzero(ids == ids[-1])
        mid = len(words) // 2
        if not mid:
            return [ids[:-1].tobytes()]
        if len(separator_indices) > len(words):
            return self._encode_as_one_text(words[:mid]) + self._encode_as_one_text(
                words[mid:]
            )
        encoded = ids.tobytes()
        return [
            encoded[prev_sep + 4 : stop]
            for prev_sep, stop in pairwise([-4, *(4 * separator_indices).tolist()])
        ]
