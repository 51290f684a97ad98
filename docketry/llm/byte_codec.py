"""Byte-level BPE encoding and decoding from a ranks file, both implemented as tree reductions.

Text is pre-tokenized with a regex, and ``docketry.llm.merge_monoid`` encodes each match by divide and conquer. Merges
never cross match boundaries, so the results are simply concatenated. Decoding concatenates token bytes pairwise.
"""

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.arrays import (
    make_binary_array,
    get_byte_buffers,
    make_list_array,
    lengths_to_offsets,
    chunk_slices,
    ranges,
    text_chunk_slices,
)
from docketry.llm.corpus import sanitize_text, select_texts
from docketry.llm.merge_monoid import MergeMonoid
from docketry.llm.tokenizing import WordCache, cache_per_worker, read_model
from docketry.llm.words import TokenizedTexts
from docketry.settings import require

# Pre-tokenization pattern used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. tiktoken is built on Unicode 16, so it treats them as unassigned.
_NEWER_CHARACTERS = (
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)
_UNASSIGNED = "\U0010ffff"

# No SPLIT_PATTERN match has a space after a non-whitespace character. These bytes can end a whitespace character.
_MAY_END_WHITESPACE = np.zeros(256, bool)
_MAY_END_WHITESPACE[
    [
        character.encode()[-1]
        for character in map(chr, range(0x3001))
        if character.isspace()
    ]
] = True

_CHUNK_BYTES = 2 << 20
_IDS_PER_CHUNK = 1 << 18
_SEGMENT_CACHE_SIZE = 500_000
_MATCH_CACHE_SIZE = 300_000


class ByteCodec:
    """BPE encoder and decoder that matches ``tiktoken`` with the ranks at ``ranks_path`` and no special tokens.

    All three methods run row by row without a shuffle and accept texts of any length. Duplicate rows are preserved,
    empty input produces empty output, and other columns are ignored.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        content = read_model(ranks_path)
        ranks = parse_ranks(content)
        require(
            all(bytes([value]) in ranks for value in range(256)),
            "every single byte must have a rank",
        )
        require(
            not regex.compile(pattern).groups,
            "the split pattern must have no capturing group",
        )
        self._encoder = cache_per_worker(
            spark, partial(_Encoder, pattern=pattern), content
        )
        self._decoder = cache_per_worker(spark, _Decoder, content)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text gives no ids, and merge ties resolve leftmost first."""
        encoder = self._encoder

        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    encoder().encode(texts[chunk])
                    for chunk in text_chunk_slices(texts, _CHUNK_BYTES)
                ]
            )

        return F.arrow_udf(encode, "array<int>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Null arrays, null ids and unknown ids produce no bytes."""
        decoder = self._decoder

        def decode(rows: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
            return pa.concat_arrays(
                [
                    decoder().decode(rows[chunk])
                    for chunk in chunk_slices(lengths + 1, _IDS_PER_CHUNK)
                ]
            )

        return F.arrow_udf(decode, "binary")(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each ``text``, returning ``doc_id`` (even if null), token ``ids`` and ``decoded`` bytes."""
        encoder, decoder = self._encoder, self._decoder

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
                    ids = encoder().encode(batch["text"][chunk])
                    decoded = decoder().decode(ids)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "ids": ids,
                            "decoded": decoded,
                        }
                    )

        return select_texts(docs).mapInArrow(
            encode_and_decode, "doc_id long, ids array<int>, decoded binary"
        )


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ranks file. Each line contains a Base64-encoded token and its rank, which is also its token id."""
    lines = [line.split() for line in content.splitlines() if line.strip()]
    require(
        all(len(line) == 2 and line[1].isdigit() for line in lines),
        "each line must hold a token and its rank",
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _split_segments(texts: pa.Array) -> TokenizedTexts:
    """Split texts before each space that is guaranteed to follow a non-whitespace character."""
    data, offsets = get_byte_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ~_MAY_END_WHITESPACE[data[:-1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        make_binary_array(data, boundaries).view(pa.string()),
        np.searchsorted(boundaries, offsets),
    )


class _Encoder:
    def __init__(self, content: bytes, pattern: str):
        self._ranks = parse_ranks(content)
        self._monoid = MergeMonoid(self._ranks)
        self._find_all = regex.compile(pattern).findall
        self._is_cut_at_spaces = pattern == SPLIT_PATTERN
        self._cache = WordCache(_SEGMENT_CACHE_SIZE)
        self._remembered_ids = lru_cache(_MATCH_CACHE_SIZE)(self._ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts. With the default pattern, split at known match boundaries and only match uncached segments."""
        if self._is_cut_at_spaces:
            return make_list_array(
                *self._cache.ids_of(_split_segments(texts), self._ids_of_stretches)
            )
        matches = self._matches(texts.to_pylist())
        words = TokenizedTexts.of(
            pa.array(list(chain(*matches)), pa.string()),
            lengths_to_offsets(list(map(len, matches))),
        )
        return make_list_array(*self._cache.ids_of(words, partial(map, self._ids)))

    def _ids_of_stretches(self, segments: list[str]) -> list[bytes]:
        return [
            b"".join(map(self._remembered_ids, matches))
            for matches in self._matches(segments)
        ]

    def _matches(self, texts: list[str]) -> list[list[str]]:
        has_newer_chars = pc.match_substring_regex(
            pa.array(texts, pa.string()), _NEWER_CHARACTERS
        )
        return list(
            map(
                self._split,
                texts,
                has_newer_chars.to_numpy(zero_copy_only=False).tolist(),
            )
        )

    def _split(self, text: str, has_newer_chars: bool) -> list[str]:
        if not has_newer_chars:
            return self._find_all(text)
        matches = self._find_all(regex.sub(_NEWER_CHARACTERS, _UNASSIGNED, text))
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, matches), initial=0))
        ]

    def _ids(self, match: str) -> bytes:
        """Encode one match. A match in the vocabulary becomes a single token, even if no merges produce that token."""
        piece = match.encode()
        tokens = (piece,) if piece in self._ranks else self._monoid.encode(piece)
        return array("i", map(self._ranks.__getitem__, tokens)).tobytes()


class _Decoder:
    def __init__(self, content: bytes):
        tokens_by_rank = {rank: token for token, rank in parse_ranks(content).items()}
        self._tokens = pa.array(
            [
                tokens_by_rank.get(rank, b"")
                for rank in range(-1, max(tokens_by_rank) + 2)
            ]
        )

    def decode(self, rows: pa.ListArray) -> pa.Array:
        """Decode by tree reduction. Token bytes are contiguous, so dropping a boundary concatenates adjacent nodes."""
        ids = rows.flatten().fill_null(-1).to_numpy()
        data, boundaries = get_byte_buffers(
            self._tokens.take(ids.clip(-1, len(self._tokens) - 2) + 1)
        )
        n_nodes = pc.list_value_length(rows).fill_null(0).to_numpy()
        while n_nodes.max() > 1:
            row_starts = lengths_to_offsets(n_nodes)[:-1]
            n_nodes = (n_nodes + 1) // 2
            boundaries = np.append(
                boundaries[row_starts.repeat(n_nodes) + 2 * ranges(0, n_nodes)],
                boundaries[-1],
            )
        return make_binary_array(data, boundaries[lengths_to_offsets(n_nodes)])
