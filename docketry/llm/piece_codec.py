"""SentencePiece encoding and decoding for byte pair encoding (BPE) models.

Repeatedly merging the highest-scoring pair yields the unique sequence in which all adjacent pieces are *compatible*:
re-encoding their concatenated text produces the same two pieces. A text can therefore be encoded left to right with
backtracking. Take the longest piece at the current position that is compatible with the previous one; if there is
none, mark the position as failed and pop the previous piece. No position fails twice, so encoding runs in linear time
(van Antwerpen and Neubeck, 2024).
"""

import math
import re
from array import array
from collections.abc import Iterator
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm.arrays import (
    make_binary_array,
    get_byte_buffers,
    make_list_array,
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    ranges,
    text_chunk_slices,
)
from docketry.llm.corpus import sanitize_text, select_texts
from docketry.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from docketry.llm.tokenizing import CHUNK_BYTES, WordCache, cache_per_worker, read_model
from docketry.llm.words import TokenizedTexts
from docketry.settings import require

_PAIR_CACHE_SIZE = 1 << 19
_IDS_PER_CHUNK = 1 << 18


class PieceCodec:
    """An encoder and decoder that matches the ``sentencepiece`` library for the model at ``model_path``.

    All three methods run row by row without a shuffle and accept texts of any length. Duplicate rows are preserved,
    empty input produces empty output, and other columns are ignored.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        content = read_model(model_path)
        pieces = PieceModel.parse(content).ids_of_type(NORMAL)
        require(
            set("".join(pieces)) <= set(pieces),
            "every character of a piece must be a piece itself",
        )
        require(
            not any(" " in piece.lstrip(" ") for piece in pieces),
            "no piece may reach across the start of a word",
        )
        self._encoder = cache_per_worker(spark, _Encoder, content)
        self._decoder = cache_per_worker(spark, _Decoder, content)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without BOS or EOS ids. Null and empty texts yield an empty array.

        When merge scores tie, the leftmost merge is applied first.
        """
        get_encoder = self._encoder

        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    get_encoder().encode(texts[chunk])
                    for chunk in text_chunk_slices(texts, CHUNK_BYTES)
                ]
            )

        return F.arrow_udf(encode, "array<int>")(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array yields an empty string.

        Control ids are skipped, null or unknown ids decode to the unknown token's surface form, and invalid UTF-8 bytes
        decode to U+FFFD.
        """
        get_decoder = self._decoder

        def decode(rows: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(rows).fill_null(0).to_numpy()
            chunks = chunk_slices(lengths + 1, _IDS_PER_CHUNK)
            return pa.concat_arrays(
                [
                    get_decoder().decode(rows[chunk].flatten(), lengths[chunk])
                    for chunk in chunks
                ]
            )

        return F.arrow_udf(decode, "string")(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode each row's ``text`` in one pass, returning ``doc_id``, ``ids`` and ``decoded``.

        Chaining ``encode`` and ``decode`` would need two Python workers, each holding a full batch of token ids.
        """
        get_encoder = self._encoder
        get_decoder = self._decoder

        def encode_and_decode(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES):
                    ids = get_encoder().encode(batch["text"][chunk])
                    decoded = get_decoder().decode(
                        ids.flatten(), pc.list_value_length(ids).to_numpy()
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "ids": ids,
                            "decoded": decoded,
                        }
                    )

        return select_texts(docs).mapInArrow(
            encode_and_decode, "doc_id long, ids array<int>, decoded string"
        )


class _Encoder:
    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        self._texts = model.texts
        self._leading_space = " " * model.adds_leading_space
        self._byte_ids = model.byte_ids()
        self._scores = {
            text: model.scores[piece_id]
            for text, piece_id in model.ids_of_type(NORMAL).items()
        }
        self._alphabet = frozenset(text for text in self._scores if len(text) == 1)
        self._verdicts: dict[int, bool] = {}
        self._cache = WordCache()

        # Skip unreachable pieces: if a piece's own text does not merge into it, it cannot appear in any encoding.
        vocab = {
            text: piece_id
            for text, piece_id in model.ids_of_type(NORMAL).items()
            if len(self._merge(text)) == 1
        }
        self._automaton = ahocorasick.Automaton()
        self._longest_prefix: dict[int, int | None] = {}
        for text, piece_id in vocab.items():
            self._automaton.add_word(text, (len(text) - 1, piece_id))
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._longest_prefix[piece_id] = next(
                (vocab[prefix] for prefix in prefixes if prefix in vocab), None
            )
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each word with its leading spaces independently, since no piece crosses a word boundary."""
        normalized = [
            text and self._leading_space + text.replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = get_byte_buffers(pa.array(normalized, pa.string()))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = TokenizedTexts.of(
            make_binary_array(data, boundaries).view(pa.string()),
            np.searchsorted(boundaries, offsets),
        )
        return make_list_array(
            *self._cache.ids_of(
                words, lambda uncached: map(self._encode_word, uncached)
            )
        )

    def _encode_word(self, word: str) -> bytes:
        if self._alphabet.issuperset(word):
            return array("i", self._backtrack(word)).tobytes()
        ids = array("i")
        for is_known, characters in groupby(word, self._alphabet.__contains__):
            run = "".join(characters)
            ids.extend(
                self._backtrack(run)
                if is_known
                else (self._byte_ids[value] for value in run.encode())
            )
        return ids.tobytes()

    def _backtrack(self, text: str) -> list[int]:
        piece_texts = self._texts
        longest_prefix = self._longest_prefix
        size = len(text)
        longest_match: list[int | None] = [None] * (size + 1)
        for last_index, (last_offset, match_id) in self._automaton.iter(text):
            longest_match[last_index - last_offset] = match_id

        failed_bitset = bytearray(size // 8 + 1)
        ids: list[int] = []
        position, piece_id = 0, longest_match[0]
        while position < size:
            if piece_id is None:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                position -= len(piece_texts[ids[-1]])
                piece_id = longest_prefix[ids.pop()]
                continue
            end = position + len(piece_texts[piece_id])
            if failed_bitset[end >> 3] >> (end & 7) & 1 or (
                ids and not self._compatible(ids[-1], piece_id)
            ):
                piece_id = longest_prefix[piece_id]
            else:
                ids.append(piece_id)
                position, piece_id = end, longest_match[end]
        return ids

    def _compatible(self, left: int, right: int) -> bool:
        is_compatible = self._verdicts.get(key := left * len(self._texts) + right)
        if is_compatible is None:
            if len(self._verdicts) >= _PAIR_CACHE_SIZE:
                self._verdicts.clear()
            pair = [self._texts[left], self._texts[right]]
            is_compatible = self._verdicts[key] = self._merge("".join(pair)) == pair
        return is_compatible

    def _merge(self, text: str) -> list[str]:
        """Encode a short text with naive BPE: merge the highest-scoring adjacent pair until no merge applies."""
        get_score, pieces = self._scores.get, list(text)
        pair_scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(pieces)
        ]
        while pair_scores and (best_score := max(pair_scores)) > -math.inf:
            i = pair_scores.index(best_score)
            pieces[i] += pieces.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(pieces[i - 1] + pieces[i], -math.inf)
            if i < len(pair_scores):
                pair_scores[i] = get_score(pieces[i] + pieces[i + 1], -math.inf)
        return pieces


class _Decoder:
    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        special = {CONTROL: b"", UNKNOWN: model.unknown_surface}
        surfaces = [
            special.get(kind, text.encode())
            for text, kind in zip(model.texts, model.types, strict=True)
        ]
        for value, piece_id in enumerate(model.byte_ids()):
            surfaces[piece_id] = bytes([value])
        self._data, self._offsets = get_byte_buffers(pa.array(surfaces))
        self._types = np.array(model.types, np.int8)
        self._unknown = model.types.index(UNKNOWN)
        self._has_added_space = np.array(
            [text[:1] == " " and model.adds_leading_space for text in model.texts]
        )

    def decode(self, flat_ids: pa.Array, lengths: np.ndarray) -> pa.Array:
        ids = flat_ids.fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(lengths)
        ids = np.where((ids >= 0) & (ids < len(self._types)), ids, self._unknown)
        types = self._types[ids]
        starts = self._offsets[ids]
        ends = self._offsets[ids + 1]

        # Strip the leading space added during encoding from each text's first non-control piece.
        non_control = np.append(np.flatnonzero(types != CONTROL), len(ids))
        first_indices = non_control[np.searchsorted(non_control, offsets[:-1])]
        first_indices = first_indices[first_indices < offsets[1:]]
        starts[first_indices] += self._has_added_space[ids[first_indices]]

        data = self._data[ranges(starts, ends - starts)].tobytes()
        byte_offsets = lengths_to_offsets(ends - starts)
        texts = [
            data[start:end] for start, end in pairwise(byte_offsets[offsets].tolist())
        ]
        for row in np.unique(parent_indices(lengths)[types == BYTE]).tolist():
            row_slice = slice(offsets[row], offsets[row + 1])
            transitions = (
                np.flatnonzero(np.diff(types[row_slice] == BYTE)) + row_slice.start + 1
            )
            boundaries = byte_offsets[
                np.concatenate([[row_slice.start], transitions, [row_slice.stop]])
            ].tolist()
            texts[row] = "".join(
                _decode_byte_pieces(data[start:end])
                for start, end in pairwise(boundaries)
            ).encode()
        return pa.array(texts, pa.binary()).view(pa.string())


def _decode_byte_pieces(data: bytes) -> str:
    """Decode one run of byte pieces as UTF-8 in isolation, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
