"""Tokenize a batch of texts into dictionary-encoded or hashed words."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from docketry.llm.arrays import get_byte_buffers, mix64, lengths_to_offsets

_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LENGTH_HASHES = mix64(np.arange(_SHORT_WORD_BYTES + 1, dtype=np.uint64))


@dataclass(frozen=True)
class TokenizedTexts:
    """Text ``t`` consists of the words ``distinct[i]`` for ``i`` in ``indices[offsets[t]:offsets[t + 1]]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Self:
        """Dictionary-encode a flat array of words with per-text offsets, dropping empty words."""
        encoded = words.dictionary_encode()
        empty_positions = np.flatnonzero(pc.binary_length(words).to_numpy() == 0)
        indices = np.delete(encoded.indices.to_numpy(), empty_positions)
        return cls(
            encoded.dictionary,
            indices,
            offsets - np.searchsorted(empty_positions, offsets),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace."""
        words = pc.ascii_split_whitespace(texts)
        return cls.of(
            words.flatten(), lengths_to_offsets(pc.list_value_length(words).to_numpy())
        )


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return a 64-bit hash per word, plus per-text offsets into the hashes.

    Hashes ignore ASCII case. Hashing of short words is vectorized, eight bytes at a time.
    """
    data, offsets = get_byte_buffers(pc.ascii_lower(texts))
    data = np.insert(data, np.pad(offsets, (0, 8), "edge"), ord(" "))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    lengths = ends - starts
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    hashes = mix64(
        u64_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
        ^ _LENGTH_HASHES.take(lengths, mode="clip")
    )
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - byte_offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ u64_view[starts[pending] + byte_offset]
            & _PREFIX_BYTE_MASKS.take(remaining, mode="clip")
        )
        pending = pending[remaining > 8]
    spans = zip(starts[pending].tolist(), ends[pending].tolist(), strict=True)
    hashes[pending] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans), np.uint64
    )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
