"""Count phrases using the stripes pattern (Lin and Dyer, 2010): each prefix maps to the counts of its next words.

Each task aggregates its texts into stripes, and stripes with the same prefix are merged by element-wise addition.
Occurrences with no candidate next word are counted under the empty word, so a stripe always sums to its prefix's count.

Stripes are counted by prefix length, starting with the empty prefix. The frequent phrases of one level form a
``FrequentPhraseFilter`` for the next. It prunes most infrequent entries before the shuffle, and splits the stripe of a
hot prefix into slices by next word to avoid task skew.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from docketry.llm.arrays import (
    make_binary_array,
    get_byte_buffers,
    elements,
    make_list_array,
    mix64,
    lengths_to_offsets,
    run_offsets,
    pack_by_bucket,
    text_chunk_slices,
)
from docketry.llm.words import hashed_words

STRIPES_SCHEMA = "lang string, prefix string, total long, followers map<string, long>"

SIEVE_CELLS = 1 << 24
_FILTER_SEGMENTS = 64

# Stripes for the same bucket are shuffled as one row, with their prefixes and words as newline-delimited strings.
_BUNDLE_KEY = ("lang", "bucket", "is_slice")
_BUNDLES_SCHEMA = "lang string, bucket long, is_slice boolean, prefixes string, sizes array<int>, words string, counts array<int>"

_CHUNK_BYTES = 6 << 20
_MERGE_THRESHOLD_CELLS = 1 << 20

# _BLANK bytes separate words. _BREAK bytes also mark a boundary that phrases cannot span.
_IN_WORD, _BLANK, _BREAK = range(3)
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(b" \t")] = _BLANK
_BYTE_CLASSES[list(b".,;:!?\n\v\f\r")] = _BREAK


class FrequentPhraseFilter(NamedTuple):
    """Hash filter with one byte per cell: 0 if no frequent phrase hashes to it, else 1 + log2 of the slice count.

    The size is fixed, and colliding phrases share the largest slice count. Collisions affect run time but never counts.
    """

    cells: np.ndarray

    @classmethod
    def passing_all(cls, n_slices: int) -> Self:
        return cls(np.array([(n_slices - 1).bit_length() + 1], np.uint8))

    @classmethod
    def of(cls, phrases: DataFrame, length: int, per_slice: float) -> Self:
        """Build a filter from frequent phrases of ``length`` words, given as ``phrase``, ``lang`` and count ``a``."""
        segment_size = SIEVE_CELLS // _FILTER_SEGMENTS

        def hash_to_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word_hashes = hashed_words(batch["phrase"])[0].reshape(-1, length).T
                hashes = _phrase_hashes(_language_hashes(batch["lang"]), word_hashes)
                cell_ids = (hashes % (segment_size * _FILTER_SEGMENTS)).astype(np.int32)
                values = 1 + np.ceil(
                    np.log2(np.maximum(batch["a"].to_numpy() / per_slice, 1))
                ).astype(np.int8)
                yield pa.record_batch(
                    pack_by_bucket(
                        cell_ids // segment_size,
                        cell=cell_ids % segment_size,
                        mark=values,
                    )
                )

        def build_segment(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            cells = np.zeros(segment_size, np.int8)
            for batch in batches:
                np.maximum.at(
                    cells, elements(batch["cell"])[0], elements(batch["mark"])[0]
                )
            yield pa.record_batch(
                {"segment": [key[0].as_py()], "cells": [cells.tobytes()]}
            )

        cells_df = phrases.mapInArrow(
            hash_to_cells, "bucket long, cell array<int>, mark array<byte>"
        )
        segments = np.zeros((_FILTER_SEGMENTS, segment_size), np.uint8)
        for segment, cells in (
            cells_df.groupBy("bucket")
            .applyInArrow(build_segment, "segment long, cells binary")
            .collect()
        ):
            segments[segment] = np.frombuffer(cells, np.uint8)
        return cls(segments.ravel())

    def slices(self, hashes: np.ndarray) -> np.ndarray:
        """Return the number of slices for each phrase's stripe, or 0 if the phrase is definitely infrequent."""
        return (
            np.uint64(1)
            << self.cells[hashes % np.uint64(len(self.cells))]
            >> np.uint64(1)
        )


class Stripes(NamedTuple):
    """Flattened stripes: the next ``sizes[i]`` entries of ``words`` and ``counts`` belong to ``prefixes[i]``."""

    prefixes: pa.Array
    sizes: np.ndarray
    words: pa.Array
    counts: np.ndarray


def merged(partials: Sequence[Stripes]) -> Stripes:
    """Merge partial stripes into one stripe per prefix by summing the counts for each word."""
    prefixes, sizes, words, counts = zip(*partials, strict=True)
    prefixes, words = (
        pa.concat_arrays(arrays).dictionary_encode() for arrays in (prefixes, words)
    )
    pair_keys = _numbers(prefixes).repeat(np.concatenate(sizes)) * len(
        words.dictionary
    ) + _numbers(words)
    order = np.argsort(pair_keys)
    run_starts = run_offsets(pair_keys[order])[:-1]
    prefix_ids, word_ids = np.divmod(
        pair_keys[order[run_starts]], len(words.dictionary)
    )
    sums = np.add.reduceat(np.concatenate(counts, dtype=np.int64)[order], run_starts)
    return Stripes(
        prefixes.dictionary,
        np.bincount(prefix_ids),
        words.dictionary.take(word_ids),
        sums,
    )


def count_stripes(
    texts: DataFrame, length: int, sieve: Broadcast, min_count: int, n_buckets: int
) -> DataFrame:
    """Aggregate ``lang`` and ``text`` into stripes for the ``length``-word prefixes that pass the ``sieve`` filter.

    ``followers`` holds the entries with a count of at least ``min_count``, and ``total`` is the sum of all entries. A
    sliced stripe produces one row per slice, and an unsliced stripe is dropped if its total is below ``min_count``.
    Each language has ``n_buckets`` buckets, and a task holds the distinct entries of only one bucket at a time.
    """
    bundles = texts.mapInArrow(
        partial(_build_bundles, length=length, sieve=sieve, n_buckets=n_buckets),
        _BUNDLES_SCHEMA,
    )

    def merge_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            prefixes, words = (
                pc.split_pattern(batch[name], "\n").flatten()
                for name in ("prefixes", "words")
            )
            partials.append(
                Stripes(
                    prefixes,
                    elements(batch["sizes"])[0],
                    words,
                    elements(batch["counts"])[0],
                )
            )
            if sum(len(part.words) for part in partials[1:]) > max(
                len(partials[0].words), _MERGE_THRESHOLD_CELLS
            ):
                partials = [merged(partials)]
        lang, _, is_slice = key
        yield _filter_frequent(
            merged(partials),
            lang,
            min_count,
            min_total=1 if is_slice.as_py() else min_count,
        )

    return (
        bundles.repartition(n_buckets, *_BUNDLE_KEY)
        .groupBy(*_BUNDLE_KEY)
        .applyInArrow(merge_bucket, STRIPES_SCHEMA)
    )


def _filter_frequent(
    stripes: Stripes, lang: pa.Scalar, min_count: int, min_total: int
) -> pa.RecordBatch:
    offsets = lengths_to_offsets(stripes.sizes)
    totals = np.add.reduceat(stripes.counts, offsets[:-1])
    is_frequent = (stripes.counts >= min_count) & (
        pc.binary_length(stripes.words).to_numpy() > 0
    )
    followers = pa.MapArray.from_arrays(
        lengths_to_offsets(is_frequent)[offsets],
        stripes.words.filter(is_frequent),
        stripes.counts[is_frequent],
    )
    columns = {
        "lang": pa.repeat(lang, len(totals)),
        "prefix": stripes.prefixes,
        "total": totals,
        "followers": followers,
    }
    return pa.record_batch(columns).filter(totals >= min_total)


def _numbers(encoded: pa.DictionaryArray) -> np.ndarray:
    return encoded.indices.to_numpy().astype(np.int64)


def _language_hashes(langs: pa.Array) -> np.ndarray:
    encoded = langs.dictionary_encode()
    hashes = [
        xxhash.xxh3_64_intdigest(lang)
        for lang in encoded.dictionary.cast(pa.binary()).to_pylist()
    ]
    return np.array(hashes, np.uint64)[_numbers(encoded)]


def _phrase_hashes(hashes: np.ndarray, word_hashes: Sequence[np.ndarray]) -> np.ndarray:
    for word_hash in word_hashes:
        hashes = mix64(hashes ^ word_hash)
    return hashes


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened words of all texts and a mask of the words that precede a phrase boundary."""
    data, _ = get_byte_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts), "", "\n")
    )
    byte_classes = _BYTE_CLASSES[data]
    in_word = byte_classes == _IN_WORD
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    follows_break = np.zeros(len(starts) + 1, bool)
    follows_break[np.searchsorted(starts, np.flatnonzero(byte_classes == _BREAK))] = (
        True
    )
    words = make_binary_array(data[in_word], lengths_to_offsets(ends - starts)).view(
        pa.string()
    )
    return words.dictionary_encode(), follows_break[1:]


def _build_bundles(
    batches: Iterator[pa.RecordBatch], length: int, sieve: Broadcast, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
            rows = batch[chunk].sort_by("lang")
            for start, end in pairwise(
                run_offsets(_numbers(rows["lang"].dictionary_encode())).tolist()
            ):
                yield from _build_language_bundles(
                    rows[start:end], length, sieve.value, n_buckets
                )


def _build_language_bundles(
    rows: pa.RecordBatch, length: int, sieve: FrequentPhraseFilter, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Compute partial stripes for a batch of texts in one language, and bundle them by shuffle bucket."""
    words, is_last = _split_words(rows["text"])
    vocabulary = pa.concat_arrays([words.dictionary, pa.array([""])])
    empty_id = len(words.dictionary)
    word_hashes = np.append(hashed_words(words.dictionary)[0], np.uint64(0))
    word_ids = np.append(_numbers(words), [empty_id] * (length + 1))
    is_last = np.append(is_last, [True] * (length + 1))

    # Each word starts a prefix, which is counted only if it passes the filter and spans no phrase boundary.
    n = len(words) + 1
    hash_seeds = _language_hashes(rows["lang"][:1]).repeat(n)
    prefix_hashes = _phrase_hashes(
        hash_seeds, [word_hashes[word_ids[k : k + n]] for k in range(length)]
    )
    n_slices = sieve.slices(prefix_hashes)
    n_slices[-1] = 0
    for k in range(length - 1):
        n_slices[is_last[k : k + n]] = 0
    positions = np.flatnonzero(n_slices)
    if not len(positions):
        return

    # Apriori pruning: a phrase can only be frequent if the suffix after its first word is also frequent.
    next_ids = word_ids[positions + length]
    if length:
        next_ids[is_last[positions + length - 1] | (n_slices[positions + 1] == 0)] = (
            empty_id
        )
    prefix_ids = np.zeros(len(positions), np.int64)
    for k in range(length):
        prefix_ids = _numbers(
            pa.array(
                prefix_ids * len(vocabulary) + word_ids[positions + k]
            ).dictionary_encode()
        )
    position_by_prefix = np.empty(prefix_ids.max() + 1, np.int64)
    position_by_prefix[prefix_ids] = positions
    pair_keys, counts = np.unique(
        prefix_ids * len(vocabulary) + next_ids, return_counts=True
    )
    positions, next_ids = position_by_prefix[
        pair_keys // len(vocabulary)
    ], pair_keys % len(vocabulary)

    buckets = (
        mix64(prefix_hashes[positions]) + word_hashes[next_ids] % n_slices[positions]
    ) % np.uint64(n_buckets)
    bundle_ids = (2 * buckets + (n_slices[positions] > 1)).astype(
        np.min_scalar_type(2 * n_buckets)
    )
    order = np.argsort(bundle_ids, kind="stable")
    bundle_ids, positions, next_ids, counts = (
        bundle_ids[order],
        positions[order],
        next_ids[order],
        counts[order],
    )
    entry_offsets = run_offsets(bundle_ids)
    stripe_offsets = run_offsets(bundle_ids, positions)
    keys = bundle_ids[entry_offsets[:-1]].astype(np.int64)
    prefix_offsets = np.searchsorted(stripe_offsets, entry_offsets)
    prefix_words = [
        vocabulary.take(word_ids[positions[stripe_offsets[:-1]] + k])
        for k in range(length)
    ]
    prefixes = (
        pc.binary_join_element_wise(*prefix_words, " ")
        if length
        else pa.repeat("", len(stripe_offsets) - 1)
    )
    yield pa.record_batch(
        {
            "lang": pa.repeat(rows["lang"][0], len(keys)),
            "bucket": keys // 2,
            "is_slice": keys % 2 == 1,
            "prefixes": pc.binary_join(make_list_array(prefixes, prefix_offsets), "\n"),
            "sizes": make_list_array(
                np.diff(stripe_offsets).astype(np.int32), prefix_offsets
            ),
            "words": pc.binary_join(
                make_list_array(vocabulary.take(next_ids), entry_offsets), "\n"
            ),
            "counts": make_list_array(counts.astype(np.int32), entry_offsets),
        }
    )
