import math
import random
import struct
import zlib
from itertools import accumulate, groupby

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from docketry.llm import queries
from docketry.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from docketry.llm.tokenizing import WordCache, resolve_tokenizer_path
from docketry.llm.words import TokenizedTexts
from docketry.operators.relational import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    sample_dir,
    sample_texts,
    untidy,
    with_conflicting_columns,
)


def reference_chunks(texts, capacity=2048, tokenizer_name=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            ), chunk


def count_contiguous_sequences(rows, capacity=2048):
    placements = sorted((row.sequence_id, row.offset, row.length) for row in rows)
    for _, pieces in groupby(placements, key=lambda placement: placement[0]):
        _, offsets, lengths = zip(*pieces, strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len({row.sequence_id for row in rows})


def test_sample_documents_are_packed_near_optimally(spark):
    rows = sorted(queries.packing_plan(spark, sample_dir()).collect())
    assert [row[:5] for row in rows] == [
        piece[:5] for piece in reference_chunks(sample_texts())
    ]
    assert count_contiguous_sequences(rows) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 2048
    )


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_selects_tightest_bin(capacity):
    rng, free_space = random.Random(capacity), {}
    lengths = sorted((rng.randint(1, capacity) for _ in range(600)), reverse=True)
    for length, (bin_id, offset) in zip(
        lengths, best_fit(lengths, capacity), strict=True
    ):
        best_fit_space = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        assert free_space.get(bin_id, capacity) == best_fit_space == capacity - offset
        free_space[bin_id] = best_fit_space - length


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packs_and_assembles_edge_case_rows_across_shards(spark, name):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "^ x^y ^^ z",
                "a " * 31,
                "a " * 32,
                "a " * 63,
                random_text(1, 20_000),
            ]
        )
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(
            untidy(make_corpus(spark, texts)), resolve_tokenizer_path(name), 32
        ),
        32,
        per_shard=500,
    )
    rows = sorted(packed_df.collect())
    assert [row[:6] for row in rows] == list(reference_chunks(texts, 32, name))
    sequences = {
        sequence.sequence_id: sequence
        for sequence in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_contiguous_sequences(rows, 32)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[row.offset : row.offset + row.length] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_pieces_with_invalid_length_get_null_offset(spark):
    rows = [(None, None, 5), (1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 3), (4, 0, 3)]
    packed_df = pack_pieces(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "doc_id long, piece int, length int")
        ),
        8,
    )
    assert sorted(map(str, (row.offset for row in packed_df.collect()))) == [
        "0",
        "0",
        "5",
        "None",
        "None",
        "None",
    ]


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_corpus(spark, []),
                resolve_tokenizer_path(queries.PACKING_TOKENIZER),
            )
        ).collect()
        == []
    )


def test_word_cache_returns_correct_ids_after_eviction():
    cache = WordCache(capacity=30)
    for seed in range(30):
        text = random_text(seed, 25, vocabulary=80)
        ids, _ = cache.ids_of(
            TokenizedTexts.split(pa.array([text])),
            lambda words: [word.encode("utf-32-le") for word in words],
        )
        assert "".join(map(chr, ids)) == text.replace(" ", "")
