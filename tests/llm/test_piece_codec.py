import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from docketry.llm import queries
from docketry.llm.piece_codec import PieceCodec
from docketry.llm.tokenizing import read_model, resolve_tokenizer_path
from docketry.operators.relational import create_small_dataframe
from docketry.settings import SettingsError
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sample_dir,
    sample_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark, resolve_tokenizer_path(queries.PIECE_MODEL))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_sample_round_trip_matches_sentencepiece(spark, library):
    encoded = {doc_id: library.encode(text) for doc_id, text in sample_texts().items()}
    expected = [
        (i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
        for i, ids in encoded.items()
    ]
    assert sorted(queries.piece_round_trip(spark, sample_dir()).collect()) == sorted(
        expected
    )


def test_encode_matches_sentencepiece_for_edge_case_random_and_long_texts(
    spark, library, codec
):
    rng = random.Random(1)
    pieces = library.id_to_piece(list(range(len(library))))
    tie_cases = [
        f"{prefix}{char * n}x"
        for char in " -=a\n"
        for n in range(70)
        for prefix in ("", "x")
    ]
    random_texts = [
        "".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(3000)
    ]
    long_word = "".join(rng.choices("etaoinsh", k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *pieces,
        *tie_cases,
        *random_texts,
        long_word,
        " " * 5000,
    ]
    encoded_df = with_conflicting_columns(make_corpus(spark, texts)).select(
        "text", codec.encode("text").alias("ids")
    )
    for text, ids, decoded in encoded_df.select("*", codec.decode("ids")).collect():
        assert (ids, decoded) == (library.encode(text or ""), library.decode(ids)), text


def test_decode_matches_sentencepiece_for_random_ids(spark, library, codec):
    rng = random.Random(2)
    space_id = library.piece_to_id("▁")
    candidate_ids = [
        0,
        1,
        2,
        space_id,
        *library.encode("the  📎é\U0010ffff"),
        *range(130, 259, 7),
        35,
    ]
    rows = [(rng.choices(candidate_ids, k=rng.randrange(8)),) for _ in range(5000)]
    for ids, decoded in (
        create_small_dataframe(spark, rows, "ids array<long>")
        .select("ids", codec.decode("ids"))
        .collect()
    ):
        assert decoded == library.decode(ids), ids


def test_handles_null_ids_unknown_ids_and_empty_input(spark, codec):
    ids_df = create_small_dataframe(
        spark, [(None,), ([None, -1, 10**6],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        "",
        " ⁇ " * 3,
    ]
    assert (
        make_corpus(spark, []).select(codec.decode(codec.encode("text"))).collect()
        == []
    )


def test_rejects_unsupported_model_type(spark, tmp_path):
    # Append a trainer spec that sets the model type to unigram.
    (tmp_path / "model").write_bytes(
        read_model(resolve_tokenizer_path(queries.PIECE_MODEL)) + b"\x12\x02\x18\x01"
    )
    with pytest.raises(SettingsError, match="merge-type"):
        PieceCodec(spark, str(tmp_path / "model"))
