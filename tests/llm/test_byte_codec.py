import hashlib
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import queries
from docketry.llm.byte_codec import SPLIT_PATTERN, ByteCodec, parse_ranks
from docketry.llm.merge_monoid import MergeMonoid
from docketry.llm.tokenizing import resolve_tokenizer_path
from docketry.operators.relational import create_small_dataframe
from docketry.settings import SettingsError
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    sample_dir,
    sample_texts,
    untidy,
)

LETTERS = st.text("abc", max_size=40).map(str.encode)
RANKINGS = st.lists(
    st.text("abc", min_size=2, max_size=5).map(str.encode), unique=True, max_size=40
)


@cache
def library(name=queries.BYTE_RANKS):
    ranks = parse_ranks(Path(resolve_tokenizer_path(name)).read_bytes())
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_merge(text, ranks):
    tokens = [bytes([value]) for value in text]
    while merges := [
        (ranks[a + b], idx)
        for idx, (a, b) in enumerate(pairwise(tokens))
        if a + b in ranks
    ]:
        _, idx = min(merges)
        tokens[idx] += tokens.pop(idx + 1)
    return tuple(tokens)


@pytest.fixture(scope="module")
def codec(spark):
    return ByteCodec(spark, resolve_tokenizer_path(queries.BYTE_RANKS))


def test_sample_documents_match_tiktoken_and_round_trip(spark):
    expected = []
    for doc_id, text in sorted(sample_texts().items()):
        ids = library().encode_ordinary(text or "")
        digests = (
            hashlib.sha256(data.encode()).hexdigest()
            for data in (" ".join(map(str, ids)), text or "")
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.byte_round_trip(spark, sample_dir()).collect()) == expected


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(1)
    fragments = [
        *"aeé '.1\n\t\x1c\x85\xa0📎語",
        "'s",
        "'ll",
        "  ",
        "the",
        "࢏",
        "\U00011de0",
    ]
    runs = [
        "a" * 100_001,
        " " * 5001 + "x",
        "=" * 70_003,
        "abc" * 9000,
        "語" * 7001,
        "9" * 10_001,
    ]
    long_word = "".join(rng.choices("etaoinshr", k=60_000))
    texts = [*EDGE_CASE_TEXTS, *runs, long_word, random_text(1, 400_000)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    actual = sorted(
        ByteCodec(spark, resolve_tokenizer_path(name))
        .round_trip(make_corpus(spark, texts))
        .collect()
    )
    assert [row.ids for row in actual] == [
        library(name).encode_ordinary(text or "") for text in texts
    ]
    assert [row.decoded for row in actual] == [(text or "").encode() for text in texts]


def test_unicode_splitting_matches_tiktoken(spark, codec):
    codepoints = [
        cp
        for cp in (*range(0x40000), *range(0xE0000, 0xE0200))
        if not 0xD800 <= cp < 0xE000
    ]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in codepoints[idx : idx + 4096])
        for idx in range(0, len(codepoints), 4096)
    ]
    actual = sorted(
        make_corpus(spark, texts, partitions=8)
        .select("doc_id", codec.encode("text"))
        .collect()
    )
    assert [ids for _, ids in actual] == [
        library().encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(RANKINGS, LETTERS, LETTERS, LETTERS)
def test_join_satisfies_monoid_laws_and_matches_reference_bpe(tokens, a, b, c):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    monoid = MergeMonoid(ranks)
    left, middle, right = map(monoid.encode, (a, b, c))
    expected = reference_bpe_merge(a + b + c, ranks)
    assert (
        monoid.join(monoid.join(left, middle), right)
        == monoid.join(left, monoid.join(middle, right))
        == expected
    )
    assert (
        monoid.encode(a + b + c)
        == monoid.join((), expected)
        == monoid.join(expected, ())
        == expected
    )


def test_merge_window_expands_only_as_far_as_changes_propagate():
    window_sizes = []

    class MergeMonoidSpy(MergeMonoid):
        def merged(self, text):
            window_sizes.append(len(text))
            return super().merged(text)

    monoid = MergeMonoidSpy({b"aa": 0})
    padding = (b"b",) * 1000
    assert monoid.join((*padding, b"a"), (b"aa",) * 20 + padding) == (
        *padding,
        *(b"aa",) * 20,
        b"a",
        *padding,
    )
    assert len(window_sizes) > 4 and max(window_sizes) < 100


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, codec):
    df = untidy(make_corpus(spark, ["a text", "another"]))
    expected = [(row.doc_id, (row.text or "").encode()) for row in df.collect()]
    assert sorted(
        codec.round_trip(df).drop("ids").collect(), key=lambda row: str(row[:])
    ) == sorted(expected, key=str)
    assert df.select("doc_id", codec.decode(codec.encode("text"))).collect() == expected


def test_decode_skips_null_and_unknown_token_ids(spark, codec):
    [token] = library().encode_ordinary("word")
    df = create_small_dataframe(
        spark,
        [(None,), ([],), ([-5, token, None, 50_256, 2**31 - 1, token],)],
        "ids array<int>",
    )
    assert [row[0] for row in df.select(codec.decode("ids")).collect()] == [
        b"",
        b"",
        b"wordword",
    ]


def test_handles_empty_input_and_rejects_incomplete_ranks_file(spark, codec, tmp_path):
    assert codec.round_trip(make_corpus(spark, [])).collect() == []
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(SettingsError, match="every single byte"):
        ByteCodec(spark, str(tmp_path / "ranks"))
