import hashlib
import random
import re
from collections import Counter
from itertools import compress, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from docketry.llm import queries
from docketry.llm.repeats import find_repeats, remove_repeats
from docketry.llm.suffix_sort import Suffixes, SuffixSorter
from docketry.settings import SettingsError
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    random_text,
    sample_dir,
    sample_texts,
    untidy,
)


def reference_repeats(texts, length):
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    windows = {
        i: [hash(b[pos : pos + length]) for pos in range(len(b) - length + 1)]
        for i, b in contents.items()
    }
    counts = Counter(
        window for doc_windows in windows.values() for window in doc_windows
    )
    for doc_id, data in sorted(contents.items()):
        keep_mask = bytearray(b"\1" * len(data))
        for pos in (
            pos for pos, window in enumerate(windows[doc_id]) if counts[window] > 1
        ):
            keep_mask[pos : pos + length] = bytes(length)
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"\0+", keep_mask)
        ], bytes(compress(data, keep_mask))


def test_sample_documents_match_reference(spark):
    def reference_stats(length):
        for doc_id, n_bytes, spans, remaining in reference_repeats(
            sample_texts(), length
        ):
            yield doc_id, n_bytes, n_bytes - len(remaining), len(spans), hashlib.sha256(
                remaining
            ).hexdigest()

    expected = [
        default + short[2:]
        for default, short in zip(
            reference_stats(400), reference_stats(200), strict=True
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir()).collect()) == expected


@pytest.mark.parametrize(
    ("length", "per_block"), [(2, 1024), (16, 1024), (17, 16), (40, 8)]
)
def test_random_binary_alphabet_texts_match_reference(spark, length, per_block):
    rng = random.Random(length)
    weights = [1, 1 if length < 40 else 6]
    texts = {
        n: "".join(rng.choices("ab", weights, k=rng.randrange(120))) for n in range(150)
    }
    actual = find_repeats(make_corpus(spark, texts), length, per_block).collect()
    assert sorted(actual) == list(reference_repeats(texts, length))


def test_finds_frequent_passages_in_different_contexts(spark):
    rng = random.Random(1)
    short = random_text(1, 50)
    long = random_text(2, 120)
    base_text = random_text(3, 200)
    texts = [
        random_text(rng.randrange(300), 30)
        + rng.choice([short, long])
        + random_text(n + 999, 30)
        for n in range(400)
    ]
    texts = dict(
        enumerate(texts + [apply_random_edits(rng, base_text, 12) for _ in range(200)])
    )
    actual = find_repeats(make_corpus(spark, texts), per_block=32).collect()
    assert sorted(actual) == list(reference_repeats(texts, 400))


def test_edge_case_rows_match_reference(spark):
    a, b, c = (
        random_text(seed, 200)[:length] for seed, length in enumerate([399, 400, 600])
    )
    periodic = [
        "z" * 400,
        "y" * 401,
        f"<{'x' * 300_000}>",
        f"({'abc' * 700})",
        "é" * 201,
    ]
    long = random_text(9, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"1{a}2",
        f"3{a}4",
        f"5{b}6{b}",
        c,
        c[:300],
        c[300:],
        *periodic,
        long + long[70_000:71_000],
    ]
    actual = find_repeats(untidy(make_corpus(spark, texts))).collect()
    assert sorted(actual) == list(reference_repeats(dict(enumerate(texts)), 400))


def test_removal_preserves_schema_and_character_boundaries(spark):
    # In UTF-8, "é" and "©" share their last byte, and "é" and "è" share their first byte.
    passage = random_text(1, 100)
    docs = untidy(make_corpus(spark, [f"aé{passage}éb", f"c©{passage}èd", None, "é"]))
    cleaned = remove_repeats(docs)
    assert cleaned.dtypes == docs.dtypes
    assert [row.text for row in cleaned.orderBy("doc_id").collect()] == [
        "ab",
        "cd",
        None,
        "é",
    ]


def test_rejects_min_bytes_of_one(spark):
    with pytest.raises(SettingsError):
        find_repeats(make_corpus(spark, ["aa"]), min_bytes=1)


def test_empty_table_returns_no_rows(spark):
    assert find_repeats(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("backward", [False, True])
def test_suffix_sort_detects_and_recovers_from_hash_collisions(backward):
    rng = random.Random(2)
    sorter = SuffixSorter(modulus=251)
    for _ in range(20):
        text, positions, group_offsets = (
            bytes(rng.choices(b"ab", k=40)),
            np.arange(40),
            np.array([0, 1, 14, 40]),
        )
        suffixes = [text[:pos][::-1] if backward else text[pos:] for pos in positions]
        lengths = np.array([len(suffix) for suffix in suffixes])
        [(order, lcp)] = sorter.sort(
            group_offsets,
            Suffixes(np.frombuffer(text, np.uint8), positions, lengths, backward),
        )
        for start, stop in pairwise(group_offsets):
            expected = sorted(suffixes[start:stop])
            assert [suffixes[pos] for pos in order[start:stop]] == expected
            assert lcp[start:stop].tolist() == [
                -1,
                *(len(commonprefix(pair)) for pair in pairwise(expected)),
            ]
    assert sorter.n_collisions > 0
