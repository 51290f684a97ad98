import random
from itertools import pairwise, product
from os.path import commonprefix

from pyspark.sql import functions as F

from docketry.llm.fingerprints import (
    prefix_suffix_similarity,
    common_extension,
    fingerprint,
    estimate_similarity,
    spans_equal,
)
from docketry.operators.relational import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    with_conflicting_columns,
)


def test_fingerprints_match_iff_texts_are_equal(spark):
    # Thue-Morse strings collide under every polynomial hash modulo a power of two.
    thue_morse = [
        "".join(alphabet[n.bit_count() % 2] for n in range(4096))
        for alphabet in ("ab", "ba")
    ]
    long_text = random_text(1, 300_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *thue_morse,
        "\0",
        "\0\0",
        long_text,
        long_text[:900_000] + "?" + long_text[900_001:],
    ] * 2
    fingerprints = dict(
        with_conflicting_columns(make_corpus(spark, texts))
        .select("doc_id", fingerprint("text"))
        .collect()
    )
    for a, b in product(fingerprints, repeat=2):
        assert (fingerprints[a] == fingerprints[b]) == (
            (texts[a] or "") == (texts[b] or "")
        )


def test_prefix_suffix_similarity_is_within_error_bounds(spark):
    rng = random.Random(2)
    pairs = list(product(EDGE_CASE_TEXTS, repeat=2))
    for seed in range(300):
        text = random_text(seed, rng.randrange(1, 300))
        start, stop = sorted(rng.choices(range(len(text) + 1), k=2))
        pairs.append((text, text[:start] + "é" * rng.randrange(60) + text[stop:]))
    df = create_small_dataframe(spark, pairs, "a string, b string").select(
        "*", prefix_suffix_similarity(fingerprint("a"), fingerprint("b"))
    )
    for a, b, score in df.fillna("").collect():
        affix_lengths = [
            len(commonprefix(pair)) for pair in ((a, b), (a[::-1], b[::-1]))
        ]
        min_len, max_len = sorted([len(a), len(b)])
        min_overlap = sum(
            length * 8 / 9 for length in affix_lengths if length * 14 > max_len
        )
        assert (
            score == 1
            if a == b
            else min(min_overlap, min_len) / max_len
            <= score
            <= min(sum(affix_lengths), min_len) / max_len
            < 1
        )


def test_similarity_is_high_for_text_edited_at_both_ends_and_low_for_unrelated_text(
    spark,
):
    texts = [random_text(seed, 400) for seed in range(41)]
    pairs = [
        (text, other)
        for text, unrelated in pairwise(texts)
        for other in (f"?{text[1:-1]}?", unrelated)
    ]
    df = create_small_dataframe(spark, pairs, "a string, b string").select(
        estimate_similarity(fingerprint("a"), fingerprint("b"))
    )
    scores = [row[0] for row in df.collect()]
    assert 0.9 < min(scores[::2]) <= max(scores[::2]) < 1 and max(scores[1::2]) < 0.1


def test_common_extension_and_spans_equal_match_python_slicing(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        *("".join(rng.choices("a📎", [9, 1], k=rng.randrange(80))) for _ in range(30)),
    ]
    numbers = [None, -1, 0, 0, *range(40)]
    cases = [
        (*rng.choices(texts, k=2), *rng.choices(numbers, k=3)) for _ in range(3000)
    ]
    arguments = "a", F.col("i"), "b", F.col("j")
    df = create_small_dataframe(spark, cases, "a string, b string, i int, j int, n int")
    df = df.select(
        "*", common_extension(*arguments), spans_equal(*arguments, F.col("n"))
    )
    for a, b, i, j, n, extension, is_equal in df.fillna("").fillna(-1).collect():
        in_bounds = 0 <= i <= len(a) and 0 <= j <= len(b)
        assert extension == in_bounds * len(commonprefix([a[i:], b[j:]]))
        assert is_equal == (in_bounds and 0 <= n <= extension)


def test_similarity_handles_invalid_fingerprints_and_empty_input(spark):
    similarity_cols = [
        estimate_similarity(fingerprint("text"), F.lit(value).cast("binary"))
        for value in (None, "short")
    ]
    assert make_corpus(spark, ["a"]).select(*similarity_cols).collect() == [
        (None, None)
    ]
    assert make_corpus(spark, []).select(*similarity_cols).collect() == []
