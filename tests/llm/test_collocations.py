import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docketry.llm import collocations, queries, stripes
from docketry.llm.collocations import (
    PhraseSettings,
    split_score,
    find_collocations,
    top_collocations,
)
from docketry.operators.relational import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    sample_dir,
    sample_rows,
    with_conflicting_columns,
)

REPORT_COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def reference_collocations(
    docs, top_k, max_words=3, min_count=10, subsuming_percent=50
):
    counts_by_lang = {}
    for text, lang in docs:
        freq = counts_by_lang.setdefault("und" if lang is None else lang, Counter())
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", segment)
            freq.update(
                tuple(words[i : i + n])
                for n in range(1, max_words + 1)
                for i in range(len(words) - n + 1)
            )

    for lang, freq in sorted(counts_by_lang.items()):
        n_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        rows = []
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        subphrases = (
            (p[i:j], p)
            for p in candidates
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
        )
        subsumed = {
            sub
            for sub, p in subphrases
            if sub != p and 100 * freq[p] >= subsuming_percent * freq[sub]
        }
        for p in candidates - subsumed:
            score, k = min(
                (10**6 * freq[p] ** 2 // (freq[p[:k]] * freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            rows.append((-score, -freq[p], b" ".join(p), freq[p[:k]], freq[p[k:]]))
        for rank, (neg_score, neg_count, phrase, left, right) in enumerate(
            sorted(rows)[:top_k], 1
        ):
            yield lang, rank, phrase.decode(), -neg_count, left, right, n_words, -neg_score


def found(spark, docs, top_k, **settings):
    df = with_conflicting_columns(
        create_small_dataframe(spark, docs, "text string, lang string")
    ).repartition(3)
    df = df.withColumns(
        dict.fromkeys(
            ["doc_id", "phrase", "prefix", "a", "total"], F.lit(None).cast("long")
        )
    )
    return sorted(
        top_collocations(find_collocations(df, PhraseSettings(**settings)), top_k)
        .select(*REPORT_COLUMNS)
        .collect()
    )


def test_sample_documents_match_reference(spark):
    report_df = queries.top_phrases(spark, sample_dir())
    expected = list(
        reference_collocations(
            [(row["text"], row["lang"]) for row in sample_rows("documents")], 2000
        )
    )
    assert report_df.dtypes == [
        (name, "string" if name in ("lang", "phrase") else "bigint")
        for name in REPORT_COLUMNS
    ]
    assert expected and sorted(report_df.collect()) == expected


@pytest.mark.parametrize(
    "settings",
    [{}, {"max_words": 2, "min_count": 1}, {"max_words": 5, "subsuming_percent": 20}],
)
def test_small_vocabulary_with_many_ties(spark, monkeypatch, settings):
    """Use small limits so rare phrases pass the frequency prefilter and lists and stripes merge in several passes."""
    monkeypatch.setattr(stripes, "SIEVE_CELLS", 64)
    monkeypatch.setattr(collocations, "_LISTS_MERGED_AT_ONCE", 3)
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "a\t",
        "B ",
        "b ",
        "É ",
        "é ",
        "📎 ",
        "￿ ",
        "x y z ",
        "c",
        ". ",
        "\n",
        "\x0b",
        "\xa0",
        "?",
    ]
    docs = [
        ("".join(rng.choices(fragments, k=80)), rng.choice([None, "und", "", "e n\n"]))
        for _ in range(300)
    ]
    assert found(spark, docs, 70, **settings) == list(
        reference_collocations(docs, 70, **settings)
    )


def test_handles_edge_cases_duplicate_rows_and_long_text(spark):
    docs = [(text, None) for text in EDGE_CASE_TEXTS] * 10 + [
        ("la " * 12, "la"),
        (random_text(1, 1_600_000, 40), "w"),
    ]
    assert found(spark, docs, 2000) == list(reference_collocations(docs, 2000))


def test_phrase_is_subsumed_by_longer_phrase_with_half_its_count(spark):
    texts = ["new york city"] * 10 + ["new york"] * 10 + ["york city"] * 11
    assert [
        row.phrase for row in found(spark, [(text, "en") for text in texts], 9)
    ] == ["york city", "new york city"]


@pytest.mark.parametrize("docs", [[], [(None, None)], [("only once", "en")]])
def test_returns_no_rows_without_frequent_phrases(spark, docs):
    assert found(spark, docs, 5) == []


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**15 - 1, 10**15, 10**15 - 2),
        (10**15 - 1, 10**15, 10**15 - 1),
        (3 * 10**13, 10**14, 9 * 10**13),
    ]
    scores = (
        create_small_dataframe(spark, cases, "a long, l long, r long")
        .select(split_score(*map(F.col, "alr")))
        .collect()
    )
    assert scores == [
        (10**6 * count * count // (left * right),) for count, left, right in cases
    ]


def test_merging_stripes_sums_counts_elementwise():
    left = stripes.Stripes(
        pa.array(["a", "b"]),
        np.array([2, 1]),
        pa.array(["x", "", "x"]),
        np.array([1, 2, 4]),
    )
    right = stripes.Stripes(
        pa.array(["b", "a"]), np.array([1, 1]), pa.array(["y", "x"]), np.array([8, 16])
    )
    assert [list(np.array(field)) for field in stripes.merged([left, right])] == [
        ["a", "b"],
        [2, 2],
        ["x", "", "x", "y"],
        [17, 2, 4, 8],
    ]


def test_hot_key_stripe_is_merged_in_slices(spark):
    docs_df = spark.range(30_000).selectExpr(
        "'en' AS lang", "'the w' || id % 1000 AS text"
    )
    _, word_stripes_df = collocations._count_stripes_by_length(
        docs_df, PhraseSettings(max_words=2)
    )
    slices = word_stripes_df.where("prefix = 'the'").collect()
    assert (
        sum(row.total for row in slices) == 30_000
        and max(row.total for row in slices) < 30_000 / 4
    )
