import re
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.llm import language, queries
from docketry.llm.arrays import mix64
from docketry.operators.relational import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sample_dir,
    sample_rows,
    with_conflicting_columns,
)

# Synthetic training sentences.
EXAMPLES = [
    ("en", "The weather is nice, and the children are playing in the garden."),
    ("de", "Das Wetter ist schön, und die Kinder spielen im Garten."),
    ("ru", "Погода хорошая, и дети играют в саду."),
]


def make_examples_df(spark, rows):
    return create_small_dataframe(spark, rows, "lang string, text string")


def identify(spark, profiles, texts):
    predictions_df = make_corpus(spark, texts).select(
        "doc_id", profiles.identify("text")
    )
    return [tuple(row[1]) for row in sorted(predictions_df.collect())]


def recognize_texts(spark, profiles, texts):
    return [
        row[1]
        for row in sorted(
            make_corpus(spark, texts)
            .select("doc_id", profiles.recognizes("text"))
            .collect()
        )
    ]


def high_vocabulary_samples():
    """Return (lang, text) for each sample document with at least 150 distinct words."""
    return [
        (row["lang"], row["text"])
        for row in sample_rows("documents")
        if len(set(row["text"].split())) >= 150
    ]


@cache
def letter_vector(letter, shift):
    seeds = np.arange(language.DIMENSIONS // 64, dtype=np.uint64) | np.uint64(
        ord(letter) << 32
    )
    return np.roll(
        1 - 2 * np.unpackbits(mix64(seeds).view(np.uint8)).astype(np.int32), shift
    )


def extract_trigrams(text):
    letters = "\0" + "\0".join(re.findall(r"[^\W\d_]+", text.lower())) + "\0"
    return zip(letters, letters[1:], letters[2:], strict=False)


def reference_profile(*texts):
    profile = sum(
        round(8 * count**0.5)
        * letter_vector(a, 128)
        * letter_vector(b, 64)
        * letter_vector(c, 0)
        for (a, b, c), count in Counter(
            trigram for text in texts for trigram in extract_trigrams(text)
        ).items()
    )
    return profile / np.linalg.norm(profile)


def test_sample_predictions_match_reference(spark):
    docs = {row["doc_id"]: row for row in sample_rows("documents")}
    train_rows = [
        row
        for i, row in docs.items()
        if zlib.crc32(str(i).encode()) % 3 != 1 and row["lang"] is not None
    ]
    langs = sorted({row["lang"] for row in train_rows})
    prototypes = np.array(
        [
            reference_profile(
                *(row["text"] for row in train_rows if row["lang"] == lang)
            )
            for lang in langs
        ]
    )

    predictions = queries.document_languages(spark, sample_dir()).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs)
    for row in predictions:
        text = docs[row.doc_id]["text"]
        expected = ("und", 0)
        if any(map(str.isalpha, text)):
            cosines = (prototypes * reference_profile(text)).sum(axis=1)
            expected = langs[cosines.argmax()], pytest.approx(
                max(cosines.max(), 0), abs=1e-6
            )
        assert (row.lang_pred, row.score) == expected


def test_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    rows = queries.document_languages(spark, sample_dir()).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_scores_equal_cosine_similarity_of_trigram_hypervectors(spark):
    texts = ["the garden", "...Die  KINDER, die 3 Kinder!", "и дети", "the"]
    predictions = identify(
        spark,
        language.train_language_profiles(make_examples_df(spark, EXAMPLES)),
        texts,
    )
    for text, (lang, score) in zip(texts, predictions, strict=True):
        cosine, label = max(
            (reference_profile(text) @ reference_profile(example), label)
            for label, example in EXAMPLES
        )
        assert (lang, score) == (label, pytest.approx(cosine))


def test_rejects_language_not_seen_in_training(spark):
    rows = high_vocabulary_samples()
    profiles = language.train_language_profiles(
        make_examples_df(spark, [row for row in rows[::2] if row[0] != "de"])
    )
    held_out = rows[1::2]
    results = recognize_texts(spark, profiles, [text for _, text in held_out])
    confusion = Counter(
        (lang == "de", recognized)
        for (lang, _), recognized in zip(held_out, results, strict=True)
    )
    assert confusion[False, False] == 0
    assert confusion[True, False] > 20 * confusion[True, True]


def test_recognizes_prose_despite_duplicated_spam_in_training_data(spark):
    rows = high_vocabulary_samples()
    profiles = language.train_language_profiles(
        make_examples_df(spark, rows + [("de", "spam " * 400)] * (len(rows) // 2))
    )
    assert all(recognize_texts(spark, profiles, [text for _, text in rows]))


def test_recognition_threshold_increases_with_text_length(spark):
    profiles = language.train_language_profiles(
        make_examples_df(spark, high_vocabulary_samples())
    )
    texts = ["with with", "with " * 5_000, None, "", "12 345"]
    assert recognize_texts(spark, profiles, texts) == [True, False, False, False, False]


def test_handles_edge_case_rows(spark):
    rows = [
        *EXAMPLES,
        *EXAMPLES[1:],
        (None, "ohne Sprache"),
        ("xx", None),
        ("yy", "123"),
        ("zz", EXAMPLES[0][1]),
    ]
    profiles = language.train_language_profiles(
        with_conflicting_columns(make_examples_df(spark, rows))
    )
    assert profiles.languages == ["de", "en", "ru", "zz"]
    texts = [*EDGE_CASE_TEXTS, "́́"]
    for text, (lang, score) in zip(
        texts, identify(spark, profiles, texts), strict=True
    ):
        assert (
            (lang in profiles.languages and 0 <= score <= 1)
            if any(map(str.isalpha, text or ""))
            else lang == "und"
        )
    assert identify(spark, profiles, [EXAMPLES[0][1]]) == [("en", pytest.approx(1))]


def test_long_text_is_classified_without_truncation(spark):
    text = EXAMPLES[0][1] * 2_000 + EXAMPLES[1][1] * 50_000
    assert (
        identify(
            spark,
            language.train_language_profiles(make_examples_df(spark, EXAMPLES)),
            [text],
        )[0][0]
        == "de"
    )


def test_handles_empty_input(spark):
    profiles = language.train_language_profiles(make_examples_df(spark, []))
    assert identify(spark, profiles, ["words"]) == [("und", 0)]
    assert recognize_texts(spark, profiles, ["words"]) == [False]
    assert (
        make_corpus(spark, []).select(profiles.identify(F.col("text"))).collect() == []
    )
