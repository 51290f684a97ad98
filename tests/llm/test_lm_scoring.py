import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docketry.llm import queries
from docketry.llm.lm_scoring import NgramModel, score_cross_entropy
from docketry.operators.relational import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    sample_dir,
    sample_rows,
    sample_texts,
    with_conflicting_columns,
    split_words,
)


def events(text, order):
    """Return the (context, token) n-grams for each token, ordered from shortest to longest context."""
    tokens = ["start"] * order + split_words(text) + ["end"]
    return [
        [(tuple(tokens[i - n : i]), tokens[i]) for n in range(order)]
        for i in range(order, len(tokens))
    ]


def count_ngrams(texts, order):
    """Return the n-gram counts and context counts for the given texts."""
    counts = Counter(
        ngram
        for text in texts
        for token_ngrams in events(text, order)
        for ngram in token_ngrams
    )
    return counts, Counter(context for context, _ in counts.elements())


def reference_loss(text, train_texts, n_target_tokens, vocab_size, model):
    return loss_from_counts(
        text,
        *count_ngrams(train_texts, model.order),
        n_target_tokens,
        vocab_size,
        model,
    )


def loss_from_counts(text, counts, context_counts, n_target_tokens, vocab_size, model):
    scale = n_target_tokens / max(context_counts[()], 1)
    token_losses = []
    for unigram, *higher_order_ngrams in events(text, model.order):
        probability = (scale * counts[unigram] + model.word_prior) / (
            n_target_tokens + model.word_prior * vocab_size
        )
        for ngram in higher_order_ngrams:
            probability = scale * counts[ngram] + model.context_prior * probability
            probability /= scale * context_counts[ngram[0]] + model.context_prior
        token_losses.append(-math.log2(probability))
    return np.mean(token_losses)


@pytest.mark.parametrize(
    ("model", "fan_in"),
    [
        (NgramModel(), 512),
        (NgramModel(order=1), 3),
        (NgramModel(order=3, context_prior=2), 2),
    ],
)
def test_losses_match_leave_one_out_reference(spark, model, fan_in):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(n, rng.randrange(40), vocabulary=rng.choice([4, 12]))
            for n in range(40)
        ),
    ]
    rows = [
        (n or None, text, rng.choice([True, False, None]))
        for n, text in enumerate(texts)
    ]
    rows += rows[-3:]
    docs_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, wanted boolean")
    )
    actual = score_cross_entropy(
        docs_df, F.col("wanted"), model, chunk_bytes=300, fan_in=fan_in
    ).collect()

    vocab_size = len({word for text in texts for word in split_words(text)}) + 1
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        train_rows = list(rows)
        _, text, is_target = train_rows.pop(row.doc_id or 0)
        target, background = [doc[1] for doc in train_rows if doc[2]], [
            doc[1] for doc in train_rows
        ]
        n_target_tokens = sum(len(split_words(doc)) + 1 for doc in target)
        losses = [
            reference_loss(text, corpus, n_target_tokens, vocab_size, model)
            for corpus in (target, background)
        ]
        assert row[1:3] == (bool(is_target), len(split_words(text)) + 1)
        assert row[3:] == pytest.approx((*losses, losses[0] - losses[1]))


def test_sample_scores_match_reference(spark):
    model, texts = NgramModel(), sample_texts()
    target_ids = {
        row["doc_id"]
        for row in sample_rows("labels")
        if row["quality"] == 1 and row["toxic"] != 1
    } & set(texts)
    target, background = (
        count_ngrams([texts[doc_id] for doc_id in ids], model.order)
        for ids in (target_ids, texts)
    )
    vocab_size = sum(context == () for context, _ in background[0])

    actual = queries.quality_scores(spark, sample_dir()).collect()
    assert sorted(row[:2] for row in actual) == [
        (doc_id, doc_id in target_ids) for doc_id in sorted(texts)
    ]
    for row in actual:
        text = texts[row.doc_id]
        doc_counts = count_ngrams([text], model.order)
        adjustments = [
            pair
            for counts in [background] + [target] * row.is_target
            for pair in zip(counts, doc_counts)
        ]
        for counter, delta in adjustments:
            counter.subtract(delta)
        losses = [
            loss_from_counts(text, *counts, target[1][()], vocab_size, model)
            for counts in (target, background)
        ]
        assert row[2:] == pytest.approx(
            (len(split_words(text)) + 1, *losses, losses[0] - losses[1])
        )
        for counter, delta in adjustments:
            counter.update(delta)


def test_low_quality_documents_score_worse_than_high_quality_documents(spark):
    scores = {
        row.doc_id: row.score
        for row in queries.quality_scores(spark, sample_dir()).collect()
    }
    assert len(scores) == len(sample_rows("documents"))
    bad, good = (
        [scores[row["doc_id"]] for row in sample_rows("labels") if row["quality"] == q]
        for q in (0, 1)
    )
    assert np.mean(np.subtract.outer(bad, good) > 0) > 0.8


def test_long_text_is_scored_without_truncation(spark):
    texts = [
        random_text(1, 500, vocabulary=9),
        random_text(2, 500),
        random_text(3, 500) + " " + random_text(4, 1_500_000, vocabulary=9),
    ]
    *_, long_doc = sorted(
        score_cross_entropy(make_corpus(spark, texts), F.col("doc_id") == 0).collect()
    )
    assert long_doc.n_tokens == 1_500_501 and long_doc.score < 0


@pytest.mark.parametrize("texts", [[], [None], ["a b", "b"]])
def test_scores_are_zero_without_target_documents(spark, texts):
    assert [
        row.score
        for row in score_cross_entropy(
            make_corpus(spark, texts), F.lit(False)
        ).collect()
    ] == [0] * len(texts)
