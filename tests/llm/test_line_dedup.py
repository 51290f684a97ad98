import random
from fractions import Fraction

import pytest

from docketry.llm import queries
from docketry.llm.line_dedup import find_repeated_lines, remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    random_text,
    sample_texts,
    untidy,
    split_words,
)


def find_duplicate_lines(texts, similarity=0.8):
    numer, denom = Fraction(str(similarity)).as_integer_ratio()
    seen, duplicates = set(), []
    for doc_id in sorted(texts):
        for line_no, line in enumerate((texts[doc_id] or "").split("\n")):
            if words := frozenset(split_words(line)):
                if any(
                    (numer + denom) * len(words & other)
                    >= numer * (len(words) + len(other))
                    for other in seen
                ):
                    duplicates.append((doc_id, line_no))
                seen.add(words)
    return duplicates


def reference_line_dedup(texts):
    duplicates = set(find_duplicate_lines(texts))
    return {
        doc_id: text
        and "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if (doc_id, i) not in duplicates
        )
        for doc_id, text in texts.items()
    }


def make_overlapping_texts(seed):
    rng = random.Random(seed)
    base_lines = [
        random_text(seed + n, n, vocabulary=150)
        for n in (1, 2, 4, 5, 9, 10, 20, 20, 40, 300)
    ]
    lines = (
        apply_random_edits(
            rng, rng.choice(base_lines), rng.randrange(7), vocabulary=150
        )
        for _ in range(10_000)
    )
    return {
        doc_id: "\n".join(next(lines) for _ in range(rng.randrange(9)))
        for doc_id in range(-50, 200)
    }


def test_sample_documents_match_reference(spark, tmp_path):
    texts = {doc_id: text for doc_id, text in sample_texts().items() if doc_id < 250}
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.documents_without_repeated_lines(spark, str(tmp_path)).collect()
    assert sorted(actual) == sorted(
        (i, len(texts[i]) - len(t), t) for i, t in reference_line_dedup(texts).items()
    )


@pytest.mark.parametrize(
    ("similarity", "limits"),
    [
        (0.8, {}),
        (0.5, {"per_bucket": 300}),
        (1, {}),
        (0.8, {"per_block": 8, "per_bucket": 100}),
    ],
)
def test_line_clusters_near_similarity_threshold_match_reference(
    spark, similarity, limits
):
    texts = make_overlapping_texts(1)
    duplicates_df = find_repeated_lines(make_corpus(spark, texts), similarity, **limits)
    assert sorted(duplicates_df.collect()) == find_duplicate_lines(texts, similarity)


def test_small_vocabulary_with_long_posting_lists(spark):
    rng = random.Random(2)
    lines = [random_text(n, rng.randrange(1, 25), vocabulary=30) for n in range(2500)]
    lines += [apply_random_edits(rng, line, 2, vocabulary=30) for line in lines[::5]]
    texts = {doc_id: "\n".join(lines[doc_id::300]) for doc_id in range(300)}
    assert sorted(
        find_repeated_lines(make_corpus(spark, texts), per_bucket=4000).collect()
    ) == find_duplicate_lines(texts)


def test_detects_boilerplate_line_and_variants_in_every_document(spark):
    boilerplate = random_text(0, 30)
    texts = [
        f"{random_text(n + 1, 12)}\n{boilerplate} only{n}\n{boilerplate}"
        for n in range(6000)
    ]
    actual = find_repeated_lines(
        make_corpus(spark, texts, partitions=5), per_block=64
    ).collect()
    assert (
        sorted(actual) == [(n, line_no) for n in range(6000) for line_no in (1, 2)][1:]
    )


@pytest.mark.parametrize("per_bucket", [1000, 10**6])
def test_avoids_pairwise_comparison_of_templates_just_below_threshold(
    spark, per_bucket
):
    texts = [
        f"all rights reserved by owner{n}\nthis page was visited {n}"
        for n in range(100_000)
    ]
    texts[70_000] = "this page was visited"
    actual = find_repeated_lines(
        make_corpus(spark, texts), per_bucket=per_bucket
    ).collect()
    assert sorted(actual) == [(70_000, 0), *((n, 1) for n in range(70_001, 100_000))]


def test_handles_edge_cases_and_preserves_schema(spark):
    long_text = random_text(2, 200_000, vocabulary=10**9)
    threshold_cases = ["a b c d", "A  b c d e\r\n\n \nb c d e f\na b c x y"]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *threshold_cases,
                long_text,
                f"kept\n{long_text} more",
            ]
        )
    )
    docs_df = untidy(make_corpus(spark, texts))
    deduped_df = remove_repeated_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(deduped_df.select("doc_id", "text").collect()) == sorted(
        reference_line_dedup(texts).items()
    )


@pytest.mark.parametrize("texts", [[], [None, "", " \n"]])
def test_empty_or_blank_input_is_unchanged(spark, texts):
    assert sorted(remove_repeated_lines(make_corpus(spark, texts)).collect()) == list(
        enumerate(texts)
    )
