import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from docketry.llm import queries
from docketry.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from docketry.llm.set_trie import SetTrie
from docketry.llm.token_sets import JaccardThreshold
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    apply_random_edits,
    random_text,
    sample_dir,
    sample_texts,
    untidy,
    split_words,
)


def brute_force_components(sets, similarity):
    numer, denom = Fraction(str(similarity)).as_integer_ratio()
    labels = {key: key for key in sets}
    for (a, x), (b, y) in combinations(sets.items(), 2):
        if (
            x
            and labels[a] != labels[b]
            and (numer + denom) * len(x & y) >= numer * (len(x) + len(y))
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = {
                key: low if label == high else label for key, label in labels.items()
            }
    return labels


def shingles(words, width):
    return {
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts, width=5, similarity=0.8):
    sets = {
        doc_id: shingles(split_words(text), width) for doc_id, text in texts.items()
    }
    return sorted(
        (i, len(sets[i]), label)
        for i, label in brute_force_components(sets, similarity).items()
    )


def make_edit_chain_texts(seed):
    """Generate texts by editing earlier ones, so groups form chains and many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [random_text(seed + n, n) for n in (3, 8, 60, 100, 100, 150)]
    for _ in range(500):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(5)))
    return dict(zip(rng.sample(range(-999, 999), len(texts)), texts, strict=True))


def test_sample_documents_match_brute_force(spark):
    assert sorted(
        queries.near_duplicate_groups(spark, sample_dir()).collect()
    ) == brute_force_duplicate_groups(sample_texts())


@pytest.mark.parametrize(
    ("width", "similarity", "per_block"), [(5, 0.8, 1024), (5, 0.8, 4), (2, 0.95, 16)]
)
def test_edit_chains_match_brute_force(spark, width, similarity, per_block):
    texts = make_edit_chain_texts(1)
    actual = group_near_duplicates(
        make_corpus(spark, texts), width, similarity, per_block
    ).collect()
    assert sorted(actual) == brute_force_duplicate_groups(texts, width, similarity)


def test_groups_thousands_of_exact_and_near_duplicates(spark):
    texts = [
        [random_text(0, 40), f"{random_text(1, 80)} only{n}", random_text(n, 20)][n % 3]
        for n in range(9000)
    ]
    actual = (
        group_near_duplicates(make_corpus(spark, texts), per_block=200)
        .select("doc_id", "component_id")
        .collect()
    )
    assert dict(actual) == {n: n if n % 3 == 2 else n % 3 for n in range(9000)}


def test_template_variants_just_below_threshold_are_linked_only_via_base_template(
    spark,
):
    templates = random_text(0, 44), random_text(1, 44)
    texts = [f"{templates[n % 2]} {n} a b c {n} e f" for n in range(10_000)] + [
        templates[0]
    ]
    actual = (
        group_near_duplicates(make_corpus(spark, texts), per_block=100)
        .select("doc_id", "component_id")
        .collect()
    )
    assert dict(actual) == {n: n if n % 2 else 0 for n in range(10_001)}


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = random_text(2, 200_000)
    threshold_cases = [
        "a b c d e f g h",
        "A B c d\te f g h i",
        "k l m n o p q",
        "k l m n o p q r",
        "É",
        "é",
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *threshold_cases,
                long_text,
                long_text[9000:],
                long_text[:500_000],
            ]
        )
    )
    docs_df = untidy(make_corpus(spark, texts))
    expected = brute_force_duplicate_groups(texts)
    assert sorted(group_near_duplicates(docs_df).collect()) == expected
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        {label for *_, label in expected}
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_trie_components_match_brute_force(seed):
    rng = random.Random(seed)
    sets = {n: set(rng.sample(range(14), rng.randint(1, 10))) for n in range(60)}
    paths = [np.array(sorted(tokens)) for tokens in sets.values()]
    trie = SetTrie(paths, list(sets), list(sets), JaccardThreshold(0.7))
    for set_id in sets:
        trie.link(set_id)
    actual = {
        n: min(other for other in sets if trie.leader(other) == trie.leader(n))
        for n in sets
    }
    assert actual == brute_force_components(sets, 0.7)
