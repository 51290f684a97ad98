import pytest

import corpus_pipeline
from docketry.operators.relational import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    sample_rows,
    untidy,
)
from tests.llm.test_packing import count_contiguous_sequences, reference_chunks

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return create_small_dataframe(
        spark,
        [(i, text, "en", "test", len(text or "")) for i, text in texts.items()],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def story():
    """Return the input texts and the expected texts after each of the four stages. Each stage has a case only it catches."""
    english_words = (
        word
        for row in sample_rows("documents")
        if row["lang"] == "en"
        for word in row["text"].split()
    )
    words = iter(
        dict.fromkeys(word.lower() for word in english_words if word.isalpha())
    )
    clean, line, a, b, unwrapped, passage, c, d = (
        " ".join(next(words) for _ in range(60)) for _ in range(8)
    )
    raw = {
        **{
            0: clean,
            1: "404 ... 500",
            2: None,
            3: f"{a}\n{line}",
            4: f"{line} again\n{b}",
            5: clean,
        },
        **{
            6: unwrapped,
            7: unwrapped.replace(" ", "\n"),
            8: f"{c}<{passage}",
            9: f"{passage}>{d}",
        },
    }
    lang_filtered = {
        doc_id: text for doc_id, text in raw.items() if doc_id not in (1, 2)
    }
    line_deduped = {
        doc_id: text for doc_id, text in lang_filtered.items() if doc_id != 5
    } | {4: b}
    doc_deduped = {doc_id: text for doc_id, text in line_deduped.items() if doc_id != 7}
    return [
        raw,
        lang_filtered,
        line_deduped,
        doc_deduped,
        doc_deduped | {8: f"{c}<", 9: f">{d}"},
    ]


@pytest.mark.parametrize("number", range(4))
def test_each_stage_changes_only_its_target_documents(spark, story, capsys, number):
    docs = untidy(documents(spark, story[number]))
    result = corpus_pipeline.STAGES[number][1](spark, docs, "")
    result.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") <= 1
    assert result.dtypes == docs.dtypes
    assert (
        sorted(row[:5] for row in result.collect())
        == documents(spark, story[number + 1]).collect()
    )


def test_full_pipeline_packs_final_stage_output(spark, story, tmp_path):
    untidy(documents(spark, story[0])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert [row[:6] for row in rows] == list(reference_chunks(story[-1]))
    assert count_contiguous_sequences(rows) == 1


def test_empty_table_returns_no_rows(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_language_filter_drops_only_texts_without_letters_when_lang_is_null(spark):
    docs = make_corpus(spark, EDGE_CASE_TEXTS).selectExpr("*", "string(NULL) AS lang")
    actual = [
        row.text
        for row in sorted(
            corpus_pipeline.keep_known_languages(spark, docs, "").collect()
        )
    ]
    assert actual == [
        text for text in EDGE_CASE_TEXTS if any(map(str.isalpha, text or ""))
    ]


def test_drops_near_duplicate_fragment_left_by_line_deduplication(spark, tmp_path):
    lines = [random_text(seed, 12) for seed in range(40)]
    texts = {
        0: "\n".join(lines),
        1: "\n".join([*lines[:20], random_text(99, 12), *lines[21:]]),
        2: "\n".join(lines),
    }
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    docs = corpus_pipeline.remove_lines(
        spark, documents(spark, texts | {2: "another text under a known id"}), ""
    )
    assert docs.where("doc_id = 1").first().text == random_text(99, 12)
    deduped_df = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2]


@pytest.mark.parametrize("number", range(4))
def test_stage_preserves_long_clean_text_without_language(spark, number):
    text = "\n".join(random_text(seed, 500) for seed in range(400))
    assert corpus_pipeline.STAGES[number][1](
        spark, make_corpus(spark, [text]), ""
    ).collect() == [(0, text)]


def test_packing_handles_edge_case_long_and_duplicate_texts(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, random_text(1, 200_000), "a tie", "a tie"])
    )
    rows = sorted(
        corpus_pipeline.pack_sequences(
            spark, untidy(documents(spark, texts)), ""
        ).collect()
    )
    assert [row[:6] for row in rows] == list(
        reference_chunks(texts)
    ) and count_contiguous_sequences(rows) > 100
