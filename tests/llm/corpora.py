"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from docketry.operators.relational import create_small_dataframe
from tests.tables import sample_folder

SAMPLE = "sf0.01"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "12 345 ...",
    "Tab\tand\x0bother\x0cspace\r\nno\xa0break　here",
    "ÉCOLE école İstanbul ΣΟΦΟΣ é",
    "日本語のテキスト 📎📎 \U0010ffff",
    "nul\x00byte ▁mark  two   three <s> </s> <unk> <0x41> <|endoftext|>",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "count",
        "group",
        "block",
        "member",
        "weight",
        "label",
        "first",
        "salt",
        "shard",
        "chunk",
        "score",
    ),
    *(
        "spans",
        "cut",
        "gone",
        "lines",
        "line_no",
        "start",
        "offset",
        "size",
        "original",
        "payload",
        "dimensions",
    ),
]


def make_corpus(spark, texts, partitions=3):
    """Create a corpus DataFrame from a dict of texts keyed by ID, or from a list with IDs assigned from 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_small_dataframe(
        spark, list(rows), "doc_id long, text string"
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("x") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def untidy(df, id_col="doc_id", content_col="text"):
    """Add noise that operators should ignore: duplicates, null IDs, a null-content row per ID and extra columns."""
    null_dfs = [
        df.withColumn(name, F.lit(None).cast(df.schema[name].dataType))
        for name in (id_col, content_col)
    ]
    return with_conflicting_columns(
        df.union(df).union(null_dfs[0]).union(null_dfs[1])
    ).repartition(3)


def sample_rows(table):
    return pq.read_table(sample_folder(SAMPLE) / f"{table}.parquet").to_pylist()


def sample_texts():
    return {row["doc_id"]: row["text"] for row in sample_rows("documents")}


def sample_dir():
    return str(sample_folder(SAMPLE))


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng, text, n_edits, vocabulary=5000):
    words = text.split(" ")
    for _ in range(n_edits):
        idx = rng.randrange(len(words))
        words[idx : idx + rng.randrange(2)] = [
            f"w{rng.randrange(vocabulary)}"
        ] * rng.randint(len(words) < 3, 1)
    return " ".join(words)
