"""Shared corpus helpers. A corpus is a DataFrame with an integer ``doc_id``, a ``text`` and any other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_text(text: Column | str = "text") -> Column:
    """Make text safe for tasks to decode by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` value for each key.

    Only the keys are shuffled unless there are duplicates.
    """
    keyed_df = df.where(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().where("count > 1").isEmpty():
        return keyed_df
    nested_df = keyed_df.select(key, content_col, F.struct("*").alias("row"))
    sort_key = F.struct(content_col, F.xxhash64(F.col("row").cast("string")))
    return (
        nested_df.groupBy(key)
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and the sanitized, non-null ``text``."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each document to its single ``results`` row, nesting the document in a ``row`` struct to avoid name clashes.

    The smaller results table is the build side of the hash join, so the texts are streamed without a sort.
    """
    return docs.select("doc_id", F.struct("*").alias("row")).join(
        results.hint("shuffle_hash"), "doc_id", how
    )
