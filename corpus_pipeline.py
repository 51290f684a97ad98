"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last preserve
the input schema. Rows with a null ``doc_id`` are dropped, rows are deduplicated by ``doc_id`` keeping the maximum text,
and empty input produces empty output. Texts are never truncated, and the first four stages pass extra columns through
unchanged, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm import cli
from docketry.llm.corpus import deduplicate_by_key, join_doc_results
from docketry.llm.language import train_language_profiles
from docketry.llm.line_dedup import remove_repeated_lines
from docketry.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from docketry.llm.packing import tokenize_into_pieces, pack_pieces
from docketry.llm.queries import PACKING_TOKENIZER, read_documents
from docketry.llm.repeats import MIN_PASSAGE_BYTES, remove_repeats
from docketry.llm.scratch import leaving_only_its_result, save
from docketry.llm.tokenizing import resolve_tokenizer_path
from docketry.storage import SharedPath


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles from ``lang`` and drop documents that match none of them, accounting for text length.

    Null texts and texts without letters are dropped; a null ``lang`` alone does not drop a row. If ``lang`` is missing
    or no document is labeled, there are no profiles to compare against, so every text containing a letter is kept.
    """
    docs = deduplicate_by_key(docs)
    if (
        "lang" not in docs.columns
        or not (profiles := train_language_profiles(docs)).languages
    ):
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(profiles.recognizes("text"))


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line, then drop documents left blank."""
    return _update_n_chars(remove_repeated_lines(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate group. Null or wordless texts form singleton groups.

    Line deduplication reduces a near duplicate to the few lines that differ, which no longer match anything. Documents
    are therefore grouped first by their original text in the data directory, if available, then by their current text.
    """
    if sf_dir and SharedPath(spark, f"{sf_dir}/documents.parquet").exists():
        docs = _drop_duplicate_remnants(
            deduplicate_by_key(docs), read_documents(spark, sf_dir)
        )
    return drop_near_duplicates(docs)


@leaving_only_its_result
def _drop_duplicate_remnants(docs: DataFrame, uncut: DataFrame) -> DataFrame:
    """Drop near duplicates by original text, which must share the document's id and contain its last-sorting line."""
    line_hashes = docs.select(
        "doc_id", F.xxhash64(F.array_max(F.split("text", "\n"))).alias("kept_line")
    )
    has_line = F.exists(
        F.split("row.text", "\n"), lambda line: F.xxhash64(line) == F.col("kept_line")
    )
    texts = save(
        join_doc_results(uncut.select("doc_id", "text"), line_hashes, "inner")
        .where(has_line)
        .select("row.*")
    )
    duplicates = group_near_duplicates(texts).where("component_id != doc_id")
    return join_doc_results(docs, duplicates, "left_anti").select("row.*")


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of long passages that are still duplicated, then drop documents left blank."""
    return _update_n_chars(remove_repeats(docs, MIN_PASSAGE_BYTES))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces of token ``ids`` and assign each piece a ``sequence_id`` and an ``offset``.

    A null or empty text yields only the end token, and long texts are split into as many pieces as needed. Pieces of
    equal length are packed in id order. Other columns are ignored.
    """
    return pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("suffix_dedup", remove_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. Each result is written as Parquet and read by the next."""
    return _run_all_stages(read_documents(spark, sf_dir), sf_dir)


@leaving_only_its_result
def _run_all_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    for stage in cleaning_stages:
        docs = save(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def _update_n_chars(docs: DataFrame) -> DataFrame:
    docs = docs.where(F.col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    cli.main(jobs=[run])
