"""Queries that run each corpus operator with standard parameters on a full table in ``<data_dir>/<table>.parquet``.

These reports summarize texts as sizes and digests. Call the operators directly to get the texts, ids and files.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.llm import warc
from docketry.llm.byte_codec import ByteCodec
from docketry.llm.collocations import find_collocations, top_collocations
from docketry.llm.fingerprints import fingerprint
from docketry.llm.language import train_language_profiles
from docketry.llm.line_dedup import remove_repeated_lines
from docketry.llm.lm_scoring import score_cross_entropy
from docketry.llm.near_duplicates import group_near_duplicates
from docketry.llm.neighbours import build_index, search_index
from docketry.llm.packing import tokenize_into_pieces, pack_pieces
from docketry.llm.piece_codec import PieceCodec
from docketry.llm.repeats import (
    MIN_PASSAGE_BYTES,
    MIN_REPEAT_BYTES,
    find_repeats_by_length,
)
from docketry.llm.tokenizing import resolve_tokenizer_path
from docketry.llm.vector_codes import compress_vectors
from docketry.operators.relational import salted_join, spread
from docketry.storage import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"

PHRASES_PER_LANGUAGE = 2000

# DuckDB reference query for the expected output of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 100 THEN min(page_id) OVER (PARTITION BY payload) END AS original
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN original < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM originals
"""

# DuckDB reference queries for ``embedding_codes`` and ``top_phrases``.
EMBEDDING_CODES_SQL = (files("docketry.llm") / "sql/embedding_codes.sql").read_text()
TOP_PHRASES_SQL = (files("docketry.llm") / "sql/top_phrases.sql").read_text()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return search_index(
        build_index(embeddings), embeddings.where("vec_id % 50 = 0"), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A third are ``held_out`` from training to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    prediction_col = train_language_profiles(docs.where(~held_out)).identify("text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction_col.alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new ``folder`` (in scratch space by default) and summarize the records."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    archives = warc.write_archives(
        pages, folder or str(create_scratch_folder(spark, "archives"))
    )
    return warc.read_archives(archives).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's ``fingerprint``, so later versions can be compared without the original text."""
    return read_documents(spark, data_dir).select(
        "doc_id", fingerprint("text").alias("fingerprint")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document's ``text``, and count the characters removed."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", F.length("text").alias("n_before")
    )
    n_removed = F.coalesce(F.col("n_before") - F.length("text"), F.lit(0)).cast("long")
    return remove_repeated_lines(docs).select(
        "doc_id", n_removed.alias("n_chars_removed"), "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a digest of the remainder.

    A passage of about fifty words is shorter than that, so the same three metrics are also reported for 200 bytes.
    """

    def build_metric_exprs(cut_col: str, suffix: str) -> tuple[str, ...]:
        return (
            f"n_bytes - length({cut_col}.kept) AS n_removed{suffix}",
            f"cast(size({cut_col}.spans) AS long) AS n_spans{suffix}",
            f"sha2({cut_col}.kept, 256) AS kept_sha256{suffix}",
        )

    lengths = {"usual": MIN_REPEAT_BYTES, "short": MIN_PASSAGE_BYTES}
    repeats = find_repeats_by_length(read_documents(spark, data_dir), lengths)
    return repeats.selectExpr(
        "doc_id",
        "n_bytes",
        *build_metric_exprs("usual", ""),
        *build_metric_exprs("short", f"_{MIN_PASSAGE_BYTES}"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through SentencePiece. Returns the token count and digests of the ids and text."""
    codec = PieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return _summarize_round_trip(codec.round_trip(read_documents(spark, data_dir)), ",")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy against those labelled good and not toxic; lower means more similar."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = (
        labels.where("quality = 1 AND toxic IS DISTINCT FROM 1")
        .selectExpr("doc_id", "true AS is_good")
        .distinct()
    )
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return score_cross_entropy(
        docs.join(good.hint("shuffle_hash"), "doc_id", "left"), F.col("is_good")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 between their five-word shingles."""
    return group_near_duplicates(read_documents(spark, data_dir))


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece when the corpus is packed into 2,048-token sequences."""
    docs = read_documents(spark, data_dir)
    return pack_pieces(
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
        ).drop("ids")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to 16 bytes. Returns its code, its squared error and the total error for its label."""
    compressed = compress_vectors(
        spread(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id")
    )
    # Wrap the label in a struct to make the join key null-safe.
    codes = compressed.codes.selectExpr(
        "row.vec_id", "struct(row.label) AS label", "code", "error", "n_rescans"
    )
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return salted_join(codes, label_errors, "label", spread_by="vec_id").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(compressed.digest()).alias("codebooks_sha256"),
        "n_rescans",
    )


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, with the counts used to score them."""
    ranked = top_collocations(
        find_collocations(read_documents(spark, data_dir)), PHRASES_PER_LANGUAGE
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def byte_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE. Returns the token count and digests of the ids and text."""
    codec = ByteCodec(spark, resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return _summarize_round_trip(codec.round_trip(read_documents(spark, data_dir)), " ")


def _summarize_round_trip(round_trip: DataFrame, separator: str) -> DataFrame:
    return round_trip.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), separator), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
