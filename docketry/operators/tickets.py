"""Build tickets. A ticket is a document's result plus a link to its unique image."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.instants import add_minutes, utc_date
from docketry.functions.json_edits import to_json_value, upsert_members
from docketry.functions.names import stem
from docketry.operators.relational import (
    HotKeys,
    KeyStats,
    get_latest_records,
    prefilter_by_keys,
    salted_join,
)
from docketry.operators.results import (
    IMAGE_URL_KEY,
    validate_result_files,
    with_total_weight,
)
from docketry.schemas import TICKETS
from docketry.settings import Settings

# User-facing error messages for documents that match no image or multiple images.
IMAGE_NOT_FOUND_ERROR = "Image cannot be found"
AMBIGUOUS_IMAGE_ERROR = "Cannot reconcile filename to unique image"

_IMAGE_URL_MEMBER_PREFIX = f'"{IMAGE_URL_KEY}":'


def extract_doc_ids(events: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of every event that has a file name."""
    return events.where("file_name != ''").select(stem("file_name").alias("doc_id"))


def find_images(
    documents: DataFrame, images: DataFrame, id_stats: KeyStats | None = None
) -> DataFrame:
    """For each distinct ``doc_id``, count the image names that start with it and return the unique image or an ``error``.

    Name prefixes are aggregated before the join, so even an ID that prefixes every name produces a single row.
    Duplicate names are each counted but still resolve to one image. Pass precomputed ``id_stats`` to avoid the extra
    passes that count the document IDs.
    """
    prefixes = explode_doc_id_prefixes(images, id_shapes(documents))
    matches = (
        (
            id_stats.within(prefixes)
            if id_stats
            else prefilter_by_keys(prefixes, documents, "doc_id")
        )
        .groupBy("doc_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(stem = doc_id) AS n_same"),
            F.expr(
                "IF(min(file_name) = max(file_name), min(file_name), NULL) AS image_name"
            ),
        )
    )
    return (
        documents.select("doc_id")
        .distinct()
        .join(matches, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "coalesce(n, 0) AS n_images",
            "coalesce(n_same, 0) AS n_same_stem",
            "image_name",
            f"CASE WHEN n IS NULL THEN '{IMAGE_NOT_FOUND_ERROR}' WHEN image_name IS NULL THEN '{AMBIGUOUS_IMAGE_ERROR}' END AS error",
        )
    )


def id_shapes(documents: DataFrame) -> DataFrame:
    """Return a low-cardinality signature of each ``doc_id``.

    The signature is the ID's ``length`` and ``opening``, a 64-bit mask with one bit set by hashing the ID's prefix.
    """
    return documents.select(
        F.length("doc_id").alias("length"), _prefix_hash_bit("doc_id").alias("opening")
    )


def explode_doc_id_prefixes(images: DataFrame, id_signatures: DataFrame) -> DataFrame:
    """Explode each image name into candidate ``doc_id`` prefixes, turning a prefix match into an equi-join.

    Prefixes are generated only for the ID lengths that occur, and only within the stem, since IDs contain no dot. A
    64-bit mask of the ID prefix hashes for each length prunes most candidates before any shuffle.
    """
    masks_by_length = id_signatures.groupBy("length").agg(
        F.bit_or("opening").alias("openings")
    )
    stems = images.select(
        "file_name",
        stem("file_name").alias("stem"),
        masks_by_length.agg(F.collect_list(F.struct("length", "openings")))
        .scalar()
        .alias("lengths"),
    )
    return (
        stems.select("file_name", "stem", F.inline_outer("lengths"))
        .withColumn("doc_id", F.left("stem", "length"))
        .where(
            F.expr("length <= length(stem)")
            & (_prefix_hash_bit("doc_id").bitwiseAND(F.col("openings")) != 0)
        )
    )


def _prefix_hash_bit(column: str) -> Column:
    return F.expr(f"shiftleft(1L, pmod(hash(left({column}, 3)), 64))")


def validate_load_events(
    events: DataFrame, image_matches: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add the ``image_name`` to each result file event and, if it cannot be loaded, the rejection ``reason``."""
    keyed_events = events.withColumn("doc_id", stem("file_name"))
    images = image_matches.select("doc_id", "image_name", "error")
    joined = salted_join(keyed_events, images, "doc_id", spread_by="event_id", hot=hot)
    return (
        validate_result_files(joined)
        .withColumn("reason", F.coalesce("reason", "error"))
        .drop("error")
    )


def with_ticket(results: DataFrame, settings: Settings) -> DataFrame:
    """Add the image link, its expiry and the ticket's JSON to parsed results that have an ``image_name``."""
    linked = results.withColumn(
        IMAGE_URL_KEY, F.concat(F.lit(f"{settings.image_bucket}/"), "image_name")
    )
    expiry = add_minutes("written_ts", settings.link_minutes)
    linked = linked.withColumn("link_json", to_json_value(F.col(IMAGE_URL_KEY)))
    return linked.withColumns(
        {"expires_ts": expiry, "ticket_json": _build_ticket_json()}
    ).drop("members", "link_json")


def _build_ticket_json() -> Column:
    """Append the image URL to the raw JSON text. Fall back to an upsert if the result is empty or already has a URL."""
    json_prefix = F.regexp_extract("file_text", r"(?s)(.*)\}", 1)
    appended = F.concat(
        json_prefix, F.lit(f", {_IMAGE_URL_MEMBER_PREFIX}"), "link_json", F.lit("}")
    )
    upserted = F.expr(upsert_members("file_text", f"map('{IMAGE_URL_KEY}', link_json)"))
    return F.when(
        F.map_contains_key("members", IMAGE_URL_KEY) | (F.size("members") == 0),
        upserted,
    ).otherwise(appended)


def replace_image_url(ticket_json: str, url: str) -> str:
    """Replace the image URL in a stored ticket's JSON. Relies on the URL always being the last member."""
    return f"{ticket_json.rpartition(_IMAGE_URL_MEMBER_PREFIX)[0]}{_IMAGE_URL_MEMBER_PREFIX}{json.dumps(url)}}}"


def get_latest_tickets(tickets: DataFrame) -> DataFrame:
    return get_latest_records(
        tickets.select(*TICKETS.columns), ["doc_id"], TICKETS.newest_by
    )


def aggregate_daily_totals(loaded_results: DataFrame) -> DataFrame:
    """For each UTC day, count the tickets and their failed, flagged and trusted weights, and sum the trusted weights."""
    return (
        with_total_weight(loaded_results)
        .groupBy(utc_date("written_ts").alias("ticket_date"))
        .agg(
            F.expr("count(*) AS n_tickets"),
            F.expr("count_if(NOT success) AS n_failed"),
            F.expr("count_if(success AND size(failed) > 0) AS n_flagged"),
            F.expr("count(trusted_weight) AS n_trusted"),
            F.expr("coalesce(sum(trusted_weight), 0) AS trusted_weight"),
        )
    )
