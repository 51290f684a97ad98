"""Jobs that load completed results as tickets, deliver the tickets and report on them."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.names import stem
from docketry.operators import history, results, tickets
from docketry.operators.relational import (
    get_latest_records,
    spread,
    materialize_with_stats,
)
from docketry.operators.results import IMAGE_URL_KEY, VERSION_ORDER
from docketry.operators.validation import status_code
from docketry.plans import stages
from docketry.run import Run
from docketry.schemas import (
    AS_OF_COLUMNS,
    DELIVERIES,
    IMAGE_OBJECTS,
    NAME_MAPPINGS,
    RESULT_FILES,
    TICKETS,
)
from docketry.settings import Settings, require
from docketry.sinks.services import Post, http_post, post_rows, create_signed_url
from docketry.storage import SharedPath, materialize

LOAD_INPUTS = (RESULT_FILES, IMAGE_OBJECTS)


def load_tickets(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load completed results into the ticket table: look up each result's image, add its URL and upsert by document.

    Returns the ticket table. Results that cannot be parsed or do not match exactly one image are quarantined.
    """
    run = Run(spark, data_dir, settings, reads=LOAD_INPUTS)
    return _load_tickets(run).drop("written_ts", *AS_OF_COLUMNS)


def _load_tickets(run: Run) -> DataFrame:
    """Load tickets in two passes: scan file names for the document count and hot keys, then read the file contents."""
    file_names = materialize_with_stats(
        run.read(RESULT_FILES).select("file_name", stem("file_name").alias("doc_id")),
        "doc_id",
    )
    images = tickets.find_images(
        tickets.extract_doc_ids(file_names.rows),
        run.read(IMAGE_OBJECTS),
        file_names.keys("doc_id"),
    )
    stages.load_results(run, run.read_once(RESULT_FILES), images, file_names.hot)
    return run.stored(TICKETS).read()


def deliver_tickets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    post: Post = http_post,
) -> DataFrame:
    """Load the tickets and POST each to ``<ticket_service_url>/newTicket`` with a short-lived signed image URL.

    URLs are signed at send time with the key in ``signing_key_file`` and are never stored. Returns the outcome
    of each request; a rerun sends only tickets that have failed or changed.
    """
    run = Run(spark, data_dir, settings, reads=LOAD_INPUTS)
    service_url = run.settings.ticket_service_url
    key_file = run.settings.signing_key_file
    require(
        service_url and key_file, "ticket_service_url and signing_key_file must be set"
    )
    require(
        SharedPath(spark, key_file).exists(),
        f"the signing key is not found at {key_file}",
    )
    signing_key = SharedPath(spark, key_file).read_text().strip().encode()
    ttl_seconds = run.settings.link_minutes * 60
    require(signing_key, f"the signing key in {key_file} is empty")

    def build_payload(ticket: dict) -> str:
        signed_url = create_signed_url(
            ticket[IMAGE_URL_KEY], int(time.time()) + ttl_seconds, signing_key
        )
        return tickets.replace_image_url(ticket["ticket_json"], signed_url)

    deliveries = run.stored(DELIVERIES)
    request_key = F.sha2(F.concat_ws("\n", "event_id", "ticket_json"), 256).alias(
        "request_key"
    )
    loaded = _load_tickets(run).select(
        "doc_id", "event_id", IMAGE_URL_KEY, "ticket_json", request_key
    )
    pending = loaded.join(deliveries.read(), "request_key", "left_anti")
    responses = post_rows(
        pending, f"{service_url.rstrip('/')}/newTicket", build_payload, post
    )
    deliveries.append(responses.where("reason IS NULL"))
    return responses.select(
        "doc_id", "event_id", IMAGE_URL_KEY, status_code(), "reason"
    )


def image_prefix_lookup(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Look up each result's image by name prefix and report missing or ambiguous matches."""
    run = Run(spark, data_dir, settings, reads=LOAD_INPUTS)
    return _lookup_images(run)


def _lookup_images(run: Run) -> DataFrame:
    return tickets.find_images(
        tickets.extract_doc_ids(run.read(RESULT_FILES)), run.read(IMAGE_OBJECTS)
    )


def read_result_json(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Parse every version of the JSON results into one row per field and quarantine unparseable versions."""
    fields = _read_valid_versions(Run(spark, data_dir, settings, reads=[RESULT_FILES]))
    latest = get_latest_records(
        fields.select("doc_id", *VERSION_ORDER), ["doc_id"], VERSION_ORDER
    )
    flagged = fields.where("field IS NOT NULL").join(
        latest.selectExpr("event_id", "true AS mark"), "event_id", "left"
    )
    reply_columns = (
        "success",
        "value",
        "error_type",
        "error_description",
        "n_checks",
        "failed_checks",
    )
    return flagged.selectExpr(
        "event_id", "field", "doc_id", "mark IS NOT NULL AS is_current", *reply_columns
    )


def result_field_history(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Store each field's states and their validity intervals (SCD Type 2), preserving history across overwrites.

    A state is the field's success, value, error type and failed checks. The current state has a null ``valid_to``.
    """
    run = Run(spark, data_dir, settings, reads=[RESULT_FILES])
    return run.store_report(
        "field_history", history.field_history(_read_valid_versions(run))
    )


def _read_valid_versions(run: Run) -> DataFrame:
    fields = materialize(
        results.read_versions(spread(run.read_once(RESULT_FILES), "event_id"))
    )
    run.quarantine(RESULT_FILES, fields)
    return fields.where("reason IS NULL")


def review_queue(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Store a report of failed, malformed and flagged fields, each with its image and original upload name."""
    run = Run(spark, data_dir, settings, reads=[*LOAD_INPUTS, NAME_MAPPINGS])
    review_fields = results.get_fields_to_review(
        results.explode_result_fields(
            results.get_latest_results(run.read(RESULT_FILES))
        )
    )
    images = _lookup_images(run).select("doc_id", "image_name")
    by_document = run.read(NAME_MAPPINGS).groupBy(stem("mapped_name").alias("doc_id"))
    upload_names = by_document.agg(F.min("input_name").alias("input_name"))
    return run.store_report(
        "review_queue",
        review_fields.join(images, "doc_id", "left").join(
            upload_names, "doc_id", "left"
        ),
    )


def daily_ticket_totals(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Report the daily count of loaded tickets, along with the count and sum of trusted total weights."""
    run = Run(spark, data_dir, settings, reads=LOAD_INPUTS)
    docs_with_image = _lookup_images(run).where("n_images = 1")
    return tickets.aggregate_daily_totals(
        results.get_latest_results(run.read(RESULT_FILES)).join(
            docs_with_image, "doc_id", "left_semi"
        )
    )
