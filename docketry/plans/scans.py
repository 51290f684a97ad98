"""Jobs that extract key/value rows from images and convert those rows to and from CSV files."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.names import mime_type
from docketry.operators import kv_csv, ocr
from docketry.operators.matching import validate_tasks
from docketry.operators.relational import get_latest_records, salted_join
from docketry.operators.validation import status_code
from docketry.plans import stages
from docketry.run import Run
from docketry.schemas import (
    CSV_RECORDS,
    IMAGE_OBJECTS,
    KV_FILES,
    OCR_RESPONSES,
    TASK_REQUESTS,
)
from docketry.settings import Settings, require
from docketry.sinks.files import write_named_files
from docketry.sinks.services import Post, http_post, post_rows
from docketry.storage import materialize

OCR_INPUTS = (TASK_REQUESTS, IMAGE_OBJECTS, OCR_RESPONSES)


def recognize_images(
    spark: SparkSession,
    data_dir: str,
    settings: Settings | None = None,
    post: Post = http_post,
) -> DataFrame:
    """Send each queued image's path and MIME type to the OCR service at ``ocr_url`` and store the responses.

    Calls are billed, so requests are deduplicated by content and images with a stored response are skipped.
    Returns the outcome of each call; a rerun retries only the failed ones.
    """
    run = Run(spark, data_dir, settings, reads=[TASK_REQUESTS, IMAGE_OBJECTS])
    require(run.settings.ocr_url, "ocr_url must be set")

    images = run.read(IMAGE_OBJECTS).select("file_name", "content_id")
    tasks = salted_join(
        validate_tasks(run.read_once(TASK_REQUESTS), "ocr"),
        images,
        "file_name",
        spread_by="task_id",
    )
    tasks = materialize(
        tasks.withColumn(
            "reason", F.expr("coalesce(reason, IF(content_id IS NULL, 'image', NULL))")
        )
    )
    run.quarantine(TASK_REQUESTS, tasks)

    response_table = run.stored(OCR_RESPONSES)
    latest_tasks = get_latest_records(
        tasks.where("reason IS NULL"), ["content_id"], ocr.TASK_ORDER
    )
    requests = latest_tasks.join(
        response_table.read(), "content_id", "left_anti"
    ).select(
        "content_id",
        F.concat_ws("/", "bucket_name", "file_name").alias("image"),
        mime_type("file_name").alias("mime_type"),
        F.expr("string(content_id) AS request_key"),
    )

    def build_payload(request: dict) -> str:
        return json.dumps(
            {"image": request["image"], "mime_type": request["mime_type"]}
        )

    responses = ocr.parse_ocr_responses(
        post_rows(requests, run.settings.ocr_url, build_payload, post)
    )
    response_table.append(responses.where("reason IS NULL"))
    return responses.select(
        "content_id", "image", "mime_type", status_code(), "reason", "n_rows"
    )


def process_images(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Process the OCR queue: write each document's latest key/value rows to CSV and enqueue it for matching.

    Returns the outcome of each task. The job is idempotent: a rerun produces the same files and tasks.
    """
    run = Run(spark, data_dir, settings, reads=OCR_INPUTS)
    responses = run.read(OCR_RESPONSES)
    tasks = (
        run.read(TASK_REQUESTS).where("queue_name = 'ocr'").dropDuplicates(["task_id"])
    )
    validated = materialize(
        ocr.validate_ocr_tasks(tasks, run.read(IMAGE_OBJECTS), responses)
    )
    latest_scans = ocr.get_latest_scans(validated)
    csv_name = F.concat("doc_id", F.lit(".csv"))

    def write_csv_files() -> None:
        scans = ocr.with_response_rows(latest_scans, responses)
        write_named_files(
            scans, csv_name, kv_csv.csv_text("rows"), run.output / KV_FILES.name
        )

    run.together(write_csv_files, lambda: run.quarantine(TASK_REQUESTS, validated))
    stages.enqueue_match_tasks(run, validated, "match_csv")

    is_successful = F.isnull("reason")
    return validated.join(
        latest_scans.selectExpr("task_id", "true AS is_current"), "task_id", "left"
    ).select(
        "task_id",
        status_code(),
        F.col("reason").alias("problem"),
        F.when(is_successful, mime_type("file_name")).alias("mime_type"),
        F.when(is_successful, csv_name).alias("csv_name"),
        F.when(is_successful, F.col("n_rows")).alias("n_rows"),
        F.isnotnull("is_current").alias("is_current"),
    )


def flatten_ocr(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Flatten nested OCR responses into ordered, trimmed key/value rows."""
    run = Run(spark, data_dir, settings, reads=[OCR_RESPONSES])
    return ocr.flatten_responses(run.read_spread(OCR_RESPONSES))


def write_kv_csv(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Export each OCR response as the key/value CSV file ``kv_files/<content_id>.csv``."""
    run = Run(spark, data_dir, settings, reads=[OCR_RESPONSES])
    responses = run.read_spread(OCR_RESPONSES).withColumn(
        "rows", ocr.response_rows_array()
    )
    files = materialize(
        responses.select(
            "content_id",
            F.expr("content_id || '.csv' AS file_name"),
            F.expr("bigint(size(rows)) AS n_rows"),
            kv_csv.csv_text("rows").alias("csv_text"),
        )
    )
    write_named_files(
        files, F.col("file_name"), F.col("csv_text"), run.output / KV_FILES.name
    )
    return files


def read_kv_csv(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Parse key/value CSV files into a typed, deduplicated table and quarantine invalid records."""
    run = Run(spark, data_dir, settings, reads=[KV_FILES])
    records = materialize(kv_csv.parse_records(run.read_spread(KV_FILES)))
    run.quarantine(CSV_RECORDS, records)
    return kv_csv.get_valid_rows(records).distinct()
