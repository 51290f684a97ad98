"""Streaming jobs for the four pipeline stages. Results are independent of arrival order and batch boundaries."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.indexes.mirrors import BucketedOcrTable, SortedInput
from docketry.operators import kv_csv, matching, naming, ocr, results, tickets
from docketry.operators.relational import (
    KeyStats,
    get_latest_records,
    spread,
    materialize_with_stats,
)
from docketry.plans import end_to_end, stages
from docketry.plans.extraction import EXTRACTION_INPUTS
from docketry.plans.scans import OCR_INPUTS
from docketry.plans.ticketing import LOAD_INPUTS
from docketry.run import Run
from docketry.schemas import (
    CSV_RECORDS,
    DOCUMENT_ROWS,
    FIELD_RESULT_COLUMNS,
    FOLDER_LEDGER,
    IMAGE_OBJECTS,
    KV_FILES,
    KV_LEDGER,
    KV_RECORD_COLUMNS,
    KV_ROWS,
    MAPPING,
    OCR_RESPONSES,
    OCR_TASKS,
    RESULT_FILES,
    RESULTS,
    TASK_REQUESTS,
    TICKET_VERSIONS,
    TICKETS,
    UPLOAD_EVENTS,
    WATCHED_FILES,
)
from docketry.settings import Location, Settings, require
from docketry.storage import materialize
from docketry.streaming.runner import Stream


def stream_receive_images(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Name, catalogue and enqueue images as they arrive, maintaining one name mapping across batches and restarts.

    Returns the mapping with the upload count and the latest upload for each name.
    """
    run = Run(spark, data_dir, settings, reads=stages.INTAKE_INPUTS)
    stream = Stream(run, "receive_images")
    upload_stream, _ = run.together(
        lambda: _read_upload_stream(stream), lambda: stages.seed_image_store(run)
    )
    stream.process(
        upload_stream,
        lambda run, batch_df: stages.store_uploads(
            run, stages.assign_upload_names(run, batch_df)
        ),
    )

    upload_stats = run.stored(OCR_TASKS).read().groupBy("input_name")
    upload_stats = upload_stats.agg(
        F.count("*").alias("n"),
        F.max_by("task_id", F.struct(*ocr.TASK_ORDER)).alias("last_event_id"),
    )
    return (
        run.stored(MAPPING)
        .read()
        .join(upload_stats, "input_name", "left")
        .selectExpr(
            "input_name",
            "is_new",
            "IF(is_new, NULL, mapped_name) AS known_name",
            "mapped_name",
            "coalesce(n, 0) AS n_uploads",
            "last_event_id",
        )
    )


def _read_upload_stream(stream: Stream) -> DataFrame:
    return naming.judge_uploads(stream.read_once(UPLOAD_EVENTS))


def stream_process_images(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Upsert key/value rows as OCR tasks arrive, and enqueue each scanned document for matching.

    A document's rows are stored as one record, so a newer scan replaces all of them, even if it has fewer rows or none.
    """
    run = Run(spark, data_dir, settings, reads=OCR_INPUTS)
    stream = Stream(run, "process_images")
    task_stream, image_index, response_index = run.together(
        lambda: stream.read_once(TASK_REQUESTS, "queue_name = 'ocr'"),
        lambda: SortedInput(run, IMAGE_OBJECTS),
        lambda: SortedInput(run, OCR_RESPONSES),
    )

    def process_batch(run: Run, tasks: DataFrame) -> None:
        images = materialize_with_stats(image_index.at(KeyStats.of(tasks, "file_name")))
        responses = response_index.at(images.keys("content_id"))
        validated_tasks = materialize(
            ocr.validate_ocr_tasks(tasks, images.rows, responses)
        )
        scans = ocr.get_latest_scans(validated_tasks).withColumns(
            results.version_columns(*ocr.TASK_ORDER)
        )
        run.together(
            lambda: run.stored(DOCUMENT_ROWS).upsert(
                ocr.with_response_rows(scans, responses)
            ),
            lambda: run.quarantine(TASK_REQUESTS, validated_tasks),
        )
        stages.enqueue_match_tasks(run, validated_tasks, "match")

    stream.process(task_stream, process_batch)
    row_idx_col, *data_cols = KV_RECORD_COLUMNS
    kv_rows = (
        run.stored(DOCUMENT_ROWS).read().select("doc_id", "task_id", F.inline("rows"))
    )
    return kv_rows.select("doc_id", row_idx_col, "task_id", *data_cols)


def stream_ingest_kv_files(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load key/value CSV files into one table as they arrive. Returns valid and invalid record counts per file.

    A file's rows are stored as one record, so overwriting the file replaces all of them.
    """
    run = Run(spark, data_dir, settings, reads=[KV_FILES])

    def process_batch(run: Run, files: DataFrame) -> None:
        records = materialize(
            kv_csv.parse_records(
                get_latest_records(
                    spread(files, "file_name"), ["file_name"], ["updated_ts"]
                )
            )
        )
        update_times = files.groupBy("file_name").agg(
            F.max("updated_ts").alias("updated_ts")
        )
        run.together(
            lambda: run.stored(KV_ROWS).upsert(
                kv_csv.collect_rows_by_file(records).join(update_times, "file_name")
            ),
            lambda: run.stored(KV_LEDGER).upsert(
                kv_csv.count_records_by_file(records).join(update_times, "file_name")
            ),
            lambda: run.quarantine(CSV_RECORDS, records, may_recur=True),
        )

    stream = Stream(run, "ingest_kv_files")
    stream.process(stream.read(KV_FILES), process_batch)
    return run.stored(KV_LEDGER).read().drop("updated_ts")


def stream_extract_fields(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Extract fields as match tasks arrive, storing the result of the latest task for each document."""
    run = Run(spark, data_dir, settings, reads=EXTRACTION_INPUTS)
    stream = Stream(run, "extract_fields")
    task_stream, extractors, ocr_table = run.together(
        lambda: stream.read_once(TASK_REQUESTS, "queue_name = 'match'"),
        lambda: stages.load_extractors(run),
        lambda: BucketedOcrTable(run),
    )

    def process_batch(run: Run, tasks: DataFrame) -> None:
        requests = matching.explode_requests(
            matching.get_latest_valid_tasks(tasks).drop("file_name")
        )
        fields = stages.extract_fields(run, requests, ocr_table.read(tasks), extractors)
        run.together(
            lambda: run.stored(RESULTS).upsert(
                results.assemble_results(fields, run.settings.result_bucket)
            ),
            lambda: run.quarantine(TASK_REQUESTS, tasks),
        )

    stream.process(matching.validate_tasks(task_stream, "match"), process_batch)
    stored_fields = (
        run.stored(RESULTS)
        .read()
        .selectExpr("doc_id", "event_id AS task_id", "inline(fields)")
    )
    return stored_fields.select("doc_id", "field", "task_id", *FIELD_RESULT_COLUMNS)


def stream_load_tickets(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load a ticket whenever a result file is written. Returns the tickets with their version counts."""
    run = Run(spark, data_dir, settings, reads=LOAD_INPUTS)
    stream = Stream(run, "load_tickets")
    event_stream, load_tickets = run.together(
        lambda: stream.read_once(RESULT_FILES), lambda: _make_ticket_loader(run)
    )

    def process_batch(run: Run, events: DataFrame) -> None:
        run.stored(TICKET_VERSIONS).insert(
            load_tickets(run, events).where("reason IS NULL")
        )

    stream.process(event_stream, process_batch)
    version_counts = (
        run.stored(TICKET_VERSIONS)
        .read()
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_versions"))
    )
    loaded_tickets = run.stored(TICKETS).read().join(version_counts, "doc_id")
    return loaded_tickets.select(
        "doc_id", "event_id", "n_versions", "image_url", "expires_ts", "ticket_json"
    )


def stream_watch_result_folder(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Watch ``watch_folder`` and load a ticket for every new or overwritten file.

    Each poll that finds changes increments ``round_no``, and tickets from later polls take precedence. A rejected file
    is quarantined and leaves any existing ticket unchanged. Returns the ledger of what each poll read for each file
    name, with the image name if the load succeeded.
    """
    settings = settings or Settings()
    require(settings.watch_folder, "watch_folder must be set")
    inputs = {
        **settings.inputs,
        RESULT_FILES.name: Location(settings.watch_folder, "files"),
    }
    run = Run(spark, data_dir, replace(settings, inputs=inputs), reads=LOAD_INPUTS)
    stream = Stream(run, "watch_result_folder")
    event_stream, load_tickets = run.together(
        lambda: stream.read(WATCHED_FILES), lambda: _make_ticket_loader(run)
    )

    def process_batch(run: Run, events: DataFrame) -> None:
        loaded_events = (
            load_tickets(run, events)
            .where("reason IS NULL")
            .select("event_id", "image_name")
        )
        run.stored(FOLDER_LEDGER).insert(events.join(loaded_events, "event_id", "left"))

    stream.process(event_stream, process_batch)
    return run.stored(FOLDER_LEDGER).read()


def _make_ticket_loader(run: Run) -> Callable[[Run, DataFrame], DataFrame]:
    """Wrap ``stages.load_results`` to read only the images whose names start with a document ID in the batch."""
    image_index = SortedInput(run, IMAGE_OBJECTS)

    def load_tickets(run: Run, events: DataFrame) -> DataFrame:
        documents = tickets.extract_doc_ids(events)
        doc_id_stats = KeyStats.of(documents, "doc_id", finds_hot=False)
        return stages.load_results(
            run,
            events,
            tickets.find_images(
                documents, image_index.under(doc_id_stats), doc_id_stats
            ),
        )

    return load_tickets


def stream_uploads_to_tickets(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Stream each upload through the end-to-end pipeline: naming, OCR, matching, validation and loading."""
    run = Run(spark, data_dir, settings, reads=end_to_end.PIPELINE_INPUTS)
    stream = Stream(run, "uploads_to_tickets")
    upload_stream, extractors, response_index, _ = run.together(
        lambda: _read_upload_stream(stream),
        lambda: stages.load_extractors(run),
        lambda: SortedInput(run, OCR_RESPONSES),
        lambda: stages.seed_image_store(run),
    )

    def process_batch(run: Run, uploads: DataFrame) -> None:
        end_to_end.process_uploads(
            run,
            uploads,
            response_index.at(KeyStats.of(uploads, "content_id")),
            extractors,
        )

    stream.process(upload_stream, process_batch)
    return end_to_end.build_upload_report(run)
