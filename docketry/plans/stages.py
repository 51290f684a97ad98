"""Idempotent steps of the four pipeline stages, shared by batch and streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.extractors import Extractors
from docketry.indexes.used_names import UsedNames
from docketry.operators import matching, naming, results, tickets
from docketry.operators.relational import HotKeys, KeyStats, salted_join
from docketry.operators.validation import CALL_SPEC
from docketry.operators.weights import compute_pass_band
from docketry.run import Run
from docketry.schemas import (
    CATALOG,
    EXTRACTOR_CALLS,
    IMAGE_OBJECTS,
    MAPPING,
    MATCH_TASKS,
    NAME_MAPPINGS,
    OCR_TASKS,
    REFERENCE_WEIGHTS,
    REPLIES,
    RESULT_FILES,
    RESULTS,
    TICKETS,
    UPLOAD_EVENTS,
    Table,
)
from docketry.settings import WEIGHT_EXTRACTOR
from docketry.sinks import ranges
from docketry.sinks.tables import StoredTable
from docketry.storage import SharedPath, materialize

INTAKE_INPUTS = (UPLOAD_EVENTS, NAME_MAPPINGS, IMAGE_OBJECTS)


def seed_mapping(run: Run) -> StoredTable:
    """Seed the mapping table with the job's input name mappings and return it."""
    mapping = run.stored(MAPPING)

    def insert_missing_names(names: DataFrame) -> None:
        mapping.insert(
            names.withColumn("is_new", F.lit(False)),
            ranged_like=names if run.keeps_indexes else None,
        )

    _seed_table(run, NAME_MAPPINGS, mapping, insert_missing_names)
    return mapping


def seed_image_store(run: Run) -> None:
    """Merge the job's input name mappings and images into the mapping and catalog tables."""
    catalog = run.stored(CATALOG)

    def upsert_newer_images(images: DataFrame) -> None:
        range_source = images if run.keeps_indexes else None
        if catalog.exists():
            existing = catalog.read().selectExpr(
                "file_name AS stored_name", "updated_ts AS stored_ts"
            )
            images = images.join(
                existing,
                F.expr("file_name = stored_name AND updated_ts <= stored_ts"),
                "left_anti",
            )
        catalog.upsert(images.selectExpr("*", "bigint(NULL) AS event_id"), range_source)

    run.together(
        lambda: seed_mapping(run),
        lambda: _seed_table(run, IMAGE_OBJECTS, catalog, upsert_newer_images),
    )


def _seed_table(
    run: Run, source: Table, target: StoredTable, merge: Callable[[DataFrame], None]
) -> None:
    """Merge a source into the target table, skipping Parquet sources that are unchanged since an earlier merge."""
    location = run.locations[source.name]
    if location.format != "parquet":
        merge(run.read(source))
    elif not (
        marker := target.path
        / f"_seeded/{SharedPath(run.spark, location.path).state()}"
    ).exists():
        merge(run.read(source))
        marker.make_folder()


def assign_upload_names(run: Run, uploads: DataFrame) -> DataFrame:
    """Add ``mapped_name`` and ``is_new`` to validated uploads; both are null for rejected ones.

    New names are persisted before use, so a job that fails later reuses them on retry. With indexes enabled, the run
    reads only the pages covering its own names, and scans only if a generated name may collide with an existing one.
    """
    mapping = run.stored(MAPPING)
    uploads = uploads.withColumn(
        "input_name", F.expr("IF(reason IS NULL, file_name, NULL)")
    )
    key_stats = KeyStats.of(uploads, "input_name")
    existing = key_stats.within(mapping.read(ranges.at(key_stats)))
    unmapped_names = (
        uploads.select("input_name")
        .dropna()
        .distinct()
        .join(existing, "input_name", "left_anti")
    )
    used_names = naming.names_in_use(
        mapping.read_versions(), run.stored(CATALOG).read_versions()
    )
    collision_filter = UsedNames(run).suspects if run.keeps_indexes else None
    new_mappings = naming.fresh_names(
        unmapped_names, used_names, collision_filter
    ).withColumn("is_new", F.lit(True))
    mapped_uploads = salted_join(
        uploads,
        existing.unionByName(new_mappings),
        "input_name",
        spread_by="event_id",
        hot=key_stats.hot,
    )
    return run.together(
        lambda: materialize(mapped_uploads), lambda: mapping.append(new_mappings)
    )[0]


def ocr_tasks(run: Run, mapped_uploads: DataFrame) -> DataFrame:
    """Build one OCR task per accepted upload, reusing the upload's ID and timestamp so tasks are deterministic."""
    field_map = run.settings.wanted_fields
    return mapped_uploads.where("reason IS NULL").select(
        F.col("event_id").alias("task_id"),
        F.lit("ocr").alias("queue_name"),
        F.lit(run.settings.image_bucket).alias("bucket_name"),
        F.col("mapped_name").alias("file_name"),
        F.map_from_arrays(
            F.lit(list(field_map)), F.lit(list(field_map.values()))
        ).alias("field_map"),
        F.col("event_ts").alias("enqueued_ts"),
        "input_name",
        "content_id",
    )


def store_uploads(run: Run, mapped_uploads: DataFrame) -> None:
    """Quarantine rejected uploads; upsert accepted ones into the catalog and enqueue them for OCR."""
    run.together(
        lambda: run.quarantine(UPLOAD_EVENTS, mapped_uploads),
        lambda: run.stored(CATALOG).upsert(
            naming.catalog_entries(mapped_uploads.where("reason IS NULL"))
        ),
        lambda: run.stored(OCR_TASKS).insert(ocr_tasks(run, mapped_uploads)),
    )


def enqueue_match_tasks(run: Run, validated_ocr_tasks: DataFrame, queue: str) -> None:
    """Enqueue one match task per successful OCR task, requesting the same fields."""
    match_tasks = validated_ocr_tasks.where("reason IS NULL").withColumns(
        {
            "queue_name": F.lit(queue),
            "bucket_name": F.lit(run.settings.csv_bucket),
            "file_name": F.concat("doc_id", F.lit(".csv")),
        }
    )
    run.stored(MATCH_TASKS).insert(match_tasks)


def load_extractors(run: Run, *plugins: str) -> Extractors:
    """Load the run's extractors, configured to validate weights against its reference weights."""
    return Extractors(
        compute_pass_band(run.read(REFERENCE_WEIGHTS)),
        (*plugins, *run.settings.plugins),
    )


def validate_weight_calls(calls: DataFrame) -> DataFrame:
    """Filter to weight extractor calls and add a rejection ``reason`` to the invalid ones."""
    return calls.where(F.col("extractor") == WEIGHT_EXTRACTOR).withColumn(
        "reason", CALL_SPEC.first_complaint()
    )


def store_replies(run: Run, answered: DataFrame) -> None:
    """Store the reply to each call, or quarantine the call if it has a rejection ``reason``."""
    run.together(
        lambda: run.stored(REPLIES).insert(answered.where("reason IS NULL")),
        lambda: run.quarantine(EXTRACTOR_CALLS, answered),
    )


def extract_fields(
    run: Run,
    requests: DataFrame,
    ocr_rows: DataFrame,
    extractors: Extractors,
    key_columns: Sequence[str] = matching.CANDIDATE_COLUMNS,
) -> DataFrame:
    """Match each request against its document's OCR rows, then extract and validate the value."""
    matches = matching.match_requests(
        requests, ocr_rows, run.settings.rates, run.settings.thresholds, key_columns
    )
    return results.resolve_fields(matches, extractors, run.settings)


def upsert_changed_results(run: Run, resolved: DataFrame) -> None:
    """Assemble results from resolved fields and upsert new or changed ones; see ``results.get_changed_results``."""
    table = run.stored(RESULTS)
    assembled = results.assemble_results(resolved, run.settings.result_bucket)
    table.upsert(
        results.get_changed_results(assembled, table.read_for(resolved))
        if table.exists()
        else assembled
    )


def prepare_ticket_loads(
    run: Run, events: DataFrame, image_matches: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Validate result file events and add their tickets. Only rejected events have a ``reason`` and keep their text."""
    validated = tickets.with_ticket(
        tickets.validate_load_events(events, image_matches, hot), run.settings
    )
    return materialize(
        validated.withColumn("file_text", F.expr("IF(reason IS NULL, NULL, file_text)"))
    )


def load_results(
    run: Run, events: DataFrame, image_matches: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Upsert a ticket for each document with a valid result file and quarantine the rejected events.

    Returns the events, with a ``reason`` for the rejected ones.
    """
    validated = prepare_ticket_loads(run, events, image_matches, hot).withColumns(
        results.version_columns(*results.VERSION_ORDER)
    )
    run.together(
        lambda: run.quarantine(RESULT_FILES, validated),
        lambda: run.stored(TICKETS).upsert(
            tickets.get_latest_tickets(validated.where("reason IS NULL"))
        ),
    )
    return validated
