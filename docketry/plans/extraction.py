"""Jobs that extract each document's requested fields and store the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.indexes.mirrors import BucketedOcrTable
from docketry.operators import kv_csv, matching, replies, results
from docketry.operators.matching import REQUEST_KEY
from docketry.operators.relational import salted_join, spread, materialize_with_stats
from docketry.plans import stages
from docketry.plans.field_matching import get_current_requests
from docketry.run import Run
from docketry.schemas import (
    AS_OF_COLUMNS,
    CSV_RECORDS,
    FIELD_RESULT_COLUMNS,
    KV_FILES,
    KV_RECORD_COLUMNS,
    MATCH_REPLIES,
    OCR_FIELDS,
    EXTERNAL_CALLS,
    REFERENCE_WEIGHTS,
    RESULT_FILES,
    RESULTS,
    TASK_REQUESTS,
)
from docketry.settings import Settings, require
from docketry.sinks.files import write_named_files
from docketry.storage import materialize

EXTRACTION_INPUTS = (TASK_REQUESTS, OCR_FIELDS, REFERENCE_WEIGHTS)

_REPORT_COLUMNS = (*REQUEST_KEY, "likelihood", "posterior", *FIELD_RESULT_COLUMNS)


def extract_document_fields(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Match each requested field to its document's OCR labels, extract and validate the value, and store the result.

    Each document's JSON result fully replaces the previous one. Returns one row per document and field.
    """
    ctx = Run(spark, data_dir, settings, reads=EXTRACTION_INPUTS)
    fields = _run_extraction(ctx)
    _store(ctx, fields)
    return fields.select(*_REPORT_COLUMNS)


def _run_extraction(ctx: Run) -> DataFrame:
    requests = get_current_requests(ctx).drop("file_name")
    return materialize(
        stages.extract_fields(
            ctx, requests, BucketedOcrTable(ctx).read(), stages.load_extractors(ctx)
        )
    )


def _store(ctx: Run, fields: DataFrame) -> None:
    tasks = matching.validate_tasks(ctx.read(TASK_REQUESTS), "match")
    ctx.together(
        lambda: stages.upsert_changed_results(ctx, fields),
        lambda: ctx.quarantine(TASK_REQUESTS, tasks),
    )


def write_result_json(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Extract each document's fields and export the stored results to ``result_files/<doc_id>.json``."""
    ctx = Run(spark, data_dir, settings, reads=EXTRACTION_INPUTS)
    _store(ctx, _run_extraction(ctx))
    return _export_result_files(ctx)


def export_results(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Export the results stored in the output directory by any job to ``result_files/<doc_id>.json``."""
    ctx = Run(spark, data_dir, settings, reads=[])
    require(ctx.stored(RESULTS).exists(), f"no results are stored in {ctx.output}")
    return _export_result_files(ctx)


def _export_result_files(ctx: Run) -> DataFrame:
    stored_results = ctx.stored(RESULTS).read()
    write_named_files(
        stored_results,
        F.col("file_name"),
        F.col("file_text"),
        ctx.output / RESULT_FILES.name,
    )
    return stored_results.selectExpr(
        "doc_id",
        "file_name",
        "size(fields) AS n_fields",
        "size(filter(fields, entry -> entry.success)) AS n_success",
        "file_text AS result_json",
    )


def extract_fields_from_csv(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Extract fields directly from the key/value CSV files referenced by ``match_csv`` tasks, and store the results.

    Malformed records are quarantined without failing the file. A document gets no result if its latest task does not
    reference an existing file.
    """
    ctx = Run(
        spark, data_dir, settings, reads=[TASK_REQUESTS, KV_FILES, REFERENCE_WEIGHTS]
    )
    files = ctx.read(KV_FILES).where(kv_csv.is_kv_file("file_name"))
    queued_tasks = matching.validate_tasks(ctx.read(TASK_REQUESTS), "match_csv")
    tasks, _, hot_keys = materialize_with_stats(
        queued_tasks.dropDuplicates(["task_id"]), "file_name"
    )
    latest_tasks = matching.get_latest_valid_tasks(tasks)

    def quarantine_tasks() -> None:
        existing_files = files.selectExpr("file_name", "true AS has_file")
        joined = salted_join(
            tasks, existing_files, "file_name", spread_by="task_id", hot=hot_keys
        )
        reason = F.expr("coalesce(reason, IF(has_file, NULL, 'File cannot be found'))")
        ctx.quarantine(TASK_REQUESTS, joined.withColumn("reason", reason))

    records, extractors, _ = ctx.together(
        lambda: materialize(
            kv_csv.parse_records(
                spread(files, "file_name").join(latest_tasks, "file_name", "left_semi")
            )
        ),
        lambda: stages.load_extractors(ctx),
        quarantine_tasks,
    )
    requests = matching.explode_requests(
        latest_tasks.join(files, "file_name", "left_semi").drop("file_name")
    )
    fields = materialize(
        stages.extract_fields(
            ctx,
            requests,
            kv_csv.get_valid_rows(records),
            extractors,
            list(KV_RECORD_COLUMNS),
        )
    )
    ctx.together(
        lambda: stages.upsert_changed_results(ctx, fields),
        lambda: ctx.quarantine(CSV_RECORDS, records),
    )
    return fields.select(*_REPORT_COLUMNS)


def call_outside_extractors(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Extract document fields, enqueue a call for each field that needs an external extractor, and merge the replies.

    Each call is inserted into ``extractor_calls`` once, with its task's timestamp treated as the send time. Replies
    arrive on the topic ``<extractor>_<doc_id>`` in ``match_replies``. Returns each call with its outcome.
    """
    ctx = Run(spark, data_dir, settings, reads=[*EXTRACTION_INPUTS, MATCH_REPLIES])
    fields = _run_extraction(ctx)
    merged, _ = ctx.together(
        lambda: materialize(
            replies.merge_replies(
                fields, ctx.read(MATCH_REPLIES), ctx.settings.timeout_seconds
            )
        ),
        lambda: ctx.stored(EXTERNAL_CALLS).insert(replies.build_external_calls(fields)),
    )
    _store(ctx, merged)
    outcome_cols = ("timed_out", "success", "error_type", "value")
    return merged.where("topic IS NOT NULL").select(
        *REQUEST_KEY, "extractor", "topic", "value_string", *outcome_cols
    )


def backfill_new_field(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Extract ``backfill_field`` from every scanned document whose stored result lacks it, and add it to that result.

    Pending tasks are extracted in the same pass over the OCR rows. The backfill never changes existing fields, so it
    is idempotent. Returns every field of every result, with ``is_added`` marking those added by this run.
    """
    ctx = Run(spark, data_dir, settings, reads=EXTRACTION_INPUTS)
    field = ctx.settings.backfill_field
    bucket = ctx.settings.result_bucket
    ocr_rows = ctx.read(OCR_FIELDS)
    results_table = ctx.stored(RESULTS)

    tasks = (
        get_current_requests(ctx)
        .drop("file_name")
        .join(results_table.read().select("doc_id", *AS_OF_COLUMNS), "doc_id", "left")
    )
    pending = materialize(
        tasks.where(
            "as_of_ts IS NULL OR (enqueued_ts, task_id) > (as_of_ts, as_of_id)"
        ).drop(*AS_OF_COLUMNS)
    )
    current_results = results_table.read().join(pending, "doc_id", "left_anti")
    covered_fields = pending.select(*REQUEST_KEY).union(
        current_results.select("doc_id", F.explode("fields.field"))
    )
    to_backfill = (
        ocr_rows.select("doc_id")
        .distinct()
        .join(covered_fields.where(F.col("field") == field), "doc_id", "left_anti")
    )
    to_backfill = to_backfill.withColumns(
        {"field": F.lit(field), "extractor": F.lit(ctx.settings.backfill_extractor)}
    )
    requests = pending.unionByName(to_backfill, allowMissingColumns=True)
    extracted = materialize(
        stages.extract_fields(ctx, requests, ocr_rows, stages.load_extractors(ctx))
    )

    new_results = results.assemble_results(
        extracted.where("task_id IS NOT NULL"), bucket
    ).drop("called")
    base_results = new_results.withColumn("is_fresh", F.lit(True)).unionByName(
        current_results.withColumn("is_fresh", F.lit(False))
    )
    merged = materialize(
        results.with_added_field(
            base_results, extracted.where("task_id IS NULL"), field, bucket
        )
    )
    results_table.upsert(merged.where("is_fresh OR has_gained"))
    is_added = (F.col("has_gained") & (F.col("field") == field)).alias("is_added")
    return merged.select("doc_id", "has_gained", F.inline("fields")).select(
        *REQUEST_KEY, is_added, *FIELD_RESULT_COLUMNS
    )
