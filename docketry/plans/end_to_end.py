"""End-to-end job that runs all four stages, from uploaded images to stored tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.extractors import Extractors
from docketry.functions.names import stem
from docketry.operators import matching, naming, ocr, results, tickets
from docketry.operators.ocr import TASK_ORDER
from docketry.operators.relational import (
    get_latest_records,
    salted_join,
    materialize_with_stats,
)
from docketry.plans import stages
from docketry.run import Run
from docketry.schemas import (
    AS_OF_COLUMNS,
    CATALOG,
    DOCUMENT_ROWS,
    FIELD_RESULT_COLUMNS,
    ID_PATTERNS,
    OCR_RESPONSES,
    REFERENCE_WEIGHTS,
    RESULT_FILES,
    RESULTS,
    TASK_REQUESTS,
    TICKETS,
    UPLOAD_EVENTS,
    UPLOAD_OUTCOMES,
    Table,
)
from docketry.settings import Settings
from docketry.sinks import ranges
from docketry.storage import materialize

PIPELINE_INPUTS = (*stages.INTAKE_INPUTS, OCR_RESPONSES, REFERENCE_WEIGHTS)


def uploads_to_tickets(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Run uploads through name assignment, OCR parsing and field extraction, and store the resulting tickets.

    Returns the status of the latest upload for each file name, and the result of its first configured field. An
    interrupted job is safe to rerun.
    """
    ctx = Run(spark, data_dir, settings, reads=PIPELINE_INPUTS)
    _, extractors = ctx.together(
        lambda: stages.seed_image_store(ctx), lambda: stages.load_extractors(ctx)
    )
    process_uploads(
        ctx,
        naming.judge_uploads(ctx.read_once(UPLOAD_EVENTS)),
        ctx.read(OCR_RESPONSES),
        extractors,
    )
    return build_upload_report(ctx)


def process_uploads(
    ctx: Run, uploads: DataFrame, responses: DataFrame, extractors: Extractors
) -> None:
    """Run validated uploads through every stage, writing each stage's output and quarantining rejected records."""
    named_uploads = stages.assign_upload_names(ctx, uploads)

    def extract_and_store_fields() -> None:
        latest_tasks = get_latest_records(
            stages.ocr_tasks(ctx, named_uploads), ["input_name"], TASK_ORDER
        )
        derived_cols = {
            "doc_id": stem("file_name"),
            "reason": F.when(F.isnull("rows"), "ocr"),
        }
        scans = materialize(
            ocr.with_response_rows(latest_tasks, responses).withColumns(derived_cols)
        )
        fields = _resolve_scan_fields(
            scans.where("reason IS NULL"), extractors, ctx.settings
        )
        task_results = results.assemble_results(
            fields, ctx.settings.result_bucket
        ).select("event_id", "file_text", "fields")
        upload_cols = (
            "input_name AS file_name",
            "task_id AS event_id",
            "enqueued_ts AS event_ts",
            "file_name AS mapped_name",
        )
        outcomes = scans.selectExpr(*upload_cols, "doc_id", "rows").join(
            task_results, "event_id", "left"
        )
        ctx.together(
            lambda: ctx.stored(UPLOAD_OUTCOMES).upsert(outcomes),
            lambda: ctx.stored(ID_PATTERNS).upsert(tickets.id_shapes(scans).distinct()),
            lambda: ctx.quarantine(TASK_REQUESTS, scans),
        )

    ctx.together(
        extract_and_store_fields, lambda: stages.store_uploads(ctx, named_uploads)
    )
    _refresh_affected_documents(
        ctx, named_uploads.selectExpr("mapped_name AS file_name").dropna()
    )


def _refresh_affected_documents(ctx: Run, new_images: DataFrame) -> None:
    """Upsert the OCR rows, result and ticket of each document whose ID is a prefix of a new image's name.

    Each document uses the latest readable upload among the current uploads of its file names, across all batches.
    The stored state is therefore independent of batch boundaries, and records that no longer apply are deleted.
    """
    affected_docs = tickets.explode_doc_id_prefixes(
        new_images, ctx.stored(ID_PATTERNS).read_versions()
    )
    uploads = ctx.stored(UPLOAD_OUTCOMES).read_for(
        materialize(affected_docs.select("doc_id"))
    )
    order_key = F.struct(
        F.col("event_ts").alias("as_of_ts"), F.col("event_id").alias("as_of_id")
    )
    payload = F.struct(
        "event_id", F.col("event_ts").alias("written_ts"), "rows", "file_text", "fields"
    )
    agg_exprs = F.max(order_key).alias("newest"), F.max_by(
        payload, F.when(F.isnotnull("rows"), order_key)
    ).alias("chosen")
    materialized = materialize_with_stats(
        uploads.groupBy("doc_id")
        .agg(*agg_exprs)
        .select("doc_id", "newest.*", "chosen.*")
    )
    documents = materialized.rows
    doc_ids = materialized.keys("doc_id")
    readable_docs = documents.where("rows IS NOT NULL").withColumns(
        results.result_file_columns(ctx.settings.result_bucket)
    )

    def upsert_with_tombstones(table: Table, df: DataFrame) -> None:
        target = ctx.stored(table)
        if target.exists():
            missing_docs = documents.select("doc_id", *AS_OF_COLUMNS).join(
                df, "doc_id", "left_anti"
            )
            tombstones = missing_docs.join(
                doc_ids.within(target.read_versions(ranges.at(doc_ids))),
                "doc_id",
                "left_semi",
            )
            df = df.unionByName(tombstones, allowMissingColumns=True)
        target.upsert(df)

    def load_tickets() -> None:
        images = tickets.find_images(
            readable_docs,
            ctx.stored(CATALOG).read_versions(ranges.under(doc_ids)),
            doc_ids,
        )
        # There is one row per document here, so there are no hot keys.
        ticket_loads = stages.prepare_ticket_loads(
            ctx, readable_docs.drop("rows", "fields"), images, hot={}
        )
        ctx.together(
            lambda: upsert_with_tombstones(
                TICKETS, ticket_loads.where("reason IS NULL")
            ),
            lambda: ctx.quarantine(RESULT_FILES, ticket_loads, may_recur=True),
        )

    scans = readable_docs.withColumnRenamed("event_id", "task_id")
    unamended = readable_docs.selectExpr("*", "boolean(NULL) AS is_amended")
    ctx.together(
        load_tickets,
        lambda: upsert_with_tombstones(RESULTS, unamended),
        lambda: upsert_with_tombstones(DOCUMENT_ROWS, scans),
    )


def _resolve_scan_fields(
    scans: DataFrame, extractors: Extractors, settings: Settings
) -> DataFrame:
    """Extract each task's fields from its nested ``rows`` column, which avoids a join."""
    candidates_expr = "filter(rows, row -> row.field_name != '') AS candidates"
    requests = matching.explode_requests(
        scans.selectExpr("doc_id", *TASK_ORDER, "field_map", candidates_expr)
    )
    scored = matching.score(requests, settings.rates)
    request_cols = requests.drop("candidates").columns
    return results.resolve_fields(
        matching.select_best_matches(scored, request_cols, settings.thresholds),
        extractors,
        settings,
    )


def build_upload_report(ctx: Run) -> DataFrame:
    """Return the stored outcome for each file name. A readable upload lacks a ticket only if its image is ambiguous."""
    loaded_docs = ctx.stored(TICKETS).read().selectExpr("doc_id", "true AS is_loaded")
    outcomes = (
        ctx.stored(UPLOAD_OUTCOMES)
        .read()
        .selectExpr("file_name", "event_id", "mapped_name", "doc_id", "fields")
    )
    return salted_join(
        outcomes, loaded_docs, "doc_id", spread_by="file_name"
    ).selectExpr(
        "file_name",
        "event_id",
        "mapped_name",
        "CASE WHEN fields IS NULL THEN 'no ocr' WHEN is_loaded THEN 'loaded' ELSE 'ambiguous image' END AS status",
        *(f"fields[0].{name} AS {name}" for name in FIELD_RESULT_COLUMNS),
    )
