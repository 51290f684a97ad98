"""Jobs that validate the format of messages, replies and results, and find documents stuck between stages."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.names import stem
from docketry.functions.replies import validate_reply
from docketry.operators import results
from docketry.operators.json_objects import with_json_members
from docketry.operators.kv_csv import is_kv_file
from docketry.operators.validation import MESSAGE_SPECS, find_missing_properties
from docketry.run import Run
from docketry.schemas import (
    EXTRACTOR_REPLIES,
    IMAGE_OBJECTS,
    KV_FILES,
    NAME_MAPPINGS,
    OCR_FIELDS,
    RESULT_FILES,
    Table,
)
from docketry.settings import Settings
from docketry.storage import materialize

# The next stage to run for each progress flag, ordered from the last stage to the first.
_NEXT_STAGE_BY_FLAG = {
    "has_result": "load",
    "has_rows": "match",
    "has_image": "ocr",
    "has_mapping": "upload",
}


def validate_messages(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Report every missing required property in the messages of all four stages, and quarantine invalid messages."""
    ctx = Run(spark, data_dir, settings, reads=[spec.table for spec in MESSAGE_SPECS])
    validated = [
        (spec, ctx.read(spec.table).withColumn("reason", spec.first_complaint()))
        for spec in MESSAGE_SPECS
    ]
    ctx.together(
        *(partial(ctx.quarantine, spec.table, messages) for spec, messages in validated)
    )
    return reduce(
        DataFrame.union,
        (find_missing_properties(messages, spec) for spec, messages in validated),
    )


def validate_replies(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Validate external extractor replies against the expected schema, and quarantine invalid replies."""
    ctx = Run(spark, data_dir, settings, reads=[EXTRACTOR_REPLIES])
    parsed = with_json_members(ctx.read_once(EXTRACTOR_REPLIES), "reply_text")
    validated = parsed.withColumn("verdict", validate_reply(F.col("members"))).drop(
        "members"
    )
    return _quarantine_invalid(ctx, EXTRACTOR_REPLIES, validated, "reply_text").select(
        "message_id", "topic", "verdict"
    )


def validate_results(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Validate result files against the expected schema before downstream use, and quarantine invalid files."""
    ctx = Run(spark, data_dir, settings, reads=[RESULT_FILES])
    validated = _quarantine_invalid(
        ctx,
        RESULT_FILES,
        results.audit_results(ctx.read_once(RESULT_FILES)),
        "file_text",
    )
    return validated.select("event_id", "verdict", "n_fields", "n_bad", "n_unlisted")


def _quarantine_invalid(
    ctx: Run, table: Table, validated: DataFrame, text: str
) -> DataFrame:
    """Quarantine invalid rows and return all rows, materialized so that validation runs only once.

    The large ``text`` column is set to null for valid rows.
    """
    materialized = materialize(
        validated.withColumn(text, F.expr(f"IF(verdict = 'ok', NULL, {text})"))
    )
    ctx.quarantine(
        table, materialized.withColumn("reason", F.expr("nullif(verdict, 'ok')"))
    )
    return materialized


def reconcile_stages(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Determine each document's progress after an outage, and write a list of pending documents for each stage."""
    ctx = Run(
        spark,
        data_dir,
        settings,
        reads=[NAME_MAPPINGS, IMAGE_OBJECTS, KV_FILES, OCR_FIELDS, RESULT_FILES],
    )

    def tag_documents(flag: str, df: DataFrame, doc_id: Column) -> DataFrame:
        return df.select(doc_id.alias("doc_id"), F.lit(flag).alias("trace"))

    tagged_dfs = [
        tag_documents("has_mapping", ctx.read(NAME_MAPPINGS), stem("mapped_name")),
        tag_documents("has_image", ctx.read(IMAGE_OBJECTS), stem("file_name")),
        tag_documents("has_rows", ctx.read(OCR_FIELDS), F.col("doc_id")),
        tag_documents(
            "has_rows",
            ctx.read(KV_FILES).where(is_kv_file("file_name")),
            stem("file_name"),
        ),
        tag_documents(
            "has_result",
            results.get_readable_results(ctx.read(RESULT_FILES)),
            F.col("doc_id"),
        ),
    ]
    flag_cols = [
        F.bool_or(F.col("trace") == flag).alias(flag)
        for flag in reversed(_NEXT_STAGE_BY_FLAG)
    ]
    next_stage = F.coalesce(
        *(F.when(F.col(flag), stage) for flag, stage in _NEXT_STAGE_BY_FLAG.items())
    )
    progress = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("doc_id")
        .agg(*flag_cols)
        .withColumn("next_stage", next_stage)
    )
    progress = materialize(progress)

    def write_work_list(stage: str) -> None:
        ctx.store_report(
            f"work_lists/{stage}",
            progress.where(F.col("next_stage") == stage).select("doc_id"),
        )

    ctx.together(
        *(partial(write_work_list, stage) for stage in _NEXT_STAGE_BY_FLAG.values())
    )
    return progress
