"""Flatten nested OCR responses into ordered key/value rows.

Each response is a single input row, so its form fields can be indexed and trimmed without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.names import stem
from docketry.functions.text import normalize_whitespace
from docketry.operators.relational import get_latest_records, salted_join, spread
from docketry.operators.validation import TASK_SPEC
from docketry.schemas import OCR_PAGES_TYPE

TASK_ORDER = ("enqueued_ts", "task_id")

_FORM_FIELDS_SQL = """
    flatten(transform(coalesce(pages, array()), (page, page_idx) ->
        transform(coalesce(page.form_fields, array()), pair -> struct(page_idx AS page_idx, pair AS pair))))
"""
_N_ROWS_SQL = "aggregate(coalesce(pages, array()), 0L, (n, page) -> n + coalesce(array_size(page.form_fields), 0))"


def _form_field_columns(form_field: Column) -> list[Column]:
    """Extract a form field's label, value and confidences, defaulting missing text to "" and confidence to 0."""
    columns = []
    for name in ("field_name", "field_value"):
        columns.append(
            normalize_whitespace(
                F.coalesce(form_field[name]["text_anchor"]["content"], F.lit(""))
            ).alias(name)
        )
        columns.append(
            F.coalesce(form_field[name]["confidence"], F.lit(0.0)).alias(f"{name}_conf")
        )
    return columns


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Return one row per form field, with ``row_idx`` ordered by page and position within each response."""
    form_fields = responses.selectExpr(
        "content_id", f"posexplode({_FORM_FIELDS_SQL}) AS (row_idx, field)"
    )
    return form_fields.select(
        "content_id",
        "row_idx",
        "field.page_idx",
        *_form_field_columns(F.col("field.pair")),
    )


def response_rows_array() -> Column:
    """Build an ordered array of key/value rows from the ``pages`` column."""
    return F.transform(
        F.expr(_FORM_FIELDS_SQL),
        lambda field, i: F.struct(
            i.alias("row_idx"), *_form_field_columns(field["pair"])
        ),
    )


def parse_ocr_responses(ocr_calls: DataFrame) -> DataFrame:
    """Parse the OCR service's JSON ``answer`` into ``pages`` and ``n_rows``, setting ``reason`` if it is invalid."""
    json_options = {"columnNameOfCorruptRecord": "damaged"}
    is_valid_sql = "response IS NOT NULL AND response.damaged IS NULL"
    return (
        ocr_calls.withColumn(
            "response",
            F.from_json(
                "answer", f"pages {OCR_PAGES_TYPE}, damaged string", json_options
            ),
        )
        .withColumn(
            "reason",
            F.expr(
                f"coalesce(reason, IF({is_valid_sql}, NULL, 'Answer is not an OCR response'))"
            ),
        )
        .withColumn("pages", F.col("response.pages"))
        .withColumn("n_rows", F.expr(f"IF(reason IS NULL, {_N_ROWS_SQL}, NULL)"))
    )


def validate_ocr_tasks(
    tasks: DataFrame, images: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add each task's ``doc_id``, image ``content_id``, response ``n_rows`` and a ``reason`` if validation fails.

    The reason is the first missing task property, otherwise ``image`` or ``ocr`` if the image or response is not found.
    """
    row_counts = responses.selectExpr("content_id", f"{_N_ROWS_SQL} AS n_rows")
    image_row_counts = salted_join(
        images.select("file_name", "content_id"),
        row_counts,
        "content_id",
        spread_by="file_name",
    )
    not_found_reason = F.expr(
        "CASE WHEN content_id IS NULL THEN 'image' WHEN n_rows IS NULL THEN 'ocr' END"
    )
    return salted_join(
        tasks, image_row_counts, "file_name", spread_by="task_id"
    ).withColumns(
        {
            "doc_id": stem("file_name"),
            "reason": F.coalesce(TASK_SPEC.first_missing(), not_found_reason),
        }
    )


def get_latest_scans(validated_tasks: DataFrame) -> DataFrame:
    """Return the latest successful task for each document."""
    successful_tasks = validated_tasks.where("reason IS NULL").select(
        "doc_id", "content_id", *TASK_ORDER
    )
    return get_latest_records(successful_tasks, ["doc_id"], TASK_ORDER)


def with_response_rows(scans: DataFrame, responses: DataFrame) -> DataFrame:
    """Join scans to responses on ``content_id`` and add ``rows``, which is null if the image has no response."""
    response_pages = responses.selectExpr(
        "content_id", "coalesce(pages, array()) AS pages"
    )
    joined = spread(
        salted_join(scans, response_pages, "content_id", spread_by="task_id"), "task_id"
    )
    return joined.withColumn(
        "rows", F.when(F.isnotnull("pages"), response_rows_array())
    ).drop("pages")
