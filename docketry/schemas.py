"""Explicit schemas for every table that the jobs read or write. Schemas are never inferred."""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    Rows are inserted and upserted by ``key``. An upsert keeps the row with the highest ``newest_by`` values, breaking
    ties by the latest write. A row with a null ``withdrawn_without`` column is a tombstone that deletes its key.
    ``sorted_by`` is the stored table's sort column, which is also used for lookups.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    withdrawn_without: str | None = None
    sorted_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def columns(**types: str) -> dict[str, str]:
    return types


def _counts(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def quarantine_of(table: Table) -> Table:
    """Define the quarantine table: rejected rows, unchanged so they can be fixed and replayed, plus a ``reason``."""
    schema = columns(**table.columns, reason="string")
    return Table(
        f"quarantine/{table.name}",
        schema,
        key=(*table.key, "reason"),
        sorted_by=table.key[0],
    )


def seen_messages_table(stream_name: str) -> Table:
    """Define the table that tracks the ``id`` of every message a stream has processed, sorted by ``sent``."""
    return Table(
        f"seen_ids/{stream_name}", _counts("id", "sent", "arrived"), sorted_by="sent"
    )


_OCR_TEXT_TYPE = "struct<text_anchor: struct<content: string>, confidence: double>"
OCR_PAGES_TYPE = f"array<struct<form_fields: array<struct<field_name: {_OCR_TEXT_TYPE}, field_value: {_OCR_TEXT_TYPE}>>>>"

_FORM_FIELD_COLUMNS = columns(
    field_name="string",
    field_name_conf="double",
    field_value="string",
    field_value_conf="double",
)
KV_RECORD_COLUMNS = columns(row_idx="int", **_FORM_FIELD_COLUMNS)
FIELD_RESULT_COLUMNS = columns(
    success="boolean",
    error_type="string",
    value="string",
    extreme_value_check="boolean",
    decimal_place_check="boolean",
)


def _array_of_structs_ddl(fields: Mapping[str, str]) -> str:
    return (
        "array<struct<"
        + ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
        + ">>"
    )


# Inputs to the four pipeline stages.

UPLOAD_EVENTS = Table(
    "upload_events",
    columns(
        event_id="bigint",
        bucket_name="string",
        file_name="string",
        content_id="bigint",
        size_bytes="bigint",
        event_ts="timestamp",
    ),
    key=("event_id",),
)
NAME_MAPPINGS = Table(
    "name_mappings",
    columns(input_name="string", mapped_name="string"),
    key=("input_name",),
    sorted_by="input_name",
)
IMAGE_OBJECTS = Table(
    "image_objects",
    columns(
        file_name="string",
        content_id="bigint",
        size_bytes="bigint",
        updated_ts="timestamp",
    ),
    key=("file_name",),
    sorted_by="file_name",
)
TASK_REQUESTS = Table(
    "task_requests",
    columns(
        task_id="bigint",
        queue_name="string",
        bucket_name="string",
        file_name="string",
        field_map="map<string, string>",
        enqueued_ts="timestamp",
    ),
    key=("task_id",),
    sorted_by="task_id",
)
OCR_RESPONSES = Table(
    "ocr_responses",
    columns(content_id="bigint", pages=OCR_PAGES_TYPE),
    key=("content_id",),
    sorted_by="content_id",
)
KV_FILES = Table(
    "kv_files",
    columns(file_name="string", file_text="string", updated_ts="timestamp"),
    key=("file_name",),
)
OCR_FIELDS = Table(
    "ocr_fields",
    columns(doc_id="string", **KV_RECORD_COLUMNS),
    key=("doc_id", "row_idx"),
    sorted_by="doc_id",
)
EXTRACTOR_CALLS = Table(
    "extractor_calls",
    columns(
        call_id="bigint",
        extractor="string",
        topic="string",
        value_string="string",
        sent_ts="timestamp",
    ),
    key=("call_id",),
)
EXTRACTOR_REPLIES = Table(
    "extractor_replies",
    columns(
        message_id="bigint",
        topic="string",
        reply_text="string",
        published_ts="timestamp",
    ),
    key=("message_id",),
)
MATCH_REPLIES = replace(EXTRACTOR_REPLIES, name="match_replies")
RESULT_FILES = Table(
    "result_files",
    columns(
        event_id="bigint",
        bucket_name="string",
        file_name="string",
        file_text="string",
        written_ts="timestamp",
    ),
    key=("event_id",),
)

# Model training data.

LABELLED_FIELDS = Table(
    "labelled_fields",
    columns(
        sample_id="bigint",
        doc_id="string",
        **_FORM_FIELD_COLUMNS,
        actual_field_name="string",
    ),
    key=("sample_id",),
)
REFERENCE_WEIGHTS = Table("reference_weights", columns(weight="double"))

INPUT_TABLES = {
    table.name: table
    for table in (
        UPLOAD_EVENTS,
        NAME_MAPPINGS,
        IMAGE_OBJECTS,
        TASK_REQUESTS,
        OCR_RESPONSES,
        KV_FILES,
        OCR_FIELDS,
        EXTRACTOR_CALLS,
        EXTRACTOR_REPLIES,
        MATCH_REPLIES,
        RESULT_FILES,
        LABELLED_FIELDS,
        REFERENCE_WEIGHTS,
    )
}

# Stage outputs. A table that feeds a downstream stage includes all of that stage's input columns.

MAPPING = replace(
    NAME_MAPPINGS, columns=columns(**NAME_MAPPINGS.columns, is_new="boolean")
)
CATALOG = replace(
    IMAGE_OBJECTS,
    columns=columns(**IMAGE_OBJECTS.columns, event_id="bigint"),
    newest_by=("updated_ts", "event_id"),
)
OCR_TASKS = replace(
    TASK_REQUESTS,
    name="ocr_tasks",
    columns=columns(**TASK_REQUESTS.columns, input_name="string"),
)
MATCH_TASKS = replace(TASK_REQUESTS, name="match_tasks")
CSV_RECORDS = Table(
    "csv_records",
    columns(file_name="string", record_no="int", record="string"),
    key=("file_name", "record_no", "record"),
)
CORRUPT_JSON_RECORDS = Table(
    "json_records", columns(path="string", record="string"), key=("path", "record")
)

# Version columns that identify the latest message a document's row reflects. This is usually its source message, but a
# row may be amended later, or restored when a newer upload makes the row that superseded it unreadable.
AS_OF_COLUMNS = columns(as_of_ts="timestamp", as_of_id="bigint")


def _document_table(name: str, content: str, **types: str) -> Table:
    schema = columns(doc_id="string", **types, **AS_OF_COLUMNS)
    return Table(
        name,
        schema,
        ("doc_id",),
        tuple(AS_OF_COLUMNS),
        withdrawn_without=content,
        sorted_by="doc_id",
    )


DOCUMENT_ROWS = _document_table(
    "document_rows",
    "rows",
    task_id="bigint",
    rows=_array_of_structs_ddl(KV_RECORD_COLUMNS),
)
_KV_FILE_COLUMNS = columns(file_name="string", doc_id="string", updated_ts="timestamp")
KV_ROWS = Table(
    OCR_FIELDS.name,
    columns(**_KV_FILE_COLUMNS, rows=_array_of_structs_ddl(KV_RECORD_COLUMNS)),
    ("file_name",),
    ("updated_ts",),
    sorted_by="doc_id",
)
KV_LEDGER = replace(
    KV_ROWS,
    name="kv_ledger",
    columns=_KV_FILE_COLUMNS | _counts("n_rows", "n_repeats", "n_bad"),
)
EXTERNAL_CALLS = replace(
    EXTRACTOR_CALLS,
    columns=columns(**EXTRACTOR_CALLS.columns, doc_id="string"),
    key=("topic", "call_id"),
    sorted_by="topic",
)
# The fields extracted by a document's latest task, before any external replies are merged.
EXTRACTED_FIELD = columns(
    field_pos="int",
    field="string",
    extractor="string",
    value_string="string",
    **FIELD_RESULT_COLUMNS,
    entry_json="string",
)
EXTRACTIONS = Table(
    "extractions",
    columns(
        doc_id="string",
        task_id="bigint",
        enqueued_ts="timestamp",
        fields=_array_of_structs_ddl(EXTRACTED_FIELD),
    ),
    key=("doc_id",),
    newest_by=("enqueued_ts", "task_id"),
    sorted_by="doc_id",
)
# The same fields with external replies merged in.
MERGED_FIELD = columns(
    field="string",
    topic="string",
    message_id="bigint",
    success="boolean",
    error_type="string",
    value="string",
    entry_json="string",
)
MERGED_FIELDS = replace(
    EXTRACTIONS,
    name="merged_fields",
    columns={**EXTRACTIONS.columns, "fields": _array_of_structs_ddl(MERGED_FIELD)},
)
REPLY_LOG = Table(
    "reply_log", columns(**MATCH_REPLIES.columns, micros="bigint"), sorted_by="micros"
)
# Each row is a reply, or a call if ``reply_text`` is null. Slots are numbered chronologically.
TOPIC_LOG = Table(
    "topic_log",
    columns(
        topic="string",
        reply_text="string",
        **_counts("slot", "micros", "id", "arrived"),
    ),
    sorted_by="slot",
)
CALL_OUTCOME = columns(
    call_id="bigint",
    timed_out="boolean",
    n_replies="bigint",
    message_id="bigint",
    success="boolean",
    error_type="string",
    value="string",
)
# Replies are append-only, so the outcome with the highest reply count is correct regardless of write order.
CALL_OUTCOMES = Table(
    "call_outcomes",
    columns(**CALL_OUTCOME, sent_ts="timestamp"),
    ("call_id",),
    newest_by=("n_replies", "timed_out"),
)
LATEST_REPLIES = Table(
    "latest_replies",
    columns(
        topic="string",
        n_replies="bigint",
        message_id="bigint",
        published_ts="timestamp",
        reply_text="string",
    ),
    key=("topic",),
    sorted_by="topic",
)
REPLIES = Table(
    "replies",
    columns(
        call_id="bigint", topic="string", **FIELD_RESULT_COLUMNS, reply_json="string"
    ),
    key=("call_id",),
    sorted_by="call_id",
)
RESULT_FIELD = columns(field="string", **FIELD_RESULT_COLUMNS)
# ``is_amended`` is true or null. An amended result is superseded only by another amendment or a newer task.
RESULTS = replace(
    _document_table(
        "results",
        "file_text",
        **RESULT_FILES.columns,
        fields=_array_of_structs_ddl(RESULT_FIELD),
        is_amended="boolean",
    ),
    newest_by=(*AS_OF_COLUMNS, "is_amended"),
)
TICKETS = _document_table(
    "tickets",
    "ticket_json",
    event_id="bigint",
    written_ts="timestamp",
    image_name="string",
    image_url="string",
    expires_ts="timestamp",
    ticket_json="string",
)
WATCHED_FILES = replace(
    RESULT_FILES,
    columns=columns(**RESULT_FILES.columns, round_no="int", size_bytes="bigint"),
)
FOLDER_LEDGER = Table(
    "folder_ledger",
    columns(
        file_name="string",
        round_no="int",
        file_text="string",
        size_bytes="bigint",
        image_name="string",
    ),
    key=("file_name", "round_no"),
    sorted_by="file_name",
)
UPLOADED_FILES = replace(
    UPLOAD_EVENTS,
    columns=columns(**UPLOAD_EVENTS.columns, round_no="int", path="string"),
)
UPLOAD_LEDGER = Table(
    "upload_ledger",
    columns(
        file_name="string",
        round_no="int",
        status_code="int",
        known_name="string",
        mapped_name="string",
    ),
    key=("file_name", "round_no"),
)
# Tracks which source file is in the image store under each mapped name after each round.
IMAGE_FILES = Table(
    "image_files",
    columns(
        mapped_name="string", round_no="int", file_name="string", stored_sha256="string"
    ),
    key=("mapped_name", "round_no"),
    newest_by=("file_name",),
    sorted_by="mapped_name",
)
TICKET_VERSIONS = Table(
    "ticket_versions",
    columns(event_id="bigint", doc_id="string"),
    key=("event_id",),
    sorted_by="event_id",
)
DELIVERIES = Table(
    "deliveries",
    columns(request_key="string", doc_id="string", event_id="bigint"),
    key=("request_key",),
)
UPLOAD_OUTCOMES = Table(
    "upload_outcomes",
    columns(
        file_name="string",
        event_id="bigint",
        event_ts="timestamp",
        mapped_name="string",
        doc_id="string",
        rows=DOCUMENT_ROWS.columns["rows"],
        file_text="string",
        fields=RESULTS.columns["fields"],
    ),
    key=("file_name",),
    newest_by=("event_ts", "event_id"),
    sorted_by="doc_id",
)
# The distinct lengths and prefixes of the IDs in ``upload_outcomes``; see ``tickets.id_shapes``.
ID_PATTERNS = Table(
    "id_shapes", columns(length="int", opening="bigint"), key=("length", "opening")
)
USED_NAMES = Table(
    "indexes/used_names",
    columns(block="bigint", words="array<bigint>"),
    sorted_by="block",
)

# Model and monitoring outputs.

CLEAN_LABELS = replace(LABELLED_FIELDS, name="clean_labels")
AUDITED_LABELS = replace(
    LABELLED_FIELDS, columns=columns(**LABELLED_FIELDS.columns, consensus="string")
)
LAYOUTS = Table(
    "ticket_layouts",
    columns(
        layout_id="string",
        labels="array<string>",
        layout_size="bigint",
        absent_share="double",
    ),
    key=("layout_id",),
)
NOISE_TOTALS = Table(
    "noise_totals", _counts("n_pairs", "n_chars", "n_ins", "n_del", "n_rep")
)
WEIGHT_MIXTURE = Table(
    "weight_mixture",
    columns(
        component="int",
        share="double",
        mean="double",
        stddev="double",
        n_weights="bigint",
        score="double",
    ),
    key=("component",),
)
ACCUMULATED_WEIGHTS = Table(
    REFERENCE_WEIGHTS.name, columns(doc_id="string", weight="double")
)
HOURLY_FAILURES = Table(
    "hourly_failures",
    columns(
        hour_start="timestamp",
        **_counts(
            "n_fields",
            "n_success",
            "n_flagged",
            "n_name_errors",
            "n_value_errors",
            "n_timeouts",
        ),
    ),
    key=("hour_start",),
)

# Tables written incrementally, with one new folder per run or batch.
INCREMENTAL_TABLES = (
    *(
        MAPPING,
        CATALOG,
        OCR_TASKS,
        OCR_RESPONSES,
        DOCUMENT_ROWS,
        KV_ROWS,
        KV_LEDGER,
        MATCH_TASKS,
    ),
    *(
        EXTERNAL_CALLS,
        EXTRACTIONS,
        MERGED_FIELDS,
        REPLY_LOG,
        REPLIES,
        TOPIC_LOG,
        CALL_OUTCOMES,
        LATEST_REPLIES,
    ),
    *(
        RESULTS,
        TICKETS,
        TICKET_VERSIONS,
        FOLDER_LEDGER,
        DELIVERIES,
        UPLOAD_OUTCOMES,
        HOURLY_FAILURES,
    ),
    *(UPLOAD_LEDGER, IMAGE_FILES, ID_PATTERNS),
    *map(
        quarantine_of,
        (
            UPLOAD_EVENTS,
            TASK_REQUESTS,
            EXTRACTOR_CALLS,
            EXTRACTOR_REPLIES,
            RESULT_FILES,
        ),
    ),
    *map(quarantine_of, (CSV_RECORDS, CORRUPT_JSON_RECORDS)),
)
