"""Validate the required properties of messages exchanged between pipeline stages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.schemas import (
    EXTRACTOR_CALLS,
    RESULT_FILES,
    TASK_REQUESTS,
    UPLOAD_EVENTS,
    Table,
)


@dataclass(frozen=True)
class MessageSpec:
    """Validation rules for a message type. ``required`` maps each property to its column, in validation order.

    A property is missing if it is null, an empty string or an empty map.
    """

    source: str
    table: Table
    required: dict[str, str]
    wording: str = "is not"

    def is_missing(self, name: str) -> Column:
        column = self.required[name]
        size_fn = (
            "cardinality"
            if self.table.columns[column].startswith("map")
            else "octet_length"
        )
        return F.expr(f"{column} IS NULL OR {size_fn}({column}) = 0")

    def complaint(self, name: str) -> str:
        return f"{name} {self.wording} provided. Make sure you have property {name} in the request"

    def first_missing(self) -> Column:
        """Return the name of a message's first missing property, or null if none is missing."""
        return F.coalesce(
            *(F.when(self.is_missing(name), name) for name in self.required)
        )

    def first_complaint(self) -> Column:
        """Return the error message for the first missing property, or null if none is missing."""
        return F.coalesce(
            *(
                F.when(self.is_missing(name), self.complaint(name))
                for name in self.required
            )
        )


UPLOAD_SPEC = MessageSpec("upload", UPLOAD_EVENTS, {"name": "file_name"})
TASK_SPEC = MessageSpec(
    "task",
    TASK_REQUESTS,
    {"bucket": "bucket_name", "name": "file_name", "fields": "field_map"},
)
CALL_SPEC = MessageSpec(
    "call", EXTRACTOR_CALLS, {"valueString": "value_string", "topic": "topic"}
)
RESULT_SPEC = MessageSpec(
    "result",
    RESULT_FILES,
    {"name": "file_name", "bucket": "bucket_name"},
    wording="has not been",
)

MESSAGE_SPECS = (UPLOAD_SPEC, TASK_SPEC, CALL_SPEC, RESULT_SPEC)


def status_code() -> Column:
    """Return the HTTP status code for a row: 400 if it has a rejection ``reason``, otherwise 204."""
    return F.expr("IF(reason IS NULL, 204, 400) AS status_code")


def find_missing_properties(messages: DataFrame, spec: MessageSpec) -> DataFrame:
    """Return one row per message and missing property. ``is_first`` marks the one reported to the sender."""
    missing_names = F.array_compact(
        F.array(*(F.when(spec.is_missing(name), name) for name in spec.required))
    )
    error_messages = F.create_map(
        *(
            F.lit(text)
            for name in spec.required
            for text in (name, spec.complaint(name))
        )
    )
    return (
        messages.select(
            F.col(spec.table.key[0]).alias("source_id"),
            F.posexplode(missing_names).alias("position", "property"),
        )
        .distinct()
        .select(
            F.lit(spec.source).alias("source"),
            "source_id",
            "property",
            F.expr("position = 0 AS is_first"),
            error_messages[F.col("property")].alias("message"),
        )
    )
