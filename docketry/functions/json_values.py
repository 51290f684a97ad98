"""Strictly typed accessors for JSON whose member names are not known in advance.

A JSON value is represented as a VARIANT and a JSON object as a map from member name to VARIANT. Values are never
coerced: a type mismatch returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_object(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def as_list(value: Column) -> Column:
    return value.try_cast("array<variant>")


def as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def is_json_null(value: Column) -> Column:
    """Check whether a member is missing or JSON null."""
    return F.isnull(value) | F.is_variant_null(value)


def to_json_text(value: Column) -> Column:
    """Serialize to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
