"""Change history (SCD Type 2) of each document field across result versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.operators.relational import with_row_number, salted_join
from docketry.operators.results import VERSION_ORDER

STATE_COLUMNS = ("success", "value", "error_type", "failed_checks")

_FIELD_KEY = ("doc_id", "field")


def field_history(fields: DataFrame) -> DataFrame:
    """Collapse ``results.read_versions`` output to one row per run of consecutive versions with the same field state.

    A single document may hold a large share of all versions, so a window partitioned by document would be skewed.
    Instead, this uses gaps-and-islands with two global row numbers: one over versions and one over the occurrences of
    each state. Their difference is constant within a run and identifies it.
    """
    versions = with_row_number(
        fields.select("doc_id", *VERSION_ORDER).distinct(),
        "version",
        "doc_id",
        *VERSION_ORDER
    )
    states = (
        fields.where("field IS NOT NULL")
        .select("event_id", "field", *STATE_COLUMNS)
        .join(versions, "event_id")
    )
    occurrences = with_row_number(
        states, "occurrence", *_FIELD_KEY, *STATE_COLUMNS, "version"
    )
    runs = occurrences.groupBy(
        *_FIELD_KEY, *STATE_COLUMNS, F.expr("version - occurrence AS run")
    ).agg(
        F.min_by("event_id", "version").alias("event_id"),
        F.min("written_ts").alias("valid_from"),
        F.count("*").alias("n_versions"),
        F.expr("max(version) + 1 AS next_version"),
    )
    next_versions = versions.selectExpr(
        "doc_id", "version AS next_version", "written_ts AS valid_to"
    )
    runs = with_row_number(
        runs.join(next_versions, ["doc_id", "next_version"], "left"),
        "number",
        *_FIELD_KEY,
        "next_version"
    )
    first_run_numbers = runs.groupBy(*_FIELD_KEY).agg(F.min("number").alias("first"))
    return salted_join(
        runs, first_run_numbers, *_FIELD_KEY, spread_by="number"
    ).selectExpr(
        *_FIELD_KEY,
        "number - first + 1 AS revision",
        "event_id",
        "valid_from",
        "valid_to",
        "n_versions",
        *STATE_COLUMNS
    )
