"""The per-document key/value CSV format: a header, then a row number, label, confidence, value and confidence.

Files are split into records and cells with regular expressions. Spark's CSV reader cannot parse whole files stored in
a column, and it does not preserve the raw text of malformed records for the quarantine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.names import stem
from docketry.operators.relational import evaluate_once
from docketry.schemas import KV_RECORD_COLUMNS

HEADER = ",Field Name,Field Name Confidence,Field Value,Field Value Confidence"

# A cell may start with a quoted section, which extends to EOF if unterminated. Unquoted text may follow it.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CELL_PATTERN = (
    rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
)
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"

_NUMERIC_PATTERNS = {
    "int": r"[+-]?[0-9]+",
    "double": r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?",
}


def is_kv_file(file_name: Column | str) -> Column:
    return F.endswith(file_name, F.lit(".csv"))


def parse_records(files: DataFrame) -> DataFrame:
    """Parse the records after the header of each ``.csv`` file and cast them to the declared schema.

    A malformed record has a ``reason`` and keeps its raw text in ``record``. A file with no records produces one row
    with a null ``record_no``.
    """
    lines = F.array_remove(
        F.regexp_extract_all("file_text", F.lit(_RECORD_PATTERN)), ""
    )
    records = (
        files.where(is_kv_file("file_name"))
        .select("file_name", evaluate_once(lines).alias("lines"))
        .selectExpr(
            "file_name",
            "posexplode_outer(slice(lines, 2, size(lines))) AS (record_no, record)",
        )
        .withColumn("cells", evaluate_once(_split_cells(F.col("record"))))
    )

    typed_columns = {}
    reason = F.when(F.isnull("record"), None).when(
        F.size("cells") != len(KV_RECORD_COLUMNS), "wrong number of cells"
    )
    for position, (name, dtype) in enumerate(KV_RECORD_COLUMNS.items()):
        cell = F.get("cells", position)
        if dtype == "string":
            typed_columns[name] = F.when(cell != "", cell)
        else:
            typed_columns[name] = F.when(
                cell.rlike(rf"\A(?:{_NUMERIC_PATTERNS[dtype]})\z"), cell.try_cast(dtype)
            )
            is_required = F.lit(True) if name == "row_idx" else cell != ""
            reason = reason.when(
                is_required & F.isnull(name), f"{name} is not a number"
            )
    return (
        records.withColumns(typed_columns)
        .withColumn("reason", reason)
        .select(
            "file_name",
            stem("file_name").alias("doc_id"),
            *KV_RECORD_COLUMNS,
            "record_no",
            F.expr("IF(reason IS NULL, NULL, record) AS record"),
            "reason",
        )
    )


def _split_cells(record: Column) -> Column:
    """Split a record into unquoted cell values. Most records have no quotes and only need a split on commas."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})")
    )
    return F.when(
        record.contains('"'), F.transform(raw_cells, _unquote_cell)
    ).otherwise(F.split(record, ","))


def _unquote_cell(cell: Column) -> Column:
    pattern = f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        cell.startswith('"'), F.concat(unescaped, F.regexp_extract(cell, pattern, 2))
    ).otherwise(cell)


def get_valid_rows(records: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_records``, including duplicates."""
    return records.where("record_no IS NOT NULL AND reason IS NULL").select(
        "file_name", "doc_id", *KV_RECORD_COLUMNS
    )


def collect_rows_by_file(records: DataFrame) -> DataFrame:
    """Collect each file's distinct valid records into the sorted array ``rows``."""
    valid_row = F.when(
        F.expr("record_no IS NOT NULL AND reason IS NULL"), F.struct(*KV_RECORD_COLUMNS)
    )
    return records.groupBy("file_name", "doc_id").agg(
        F.sort_array(F.collect_set(valid_row)).alias("rows")
    )


def count_records_by_file(records: DataFrame) -> DataFrame:
    """Count the distinct valid records, their duplicates and the malformed records in each file."""
    record_counts = records.groupBy("file_name", "doc_id", *KV_RECORD_COLUMNS).agg(
        F.expr("count(record_no) - count(reason) AS n_good"),
        F.expr("count(reason) AS n_bad"),
    )
    return record_counts.groupBy("file_name", "doc_id").agg(
        F.expr("count_if(n_good > 0) AS n_rows"),
        F.expr("sum(n_good) - count_if(n_good > 0) AS n_repeats"),
        F.expr("sum(n_bad) AS n_bad"),
    )


def csv_text(rows: Column | str) -> Column:
    """Serialize an array of key/value rows as CSV text, including the header."""

    def format_row(row: Column) -> Column:
        cells = (
            _quote_cell(row[name]) if dtype == "string" else row[name]
            for name, dtype in KV_RECORD_COLUMNS.items()
        )
        return F.concat(F.concat_ws(",", *cells), F.lit("\n"))

    return F.concat_ws("", F.lit(f"{HEADER}\n"), F.transform(rows, format_row))


def _quote_cell(text: Column) -> Column:
    quote = F.lit('"')
    return F.when(
        text.rlike(r'[,"\r\n]'),
        F.concat(quote, F.replace(text, quote, F.lit('""')), quote),
    ).otherwise(text)
