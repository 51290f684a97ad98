"""Raw file inputs: the file type of each format and the transform that maps its rows to the table schema."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.names import stem
from docketry.operators.relational import evaluate_once, with_row_number
from docketry.schemas import (
    IMAGE_OBJECTS,
    KV_FILES,
    LABELLED_FIELDS,
    NAME_MAPPINGS,
    OCR_RESPONSES,
    REFERENCE_WEIGHTS,
    RESULT_FILES,
    UPLOAD_EVENTS,
)
from docketry.settings import require
from docketry.sinks.files import decode_object_path, unescape_file_name
from docketry.sources.folders import (
    ENTRY_SCHEMA,
    list_entries,
    list_files,
    resolve_location,
    read_entries,
)
from docketry.storage import materialize

# Readers of these formats also emit a row for each corrupt file or line, with its ``path`` and raw text as ``record``.
JSON_FORMATS = ("json", "jsonl")

# Artifacts that Hadoop and Spark writers leave next to data files: staging folders, markers, checksums and temp files.
_WRITER_METADATA_PATTERN = (
    r"(\A|/)((_temporary|_spark_metadata|\.spark-staging-[^/]*)/"
    r"|(_SUCCESS|_metadata|_common_metadata|_(started|committed)_\d+|\.[^/]*\.crc|[^/]*\._COPYING_)\z)"
)

# Column headers of a manually labelled spreadsheet.
_LABEL_HEADERS = {
    "doc_id": "Document",
    "field_name": "Field Name",
    "field_name_conf": "Field Name Confidence",
    "field_value": "Field Value",
    "field_value_conf": "Field Value Confidence",
    "actual_field_name": "Actual Field Name",
}

_TEXT_SCHEMA = "path string, value string"
_CSV_RECORD_SCHEMA = "path string, record_no bigint, cells map<string, string>"


class FileFormat(NamedTuple):
    """An input format: files of type ``kind`` are read with schema ``columns`` and transformed by ``interpret``.

    ``interpret`` produces the table's rows. It also takes the input path, supports streams and keeps its input columns.
    """

    kind: str
    columns: str
    interpret: Callable[[DataFrame, str], DataFrame]
    headings: tuple[str, ...] = ()

    def data_files(self, entries_df: DataFrame, location: str) -> DataFrame:
        """Filter a listing to data files and validate that every CSV has the required ``headings``."""
        entries_df = (
            entries_df
            if self.kind == "entries"
            else entries_df.where(is_data_file("path"))
        )
        if self.headings:
            headers_df = read_entries(
                entries_df, location, "headings", _CSV_RECORD_SCHEMA
            )
            invalid = headers_df.where(
                F.size(F.array_except(F.lit(list(self.headings)), F.map_keys("cells")))
                > 0
            ).first()
            require(
                not invalid,
                f"{location}/{invalid and invalid.path} must have the columns {list(self.headings)}",
            )
        return entries_df

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        if self.kind == "entries":
            return self.interpret(list_files(spark, path), path)
        location, _ = resolve_location(spark, path)
        entries_df = self.data_files(materialize(list_entries(spark, path)), location)
        return self.interpret(
            read_entries(entries_df, location, self.kind, self.columns), path
        )


def is_data_file(path: Column | str) -> Column:
    """Return whether a relative path is not writer metadata. A leading ``_`` or ``.`` alone does not exclude a file."""
    return ~F.regexp_like(path, F.lit(_WRITER_METADATA_PATTERN))


def as_images(files: DataFrame, folder: str) -> DataFrame:
    """Add ``file_name``, each file's decoded path relative to the folder, like an object store key."""
    return files.withColumn("file_name", decode_object_path(F.col("path")))


def as_uploads(files: DataFrame, folder: str) -> DataFrame:
    """Create one upload event per file in an upload folder."""
    return _files_to_events(as_images(files, folder), folder, "event_ts")


def as_texts(files: DataFrame, folder: str) -> DataFrame:
    """Decode whole files as UTF-8 and reverse the file name escaping applied by exports."""
    text = F.make_valid_utf8(F.col("content").cast("string"))
    return files.withColumns(
        {"file_name": unescape_file_name("path"), "file_text": text}
    )


def as_results(files: DataFrame, folder: str) -> DataFrame:
    """Create one event per JSON result file in a folder."""
    return _files_to_events(as_texts(files, folder), folder, "written_ts")


def _files_to_events(files: DataFrame, folder: str, ts_col: str) -> DataFrame:
    event_cols = {
        "event_id": F.xxhash64("version", "updated_ts"),
        "bucket_name": F.lit(folder),
        ts_col: F.col("updated_ts"),
    }
    return files.withColumns(event_cols)


def as_mapping(texts: DataFrame, folder: str) -> DataFrame:
    """Parse each text as a JSON object that maps uploaded names to stored names."""
    parsed_df = _parse_json_records(texts, F.col("value"), "map<string, string>")
    return parsed_df.select(
        "*", F.explode_outer("parsed").alias("input_name", "mapped_name")
    )


def as_responses(texts: DataFrame, folder: str) -> DataFrame:
    """Parse each text as a single OCR response or an array of responses."""
    json_array = F.expr(r"IF(value RLIKE r'\A\s*\[', value, concat('[', value, ']'))")
    return _parse_json_records(
        texts, json_array, f"array<struct<{OCR_RESPONSES.ddl}>>"
    ).selectExpr("*", "inline_outer(parsed)")


def _parse_json_records(
    texts: DataFrame, json_col: Column, data_type: str
) -> DataFrame:
    """Parse each non-empty text into ``parsed``, or keep its raw text in ``record`` if it is corrupt."""
    wrapped = F.concat(F.lit('{"parsed": '), json_col, F.lit("}"))
    parse_result = F.from_json(
        wrapped,
        f"parsed {data_type}, damaged string",
        {"columnNameOfCorruptRecord": "damaged"},
    )
    return (
        texts.where(F.col("value").rlike(r"\S"))
        .withColumn("outcome", evaluate_once(parse_result))
        .withColumn("record", F.expr("IF(outcome.damaged IS NULL, NULL, value)"))
        .selectExpr(
            "* EXCEPT (value, outcome)",
            "IF(record IS NULL, outcome.parsed, NULL) AS parsed",
        )
        .where("record IS NOT NULL OR cardinality(parsed) > 0")
    )


def as_weights(records: DataFrame, folder: str) -> DataFrame:
    """Parse the ``Weight`` column of a CSV. Non-numeric values become null."""
    return records.withColumn("weight", _cast_cell("Weight", "double"))


def as_labels(records: DataFrame, folder: str) -> DataFrame:
    """Parse key/value CSVs labelled with ``Actual Field Name``. A file with no ``Document`` column is one document.

    Batch rows are numbered by file name, then by position in the file. A stream cannot know which files will follow, so
    it identifies rows by a hash of path and position, and a rewritten file contributes the rows appended to it.
    """
    columns = {
        name: _cast_cell(header, LABELLED_FIELDS.columns[name])
        for name, header in _LABEL_HEADERS.items()
    }
    columns["doc_id"] = F.coalesce(
        columns["doc_id"], stem(F.substring_index("path", "/", -1))
    )
    labels_df = records.withColumns(columns).drop("cells")
    if labels_df.isStreaming:
        return labels_df.withColumn("sample_id", F.xxhash64("path", "record_no"))
    return with_row_number(labels_df, "sample_id", "path", "record_no")


def _cast_cell(header: str, data_type: str) -> Column:
    return F.nullif(F.col("cells")[header], F.lit("")).try_cast(data_type)


FILE_FORMATS = {
    (UPLOAD_EVENTS.name, "files"): FileFormat("entries", ENTRY_SCHEMA, as_uploads),
    (IMAGE_OBJECTS.name, "files"): FileFormat("entries", ENTRY_SCHEMA, as_images),
    (KV_FILES.name, "files"): FileFormat("entries", ENTRY_SCHEMA, as_texts),
    (RESULT_FILES.name, "files"): FileFormat("entries", ENTRY_SCHEMA, as_results),
    (OCR_RESPONSES.name, "json"): FileFormat("text", _TEXT_SCHEMA, as_responses),
    (OCR_RESPONSES.name, "jsonl"): FileFormat("lines", _TEXT_SCHEMA, as_responses),
    (NAME_MAPPINGS.name, "json"): FileFormat("text", _TEXT_SCHEMA, as_mapping),
    (REFERENCE_WEIGHTS.name, "csv"): FileFormat(
        "csv", _CSV_RECORD_SCHEMA, as_weights, ("Weight",)
    ),
    (LABELLED_FIELDS.name, "csv"): FileFormat(
        "sheet", _CSV_RECORD_SCHEMA, as_labels, ("Field Name", "Actual Field Name")
    ),
}
