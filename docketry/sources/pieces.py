"""Read listed files into Arrow record batches within a task, for both batch and streaming jobs.

A file split (``piece``) is a dict with a file's listing entry and which ``part`` out of ``n_parts`` one task reads.
Each output row contains the file's data plus any fields of the split that appear in the schema.
"""

import csv
import io
import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from docketry.object_store import Folder

PIECE_BYTES = 64 << 20

# File types that can be split across tasks, unless the file is compressed.
SPLITTABLE_FORMATS = ("parquet", "lines", "csv")

_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
_ROWS_PER_BATCH = 4096
_TEXT_SIZE_PER_BATCH = 8 << 20
_MAX_CSV_FIELD_SIZE = 2**31 - 1


def read_pieces(
    location: str,
    kind: str,
    schema: pa.Schema,
    pieces: Iterable[dict],
    unique: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Read file splits from the folder at ``location`` as record batches.

    ``kind`` selects the reader. ``entries`` yields one row per file without opening it. ``text`` and ``lines`` rows
    have a ``value``. ``csv`` and ``sheet`` (multiline CSV) rows have ``cells`` keyed by header and a ``record_no``;
    ``headings`` yields only the header row. ``parquet`` rows are deduplicated on ``unique`` within each record batch.

    A split with ``arrived_ts`` belongs to a stream. It is skipped if its file was rewritten after being listed, because
    the new version arrives separately and is read from its first row.
    """
    folder = Folder(location)
    if kind == "entries":
        return _to_record_batches(pieces, schema)
    opened_splits = _open_splits(folder, pieces)
    if kind == "parquet":
        return (
            batch
            for file, split in opened_splits
            for batch in _read_parquet(file, split, schema, unique)
        )
    reader = {
        "text": _text,
        "lines": _read_line_rows,
        "csv": _read_csv_records,
        "sheet": _read_csv_records,
        "headings": _read_csv_headers,
    }[kind]
    return _to_record_batches(
        (split | row for file, split in opened_splits for row in reader(file, split)),
        schema,
    )


def _open_splits(
    folder: Folder, pieces: Iterable[dict]
) -> Iterator[tuple[pa.NativeFile, dict]]:
    for split in pieces:
        if split["size_bytes"] and (file := folder.open(split["path"])) is not None:
            with file:
                if "arrived_ts" not in split or _is_unchanged_since_listing(
                    folder, split
                ):
                    yield file, split


def _is_unchanged_since_listing(folder: Folder, piece: dict) -> bool:
    return (
        entry := folder.entry(piece["path"])
    ) is not None and entry.version == piece["version"]


def _get_split_bounds(total: int, piece: dict) -> tuple[int, int]:
    return (
        total * piece["part"] // piece["n_parts"],
        total * (piece["part"] + 1) // piece["n_parts"],
    )


def _read_parquet(
    file: pa.NativeFile, piece: dict, schema: pa.Schema, unique: str | None
) -> Iterator[pa.RecordBatch]:
    reader = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
    start, end = _get_split_bounds(reader.metadata.num_rows, piece)
    group_offsets = list(
        accumulate(
            (
                reader.metadata.row_group(i).num_rows
                for i in range(reader.num_row_groups)
            ),
            initial=0,
        )
    )
    row_groups = [
        i
        for i in range(reader.num_row_groups)
        if group_offsets[i] < end and group_offsets[i + 1] > start
    ]
    if not row_groups:
        return
    available_cols = [
        name for name in schema.names if name in reader.schema_arrow.names
    ]
    offset = group_offsets[row_groups[0]]

    def build_column(rows: pa.RecordBatch, field: pa.Field) -> pa.Array:
        if field.name == "arrived_ts":
            return pa.repeat(pa.scalar(piece[field.name], field.type), len(rows))
        return (
            rows[field.name].cast(field.type)
            if field.name in available_cols
            else pa.nulls(len(rows), field.type)
        )

    for batch in reader.iter_batches(
        _ROWS_PER_BATCH, row_groups, available_cols, use_threads=False
    ):
        rows, offset = batch[max(0, start - offset) : end - offset], offset + len(batch)
        if unique in available_cols:
            ids = (
                rows[unique]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            rows = rows.take(np.unique(ids, return_index=True)[1])
        if len(rows):
            yield pa.record_batch(
                [build_column(rows, field) for field in schema], schema=schema
            )
        if offset >= end:
            return


def _read_lines(
    file: pa.NativeFile, path: str, start: int, end: float
) -> Iterator[str]:
    """Yield the lines that start in this byte range. A compressed file is read in full by the split containing byte 0."""
    if codec := _CODECS.get(path.rpartition(".")[2]):
        end = math.inf if start == 0 < end else 0
    file.seek(max(0, start - 1))
    source = (
        pa.CompressedInputStream(file.get_stream(0, file.size()), codec)
        if codec
        else file
    )
    stream = io.BufferedReader(source, 1 << 20)
    try:
        offset = start - 1 + len(stream.readline()) if 0 < start < end else start
        while offset < end and (line := stream.readline()):
            yield line.decode("utf-8" if offset else "utf-8-sig", "replace")
            offset += len(line)
    finally:
        stream.detach()


def _text(file: pa.NativeFile, piece: dict) -> Iterator[dict]:
    yield {"value": "".join(_read_lines(file, piece["path"], 0, math.inf))}


def _read_line_rows(file: pa.NativeFile, piece: dict) -> Iterator[dict]:
    return (
        {"value": line.rstrip("\r\n")}
        for line in _read_lines(
            file, piece["path"], *_get_split_bounds(piece["size_bytes"], piece)
        )
    )


def _parse_csv_lines(lines: Iterator[str]) -> Iterator[list[str]]:
    csv.field_size_limit(_MAX_CSV_FIELD_SIZE)
    return filter(
        None,
        csv.reader(part for line in lines for part in io.StringIO(line, newline="")),
    )


def _read_csv_headers(file: pa.NativeFile, piece: dict) -> list[dict]:
    lines = _read_lines(file, piece["path"], 0, math.inf)
    headers = list(islice(_parse_csv_lines(lines), 1))
    lines.close()
    return [{"cells": dict.fromkeys(header), "header": header} for header in headers]


def _read_csv_records(file: pa.NativeFile, piece: dict) -> Iterator[dict]:
    start, end = _get_split_bounds(piece["size_bytes"], piece)
    for header in (row["header"] for row in _read_csv_headers(file, piece)):
        records = islice(
            _parse_csv_lines(_read_lines(file, piece["path"], start, end)),
            start == 0,
            None,
        )
        for record_no, record in enumerate(records):
            yield {
                "record_no": record_no,
                "cells": dict(zip_longest(header, record[: len(header)])),
            }


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, n_characters = [], 0
    for row in rows:
        batch.append(row)
        n_characters += len(row.get("value", ""))
        if len(batch) == _ROWS_PER_BATCH or n_characters > _TEXT_SIZE_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_characters = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
