"""Streams pick up every input change, and their output does not depend on micro-batch boundaries."""

import io
import json
import os
import threading
import time
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docketry.operators.relational import create_small_dataframe
from docketry.plans import end_to_end
from docketry.run import Run
from docketry.schemas import (
    DOCUMENT_ROWS,
    EXTRACTOR_CALLS,
    KV_FILES,
    KV_LEDGER,
    KV_ROWS,
    LABELLED_FIELDS,
    OCR_RESPONSES,
    EXTERNAL_CALLS,
    REFERENCE_WEIGHTS,
    RESULT_FILES,
    RESULTS,
    TICKETS,
    quarantine_of,
)
from docketry.settings import Location, SettingsError
from docketry.streaming import arrivals, calls, documents
from docketry.streaming.runner import Stream
from tests.brute_force import assert_columns
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_rows import VALID_RESULT, HEADER, RESPONSES, at, success
from tests.tables import arrow_table, write_tables

NAME_COLLISION_TABLES = {
    "name_mappings": [("a.jpg", "twin.jpg"), ("b.jpg", "twin.jpg")],
    "ocr_responses": RESPONSES,
}
UPLOADS = [
    (event_id, "in", name, content_id, 1, at(second))
    for event_id, (name, content_id, second) in enumerate(
        [
            ("b.jpg", 2, 1),
            ("a.jpg", 1, 5),
            ("c.jpg", 1, 5),
            ("a.jpg", 404, 9),
            ("c.jpg", 404, 9),
        ],
        1,
    )
]


@contextmanager
def polling(spark, job, data_dir, settings):
    """Run a polling stream in a background thread and yield a function that waits for a condition."""
    thread = threading.Thread(
        target=job,
        args=(spark, data_dir, replace(settings, poll_seconds=1)),
        daemon=True,
    )
    thread.start()

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.5)

    wait_until(lambda: spark.streams.active)
    [query] = spark.streams.active
    try:
        yield wait_until
        wait_until(
            lambda: not query.status["isTriggerActive"]
            or query.lastProgress.numInputRows == 0
        )
    finally:
        query.stop()
        thread.join()


def replace_tables(folder, **tables):
    """Replace each table atomically while a stream is running."""
    write_tables(folder / "next", **tables)
    for name in tables:
        os.replace(folder / f"next/{name}.parquet", folder / f"{name}.parquet")


def test_restarted_stream_reads_new_backlog_rows(spark, tmp_path, settings):
    call_rows = [(call_id, "totalWeight", "t", "5", at(0)) for call_id in (1, 2, 3)]
    for count in (1, 3, 3):
        input_dir = write_tables(tmp_path / "data", extractor_calls=call_rows[:count])
        assert (
            calls.stream_extract_total_weight(spark, input_dir, settings).count()
            == count
        )


def test_stored_table_source_ignores_uncommitted_writes_and_compaction(spark, settings):
    source = Run(spark, "", settings, reads=[]).stored(EXTERNAL_CALLS)

    def make_call_df(call_id):
        return create_small_dataframe(
            spark, [(call_id, "x", "t", "5", at(0), "d")], EXTERNAL_CALLS.ddl
        )

    source.append(make_call_df(1))
    make_call_df(2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{source.path}/0000000001-append-unfinished")
    batches = []
    for changes in (
        [],
        [lambda: source.append(make_call_df(3)), source.compact],
        [lambda: source.append(make_call_df(4))],
    ):
        for change in changes:
            change()
        batches += collect_stream_batches(
            spark, settings, EXTRACTOR_CALLS, Location(str(source.path), "stored")
        )
    assert [row.call_id for rows in batches for row in rows] == [1, 3, 4]


def test_polling_stream_picks_up_new_empty_and_rewritten_files(
    spark, tmp_path, settings, stored
):
    (inbox := tmp_path / "inbox").mkdir()
    settings = replace(settings, inputs={"kv_files": Location(str(inbox), "files")})
    expected_counts = {}
    with polling(spark, documents.stream_ingest_kv_files, "", settings) as wait_until:
        for name, n_rows in [("_a.csv", 2), ("b.csv", 0), ("_a.csv", 1)]:
            (tmp_path / name).write_text(
                HEADER * bool(n_rows) + "".join(f"\n{i},x,1,y,1" for i in range(n_rows))
            )
            (tmp_path / name).replace(inbox / name)
            expected_counts[name] = n_rows
            wait_until(
                lambda: dict(stored(KV_LEDGER).select("file_name", "n_rows").collect())
                == expected_counts
            )
    assert stored(KV_ROWS).selectExpr("inline(rows)").count() == 1


def test_each_write_to_watched_folder_is_loaded_once(spark, tmp_path, settings, stored):
    input_dir = write_tables(
        tmp_path / "data",
        image_objects=[(f"{doc_id}.png", 1, 1, at(0)) for doc_id in ("_a", "b", "c")],
    )
    with pytest.raises(SettingsError, match="watch_folder"):
        documents.stream_watch_result_folder(spark, input_dir, settings)

    (folder := tmp_path / "results").mkdir()
    settings = replace(settings, watch_folder=str(folder), backlog_batches=1)
    writes = [
        {
            "_a.json": VALID_RESULT,
            "b.json": VALID_RESULT,
            "c.json": VALID_RESULT,
            ".json": "",
        },
        {"_a.json": VALID_RESULT, "b.json": "{", "c.json": "{}"},
        {},
    ]
    for files in writes:
        for name, text in files.items():
            (folder / name).write_text(text)
            if text == "{}":
                os.utime(folder / name, (0, 0))
        ledger_df = documents.stream_watch_result_folder(spark, input_dir, settings)

    assert_columns("stream_watch_result_folder", ledger_df)
    assert sorted(ledger_df.collect()) == sorted(
        (
            name,
            version,
            text,
            len(text),
            name.replace("json", "png") if text.endswith("}") else None,
        )
        for version, files in enumerate(writes, 1)
        for name, text in files.items()
    )
    has_weight = {
        ticket.doc_id: "total weight" in ticket.ticket_json
        for ticket in stored(TICKETS).collect()
    }
    assert has_weight == {"_a": True, "b": True, "c": False}
    assert sorted(
        row.file_name for row in stored(quarantine_of(RESULT_FILES)).collect()
    ) == [".json", "b.json"]


@pytest.mark.parametrize(("n_batches", "uploads"), [(2, UPLOADS[::-1]), (5, UPLOADS)])
def test_streaming_pipeline_output_matches_batch_job(
    spark, tmp_path, settings, stored, n_batches, uploads
):
    input_dir = write_tables(
        tmp_path / "data", upload_events=uploads, **NAME_COLLISION_TABLES
    )
    batch_settings = replace(settings, output_dir=str(tmp_path / "batch"))
    end_to_end.uploads_to_tickets(spark, input_dir, batch_settings)
    documents.stream_uploads_to_tickets(
        spark, input_dir, replace(settings, backlog_batches=n_batches)
    )
    assert stored(TICKETS).select("doc_id", "event_id").collect() == [("twin", 1)]
    for table in (TICKETS, RESULTS, DOCUMENT_ROWS):
        assert_same_rows(
            collect_rows(stored(table)),
            collect_rows(Run(spark, "", batch_settings, reads=[]).stored(table).read()),
        )


def test_running_pipeline_retracts_ticket_without_restart(
    spark, tmp_path, settings, stored
):
    input_dir = write_tables(
        tmp_path / "data", upload_events=UPLOADS[:3], **NAME_COLLISION_TABLES
    )
    with polling(
        spark, documents.stream_uploads_to_tickets, input_dir, settings
    ) as wait_until:
        wait_until(
            lambda: sorted(ticket.event_id for ticket in stored(TICKETS).collect())
            == [2, 3]
        )
        replace_tables(tmp_path / "data", upload_events=UPLOADS)
        wait_until(
            lambda: [ticket.event_id for ticket in stored(TICKETS).collect()] == [1]
        )


def test_merged_result_gets_new_version_on_each_state_change(spark, tmp_path, settings):
    tables = {
        "task_requests": [(1, "match", "b", "d.csv", [("volume", "far")], at(0))],
        "ocr_fields": [("d", 0, "Volume", 1, "6 m3", 1)],
    }
    for replies in ([], [(7, "far_d", json.dumps(success("6")), at(20))]):
        input_dir = write_tables(tmp_path / "data", **tables, match_replies=replies)
        calls.stream_merge_outside_replies(
            spark, input_dir, replace(settings, wait_seconds=3600)
        )
    context = Run(spark, "", settings, reads=[])
    versions = (
        context.stored(RESULTS)
        .read_versions()
        .orderBy("written_ts", "event_id")
        .collect()
    )
    assert [version.fields[0].error_type for version in versions] == [
        "waiting",
        "timeout",
        None,
    ]
    assert context.stored(RESULTS).read().collect() == versions[-1:]
    assert context.stored(EXTERNAL_CALLS).read().select(
        "topic", "value_string"
    ).collect() == [("far_d", "6 m3")]


def collect_stream_batches(spark, settings, table, location):
    """Run a stream once with the configured output directory and return the rows of each micro-batch."""
    context = Run(
        spark, "", replace(settings, inputs={table.name: location}), reads=[table]
    )
    batches = []
    stream = Stream(context, "probe")
    stream.process(
        stream.read(table), lambda _, batch_df: batches.append(batch_df.collect())
    )
    return batches


def parquet_of(value):
    pq.write_table(arrow_table("reference_weights", [(value,)]), buffer := io.BytesIO())
    return buffer.getvalue()


# Format -> (table, column holding the file's single value, function serializing a value to file bytes).
FORMATS = {
    "files": (KV_FILES, "file_text", lambda value: b"%d" % value),
    "json": (
        OCR_RESPONSES,
        "content_id",
        lambda value: b'{\n"content_id": %d}' % value,
    ),
    "jsonl": (
        OCR_RESPONSES,
        "content_id",
        lambda value: b'{"content_id": %d}\n' % value,
    ),
    "csv": (
        LABELLED_FIELDS,
        "field_name",
        lambda value: b"Field Name,Actual Field Name\n%d,x\n" % value,
    ),
    "parquet": (REFERENCE_WEIGHTS, "weight", parquet_of),
}


@pytest.mark.parametrize("kind", FORMATS)
def test_hidden_and_rewritten_files_are_ingested_once_across_restarts(
    spark, tmp_path, settings, monkeypatch, kind
):
    """The rewrite leaves the file's size and modification time unchanged."""
    monkeypatch.setattr(arrivals, "MOST_KNOWN_FOLDERS", 1)
    (table, column, serialize), folder = FORMATS[kind], tmp_path / "in put"
    (folder / "_deep").mkdir(parents=True)
    for file_values in [{"a": 1, "_b": 2, ".c": 3, "_deep/d": 4}, {"_b": 5}, {}]:
        for name, value in file_values.items():
            (path := folder / f"{name}.{kind}").write_bytes(serialize(value))
            os.utime(path, (0, 0))
        batches = collect_stream_batches(
            spark,
            replace(settings, backlog_batches=2),
            table,
            Location(str(folder), kind),
        )
        assert sorted(int(row[column]) for rows in batches for row in rows) == list(
            file_values.values()
        )
        assert len(batches) == min(2, len(file_values))
    assert not list(Path(settings.output_dir, "streams/probe/batches").iterdir())


def test_newer_file_version_replaces_ledger_entry(spark, tmp_path, settings):
    for second, n_rows in enumerate([1, 2]):
        text = HEADER + "".join(f"\n{i},x,1,y,1" for i in range(n_rows))
        input_dir = write_tables(
            tmp_path / "data", kv_files=[("a.csv", text, at(second))]
        )
        assert documents.stream_ingest_kv_files(spark, input_dir, settings).select(
            "n_rows"
        ).collect() == [(n_rows,)]
