"""Jobs restarted after a mid-run failure recover without data loss or duplicates."""

import itertools
import shutil
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docketry.cli import JOBS
from docketry.settings import Location
from docketry.sinks.tables import StoredTable
from docketry.streaming import calls
from tests.brute_force import EXPECTED, Tables, assert_right
from tests.odd_rows import at
from tests.tables import arrow_table, write_tables

STREAMING_JOBS = [
    name for name in JOBS if name.startswith("stream_") and name in EXPECTED
]


class Outage(Exception):
    pass


@pytest.fixture
def outage(monkeypatch):
    """Provide a function that injects one failure right after the first table write matching a predicate.

    The function returns a live view of the tables written.
    """

    def inject_failure(should_fail):
        original_write = StoredTable._write
        match_counter = itertools.count()
        written_tables = {}

        def write_then_fail(table, *args, **kwargs):
            original_write(table, *args, **kwargs)
            written_tables[str(table.path)] = table
            if should_fail(table) and next(match_counter) == 0:
                raise Outage

        monkeypatch.setattr(StoredTable, "_write", write_then_fail)
        return written_tables.values()

    return inject_failure


def assert_no_duplicate_rows(tables):
    for table in tables:
        if table.table.key:
            rows = list(map(str, table.read().collect()))
            assert len(rows) == len(set(rows)), table.path


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_recovers_from_mid_batch_failure(spark, data_dir, settings, outage, job):
    written_tables = outage(lambda table: table._batch and table._batch.number == 1)
    with pytest.raises(StreamingQueryException, match="Outage"):
        JOBS[job](spark, data_dir, settings)
    assert_right(job, Tables(data_dir), JOBS[job](spark, data_dir, settings))
    assert_no_duplicate_rows(written_tables)


@pytest.mark.parametrize("stage", ["ocr_tasks", "tickets"])
def test_pipeline_recovers_from_failure_after_stage(
    spark, data_dir, settings, outage, stage
):
    job = "uploads_to_tickets"
    written_tables = outage(lambda table: table.table.name == stage)
    with pytest.raises(Outage):
        JOBS[job](spark, data_dir, settings)
    assert_right(job, Tables(data_dir), JOBS[job](spark, data_dir, settings))
    assert_no_duplicate_rows(written_tables)


def test_reply_arriving_in_later_run_resolves_call(spark, tmp_path, settings):
    folders = {
        table: tmp_path / table for table in ("extractor_calls", "extractor_replies")
    }
    settings = replace(
        settings,
        inputs={table: Location(str(folder)) for table, folder in folders.items()},
    )
    for folder in folders.values():
        folder.mkdir()

    def write_and_run_stream(table, row):
        pq.write_table(arrow_table(table, [row]), folders[table] / "arrived.parquet")
        return (
            calls.stream_reply_timeout(spark, "", settings)
            .select("call_id", "timed_out", "message_id")
            .collect()
        )

    assert write_and_run_stream("extractor_calls", (1, "outside", "t", "x", at(0))) == [
        (1, True, None)
    ]
    assert write_and_run_stream("extractor_replies", (7, "t", "{}", at(20))) == [
        (1, False, 7)
    ]


def test_lost_checkpoint_causes_no_data_loss_or_duplicates(spark, tmp_path, settings):
    call_rows = [(call_id, "totalWeight", "t", "5", at(0)) for call_id in (1, 2)]
    calls.stream_extract_total_weight(
        spark, write_tables(tmp_path / "1", extractor_calls=call_rows[:1]), settings
    )

    shutil.copytree(
        settings.output_dir,
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("streams"),
    )
    restored_settings = replace(
        settings, output_dir=str(tmp_path / "restored"), backlog_batches=1
    )
    replies_df = calls.stream_extract_total_weight(
        spark,
        write_tables(tmp_path / "2", extractor_calls=call_rows),
        restored_settings,
    )
    assert sorted(reply.call_id for reply in replies_df.collect()) == [1, 2]


def test_input_rewritten_during_outage_causes_no_data_loss_or_duplicates(
    spark, tmp_path, settings, outage
):
    call_rows = [
        (call_id, "totalWeight", "t", "5" * (call_id % 2), at(0))
        for call_id in range(6)
    ]
    settings = replace(settings, backlog_batches=1)
    written_tables = outage(lambda table: table.table.name == "replies")
    with pytest.raises(StreamingQueryException, match="Outage"):
        calls.stream_extract_total_weight(
            spark, write_tables(tmp_path, extractor_calls=call_rows[:3]), settings
        )
    replies_df = calls.stream_extract_total_weight(
        spark, write_tables(tmp_path, extractor_calls=call_rows[::-1]), settings
    )
    assert sorted(reply.call_id for reply in replies_df.collect()) == [1, 3, 5]
    assert_no_duplicate_rows(written_tables)
