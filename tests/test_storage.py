"""Tests for stored tables, named file output and scratch storage."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from docketry.operators.relational import create_small_dataframe
from docketry.run import Run
from docketry.schemas import Table, columns
from docketry.sinks.files import write_named_files
from docketry.sinks.tables import MicroBatch, StoredTable
from docketry.storage import SharedPath, materialize, scratch_scope

NOTES = Table(
    "notes",
    columns(name="string", version="int", text="string"),
    key=("name",),
    newest_by=("version",),
)


@pytest.fixture
def notes(spark, tmp_path):
    return StoredTable(SharedPath(spark, str(tmp_path / "notes")), NOTES)


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, NOTES.ddl)


def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_write(notes, rows):
    assert notes.read().collect() == []
    notes.upsert(rows(("a", 2, "first"), ("b", 1, "first")))
    snapshot_df = notes.read()
    notes.upsert(rows(("a", 1, "late"), ("b", 1, "again"), ("c", 1, "new")))
    assert sorted(notes.read().collect()) == [
        ("a", 2, "first"),
        ("b", 1, "again"),
        ("c", 1, "new"),
    ]
    assert snapshot_df.count() == 2


def test_insert_skips_existing_keys(notes, rows):
    notes.insert(rows(("a", 1, "first")))
    notes.insert(rows(("a", 2, "second"), ("b", 1, "second")))
    assert sorted(notes.read().collect()) == [("a", 1, "first"), ("b", 1, "second")]


def test_failed_write_leaves_table_unchanged(notes, rows):
    notes.append(rows(("a", 1, "kept")))
    with pytest.raises(PySparkException):
        notes.replace(
            notes.read().withColumn("text", F.raise_error("text").cast("string"))
        )
    assert notes.read().collect() == [("a", 1, "kept")]


def test_replayed_batch_is_idempotent_and_preserves_rows_from_other_writers(
    notes, rows
):
    notes.insert(rows(("a", 1, "batch job")))
    micro_batch_table = StoredTable(notes.path, NOTES, MicroBatch("feed", 0))
    for _ in range(2):
        micro_batch_table.insert(rows(("a", 1, "stream"), ("b", 1, "stream")))
    assert sorted(notes.read().collect()) == [("a", 1, "batch job"), ("b", 1, "stream")]


def test_stream_auto_compacts_and_still_skips_replayed_batches(
    notes, rows, monkeypatch
):
    monkeypatch.setattr("docketry.sinks.tables.MOST_STREAM_WRITES", 3)
    for batch_id in (0, 1, 2, 3, 3, 4, 2):
        StoredTable(notes.path, NOTES, MicroBatch("feed", batch_id)).append(
            rows((str(batch_id), 1, "x"))
        )
    assert sorted(row.name for row in notes.read().collect()) == list("01234")
    assert len(notes.folders()) == 3


def test_stream_compacts_only_recent_writes(spark, notes, rows, monkeypatch):
    monkeypatch.setattr("docketry.sinks.tables.MOST_STREAM_WRITES", 2)
    for batch_id, name in enumerate("abcac"):
        StoredTable(notes.path, NOTES, MicroBatch("feed", batch_id)).upsert(
            rows((name, batch_id, "x"))
        )
    assert [spark.read.parquet(folder).count() for folder in notes.folders()] == [
        2,
        2,
        1,
    ]
    assert sorted(notes.read().drop("text").collect()) == [("a", 3), ("b", 1), ("c", 4)]


def test_stream_refreshes_table_listing_only_after_external_write(
    spark, settings, rows, monkeypatch
):
    monkeypatch.setattr("docketry.sinks.tables.MOST_STREAM_WRITES", 2)
    ctx = Run(spark, "", settings, reads=[])

    def write_batch(batch_id):
        ctx.in_batch(MicroBatch("feed", batch_id)).stored(NOTES).upsert(
            rows((str(batch_id), 1, "x"))
        )

    write_batch(0)
    with monkeypatch.context() as patch:
        patch.setattr(
            SharedPath,
            "folders_holding",
            lambda *_: pytest.fail("the table was listed again"),
        )
        for batch_id in (1, 2, 2, 3):
            write_batch(batch_id)
        assert ctx.stored(NOTES).read().count() == 4

    other_writer = Run(spark, "", settings, reads=[]).stored(NOTES)
    other_writer.upsert(rows(("z", 1, "x")))
    other_writer.compact()
    write_batch(4)
    for table in (ctx.stored(NOTES), other_writer):
        assert sorted(row.name for row in table.read().collect()) == list("01234z")


def test_compaction_produces_single_plain_parquet_folder(spark, notes, rows):
    notes.upsert(rows(("a", 1, "old")))
    notes.upsert(rows(("a", 2, "new")))
    notes.compact()
    [folder] = notes.folders()
    assert (
        spark.read.parquet(folder).collect()
        == notes.read().collect()
        == [("a", 2, "new")]
    )


def test_write_named_files_overwrites_and_prevents_path_traversal(
    spark, tmp_path, rows
):
    names = [
        "plain.csv",
        "../out.csv",
        "/root.csv",
        "..",
        "é" * 300 + ".csv",
        "é" * 301 + ".csv",
        "x.gz",
    ]
    folder = tmp_path / "in side %41"
    for text in ("old", "new"):
        files_df = rows(*((name, 0, text) for name in names))
        write_named_files(
            files_df, F.col("name"), F.col("text"), SharedPath(spark, str(folder))
        )
    assert list(tmp_path.iterdir()) == [folder]
    assert [file.read_text() for file in folder.rglob("*") if file.is_file()] == [
        "new"
    ] * len(names)
    assert (folder / "plain.csv").exists()


def test_scratch_uses_checkpoint_dir_and_scope_cleans_up_only_its_own_data(spark, rows):
    def get_scratch_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_scratch_dir(materialize(rows(("a", 1, "x"))))
    with scratch_scope():
        scoped_dir = get_scratch_dir(materialize(rows(("a", 1, "x"))))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        scoped_dir.parent
        == unscoped_dir.parent
        == Path(checkpoint_dir.removeprefix("file:"))
    )
    assert unscoped_dir.exists() and not scoped_dir.exists()
