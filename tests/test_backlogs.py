"""A larger file backlog increases batch size rather than batch count. File contents are synthetic."""

import hashlib
from dataclasses import replace
from pathlib import Path

import pytest

from docketry.object_store import Folder
from docketry.schemas import KV_FILES, TICKETS
from docketry.settings import Location, Settings, SettingsError
from docketry.streaming import arrivals
from docketry.streaming.documents import stream_watch_result_folder
from tests.odd_rows import VALID_RESULT, at
from tests.tables import write_tables
from tests.test_arrivals import collect_stream_batches


def make_input_folder(path, files):
    path.mkdir()
    for name, text in files.items():
        (path / name).write_text(text)
    return str(path)


def n_batches(settings):
    return len(list(Path(settings.output_dir).glob("streams/*/commits/[0-9]*")))


@pytest.mark.parametrize(
    ("most", "sizes"), [(None, [80, 80, 90]), (70, [70, 70, 70, 40])]
)
def test_files_are_ingested_once_within_optional_batch_limit(
    spark, tmp_path, settings, monkeypatch, most, sizes
):
    monkeypatch.setattr(arrivals, "FILES_PER_PAGE", 10)
    files = {f"{i}.csv": "x" * (i % 7) ** 5 for i in range(250)}
    location = Location(make_input_folder(tmp_path / "inbox", files), "files")
    batches = collect_stream_batches(
        spark, replace(settings, files_per_batch=most), KV_FILES, location
    )
    assert list(map(len, batches)) == sizes
    assert sorted(
        (row.file_name, row.file_text) for rows in batches for row in rows
    ) == sorted(files.items())


def test_files_per_batch_must_be_positive():
    with pytest.raises(SettingsError, match="files_per_batch"):
        Settings(files_per_batch=0)


def test_large_backlog_loads_in_configured_number_of_batches(
    spark, tmp_path, settings, stored
):
    doc_ids = [f"{i:04d}" for i in range(4100)]
    input_dir = write_tables(
        tmp_path / "data",
        image_objects=[(f"{doc_id}.png", 1, 1, at(0)) for doc_id in doc_ids],
    )
    results_dir = make_input_folder(
        tmp_path / "results", {f"{doc_id}.json": VALID_RESULT for doc_id in doc_ids}
    )
    settings = replace(settings, watch_folder=results_dir, backlog_batches=2)
    ledger_df = stream_watch_result_folder(spark, input_dir, settings)
    assert n_batches(settings) == 2
    assert sorted(ledger_df.collect()) == [
        (f"{doc_id}.json", 1, VALID_RESULT, len(VALID_RESULT), f"{doc_id}.png")
        for doc_id in doc_ids
    ]
    assert stored(TICKETS).count() == len(doc_ids)


def test_staging_directory_is_excluded_from_listing_and_cleaned_up(tmp_path):
    folder = Folder(f"file:{tmp_path}")
    with folder.drafting_apart(), folder.replacing("gate/a.jpg") as stream:
        stream.write(b"a")
        assert len(list(tmp_path.glob(".draft-*/*"))) == 1 and not list(folder.walk())
    assert sorted(tmp_path.rglob("*")) == [tmp_path / "gate", tmp_path / "gate/a.jpg"]
    assert folder.read("gate/a.jpg") == b"a"
