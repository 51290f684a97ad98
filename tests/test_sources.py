"""Tests that raw file inputs produce the same results as equivalent tables. All file contents are synthetic."""

import gzip
import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from docketry import object_store
from docketry.plans import intake, noise_model, scans, ticketing, weight_study
from docketry.schemas import CORRUPT_JSON_RECORDS, quarantine_of
from docketry.settings import Location, Settings, SettingsError
from docketry.sources import folders
from tests.brute_force import Tables, assert_right
from tests.odd_rows import VALID_RESULT, form_field
from tests.tables import write_tables


def settings_with_inputs(**inputs):
    return Settings(
        inputs={
            table: Location(str(path), fmt) for table, (path, fmt) in inputs.items()
        }
    )


def write_files(folder, contents_by_name):
    for name, text in contents_by_name.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return folder


def test_reads_csv_files_from_folder(spark, data_dir, tmp_path):
    tables = Tables(data_dir)
    write_files(tmp_path, {file.file_name: file.file_text for file in tables.kv_files})
    assert_right(
        "read_kv_csv",
        tables,
        scans.read_kv_csv(
            spark, "", settings_with_inputs(kv_files=(tmp_path, "files"))
        ),
    )


@pytest.mark.parametrize("kind", ["json", "jsonl"])
def test_reads_ocr_responses_from_json(spark, data_dir, tmp_path, kind):
    first, *others = pq.read_table(f"{data_dir}/ocr_responses.parquet").to_pylist()
    json_files = {
        "one.json": json.dumps(first, indent=2),
        "others.json": json.dumps(others, indent=2),
    }
    write_files(
        tmp_path,
        (
            json_files
            if kind == "json"
            else {"all.jsonl": "\n".join(map(json.dumps, [first, *others]))}
        ),
    )
    assert_right(
        "flatten_ocr",
        Tables(data_dir),
        scans.flatten_ocr(
            spark, "", settings_with_inputs(ocr_responses=(tmp_path, kind))
        ),
    )


def test_name_mapping_export_import_round_trip(spark, data_dir, monkeypatch):
    monkeypatch.setattr(intake, "_ENTRIES_PER_FILE", 50)
    folder = intake.export_name_mapping(spark, data_dir).first().folder
    assert len(spark.read.text(folder).inputFiles()) > 1
    imported_df = intake.import_name_mapping(
        spark, "", settings_with_inputs(name_mappings=(folder, "json"))
    )
    assert_right("import_name_mapping", Tables(data_dir), imported_df)


def test_builds_image_catalog_from_folder(spark, tmp_path):
    folder = write_files(
        tmp_path / "my images",
        {"a.png": "12345", "a.bak": "1", "gate 2/pesée 100%+.jpg": "12"},
    )
    catalog_df = intake.image_catalog(
        spark, "", settings_with_inputs(image_objects=(folder, "files"))
    )
    assert sorted(
        catalog_df.select(
            "file_name", "size_bytes", "is_supported", "n_same_stem"
        ).collect()
    ) == [
        ("a.bak", 1, False, 2),
        ("a.png", 5, True, 2),
        ("gate 2/pesée 100%+.jpg", 2, True, 1),
    ]


def test_image_catalog_includes_empty_and_hidden_files(spark, tmp_path):
    sizes = {"a.png": 1, "zero.png": 0, "_DSC1.jpg": 2, ".png": 3, "_in/.deep/b.png": 4}
    folder = write_files(tmp_path, {name: "x" * size for name, size in sizes.items()})
    catalog_df = intake.image_catalog(
        spark, "", settings_with_inputs(image_objects=(folder, "files"))
    )
    assert dict(catalog_df.select("file_name", "size_bytes").collect()) == sizes


@pytest.mark.parametrize("kind", ["json", "jsonl"])
def test_corrupt_response_is_quarantined(spark, tmp_path, settings, stored, kind):
    valid_json = json.dumps(
        {"content_id": 1, "pages": [{"form_fields": [form_field("Date", "today")]}]}
    )
    folder = write_files(
        tmp_path / "responses", {"good.json": valid_json, "cut.json": valid_json[:-9]}
    )
    settings = replace(
        settings, inputs=settings_with_inputs(ocr_responses=(folder, kind)).inputs
    )
    assert [
        row.field_name for row in scans.flatten_ocr(spark, "", settings).collect()
    ] == ["Date"]
    assert [
        row.record for row in stored(quarantine_of(CORRUPT_JSON_RECORDS)).collect()
    ] == [valid_json[:-9]]


def test_reads_upload_events_from_inbox_folder(spark, tmp_path):
    inbox = write_files(tmp_path / "inbox", {"a.png": "1", "b.jpg.zip": "2"})
    responses_df = intake.receive_images(
        spark,
        write_tables(tmp_path / "data"),
        settings_with_inputs(upload_events=(inbox, "files")),
    )
    messages = dict(responses_df.select("file_name", "message").collect())
    assert messages == {
        "a.png": "Ok",
        "b.jpg.zip": "File format jpg.zip is not supported",
    }


def test_loads_tickets_from_results_folder(spark, tmp_path):
    results_dir = write_files(
        tmp_path / "results",
        {"gate%2Fa+b.json": VALID_RESULT, "cut.json": VALID_RESULT[:-1]},
    )
    images_dir = write_files(tmp_path / "images", {"gate/a+b.png": "1", "cut.png": "2"})
    settings = settings_with_inputs(
        result_files=(results_dir, "files"), image_objects=(images_dir, "files")
    )
    tickets_df = ticketing.load_tickets(spark, "", settings)
    assert tickets_df.select("doc_id", "image_url").collect() == [
        ("gate/a+b", "ticket-images/gate/a+b.png")
    ]


def test_reads_reference_weights_from_csv(spark, tmp_path):
    write_files(
        tmp_path, {"w.csv": "Truck,Weight\r\nA,100.000\r\nB,\r\nC,heavy\r\nD,300\r\n"}
    )
    write_files(tmp_path, {"other.csv": "Mass\n1\n"})
    fit_df = weight_study.weight_normal_fit(
        spark, "", settings_with_inputs(reference_weights=(tmp_path / "w.csv", "csv"))
    )
    assert fit_df.first()[:3] == (2, 200.0, 100.0)
    with pytest.raises(SettingsError, match="Weight"):
        weight_study.weight_normal_fit(
            spark,
            "",
            settings_with_inputs(reference_weights=(tmp_path / "other.csv", "csv")),
        )


def test_reads_hand_labels_from_csv(spark, tmp_path):
    csv_text = ',Field Name,Field Value,Actual Field Name\n0,Total Weight:,"1,\n""2""",Total Weight\n'
    write_files(
        tmp_path,
        {"sheet.csv": csv_text + "1,Total Wejght,3,Total Weight\n2,small print,4,\n"},
    )
    settings = settings_with_inputs(labelled_fields=(tmp_path / "sheet.csv", "csv"))
    rates = dict(
        noise_model.fit_noise_rates(spark, "", settings)
        .select("operation", "rate_per_char")
        .collect()
    )
    assert rates == {"ins": 1 / 25, "del": 0, "rep": 1 / 25}
    assert (
        noise_model.match_accuracy(spark, "", settings)
        .where("field = 'total weight'")
        .first()
        .n_present
        == 1
    )


@pytest.mark.parametrize("kind", ["json", "jsonl"])
def test_reads_hidden_responses_but_skips_temporary_and_checksum_files(
    spark, tmp_path, settings, stored, kind
):
    def make_response(content_id):
        return json.dumps(
            {
                "content_id": content_id,
                "pages": [{"form_fields": [form_field("Date", "today")]}],
            }
        )

    names = ["a.json", "_DSC1.json", ".b.json", "_temporary/0/a.json"]
    folder = write_files(
        tmp_path / "in",
        {name: make_response(n) for n, name in enumerate(names)}
        | {".a.json.crc": "crc"},
    )
    (folder / "packed.json.gz").write_bytes(gzip.compress(make_response(9).encode()))
    settings = replace(
        settings, inputs=settings_with_inputs(ocr_responses=(folder, kind)).inputs
    )
    assert sorted(
        row.content_id for row in scans.flatten_ocr(spark, "", settings).collect()
    ) == [0, 1, 2, 9]
    assert stored(quarantine_of(CORRUPT_JSON_RECORDS)).isEmpty()


def test_large_hidden_csv_is_split_without_dropping_or_duplicating_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "PIECE_BYTES", 500)
    write_files(
        tmp_path,
        {"_w.csv": "\ufeffWeight,Truck\n" + "".join(f"{n},é\n" for n in range(1001))},
    )
    fit_df = weight_study.weight_normal_fit(
        spark, "", settings_with_inputs(reference_weights=(tmp_path, "csv"))
    )
    assert fit_df.first()[:2] == (1001, 500.0)


@pytest.mark.parametrize("pattern", ["IMG_{:04d}.jpg", "gate {0:x}/IMG_{0}.jpg"])
def test_listing_is_partitioned_by_prefix_even_in_flat_folder(
    spark, tmp_path, monkeypatch, pattern
):
    monkeypatch.setattr(object_store, "SAMPLED_NAMES", 1000)
    names = [*map(pattern.format, range(1500)), "gate", "gate 1/a/b", "é📎"]
    folder = object_store.Folder(
        f"file:{write_files(tmp_path, dict.fromkeys(names, ''))}"
    )
    partitions = [
        [entry.path for entry in folder.walk(prefixes)] for prefixes in folder.split(8)
    ]
    assert (
        sorted(sum(partitions, [])) == sorted(names)
        and max(map(len, partitions)) < len(names) / 2
    )
    assert sorted(
        row.path for row in folders.list_entries(spark, str(tmp_path)).collect()
    ) == sorted(names)
