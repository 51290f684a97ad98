"""Indexes let a small batch scan only a small part of each large table. Names and rows are synthetic."""

import json
import random
import uuid
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from docketry.indexes.mirrors import SortedInput
from docketry.operators.relational import KeyStats, create_small_dataframe
from docketry.plans import field_matching
from docketry.run import Run
from docketry.schemas import IMAGE_OBJECTS, Table, columns
from docketry.sinks import ranges
from docketry.sinks.ranges import KeySpan
from docketry.streaming import documents
from tests.brute_force import Tables, assert_right
from tests.measuring import rows_read
from tests.odd_rows import VALID_RESULT, WEIGHT_FIELDS, at
from tests.tables import arrow_table, write_tables


@pytest.fixture(autouse=True)
def small_pages(monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_PAGE", 100)
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 1000)


def deterministic_uuid(seed):
    return str(uuid.uuid5(uuid.NAMESPACE_OID, str(seed)))


RANDOM = random.Random(1)
EDGE_CASE_KEYS = {
    "string": [
        "".join(RANDOM.choices(["a", "/", "%", "퟿", "\U0010ffff", "x" * 70], k=n % 8))
        for n in range(9000)
    ],
    "bigint": [
        -(2**63),
        2**63 - 1,
        *(
            RANDOM.randrange(-(2**63), 2**63) >> RANDOM.randrange(60)
            for _ in range(4000)
        ),
    ],
}


@pytest.mark.parametrize("kind", EDGE_CASE_KEYS)
def test_lookup_finds_all_keys_across_partitioned_and_unpartitioned_writes(
    spark, settings, kind
):
    table = Table(
        "keys", columns(name=kind, version="int"), key=("name",), sorted_by="name"
    )
    stored_table = Run(spark, "", settings, reads=[]).stored(table)
    keys = sorted(set(EDGE_CASE_KEYS[kind]))
    for version, step in enumerate((1, 2, 30)):
        df = create_small_dataframe(
            spark, [(key, version) for key in keys[::step]], table.ddl
        )
        stored_table.upsert(df, ranged_like=df)
    assert [folder.endswith(".ranges") for folder in stored_table.folders()] == [
        True,
        True,
        False,
    ]

    full_scan = dict(stored_table.read().collect())
    assert full_scan == {
        key: 2 if n % 30 == 0 else 1 - n % 2 for n, key in enumerate(keys)
    }
    for lookup_keys in ([], keys[:1], keys[-1:], keys[700::701], keys[::11]):
        actual = dict(
            stored_table.read([KeySpan(key, key) for key in lookup_keys]).collect()
        )
        assert actual.items() <= full_scan.items() and actual.keys() >= set(lookup_keys)
        assert len(actual) == len(lookup_keys) or len(lookup_keys) > 48
    for prefix in ("", "a%", "퟿", "a\U0010ffff", "x" * 140) if kind == "string" else ():
        actual = dict(stored_table.read([KeySpan.starting_with(prefix)]).collect())
        assert actual.keys() >= {key for key in keys if key.startswith(prefix)}


def operators_above_scans(df, table_name):
    """For each scan of the table, yield the physical plan operators from the scan up to the first sort-merge join."""
    df.collect()
    plan_lines = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
        .splitlines()
    )
    for scan_index in (
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and table_name in line
    ):
        path = []
        for line in reversed(plan_lines[: scan_index + 1]):
            depth = len(line) - len(line.lstrip(" :+-"))
            if not path or (depth < path[-1][0] and "SortMergeJoin" not in path[-1][1]):
                path.append((depth, line))
        yield "\n".join(line for _, line in path)


@pytest.mark.parametrize("most_listed", [1000, 5])
def test_second_match_reuses_ocr_index_without_shuffle(
    spark, data_dir, settings, monkeypatch, most_listed
):
    monkeypatch.setattr("docketry.operators.relational.MAX_LISTED_KEYS", most_listed)
    assert_right(
        "match_fields_approx",
        Tables(data_dir),
        field_matching.match_fields_approx(spark, data_dir, settings),
    )
    with rows_read(spark) as rows_read_from:
        matches_df = field_matching.match_fields(spark, data_dir, settings)
        assert_right("match_fields", Tables(data_dir), matches_df)
    [operators] = operators_above_scans(matches_df, "docketry_ocr_fields")
    assert (
        "Bucketed: true" in operators
        and "SortMergeJoin" in operators
        and "Exchange" not in operators
    )
    assert (
        rows_read_from("ocr_fields.parquet") <= 1 < rows_read_from("indexes/ocr_fields")
    )


def test_bucketed_index_updates_incrementally_and_single_request_reads_few_rows(
    spark, tmp_path, settings
):
    tasks = [(1, "match", "b", "bulk.csv", WEIGHT_FIELDS, at(0))]
    input_dir = write_tables(tmp_path / "data", task_requests=tasks)
    (folder := tmp_path / "rows").mkdir()
    settings = settings.updated({"inputs": {"ocr_fields": {"path": str(folder)}}})

    def write_and_match(file_name, rows):
        pq.write_table(arrow_table("ocr_fields", rows), folder / file_name)
        return (
            field_matching.match_fields(spark, input_dir, settings).first().value_string
        )

    assert (
        write_and_match(
            "a.parquet",
            [(str(n // 20), n % 20, "Total Weight", 1, "1", 1) for n in range(40_000)],
        )
        is None
    )
    with rows_read(spark) as rows_read_from:
        assert (
            write_and_match(
                "b.parquet", [("bulk", 70_000, "Total Weight", 1, "far", 1)]
            )
            == "far"
        )
    assert (
        rows_read_from(str(folder)) < 10
        and 0 < rows_read_from("indexes/ocr_fields") < 1000
    )
    assert (
        write_and_match("b.parquet", [("bulk", -1, "Total Weight", 1, "rewritten", 1)])
        == "rewritten"
    )


def test_image_lookup_reads_few_rows_for_short_ids_and_shared_prefixes(
    spark, tmp_path, settings
):
    names = [
        *(f"IMG_{n:05d}.jpg" for n in range(20_000)),
        "7.png",
        "a.png",
        "a_small.png",
    ]
    doc_ids = ["7", "a", "IMG_12345", "IMG_0001", "z"]
    events = [
        (n, "b", f"{doc_id}.json", VALID_RESULT, at(0))
        for n, doc_id in enumerate(doc_ids)
    ]
    input_dir = write_tables(
        tmp_path / "data",
        image_objects=[(name, 1, 1, at(0)) for name in names],
        result_files=events,
    )
    with rows_read(spark) as rows_read_from:
        tickets = documents.stream_load_tickets(
            spark, input_dir, replace(settings, backlog_batches=1)
        ).collect()
    assert sorted(ticket.doc_id for ticket in tickets) == ["7", "IMG_12345"]
    assert 0 < rows_read_from("indexes/image_objects") < 1000


def test_polling_job_picks_up_new_images(spark, tmp_path, settings):
    (folder := tmp_path / "image_objects.parquet").mkdir()
    images = SortedInput(
        Run(spark, str(tmp_path), replace(settings, poll_seconds=1), [IMAGE_OBJECTS]),
        IMAGE_OBJECTS,
    )
    prefixes = KeyStats.of(
        create_small_dataframe(spark, [("a",)], "doc_id string"), "doc_id"
    )
    for count, name in enumerate(["a.png", "ab.png"], 1):
        pq.write_table(
            arrow_table("image_objects", [(name, 1, 1, at(0))]),
            folder / f"{count}.parquet",
        )
        assert images.under(prefixes).count() == count
