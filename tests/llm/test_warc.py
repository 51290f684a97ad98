"""WARC read and write tests. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from docketry.llm import queries, warc
from docketry.llm.warc_records import format_record
from docketry.operators.relational import create_small_dataframe
from docketry.settings import SettingsError
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, sample_rows, untidy


def record(page_id, payload):
    return format_record(
        f"<urn:page:{page_id}>", None, "2025-03-01T00:00:00Z", payload, None
    )


def pages(spark, rows):
    return create_small_dataframe(spark, rows, "page_id long, url string, html string")


def read(spark, archive_dir, split_bytes):
    records_df = warc.read_archives(
        warc.list_archives(spark, str(archive_dir)), split_bytes
    )
    return sorted(
        records_df.select("path", "offset", "record_type", "payload").collect()
    )


def test_round_trip_matches_reference_sql(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS,
        "é" * 50,
        "x" * 99,
        random_text(1, 400_000),
        record(0, b"quoted").decode(),
    ] * 2 + ["y" * 100] * 300
    rows = sample_rows("pages") + [
        {"page_id": -i, "url": "a\r\n\r\nb", "html": h} for i, h in enumerate(htmls, 1)
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "pages.parquet")
    connection = duckdb.connect()
    connection.register("pages", pa.Table.from_pylist(rows))
    expected = connection.execute(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)).collect(), expected)


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_ignores_records_embedded_in_payloads_regardless_of_split_boundaries(
    spark, tmp_path, name
):
    def maybe_gzip(content):
        return (
            gzip.compress(content, compresslevel=0) if name.endswith(".gz") else content
        )

    rng = random.Random(1)
    embedded = maybe_gzip(record(-1, b"quoted"))
    # Without its terminator, an uncompressed embedded record ends with the outer one, so it links into the real record chain.
    false_starts = [
        embedded * 9,
        embedded[:-4],
        b"WARC/1.1\r\n" * 50,
        b"\x1f\x8b\x08" * 50,
        b"",
        maybe_gzip(record(-2, embedded)),
    ]
    payloads = [
        rng.randbytes(rng.randrange(99)) + false_start
        for false_start in false_starts * 3
    ]
    contents = [
        maybe_gzip(record(page_id, payload)) for page_id, payload in enumerate(payloads)
    ]
    (tmp_path / name).write_bytes(b"".join(contents))
    for split_bytes in (len(contents[0]) // 3, 1 << 20):
        assert [row.payload for row in read(spark, tmp_path, split_bytes)] == payloads


def test_reports_corruption_at_first_invalid_record_offset(spark, tmp_path):
    valid = record(1, b"x" * 300)
    files = {
        "cut.warc": valid * 2 + valid[:-9],
        "empty.warc": b"",
        "gap.warc": valid + b"??" + valid,
        "no start.warc.gz": b"?" + gzip.compress(valid),
        "whole.warc.gz": gzip.compress(valid * 2),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert [
        (Path(row.path).name, row.offset, row.record_type)
        for row in read(spark, tmp_path, len(valid))
    ] == [
        *[
            ("cut.warc", 0, "response"),
            ("cut.warc", len(valid), "response"),
            ("cut.warc", 2 * len(valid), "damaged"),
        ],
        *[
            ("gap.warc", 0, "response"),
            ("gap.warc", len(valid), "damaged"),
            ("no start.warc.gz", 0, "damaged"),
        ],
        *[("whole.warc.gz", 0, "response")] * 2,
    ]


def test_writes_each_page_once_from_dirty_input(spark, tmp_path):
    pages_df = pages(
        spark, [(2, "http://example.org/é", "p" * 100), (1, None, "p" * 100)]
    )
    archives = warc.write_archives(
        untidy(pages_df, "page_id", "html"),
        str(tmp_path / "my archives"),
        compressed=False,
    )
    actual_df = warc.read_archives(archives.union(archives)).select(
        "record_id", "refers_to", "url", "payload"
    )
    assert sorted(actual_df.collect()) == [
        ("<urn:page:1>", None, "about:blank", b"p" * 100),
        ("<urn:page:2>", "<urn:page:1>", "http://example.org/%C3%A9", None),
    ]
    with pytest.raises(SettingsError, match="exists already"):
        warc.write_archives(pages_df, str(tmp_path / "my archives"))


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert (
        warc.read_archives(
            warc.write_archives(pages(spark, []), str(tmp_path / "none"))
        ).collect()
        == []
    )


def test_hidden_archives_are_listed(spark, tmp_path):
    for page_id, name in enumerate([".b.warc", "_x.warc", "a.warc", "a.warc.txt"]):
        (tmp_path / name).write_bytes(record(page_id, b"%d" % page_id))
    assert [row.payload for row in read(spark, tmp_path, 1 << 20)] == [b"0", b"1", b"2"]


def test_report_matches_sequential_read_of_archives(spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, random_text(1, 90), record(0, b"quoted").decode()] * 2
    pages(
        spark, [(page_id, "u", html) for page_id, html in enumerate(htmls)]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    report = sorted(
        queries.archived_pages(
            spark, str(tmp_path), str(tmp_path / "archives")
        ).collect()
    )

    records = {}
    for path in (tmp_path / "archives").glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while stream.readline():
                header = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(header["Content-Length"]))
                records[header["WARC-Record-ID"]] = (
                    header,
                    block.partition(b"\r\n\r\n")[2],
                )
                assert stream.read(4) == b"\r\n\r\n"
    assert len(records) == len(report) == len(htmls)
    for row, html in zip(report, htmls, strict=True):
        header, payload = records[f"<urn:page:{row.page_id}>"]
        original_id = header.get("WARC-Refers-To")
        payload = records[original_id][1] if original_id else payload
        assert payload == (html or "").encode() and row[1:3] == (
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        )
        assert (header["WARC-Type"], original_id) == (
            row.record_type,
            original_id and f"<urn:page:{row.refers_to}>",
        )
