"""Tests that partitioned writes spread data across tasks, even for tables with few, wide rows. All data is synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from docketry.sinks import ranges
from docketry.streaming import documents
from tests.measuring import rows_shuffled
from tests.odd_rows import WEIGHT_FIELDS, at
from tests.tables import write_tables

N_RESPONSES = 1200


@pytest.fixture(scope="module")
def long_responses(tmp_path_factory):
    """Write input tables with 120 MB of OCR responses, only one of which is requested."""

    def make_form_field(name, value):
        parts = {"field_name": name, "field_value": value}
        return {
            key: {"text_anchor": {"content": text}, "confidence": 1.0}
            for key, text in parts.items()
        }

    pages = [
        {
            "form_fields": [
                make_form_field("Total Weight", "1200.123"),
                make_form_field("Terms", "x" * 100_000),
            ]
        }
    ]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        ocr_responses=[(content_id, pages) for content_id in range(N_RESPONSES)],
        image_objects=[("a.jpg", 7, 1, at(0))],
        task_requests=[(1, "ocr", "b", "a.jpg", WEIGHT_FIELDS, at(0))],
        upload_events=[(1, "in", "b.jpg", 7, 1, at(0))],
    )


def test_stream_uploads_to_tickets_indexes_long_responses_across_tasks(
    spark, long_responses, settings
):
    with rows_shuffled(spark) as rows_per_task:
        report_df = documents.stream_uploads_to_tickets(
            spark, long_responses, replace(settings, backlog_batches=1)
        )
    assert report_df.select("file_name", "status", "value").collect() == [
        ("b.jpg", "loaded", "1200.123")
    ]
    assert (
        len(
            list(
                Path(settings.output_dir, "indexes/ocr_responses").rglob("range_end=*")
            )
        )
        >= 3
    )
    assert max(rows_per_task) < N_RESPONSES / 2


@pytest.mark.parametrize(
    "content", ["text", "map('a', text)", "array(struct(binary(text) AS bytes), NULL)"]
)
def test_range_boundaries_account_for_row_size(spark, content):
    text_df = spark.range(50_000).selectExpr(
        "id", "IF(id < 2000, repeat('x', 100000), NULL) AS text"
    )
    df = text_df.selectExpr("id", f"{content} AS content")
    boundaries = ranges.compute_range_boundaries(df, "id")
    assert (
        4
        <= sum(boundary < ranges._encode_position(2000) for boundary in boundaries)
        <= len(boundaries)
        <= 8
    )
    assert (
        ranges.compute_range_boundaries(df.where("id >= 2000"), "id")
        == ranges.compute_range_boundaries(df.where("false"), "id")
        == []
    )


def test_each_range_partition_is_written_by_separate_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 1000)
    df = spark.range(20_000)
    path = str(tmp_path / "ids")
    boundaries = ranges.compute_range_boundaries(df, "id")
    with rows_shuffled(spark) as rows_per_task:
        ranges.range_partitioned_writer(df, "id", boundaries).parquet(path)
    partition_sizes = sorted(
        size
        for _, size in spark.read.parquet(path).groupBy("range_start").count().collect()
    )
    assert sorted(filter(None, rows_per_task)) == partition_sizes
    assert (
        sum(partition_sizes) == 20_000
        and len(partition_sizes) == len(boundaries) + 1 > 10
    )


def test_stream_process_images_indexes_long_responses_across_tasks(
    spark, long_responses, settings
):
    with rows_shuffled(spark) as rows_per_task:
        fields_df = documents.stream_process_images(
            spark, long_responses, replace(settings, backlog_batches=1)
        )
    lengths = fields_df.selectExpr("doc_id", "row_idx", "length(field_value)").collect()
    assert sorted(lengths) == [("a", 0, 8), ("a", 1, 100_000)]
    assert (
        len(
            list(
                Path(settings.output_dir, "indexes/ocr_responses").rglob("range_end=*")
            )
        )
        >= 3
    )
    assert max(rows_per_task) < N_RESPONSES / 2
