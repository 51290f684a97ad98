"""Compare every job with its pure Python reference implementation."""

import pytest

from docketry.cli import JOBS
from tests.brute_force import CONDITIONS, EXPECTED, Tables, assert_right
from tests.tables import write_tables

CHECKED_JOBS = [*EXPECTED, *CONDITIONS]
HOT_KEY_JOBS = [
    *(
        "process_images",
        "extract_fields_from_csv",
        "uploads_to_tickets",
        "image_catalog",
        "repair_name_collisions",
    ),
    *(
        "near_miss_labels",
        "weight_tail_probability",
        "label_variant_groups",
        "reply_timeout",
        "extractor_latency",
    ),
    *(
        "stream_process_images",
        "stream_extract_fields",
        "stream_load_tickets",
        "stream_reply_timeout",
    ),
    *(
        "receive_images",
        "load_tickets",
        "dispatch_extractors",
        "duplicate_uploads",
        "call_outside_extractors",
    ),
    *("candidate_posteriors", "classify_labels", "result_field_history"),
    *("audit_hand_labels", "discover_ticket_layouts", "detect_weight_drift"),
]


@pytest.fixture(scope="module")
def mixed(data_dir):
    return Tables(data_dir)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return Tables(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("job", CHECKED_JOBS)
def test_regular_and_edge_case_rows(spark, mixed, job):
    assert_right(job, mixed, JOBS[job](spark, mixed.folder))


@pytest.mark.parametrize("job", HOT_KEY_JOBS)
def test_plans_for_large_inputs(spark, mixed, as_if_large, job):
    assert_right(job, mixed, JOBS[job](spark, mixed.folder))


@pytest.mark.parametrize("job", CHECKED_JOBS)
def test_empty_tables(spark, empty, job):
    assert_right(job, empty, JOBS[job](spark, empty.folder))
