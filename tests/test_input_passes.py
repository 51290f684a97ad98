"""Test how often jobs scan their message tables, which may be directories that are expensive to list and read."""

import pyarrow.parquet as pq
import pytest

from docketry.cli import JOBS
from tests.brute_force import Tables, assert_right
from tests.measuring import rows_read


@pytest.mark.parametrize(
    ("job", "table", "n_passes"),
    [
        ("extract_fields_from_csv", "task_requests", 1),
        ("load_tickets", "result_files", 2),
    ],
)
def test_hot_key_detection_needs_no_extra_scan(spark, data_dir, job, table, n_passes):
    with rows_read(spark) as rows_read_from:
        assert_right(job, Tables(data_dir), JOBS[job](spark, data_dir))
    n_rows = pq.read_metadata(f"{data_dir}/{table}.parquet").num_rows
    assert 0 < rows_read_from(f"{table}.parquet") <= n_passes * n_rows
