"""Compare job output with the equivalent SQL statements run in DuckDB."""

import duckdb
import pytest

from docketry.cli import JOBS
from docketry.plans.sql import get_sql_statements
from docketry.schemas import INPUT_TABLES
from tests.comparing import collect_rows
from tests.tables import sample_folder


@pytest.mark.parametrize("job", sorted(get_sql_statements()))
def test_job_matches_reference_sql(spark, job):
    data_dir = sample_folder("sf0.01")
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.execute(get_sql_statements()[job])
    actual_df = JOBS[job](spark, str(data_dir))
    assert actual_df.columns == [column[0] for column in expected.description]
    assert sorted(collect_rows(actual_df), key=repr) == sorted(
        expected.fetchall(), key=repr
    )
