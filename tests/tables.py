"""Helpers that write directories of Parquet input tables for the tests."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.schemas import INPUT_TABLES


def sample_folder(name="sf0.001"):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


def arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[name].ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir, **rows):
    """Write every input table to `data_dir` and return the path. Tables not given in `rows` are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def write_mixed_tables(data_dir, *extra_datasets):
    """Write the smallest sample tables plus extra rows in random order, so late and duplicate rows cross batch boundaries."""
    for name in INPUT_TABLES:
        extra_tables = [arrow_table(name, rows[name]) for rows in extra_datasets]
        table = pa.concat_tables(
            [
                pq.read_table(sample_folder() / f"{name}.parquet").cast(
                    extra_tables[0].schema
                ),
                *extra_tables,
            ]
        )
        pq.write_table(
            table.take(random.Random(1).sample(range(len(table)), len(table))),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)
