"""Brute-force reference implementations of every job, in plain Python.

This package is independent of the library under test. ``EXPECTED`` computes the expected rows for jobs with an exact
result, and ``CONDITIONS`` validates the output of jobs whose results may be approximate.
"""

from pathlib import Path

from tests.brute_force import documents, learning, messages
from tests.brute_force.basics import CONDITIONS, EXPECTED, Tables
from tests.comparing import assert_same_rows, collect_rows

__all__ = [
    "CONDITIONS",
    "EXPECTED",
    "Tables",
    "assert_columns",
    "assert_right",
    "documents",
    "learning",
    "messages",
]

COLUMNS = dict(
    line.split(": ")
    for line in (Path(__file__).parents[1] / "report_columns.txt")
    .read_text()
    .splitlines()
)


def assert_columns(job, df):
    assert ", ".join(map(" ".join, df.dtypes)) == COLUMNS[job]


def assert_right(job, tables, df):
    assert_columns(job, df)
    if job in CONDITIONS:
        CONDITIONS[job](tables, collect_rows(df))
    else:
        assert_same_rows(collect_rows(df), EXPECTED[job](tables))
