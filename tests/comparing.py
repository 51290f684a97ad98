"""Helpers for comparing job output with expected rows."""

import json
import math
import re
from datetime import UTC, datetime
from itertools import takewhile


class PredicateMatcher:
    """Matcher that compares equal to any string satisfying a predicate."""

    def __init__(self, predicate, description):
        self.test = predicate
        self.description = description

    def __eq__(self, other):
        return isinstance(other, str) and bool(self.test(other))

    def __repr__(self):
        return f"<{self.description}>"


def json_matcher(value):
    return PredicateMatcher(lambda text: json.loads(text) == value, value)


def numeric_suffix_matcher(prefix, number):
    number_pattern = r"[1-9](\.\d+)?e-\d{2,3}" if 0 < number < 0.0001 else r"[01]\.\d+"

    def matches(text):
        match = re.fullmatch(f"{re.escape(prefix)}({number_pattern})", text)
        return match and math.isclose(float(match[1]), number)

    return PredicateMatcher(matches, f"{prefix}{number}")


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, converting timestamps to UTC."""
    rows = (row.values() for row in df.toArrow().to_pylist())
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in rows
    ]


def _values_equal(actual, wanted):
    if isinstance(wanted, float) and isinstance(actual, float):
        return math.isclose(actual, wanted, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return wanted == actual and isinstance(actual, bool) == isinstance(wanted, bool)


def assert_same_rows(actual, wanted):
    """Assert that rows are equal in any order, comparing floats with a relative tolerance of 1e-9.

    Rows are aligned by sorting on the leading columns that contain no matchers.
    """
    n_keys = min(
        (
            len(list(takewhile(lambda v: not isinstance(v, PredicateMatcher), row)))
            for row in wanted
        ),
        default=1,
    )

    def sort_key(row):
        return [str(value) for value in row[:n_keys]]

    for got, want in zip(
        sorted(actual, key=sort_key), sorted(wanted, key=sort_key), strict=False
    ):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"\ngot    {got}\nwanted {want}"
    assert len(actual) == len(wanted)
