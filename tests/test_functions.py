"""Test column functions against worked examples and Python reference implementations."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docketry.functions.edits import count_edits, edit_counts, trace_edits
from docketry.functions.probability import from_log, log_factorial, noise_log_likelihood
from docketry.functions.text import (
    first_number,
    has_expected_decimals,
    parse_number,
    format_probability,
    normalize_whitespace,
)
from docketry.settings import NoiseRates
from tests.brute_force.basics import edits

TEXTS = st.text("ab 📎", max_size=40)


def evaluate(spark, column, values):
    """Evaluate a column expression for each input value, supplied as column ``x``."""
    return [
        row[0]
        for row in spark.createDataFrame(pa.table({"x": list(values)}))
        .select(column)
        .collect()
    ]


def counted(pairs):
    observed, target = (
        pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1)
    )
    return [
        tuple(counts.values()) for counts in count_edits(observed, target).to_pylist()
    ]


def test_edit_counts_and_likelihoods_for_total_weight_variants(spark):
    examples = {
        "total weight": ((0, 0, 0), 0.1286870797),
        "total weight:": ((1, 0, 0), 0.1048668233),
        "otal weight": ((1, 0, 0), 0.1048668233),
        "total weigh": ((0, 1, 0), 0.0811867933),
        "total wejght": ((0, 0, 1), 0.0778027118),
        ", total weight:": ((1, 2, 0), 0.0208693538),
        "weight": ((6, 0, 0), 5.2338521369e-05),
        "": ((12, 0, 0), 2.3037533583e-11),
    }
    counts = edit_counts("x", F.lit("total weight"))
    actual = evaluate(
        spark,
        F.struct(counts, from_log(noise_log_likelihood(counts, NoiseRates()))),
        examples,
    )
    assert actual == [
        (expected_counts, pytest.approx(likelihood, rel=1e-8, abs=0))
        for expected_counts, likelihood in examples.values()
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=12))
def test_edit_counts_match_reference_implementation(pairs):
    assert counted(pairs) == [edits(*pair) for pair in pairs]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=12))
def test_edit_trace_reconstructs_both_strings_and_matches_counts(pairs):
    traces = trace_edits(
        *(pa.array([pair[side] for pair in pairs], pa.string()) for side in (0, 1))
    ).to_pylist()
    for pair, steps in zip(pairs, traces, strict=True):
        observed, target, counts = "", "", [0, 0, 0]
        for true_char, observed_char in (step.values() for step in steps):
            observed = observed + observed_char
            target = target + true_char
            edit_type = (
                2
                if true_char and observed_char
                else int(bool(true_char) == bool(observed and target))
            )
            counts[edit_type] += true_char != observed_char
        assert (observed, target) == pair and tuple(counts) == edits(*pair)


@pytest.mark.parametrize("length", [14, 15, 16, 510, 511, 512, 20_000])
def test_edit_counts_do_not_overflow(length):
    pairs = [
        ("x" * length, "ab"),
        ("ab", "x" * length),
        ("x" * length, ""),
        ("", "x" * length),
    ]
    assert counted(pairs) == [edits(*pair) for pair in pairs]


def test_log_factorial(spark):
    counts = [*range(40), 170, 171, 600, 20_000]
    actual = evaluate(spark, log_factorial(F.col("x").cast("int")), counts)
    assert actual == pytest.approx(
        [math.lgamma(count + 1) for count in counts], rel=1e-13
    )


def test_edit_with_zero_noise_rate_has_zero_likelihood(spark):
    likelihood = from_log(
        noise_log_likelihood(edit_counts("x", F.lit("ab")), NoiseRates(1.0, 0.0, 0.0))
    )
    assert evaluate(spark, likelihood, ["ab", "ab:", "a"]) == pytest.approx(
        [math.exp(-1), math.exp(-1), 0]
    )


def test_extracts_and_parses_numbers_from_text(spark):
    examples = {
        ": 12345.534kgs": ("12345.534", 12345.534, True),
        "-1,2 5.kg": ("125.", 125.0, True),
        "1.234,56": ("1.23456", 1.23456, False),
        "14/03/2025": ("14", 14.0, True),
        "0042.10": ("0042.10", 42.1, False),
        "m³ ٤２.𝟓": ("٤２.𝟓", 42.5, False),
        "9" * 400: ("9" * 400, math.inf, True),
        "total.weight": (None, None, None),
    }
    number = first_number("x")
    result_col = F.struct(number, parse_number(number), has_expected_decimals(number))
    assert evaluate(spark, result_col, examples) == list(examples.values())


def test_format_probability_matches_python_repr(spark):
    values = [
        0.0,
        1.0,
        0.5,
        0.001,
        0.00099,
        0.0005,
        0.0001,
        9.9e-05,
        5e-05,
        1.25e-10,
        1e-40,
        1e-300,
    ]
    assert evaluate(spark, format_probability(F.col("x")), values) == list(
        map(repr, values)
    )


def test_normalize_whitespace_trims_and_replaces_only_line_feeds(spark):
    texts = ["　  a\r\nb  c\n\t", " \n ", "", "​x"]
    assert evaluate(spark, normalize_whitespace(F.col("x")), texts) == [
        "a\r b  c",
        "",
        "",
        "​x",
    ]
