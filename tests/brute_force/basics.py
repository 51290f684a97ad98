"""In-memory table loading and business rules shared by the reference implementations."""

import json
import math
from collections import defaultdict, namedtuple
from functools import cache
from itertools import takewhile
from operator import attrgetter

import pyarrow.parquet as pq

RATES = (0.81489784, 0.63088535, 0.60458837)

EXPECTED = {}
CONDITIONS = {}


def expected(function):
    EXPECTED[function.__name__] = cache(function)
    return EXPECTED[function.__name__]


def conditions(function):
    CONDITIONS[function.__name__] = function
    return function


class Tables:
    """Lazily load each Parquet table in a folder as a list of named tuples, deduplicating redelivered rows."""

    def __init__(self, folder):
        self.folder = folder

    def __getattr__(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        rows = [row_type(**row) for row in table.to_pylist()]
        if name != "reference_weights":
            rows = list(
                {row[: 2 if name == "ocr_fields" else 1]: row for row in rows}.values()
            )
        setattr(self, name, rows)
        return rows


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[attrgetter(key)(row) if isinstance(key, str) else key(row)].append(row)
    return groups


def newest(messages):
    """Return the latest message, breaking ties by id. Every message table has its id first and its timestamp last."""
    return max(messages, key=lambda message: (message[-1], message[0]))


def stem(name):
    return name.partition(".")[0]


def extension(name):
    return name.partition(".")[2] if "." in name else name


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def typed(value, expected_type):
    return value if isinstance(value, expected_type) else None


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return typed(json.loads(text or "", parse_constant=reject_constant), dict)
    except ValueError:
        return None


@cache
def edits(observed, target):
    """Return (insertions, deletions, replacements), computing the edit distance matrix row by row."""
    row = [(j, 0, 0) for j in range(len(target) + 1)]
    for i, observed_char in enumerate(observed, 1):
        prev_row, row = row, [(0, i, 0)]
        for j, target_char in enumerate(target):
            predecessors = (prev_row[j + 1], row[j], prev_row[j])
            candidates = [
                tuple(n + (k == op) for k, n in enumerate(cell))
                for op, cell in enumerate(predecessors)
            ]
            row.append(
                prev_row[j]
                if observed_char == target_char
                else min(candidates, key=sum)
            )
    return row[-1]


def log_poisson(count, mean):
    if mean == 0:
        return 0.0 if count == 0 else -math.inf
    return count * math.log(mean) - mean - math.lgamma(count + 1)


def likelihood(label, field, means=RATES):
    value = math.exp(sum(map(log_poisson, edits(label.lower(), field), means)))
    return value if value >= 1e-300 else 0.0


def extract_number(text):
    cleaned = "".join(character for character in text or "" if character not in ", ")
    start = next(
        (i for i, character in enumerate(cleaned) if character.isdecimal()), None
    )
    if start is None:
        return None
    integer_part = "".join(takewhile(str.isdecimal, cleaned[start:]))
    rest = cleaned[start + len(integer_part) :]
    return (
        integer_part + "." + "".join(takewhile(str.isdecimal, rest[1:]))
        if rest.startswith(".")
        else integer_part
    )


def passes_decimal_check(value):
    return len(value.partition(".")[2]) in (0, 3)


@cache
def finite_weights(tables):
    return sorted(
        weight
        for (weight,) in tables.reference_weights
        if weight is not None and math.isfinite(weight)
    )


def count_tail_weights(tables, value):
    weights = finite_weights(tables)
    number = float(value)
    return sum(weight <= number for weight in weights), sum(
        weight >= number for weight in weights
    )


def passes_extreme_value_check(tables, value):
    return (
        not finite_weights(tables)
        or min(count_tail_weights(tables, value)) / len(finite_weights(tables)) >= 0.05
    )


def expected_weight_reply(tables, text):
    """Return the expected reply as (success, error_type, value, extreme_value_check, decimal_place_check)."""
    value = extract_number(text)
    if value is None:
        return False, "field value", None, None, None
    return (
        True,
        None,
        value,
        passes_extreme_value_check(tables, value),
        passes_decimal_check(value),
    )


def reply_json(reply, description="Matched field value does not contain number"):
    success, error_type, value, extreme_value_check, decimal_place_check = reply
    if success:
        checks = {
            "extremeValueCheck": extreme_value_check,
            "decimalPlaceCheck": decimal_place_check,
        }
        return {"success": True, "error": None, "value": value, "checks": checks}
    return {
        "success": False,
        "error": {"type": error_type, "description": description},
        "value": None,
        "checks": None,
    }
