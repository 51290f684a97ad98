"""OCR text normalization and number extraction."""

import unicodedata
from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\p{Nd}+\.?\p{Nd}*"

# Only ideographs, tags and private-use characters lie beyond this code point.
_CODE_POINT_LIMIT = 0x20000

# Weighbridges print weights in kilograms with gram precision.
_DECIMAL_PLACES = 3


def normalize_whitespace(text: Column) -> Column:
    """Trim Unicode whitespace from both ends, then replace each line feed with a space."""
    return F.replace(
        F.btrim(text, F.lit(_matching_characters(str.isspace))), F.lit("\n"), F.lit(" ")
    )


def normalize_label(text: Column | str) -> Column:
    """Remove Unicode punctuation, then trim whitespace. Null becomes an empty string."""
    unpunctuated = F.translate(
        F.coalesce(text, F.lit("")), _matching_characters(_is_punctuation), ""
    )
    return F.btrim(unpunctuated, F.lit(_matching_characters(str.isspace)))


def first_number(text: Column | str) -> Column:
    """Extract the first number after removing commas and spaces, or null if there are no digits.

    The result stays a string because its format is also validated. Signs and exponents are not included.
    """
    return F.regexp_substr(
        F.replace(F.replace(text, F.lit(",")), F.lit(" ")), F.lit(_NUMBER_PATTERN)
    )


def parse_number(number: Column) -> Column:
    """Cast a ``first_number`` result to double (infinity on overflow). Supports decimal digits in any script."""
    is_ascii = F.octet_length(number) == F.length(number)
    digits = _matching_characters(str.isdecimal)
    ascii_digits = "".join(str(unicodedata.decimal(digit)) for digit in digits)
    return (
        F.when(is_ascii, number)
        .otherwise(F.translate(number, digits, ascii_digits))
        .cast("double")
    )


def is_plain_number(text: Column | str) -> Column:
    """Check whether the whole string is ASCII digits, optionally followed by a dot and zero or more digits."""
    return F.regexp_like(text, F.lit(r"\A[0-9]+(\.[0-9]*)?\z"))


def has_expected_decimals(number: Column | str) -> Column:
    """Check whether a number has zero or three decimal places. Any other count suggests a missing or extra digit."""
    dot_position = F.instr(number, ".")
    return (dot_position == 0) | (F.length(number) - dot_position).isin(
        0, _DECIMAL_PLACES
    )


def format_probability(probability: Column) -> Column:
    """Format a number from 0 to 1 for messages: ``0.0``, ``0.0005`` or, below 0.0001, ``5.2e-05``."""
    text = F.regexp_replace(probability.cast("string"), r"\.0E", "E")
    text = F.regexp_replace(text, r"^(\d)\.?(\d*)E-4$", "0.000$1$2")
    return F.translate(F.regexp_replace(text, r"E-(\d)$", "E-0$1"), "E", "e")


def _is_punctuation(character: str) -> bool:
    return unicodedata.category(character).startswith("P")


@cache
def _matching_characters(belongs: Callable[[str], bool]) -> str:
    return "".join(filter(belongs, map(chr, range(_CODE_POINT_LIMIT))))
