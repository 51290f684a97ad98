"""The ``unitCheck`` check: flags a weight unless its text contains "kg" (case-insensitive)."""

from pyspark.sql import Column

from docketry.extractors import Extractors
from docketry.settings import WEIGHT_EXTRACTOR


def names_kilograms(value: Column, text: Column) -> Column:
    return text.rlike("[kK][gG]")


def register(extractors: Extractors) -> None:
    extractors.add_check(WEIGHT_EXTRACTOR, "unitCheck", names_kilograms)
