"""The ``deliveryDate`` extractor: extracts the first DD/MM/YYYY match and checks that it is a valid calendar date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.extractors import Extractors

_DATE_PATTERN = "([0-9]{2})/([0-9]{2})/([0-9]{4})"


def find_date(text: Column) -> Column:
    return F.regexp_substr(text, F.lit(_DATE_PATTERN))


def is_real_date(value: Column, text: Column) -> Column:
    return (
        F.year(F.regexp_replace(value, _DATE_PATTERN, "$3-$2-$1").try_cast("date")) >= 1
    )


def register(extractors: Extractors) -> None:
    extractors.add(
        "deliveryDate", find_date, failure="Matched field value does not contain date"
    )
    extractors.add_check("deliveryDate", "calendarCheck", is_real_date)
