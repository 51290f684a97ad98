"""Extractors parse and validate a value from matched text. Users can register custom extractors and checks by name.

A plugin is a module that defines ``register(extractors)`` and is listed in the ``plugins`` setting::

    def register(extractors):
        extractors.add("ticketNumber", lambda text: F.regexp_substr(text, F.lit("[0-9]{7}")))
        extractors.add_check("ticketNumber", "seriesCheck", lambda value, text: value.startswith("0"))
"""

import importlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.replies import (
    DECIMAL_PLACE_CHECK,
    EXTREME_VALUE_CHECK,
    TIMEOUT_ERROR,
    VALUE_ERROR,
    timeout_description,
)
from docketry.functions.text import first_number, has_expected_decimals, parse_number
from docketry.operators.relational import evaluate_once
from docketry.operators.weights import PassBand
from docketry.settings import WEIGHT_EXTRACTOR, SettingsError, require

ValueFinder = Callable[[Column], Column]
Check = Callable[[Column, Column], Column]


@dataclass
class _Extractor:
    find_value: ValueFinder
    failure: str
    checks: dict[str, Check] = field(default_factory=dict)


class Extractors:
    """Registry of extractors that run inside the job: the built-in weight extractor and any added by plugins."""

    def __init__(self, band: PassBand, plugins: Iterable[str] = ()):
        self._by_name: dict[str, _Extractor] = {}
        self.add(
            WEIGHT_EXTRACTOR,
            first_number,
            failure="Matched field value does not contain number",
        )
        self.add_check(
            WEIGHT_EXTRACTOR,
            EXTREME_VALUE_CHECK,
            lambda value, _: band.admits(parse_number(value)),
        )
        self.add_check(
            WEIGHT_EXTRACTOR,
            DECIMAL_PLACE_CHECK,
            lambda value, _: has_expected_decimals(value),
        )
        for plugin in dict.fromkeys(plugins):
            load_plugin(plugin)(self)

    @property
    def names(self) -> list[str]:
        return list(self._by_name)

    def add(
        self,
        name: str,
        find_value: ValueFinder,
        failure: str = "Matched field value is not readable",
    ) -> None:
        """Register an extractor. If ``find_value(text)`` returns null, the reply fails with the message ``failure``."""
        require(
            name not in self._by_name, f"the extractor {name!r} is already registered"
        )
        self._by_name[name] = _Extractor(find_value, failure)

    def add_check(self, extractor: str, name: str, check: Check) -> None:
        """Register a plausibility ``check(value, text)``. False or null flags the value without failing the reply."""
        require(
            extractor in self._by_name,
            f"there is no extractor {extractor!r} to add the check {name!r} to",
        )
        require(
            name not in self._by_name[extractor].checks,
            f"{extractor!r} already has the check {name!r}",
        )
        self._by_name[extractor].checks[name] = check

    def reply(self, calls: DataFrame, timeout_seconds: float) -> DataFrame:
        """Add the reply columns to rows with an ``extractor`` and a ``value_string``, in one pass for all extractors.

        Rows that reference an unregistered extractor get a timeout error, since it would never respond.
        """
        text = F.col("value_string")
        value = F.col("value")
        value_exprs = []
        check_exprs = []
        failure_exprs = []
        for name, extractor in self._by_name.items():
            is_selected = F.col("extractor") == name
            masked_text, masked_value = F.when(is_selected, text), F.when(
                is_selected, value
            )
            results = [
                F.coalesce(check(masked_value, masked_text), F.lit(False))
                for check in extractor.checks.values()
            ]
            results_by_name = F.map_from_arrays(
                F.lit(list(extractor.checks)), F.array(*results)
            )

            value_exprs.append(
                F.when(
                    is_selected & (text != ""),
                    extractor.find_value(masked_text).cast("string"),
                )
            )
            check_exprs.append(
                F.when(
                    F.isnotnull(masked_value),
                    results_by_name.cast("map<string, boolean>"),
                )
            )
            failure_exprs.append(F.when(is_selected, extractor.failure))

        error_type = F.when(F.col("extractor").isin(self.names), VALUE_ERROR).otherwise(
            TIMEOUT_ERROR
        )
        description = F.coalesce(*failure_exprs, timeout_description(timeout_seconds))
        return calls.withColumn(
            "value", evaluate_once(F.coalesce(*value_exprs))
        ).withColumns(
            {
                "success": F.isnotnull(value),
                "error_type": F.when(F.isnull(value), error_type),
                "error_description": F.when(F.isnull(value), description),
                "checks": F.coalesce(*check_exprs),
            }
        )


def make_python_value_finder(find_value: Callable[[str], str | None]) -> ValueFinder:
    """Wrap a Python function in a pandas UDF when column functions are not enough. It is never called with null."""

    @F.pandas_udf("string")
    def find_value_udf(texts: pd.Series) -> pd.Series:
        return texts.map(find_value, na_action="ignore")

    return find_value_udf


def load_plugin(name: str) -> Callable[[Extractors], None]:
    try:
        return importlib.import_module(name).register
    except (ImportError, AttributeError) as error:
        raise SettingsError(f"the plugin {name!r} cannot be loaded: {error}") from error
