"""Context for a single job run: validated settings, inputs and output tables."""

import contextvars
import copy
import json
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry import sources
from docketry.extractors import load_plugin
from docketry.operators.relational import spread
from docketry.schemas import CORRUPT_JSON_RECORDS, INPUT_TABLES, Table, quarantine_of
from docketry.settings import (
    Location,
    NoiseRates,
    Settings,
    SettingsError,
    Thresholds,
    require,
)
from docketry.sinks.ranges import KeySpans
from docketry.sinks.tables import ListingCache, MicroBatch, StoredTable
from docketry.storage import SharedPath, create_scratch_folder


class Run:
    """Validates a job's settings and inputs up front, then provides its input DataFrames and output tables.

    Inputs are read from ``<data_dir>/<table>.parquet`` unless overridden in ``settings.inputs``. Outputs are written to
    ``settings.output_dir``, or to a new scratch folder if that is not set. ``keeps_indexes`` is true when indexes can
    be reused by a later run on the same output folder or by a later batch of a stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings | None,
        reads: Iterable[Table],
    ):
        self.spark = spark
        self.settings = settings or Settings()
        self._batch: MicroBatch | None = None
        self._listings: dict[str, ListingCache] = {}
        self.keeps_indexes = self.settings.output_dir is not None

        for plugin in self.settings.plugins:
            load_plugin(plugin)
        unknown_inputs = set(self.settings.inputs) - set(INPUT_TABLES)
        require(not unknown_inputs, f"unknown inputs: {sorted(unknown_inputs)}")
        self.locations: dict[str, Location] = {}
        for table in reads:
            require(
                data_dir or table.name in self.settings.inputs,
                f"no location is given for {table.name}",
            )
            location = self.settings.inputs.get(table.name) or Location(
                f"{data_dir}/{table.name}.parquet"
            )
            formats = sources.get_supported_formats(table)
            require(
                location.format in formats,
                f"{table.name} can be read as {formats}, not as {location.format!r}",
            )
            require(
                SharedPath(spark, location.path).exists(),
                f"{table.name} is not found at {location.path}",
            )
            self.locations[table.name] = location

        output_dir = self.settings.output_dir
        self.output = (
            SharedPath(spark, output_dir)
            if output_dir
            else create_scratch_folder(spark, "output")
        )
        for name, location in self.locations.items():
            if (
                corrupt_df := sources.read_corrupt_records(
                    spark, INPUT_TABLES[name], location
                )
            ) is not None:
                self.quarantine(
                    CORRUPT_JSON_RECORDS,
                    corrupt_df.withColumn(
                        "reason", F.lit(f"Text is not JSON of {name}")
                    ),
                )

    def read(self, table: Table, spans: KeySpans = None) -> DataFrame:
        """Read an input table, optionally pruned to ``spans`` of its ``sorted_by`` column. Extra rows may remain."""
        return sources.read_table(self.spark, table, self.locations[table.name], spans)

    def read_once(self, table: Table) -> DataFrame:
        """Read an input table and deduplicate it by key, since messages are delivered at least once."""
        return self.read(table).dropDuplicates(list(table.key))

    def read_spread(self, table: Table) -> DataFrame:
        """Read a table with one document per row, repartitioned so that parsing uses all cores."""
        return spread(self.read(table), *table.key)

    def stored(self, table: Table) -> StoredTable:
        listing_cache = self._listings.setdefault(table.name, ListingCache())
        return StoredTable(self.output / table.name, table, self._batch, listing_cache)

    def quarantine(
        self, table: Table, validated_df: DataFrame, may_recur: bool = False
    ) -> None:
        """Quarantine rows with a non-null ``reason``. Set ``may_recur`` if they can reappear in a later batch."""
        quarantine_table = quarantine_of(table)
        rejected_df = validated_df.where("reason IS NOT NULL").dropDuplicates(
            list(quarantine_table.key)
        )
        self.stored(quarantine_table).insert(rejected_df, may_recur)

    def store_report(self, name: str, report_df: DataFrame) -> DataFrame:
        """Overwrite the stored table ``name`` with a DataFrame and read it back."""
        table = self.stored(Table(name, dict(report_df.dtypes)))
        table.replace(report_df)
        return table.read()

    def store_setting(self, name: str, value: NoiseRates | Thresholds) -> None:
        """Write a tuned setting to ``settings/<name>.json``, which ``load_settings`` reads."""
        (self.output / f"settings/{name}.json").write_text(
            json.dumps({name: asdict(value)}, indent=2) + "\n"
        )

    def in_batch(self, batch: MicroBatch | None) -> Self:
        """Return a copy scoped to one micro-batch. Tables that the batch has already written are not written again."""
        batch_ctx = copy.copy(self)
        batch_ctx._batch = batch
        return batch_ctx

    def together(self, *actions: Callable[[], Any]) -> list[Any]:
        """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle."""
        inherit_properties = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(actions)) as pool:
            futures = [
                pool.submit(contextvars.copy_context().run, inherit_properties(action))
                for action in actions
            ]
        return [future.result() for future in futures]


def load_settings(spark: SparkSession, *paths: str) -> Settings:
    """Load JSON settings files and apply them in order on top of the defaults."""
    settings = Settings()
    for path in paths:
        file = SharedPath(spark, path)
        require(file.exists(), f"settings file {path} is not found")
        try:
            settings = settings.updated(json.loads(file.read_text()))
        except json.JSONDecodeError as error:
            raise SettingsError(f"settings file {path} is not JSON: {error}") from error
    return settings
