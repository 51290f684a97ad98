"""Mirrors of large Parquet inputs, laid out for selective key lookups.

A mirror persists across runs and ingests new input files incrementally. It is rebuilt if a previously ingested file
was modified or deleted. Inputs are read directly if they use another format or the run has indexes disabled.
"""

import math
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from docketry.operators import matching
from docketry.operators.relational import KeyStats
from docketry.run import Run
from docketry.schemas import OCR_FIELDS, Table
from docketry.sinks import ranges
from docketry.sinks.tables import StoredTable
from docketry.storage import Journal, SharedPath

BYTES_PER_BUCKET = 128 << 20

# Spark's own limit.
_MAX_BUCKETS = 100_000

# Rebuild a mirror once its input exceeds this multiple of the size it was built for.
_MAX_GROWTH_FACTOR = 8


class _Mirror(ABC):
    """Base class for incrementally updated mirrors.

    Each journal entry records which files were added to which mirror version (``copy``). It is written after the
    data, so an interruption can duplicate rows but never lose them.
    """

    def __init__(self, context: Run, table: Table):
        self._run = context
        self._table = table
        self._input = context.locations[table.name]
        self._is_kept = context.keeps_indexes and self._input.format == "parquet"
        if self._is_kept:
            self._folder = context.output / f"indexes/{table.name}"
            self._notes = Journal(self._folder / "notes")
            entries = map(self._notes.read, range(self._notes.count))
            version = self._notes.last.get("copy")
            self._held = {
                tuple(file)
                for entry in entries
                if entry["copy"] == version
                for file in entry["files"]
            }
            if not self._take_new_files():
                self._open(version)

    def _follow(self) -> None:
        """Sync the mirror if polling is enabled. Only a continuously running stream needs to rescan the input."""
        if self._run.settings.poll_seconds:
            self._take_new_files()

    def _take_new_files(self) -> bool:
        spark = self._run.spark
        version = self._notes.last.get("copy")
        files_df = spark.read.format("binaryFile").load(self._input.path)
        files = set(
            map(
                tuple,
                files_df.selectExpr(
                    "path", "length", "unix_micros(modificationTime)"
                ).collect(),
            )
        )
        n_bytes = max(BYTES_PER_BUCKET, sum(size for _, size, _ in files))
        if (
            not version
            or not self._held <= files
            or n_bytes > _MAX_GROWTH_FACTOR * version["n_bytes"]
        ):
            n_buckets = max(
                spark.sparkContext.defaultParallelism,
                math.ceil(n_bytes / BYTES_PER_BUCKET),
            )
            version = {
                "name": uuid.uuid4().hex,
                "n_bytes": n_bytes,
                "n_buckets": min(n_buckets, _MAX_BUCKETS),
            }
            new_files, df = files, self._run.read(self._table)
        elif new_files := files - self._held:
            is_folder = not SharedPath(spark, self._input.path).is_file()
            reader = spark.read.schema(self._table.ddl).options(
                **({"basePath": self._input.path} if is_folder else {})
            )
            df = reader.parquet(*(path for path, *_ in new_files))
        else:
            return False
        self._open(version)
        self._append(df)
        self._notes.add({"copy": version, "files": sorted(new_files)})
        self._held = files
        return True

    @abstractmethod
    def _open(self, version: dict) -> None: ...

    @abstractmethod
    def _append(self, df: DataFrame) -> None: ...


class SortedInput(_Mirror):
    """An input range-partitioned on its ``sorted_by`` column to support both key and prefix lookups."""

    def at(self, keys: KeyStats) -> DataFrame:
        """Return a superset of the rows that match ``keys``."""
        return keys.within(self._within(ranges.at(keys)))

    def under(self, prefixes: KeyStats) -> DataFrame:
        """Return a superset of the rows whose key starts with one of ``prefixes``."""
        return self._within(ranges.under(prefixes))

    def _within(self, spans: ranges.KeySpans) -> DataFrame:
        if not self._is_kept:
            return self._run.read(self._table, spans)
        self._follow()
        return self._stored.read(spans)

    def _open(self, version: dict) -> None:
        self._stored = StoredTable(self._folder / version["name"], self._table)

    def _append(self, df: DataFrame) -> None:
        self._stored.fold()
        self._stored.insert(df, ranged_like=df)


class BucketedOcrTable(_Mirror):
    """``ocr_fields`` as a Spark table bucketed by document slice; see ``matching.with_slice_key``.

    The matcher groups and joins it without a shuffle, and looking up a few documents reads only pages in their buckets.
    """

    def __init__(self, context: Run):
        super().__init__(context, OCR_FIELDS)

    def read(self, batch_df: DataFrame | None = None) -> DataFrame:
        """Read the matcher's input. A ``stored`` input is pruned to the key ranges of the batch's ``doc_id`` values."""
        if not self._is_kept:
            return self._run.read(
                OCR_FIELDS,
                (
                    None
                    if batch_df is None
                    else ranges.at(KeyStats.of(batch_df, "doc_id"))
                ),
            )
        self._follow()
        return self._run.spark.table(self._name)

    def _open(self, version: dict) -> None:
        self._name, self._n_buckets = (
            f"docketry_{OCR_FIELDS.name}_{version['name']}",
            version["n_buckets"],
        )
        (location := self._folder / version["name"]).make_folder()
        escaped_location = str(location).replace("\\", "\\\\").replace("'", "\\'")
        options = ", ".join(
            f"'{name}' = '{value}'" for name, value in ranges.page_options().items()
        )
        self._run.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self._name} ({OCR_FIELDS.ddl}, {matching.SLICE_KEY} string)
                USING parquet OPTIONS ({options})
                CLUSTERED BY ({matching.SLICE_KEY}) SORTED BY ({matching.SLICE_KEY}) INTO {self._n_buckets} BUCKETS
                LOCATION '{escaped_location}'"""
        )
        self._run.spark.catalog.refreshTable(self._name)

    def _append(self, df: DataFrame) -> None:
        """Append rows using one task per bucket, so that each append adds one file per bucket."""
        matching.with_slice_key(df).repartition(
            self._n_buckets, matching.SLICE_KEY
        ).write.insertInto(self._name)
