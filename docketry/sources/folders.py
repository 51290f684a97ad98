"""A Spark data source that covers every file under a folder.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and their streams read each
path only once. In a store of scans and results, such files are valid input and every write must be processed.

The batch source lists the folder, using one task per prefix range. The streaming source reads the new and modified
files found by those listings; see ``docketry.streaming.arrivals``. Files are always read in place.
"""

import json
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.object_store import Folder, compute_digest
from docketry.operators.relational import create_small_dataframe, spread
from docketry.sources.pieces import PIECE_BYTES, SPLITTABLE_FORMATS, read_pieces
from docketry.storage import SharedPath, materialize, journal_entry_name

ENTRY_SCHEMA = "path string, size_bytes bigint, modified_micros bigint, version bigint"

# The journal file that stores the latest offset reported to Spark.
OFFERED_OFFSET_FILE = "offered.json"

_MIN_FILES_PER_TASK = 50
_MAX_FILES_PER_TASK = 20_000


class FolderSource(DataSource):
    """A folder source with options ``path``, ``tasks`` (maximum task count) and, for streams, ``journal`` and ``kind``."""

    @classmethod
    def name(cls) -> str:
        return "docketry_folder"

    def schema(self) -> str:
        return ENTRY_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return _FolderBatchReader(dict(self.options), to_arrow_schema(schema))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderStreamReader(dict(self.options), to_arrow_schema(schema))


class _FolderBatchReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: pa.Schema):
        self._location = options["path"]
        self._n_tasks = int(options["tasks"])
        self._schema = schema

    def partitions(self) -> list[InputPartition]:
        return list(map(InputPartition, Folder(self._location).split(self._n_tasks)))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        entries = (
            entry._asdict() for entry in Folder(self._location).walk(partition.value)
        )
        return read_pieces(self._location, "entries", self._schema, entries)


class _PagePartition(NamedTuple):
    """One of the ``n_cuts`` partitions of a manifest page, and the listing (``look``) that discovered its files."""

    page: str
    number: int
    n_cuts: int
    look: int
    micros: int


class _FolderStreamReader(DataSourceStreamReader):
    """Stream files from a journal of listings, each recording the files written by that time in manifest pages.

    Pages are combined into at most ``stacks`` groups, or one group per page by default. A micro-batch reads a group or
    one of its ``cuts`` partitions. An offset identifies the next listing (``look``) and micro-batch in it (``step``).
    """

    def __init__(self, options: dict[str, str], schema: pa.Schema):
        self._options, self._schema = options, schema
        self._last_look: tuple[int, dict, list[str]] | None = None

    def initialOffset(self) -> dict:
        return {"look": 0, "step": 0}

    def latestOffset(self) -> dict:
        """Advance by one micro-batch. The offset is persisted because Spark does not pass it to a restarted source."""
        journal = Folder(self._options["journal"])
        offset = (
            json.loads(journal.read(OFFERED_OFFSET_FILE) or "null")
            or self.initialOffset()
        )
        if journal.entry(journal_entry_name(offset["look"])):
            offset = self._after(offset)
            with journal.replacing(OFFERED_OFFSET_FILE) as stream:
                stream.write(json.dumps(offset).encode())
        return offset

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Assign shards (every n-th split of a page partition) to tasks, which read the file names from the manifest."""
        page_parts = []
        while start != end:
            page_parts += self._cuts(**start)
            start = self._after(start)
        stats = Folder(self._options["journal"]).for_each(self._load, page_parts)
        n_splits = sum(count for count, _ in stats)
        n_bytes = sum(size for _, size in stats)
        tasks_by_cores = min(
            int(self._options["tasks"]), n_splits // _MIN_FILES_PER_TASK
        )
        tasks_by_size = min(n_splits, math.ceil(n_bytes / PIECE_BYTES))
        n_tasks, shards = (
            max(
                1,
                tasks_by_cores,
                tasks_by_size,
                math.ceil(n_splits / _MAX_FILES_PER_TASK),
            ),
            [],
        )
        for page_part, (count, size) in zip(page_parts, stats, strict=True):
            n_shards = math.ceil(
                n_tasks * max(count / (n_splits or 1), size / (n_bytes or 1))
            )
            shards += [
                (size / n_shards, page_part, index, n_shards)
                for index in range(n_shards)
            ]
        shards = [shard for _, *shard in sorted(shards)]
        return [InputPartition(shards[task::n_tasks]) for task in range(n_tasks)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        options = self._options
        shards = (
            sorted(self._pieces(page_part), key=_split_size_bytes)[index::n_shards]
            for page_part, index, n_shards in partition.value
        )
        splits = (split for shard in shards for split in shard)
        return read_pieces(
            options["path"],
            options["kind"],
            self._schema,
            splits,
            options.get("unique"),
        )

    def _look(self, number: int) -> tuple[dict, list[str]]:
        if not self._last_look or self._last_look[0] != number:
            journal = Folder(self._options["journal"])
            listing = json.loads(journal.read(journal_entry_name(number)))
            pages = sorted(
                entry.path for entry in journal.walk(below=f"{listing['pages']}/")
            )
            self._last_look = (
                number,
                listing,
                [page for page in pages if page.endswith(".parquet")],
            )
        return self._last_look[1:]

    def _after(self, offset: dict) -> dict:
        listing, pages = self._look(offset["look"])
        completed_listings, step = divmod(
            offset["step"] + 1, max(1, _count_stacks(listing, pages) * listing["cuts"])
        )
        return {"look": offset["look"] + completed_listings, "step": step}

    def _cuts(self, look: int, step: int) -> list[_PagePartition]:
        listing, pages = self._look(look)
        if not pages:
            return []
        (group_index, part_index), n_groups = divmod(
            step, listing["cuts"]
        ), _count_stacks(listing, pages)
        group_pages = pages[
            len(pages)
            * group_index
            // n_groups : len(pages)
            * (group_index + 1)
            // n_groups
        ]
        return [
            _PagePartition(page, part_index, listing["cuts"], look, listing["micros"])
            for page in group_pages
        ]

    def _load(self, cut: _PagePartition) -> tuple[int, float]:
        """Return the split count and total bytes of a page partition."""
        splits = self._pieces(cut, ["size_bytes"])
        return len(splits), sum(map(_split_size_bytes, splits))

    def _pieces(
        self, cut: _PagePartition, columns: list[str] | None = None
    ) -> list[dict]:
        """Return a page partition's splits: its share of the files, or of their rows if there are too few files."""
        content = pa.BufferReader(Folder(self._options["journal"]).read(cut.page))
        files = pq.ParquetFile(content).read(columns).to_pylist()
        splits = []
        min_parts = cut.n_cuts if len(files) < cut.n_cuts else 1
        is_splittable = self._options["kind"] in SPLITTABLE_FORMATS
        for file in files:
            n_parts = (
                max(min_parts, math.ceil(file["size_bytes"] / PIECE_BYTES))
                if is_splittable
                else 1
            )
            metadata = {
                "round_no": cut.look + 1,
                "arrived_ts": cut.micros,
                "n_parts": n_parts,
            }
            splits += [file | metadata | {"part": part} for part in range(n_parts)]
        return splits[
            len(splits)
            * cut.number
            // cut.n_cuts : len(splits)
            * (cut.number + 1)
            // cut.n_cuts
        ]


def _count_stacks(note: dict, pages: list[str]) -> int:
    return min(len(pages), note.get("stacks") or len(pages))


def _split_size_bytes(piece: dict) -> float:
    return piece["size_bytes"] / piece["n_parts"]


def prepare_source_options(spark: SparkSession, location: str) -> dict:
    """Register the data source with the session and return the ``load`` options for the folder at ``location``."""
    spark.dataSource.register(FolderSource)
    return {
        "format": FolderSource.name(),
        "path": location,
        "tasks": spark.sparkContext.defaultParallelism,
    }


def resolve_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Return ``(location, None)`` for a folder, or ``(parent location, file name)`` for a single file."""
    qualified_path = SharedPath(spark, path)
    return (
        tuple(str(qualified_path).rsplit("/", 1))
        if qualified_path.is_file()
        else (str(qualified_path), None)
    )


def list_entries(spark: SparkSession, path: str) -> DataFrame:
    """List a file, or all files under a folder, as ``ENTRY_SCHEMA`` rows. Every action lists the folder again."""
    location, file_name = resolve_location(spark, path)
    if file_name is not None:
        return create_small_dataframe(
            spark, [Folder(location).entry(file_name)], ENTRY_SCHEMA
        )
    return spark.read.load(
        schema=ENTRY_SCHEMA, **prepare_source_options(spark, location)
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a snapshot of the files at or under ``path``, with the columns added by ``with_contents``."""
    return with_contents(
        spread(materialize(list_entries(spark, path)), "path"),
        resolve_location(spark, path)[0],
    )


def with_contents(entries_df: DataFrame, location: str) -> DataFrame:
    """Add each listed file's ``updated_ts``, ``content`` and ``content_id``.

    A file is opened only if ``content`` or ``content_id`` is used; both are null if the file no longer exists.
    """

    def read_contents(paths: pa.Array) -> pa.Array:
        folder = Folder(location)
        return pa.array(folder.for_each(folder.read, paths.to_pylist()), pa.binary())

    def compute_content_ids(paths: pa.Array) -> pa.Array:
        folder = Folder(location)

        def compute_content_id(path: str) -> int | None:
            return (
                None
                if (content := folder.read(path)) is None
                else compute_digest(content)
            )

        return pa.array(
            folder.for_each(compute_content_id, paths.to_pylist()), pa.int64()
        )

    return entries_df.withColumns(
        {
            "updated_ts": F.timestamp_micros("modified_micros"),
            "content_id": F.arrow_udf(compute_content_ids, "bigint")("path"),
            "content": F.arrow_udf(read_contents, "binary")("path"),
        }
    )


def read_entries(
    entries_df: DataFrame, location: str, kind: str, columns: str
) -> DataFrame:
    """Read rows from listed files of type ``kind``; see ``read_pieces``. Large files are split across tasks."""
    n_parts_expr = (
        f"greatest(1L, ceil(size_bytes / {PIECE_BYTES}))"
        if kind in SPLITTABLE_FORMATS
        else "1L"
    )
    split_counts_df = entries_df.selectExpr("*", f"{n_parts_expr} AS n_parts")
    splits_df = split_counts_df.selectExpr(
        "*", "explode(sequence(0, n_parts - 1)) AS part"
    )
    [n_bytes] = entries_df.selectExpr("nvl(sum(size_bytes), 0)").first()
    n_tasks = max(
        entries_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / PIECE_BYTES),
    )
    read_splits = partial(
        read_pieces, location, kind, to_arrow_schema(StructType.fromDDL(columns))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return read_splits(split for batch in batches for split in batch.to_pylist())

    return splits_df.repartition(n_tasks, "path", "part").mapInArrow(
        read_partition, columns
    )
