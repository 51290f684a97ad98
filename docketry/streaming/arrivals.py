"""Poll an input for new or modified files and expose them as a stream.

Each poll lists the input and records new or overwritten files in a journal next to the stream's checkpoint. The
journal stores only file names and versions. ``docketry.sources.folders`` converts it to stream offsets and reads the
files in place, so each write is delivered exactly once, even across restarts, without copying the input.
"""

import json
import math
import time
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry import sources
from docketry.object_store import Entry, Folder
from docketry.operators.relational import get_latest_records, write_with_metrics
from docketry.run import Run
from docketry.schemas import Table
from docketry.sinks.tables import write_number
from docketry.sources import folders
from docketry.sources.files import FILE_FORMATS, FileFormat
from docketry.sources.pieces import SPLITTABLE_FORMATS
from docketry.storage import Journal, SharedPath, scratch_scope

# Compact the listings from previous polls into one table once they span this many folders.
MOST_KNOWN_FOLDERS = 100

# Default number of files per journal page. ``files_per_batch`` overrides it and makes each page a batch.
FILES_PER_PAGE = 1000

# Parquet writers use hidden names for temporary files, so skip hidden files unless they end in ``.parquet``.
_PARQUET_TEMP_FILE_PATTERN = r"(\A|/)[._][^/]*(?<!\.parquet)\z"


def now_micros() -> int:
    return time.time_ns() // 1000


class InputWatcher:
    """Polls one input for changes. ``stream`` returns the table's columns plus the poll time as ``arrived_ts``."""

    def __init__(self, run: Run, table: Table, journal: SharedPath):
        self._spark = run.spark
        self._settings = run.settings
        self._table = table
        self._journal = journal
        self._looks = Journal(journal)
        self._input = run.locations[table.name]
        self._times = (
            [self._looks.read(0)["micros"], self._looks.last["micros"]]
            if self._looks.count
            else []
        )
        self._location, self._only_file = folders.resolve_location(
            run.spark, self._input.path
        )
        self._stored = (
            sources.open_stored_input(run.spark, table, self._input)
            if self._input.format == "stored"
            else None
        )
        parquet_format = FileFormat("parquet", table.ddl, lambda df, folder: df)
        self._format = FILE_FORMATS.get(
            (table.name, self._input.format), parquet_format
        )
        self._files_per_page = run.settings.files_per_batch or FILES_PER_PAGE

    def stream(self, unique: str | None = None) -> DataFrame:
        """Return the input as a stream. Duplicates on the ``unique`` column are reduced at read time to avoid skew."""
        arrival_ddl = "arrived_ts timestamp" + ", round_no int" * (
            self._format.kind == "entries"
        )
        options = folders.prepare_source_options(self._spark, self._location) | (
            {"unique": unique} if unique else {}
        )
        df = self._spark.readStream.load(
            schema=f"{self._format.columns}, {arrival_ddl}",
            journal=str(self._journal),
            kind=self._format.kind,
            **options,
        )
        if self._format.kind == "entries":
            df = folders.with_contents(df, self._location)
        elif self._stored:
            df = self._stored.standing(df)
        return self._format.interpret(df, self._input.path).select(
            *self._table.columns, "arrived_ts"
        )

    def times(self) -> list[int]:
        """Return the timestamps of the first and last recorded polls, in microseconds."""
        return self._times

    def is_used_up(self) -> bool:
        """Return whether the latest offset reported to Spark covers every recorded poll."""
        offset_json = Folder(str(self._journal)).read(folders.OFFERED_OFFSET_FILE)
        return (
            json.loads(offset_json)["look"] if offset_json else 0
        ) == self._looks.count

    def look(self) -> None:
        """Poll the input and record any files written since the last poll in the journal.

        Each batch has a fixed overhead, and a batch with many keys scans its lookup tables. A larger backlog therefore
        increases the batch size rather than the batch count, unless ``files_per_batch`` caps the size.
        """
        last_poll = self._looks.last
        pages = f"pages/{uuid.uuid4().hex}"
        find_changes = (
            self._new_writes
            if self._stored
            else self._new_version if self._only_file else self._new_files
        )
        n_files, cursor = find_changes(
            last_poll if last_poll.get("input") == self._input.path else {}, pages
        )
        if n_files:
            target_batches = (
                1 if self._settings.poll_seconds else self._settings.backlog_batches
            )
            if self._format.kind not in SPLITTABLE_FORMATS:
                target_batches = min(target_batches, n_files)
            n_splits = math.ceil(
                target_batches / math.ceil(n_files / self._files_per_page)
            )
            n_page_groups = (
                None
                if self._settings.files_per_batch
                else math.ceil(target_batches / n_splits)
            )
            self._enter(
                {
                    "input": self._input.path,
                    "pages": pages,
                    "stacks": n_page_groups,
                    "cuts": n_splits,
                    **cursor,
                }
            )

    def nudge(self) -> None:
        """Record an empty poll to force Spark to run one micro-batch."""
        self._enter(self._looks.last | {"pages": "none", "cuts": 1})

    def _enter(self, look: dict) -> None:
        poll_micros = max(now_micros(), self._looks.last.get("micros", 0) + 1)
        self._times = [min([poll_micros, *self._times]), poll_micros]
        self._looks.add(look | {"micros": poll_micros})

    def _new_version(self, last_poll: dict, pages: str) -> tuple[int, dict]:
        entry = Folder(self._location).entry(self._only_file)
        if not entry or entry.version == last_poll.get("version"):
            return 0, {}
        return self._paged([entry], pages), {"version": entry.version}

    def _new_writes(self, last_poll: dict, pages: str) -> tuple[int, dict]:
        """Record the files of new writes to a stored table, including only committed writes."""
        write_dirs = self._stored.folders_after(last_poll.get("write", -1))
        table_dir = Folder(self._location)
        files = [
            entry
            for name in write_dirs
            for entry in sorted(table_dir.walk(below=f"{name}/"))
        ]
        n_files = self._paged(
            [entry for entry in files if entry.path.endswith(".parquet")], pages
        )
        return n_files, {"write": max(map(write_number, write_dirs), default=None)}

    def _paged(self, entries: list[Entry], pages: str) -> int:
        page_size = self._files_per_page
        for start in range(0, len(entries), page_size):
            with Folder(str(self._journal)).replacing(
                f"{pages}/{start:010d}.parquet"
            ) as page:
                pq.write_table(
                    pa.Table.from_pylist(
                        [
                            entry._asdict()
                            for entry in entries[start : start + page_size]
                        ]
                    ),
                    page,
                )
        return len(entries)

    def _new_files(self, last_poll: dict, pages: str) -> tuple[int, dict]:
        """List the folder on the executors and record the files that differ from the known versions.

        A file moved into the folder may have an old modification time. That time is advanced past those of all
        previous polls so the file still counts as the latest version.
        """
        listing_dirs = last_poll.get("known", [])
        versions = self._spark.read.schema(folders.ENTRY_SCHEMA).parquet(
            *(f"{self._journal}/{name}" for name in listing_dirs)
        )
        latest_versions = get_latest_records(versions, ["path"], ["modified_micros"])
        files = folders.list_entries(self._spark, self._input.path)
        if self._format.kind == "parquet":
            files = files.where(~F.col("path").rlike(_PARQUET_TEMP_FILE_PATTERN))
        if listing_dirs:
            files = files.join(latest_versions, ["path", "version"], "left_anti")
            files = files.withColumn(
                "modified_micros",
                F.greatest("modified_micros", F.lit(last_poll["newest"] + 1)),
            )
        with scratch_scope():
            files = self._format.data_files(files, self._location)
            files, n_files, max_modified_micros = write_with_metrics(
                files, F.count("*"), F.max("modified_micros")
            )
            if not n_files:
                return 0, {}
            writer = files.orderBy("modified_micros", "path").write
            writer.option("maxRecordsPerFile", self._files_per_page).parquet(
                f"{self._journal}/{pages}"
            )
        if len(listing_dirs) >= MOST_KNOWN_FOLDERS:
            listing_dirs = [f"known/{uuid.uuid4().hex}"]
            latest_versions.write.parquet(f"{self._journal}/{listing_dirs[0]}")
        return n_files, {"known": [*listing_dirs, pages], "newest": max_modified_micros}
