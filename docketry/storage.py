"""Utilities for the cluster's shared file system and scratch space."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from docketry.settings import require

# A folder is committed once it contains ``_SUCCESS``. Enable the marker explicitly in case the cluster disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

_scope_folders: ContextVar[list["SharedPath"] | None] = ContextVar(
    "scope_folders", default=None
)


class SharedPath:
    """A path on any file system that Spark can read. Paths without a scheme use the cluster's default file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._path).isFile()

    def state(self) -> str:
        """Return a fingerprint of the path, its content size and its modification time."""
        size = self._file_system.getContentSummary(self._path).getLength()
        mtime = self._file_system.getFileStatus(self._path).getModificationTime()
        return hashlib.sha256(f"{self} {size} {mtime}".encode()).hexdigest()[:16]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: Self) -> None:
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"{self} cannot be moved to {target}")

    def remove(self) -> None:
        """Delete the path recursively. Use only for folders created by the current run."""
        self._file_system.delete(self._path, True)

    def count(self, pattern: str) -> int:
        return len(self._file_system.globStatus((self / pattern)._path))

    def folders_holding(self, file_name: str) -> list[str]:
        """Return the sorted names of the subfolders that contain ``file_name``."""
        statuses = self._file_system.globStatus((self / f"*/{file_name}")._path)
        return sorted(status.getPath().toString().split("/")[-2] for status in statuses)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def journal_entry_name(index: int) -> str:
    return f"note-{index:010d}.json"


class Journal:
    """A log of small JSON entries in a folder, numbered from 0 and written atomically. ``last`` is empty if none exist."""

    def __init__(self, folder: SharedPath):
        self._folder = folder
        self.count = folder.count("note-*.json")
        self.last = self.read(self.count - 1) if self.count else {}

    def read(self, index: int) -> dict:
        return json.loads((self._folder / journal_entry_name(index)).read_text())

    def add(self, entry: dict) -> None:
        temp_path = self._folder / f"draft-{uuid.uuid4().hex}"
        temp_path.write_text(json.dumps(entry))
        temp_path.move_to(self._folder / journal_entry_name(self.count))
        self.last, self.count = entry, self.count + 1


def create_scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """A new folder under the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        require(
            sc.master.startswith("local"),
            "set spark.checkpoint.dir to a folder that all executors share",
        )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docketry-"))
        root = sc.getCheckpointDir()
    folder = SharedPath(spark, f"{root}/docketry-{purpose}-{uuid.uuid4().hex}")
    if (created_folders := _scope_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this scope on exit. DataFrames backed by them become unusable."""
    created_folders: list[SharedPath] = []
    token = _scope_folders.set(created_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Override session config for the actions in this context and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back using ``spark`` or, by default, its own session.

    This truncates the lineage in a way that survives executor loss. Downstream reads benefit from column pruning, and
    the planner gets accurate size statistics.
    """
    spark = spark or frame.sparkSession
    path = str(create_scratch_folder(spark, "frame"))
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
