"""File access for Python workers through ``pyarrow.fs``. Paths are relative to a root directory."""

import hashlib
import math
import os
import re
import stat
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from itertools import islice, pairwise
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

# Number of names sampled to partition a listing. The planner only ever sees this sample of a directory.
SAMPLED_NAMES = 10_000

_TEMP_FILE_PATTERN = re.compile(r"\.draft-[0-9a-f]{32}")
_TRANSFERS_PER_TASK = 16
_NOT_FOUND_ERRORS = (FileNotFoundError, NotADirectoryError)


class Entry(NamedTuple):
    """Metadata for a listed file. Its ``version`` changes with every write."""

    path: str
    size_bytes: int
    modified_micros: int
    version: int


class PrefixRange(NamedTuple):
    """A range of paths from prefix ``start`` (inclusive) to prefix ``end`` (exclusive)."""

    start: str = ""
    end: str | None = None

    def meets(self, path: str) -> bool:
        """Return whether the range contains this file, or may contain paths under this directory."""
        meets_lower_bound = path >= self.start or (
            path.endswith("/") and self.start.startswith(path)
        )
        return meets_lower_bound and (self.end is None or path < self.end)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@")
    )


class Folder:
    """A directory identified by a fully qualified Hadoop URI."""

    def __init__(self, location: str):
        self._store, root = resolve_filesystem(location)
        self._root = self._drafts = root.rstrip("/") + "/"
        self._is_mounted = self._store.type_name == "local"

    def split(self, max_ranges: int) -> list[PrefixRange]:
        """Partition the key space into at most ``max_ranges`` ranges with roughly equal file counts.

        On a mounted filesystem, listing names is cheap and per-file stat calls dominate, so even a flat directory is
        split. Other stores only list whole directories, so they are split at directory boundaries.
        """
        sample, directories = [], deque([""])
        while directories and len(sample) + len(directories) < SAMPLED_NAMES:
            for path, _ in islice(self._children(directories.popleft()), SAMPLED_NAMES):
                (directories if path.endswith("/") else sample).append(path)
        prefixes = sorted(
            path if self._is_mounted else path[: path.rfind("/") + 1]
            for path in (*sample, *directories)
        )
        n_ranges = min(
            max_ranges, math.ceil(max_ranges * len(prefixes) / SAMPLED_NAMES)
        )
        starts = {prefixes[len(prefixes) * i // n_ranges] for i in range(1, n_ranges)}
        return [
            PrefixRange(*bounds) for bounds in pairwise([*sorted(starts | {""}), None])
        ]

    def walk(
        self, prefix_range: PrefixRange = PrefixRange(), below: str = ""
    ) -> Iterator[Entry]:
        """Recursively list all files in the range, regardless of name or size. Directories outside it are pruned."""
        directories = [below]
        while directories:
            for path, info in self._children(directories.pop()):
                if not prefix_range.meets(path):
                    continue
                if path.endswith("/"):
                    directories.append(path)
                elif entry := self.entry(path, info):
                    yield entry

    def entry(self, path: str, info: fs.FileInfo | None = None) -> Entry | None:
        """Return the file's current metadata, or None if there is no such file.

        A writer can preserve a file's size and reset its mtime. On a mounted filesystem the version therefore also
        includes the ctime, which cannot be set directly.
        """
        if not self._is_mounted:
            info = info or self._store.get_file_info(self._root + path)
            return (
                _make_entry(path, info.size, info.mtime_ns or 0, 0)
                if info.is_file
                else None
            )
        with suppress(*_NOT_FOUND_ERRORS):
            if stat.S_ISREG((file_stat := os.stat(self._root + path)).st_mode):
                return _make_entry(
                    path,
                    file_stat.st_size,
                    file_stat.st_mtime_ns,
                    file_stat.st_ctime_ns,
                )
        return None

    def _children(self, directory: str) -> Iterator[tuple[str, fs.FileInfo | None]]:
        """Yield each direct child's path and its ``FileInfo``, if available. Directory paths have a trailing slash."""
        if self._is_mounted:
            with suppress(*_NOT_FOUND_ERRORS), os.scandir(
                self._root + directory
            ) as children:
                for child in children:
                    if not _TEMP_FILE_PATTERN.fullmatch(child.name):
                        yield directory + child.name + "/" * child.is_dir(), None
        else:
            for info in self._store.get_file_info(
                fs.FileSelector(self._root + directory, allow_not_found=True)
            ):
                if not _TEMP_FILE_PATTERN.fullmatch(info.base_name):
                    yield directory + info.base_name + "/" * (
                        info.type == fs.FileType.Directory
                    ), info

    def open(self, path: str) -> pa.NativeFile | None:
        """Open the file for reading, or return None if it no longer exists."""
        with suppress(*_NOT_FOUND_ERRORS):
            return self._store.open_input_file(self._root + path)
        return None

    def read(self, path: str) -> bytes | None:
        if (stream := self.open(path)) is None:
            return None
        with stream:
            return stream.read()

    @contextmanager
    def replacing(self, path: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically. Object stores do this natively; other filesystems need a temp file and a rename."""
        target_path = self._root + path
        needs_temp_file = self._is_mounted or self._store.type_name == "hdfs"
        write_path = (
            f"{self._drafts}.draft-{uuid.uuid4().hex}"
            if needs_temp_file
            else target_path
        )
        parent = target_path.rpartition("/")[0]
        if needs_temp_file and not (self._is_mounted and os.path.isdir(parent)):
            self._store.create_dir(parent)
        with self._store.open_output_stream(write_path, compression=None) as stream:
            yield stream
        if needs_temp_file:
            self._store.move(write_path, target_path)

    @contextmanager
    def drafting_apart(self) -> Iterator[None]:
        """Write temp files to a private staging directory, which listings skip like any temp file.

        A mounted filesystem locks a directory while creating a file in it, so tasks sharing one contend for the lock.
        """
        if not self._is_mounted:
            yield
            return
        os.makedirs(staging_dir := f"{self._root}.draft-{uuid.uuid4().hex}/")
        self._drafts = staging_dir
        try:
            yield
        finally:
            self._drafts = self._root
            with suppress(OSError):
                os.rmdir(staging_dir)

    def for_each(self, transfer: Callable, *iterables: Iterable) -> list:
        """Like ``map``, but run transfers concurrently on remote stores to hide I/O latency."""
        with ThreadPoolExecutor(_TRANSFERS_PER_TASK) as pool:
            return list((map if self._is_mounted else pool.map)(transfer, *iterables))


def compute_digest(content: bytes) -> int:
    """Return the first 64 bits of the SHA-256 digest as a signed integer."""
    return int.from_bytes(hashlib.sha256(content).digest()[:8], signed=True)


def _make_entry(path: str, size: int, mtime_ns: int, ctime_ns: int) -> Entry:
    return Entry(
        path,
        size,
        mtime_ns // 1000,
        compute_digest(f"{size} {mtime_ns} {ctime_ns} {path}".encode()),
    )
