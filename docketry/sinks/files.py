"""Export rows as files with custom names, which Spark's writers do not support."""

import hashlib
import re
from collections.abc import Callable, Iterator
from contextlib import nullcontext
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.object_store import Folder
from docketry.operators.relational import spread
from docketry.storage import SharedPath, materialize

# Separates the chunks of a long name that is split across nested folders. Never occurs otherwise in an escaped name.
_NAME_SPLIT_MARKER = "%/"

# Images whose names are not valid paths are stored under this prefix, with their names escaped.
_ESCAPED_OBJECTS_PREFIX = "%escaped/"

# Characters that allow path traversal, are unsafe on a file system or make a name look like a temporary file.
_UNSAFE_CHARS_PATTERN = re.compile(r"^\.(?=\.?\Z|draft-)|[\x00-\x1f%/:\\]")
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 3500
_CHARACTERS_PER_FOLDER = 60
_COPY_BUFFER_BYTES = 1 << 20


def safe_file_name(name: str) -> str:
    """Percent-encode unsafe characters, splitting the name into nested folders if it exceeds the file name limit.

    This is reversible unless the path limit is also exceeded, in which case the name becomes its hash plus its suffix.
    """
    if len((escaped := _escape_name(name)).encode()) <= _MAX_NAME_BYTES:
        return escaped
    offsets = range(0, len(name), _CHARACTERS_PER_FOLDER)
    nested_path = _NAME_SPLIT_MARKER.join(
        _escape_name(name[start : start + _CHARACTERS_PER_FOLDER]) for start in offsets
    )
    if len(nested_path.encode()) <= _MAX_PATH_BYTES:
        return nested_path
    return hashlib.sha256(name.encode()).hexdigest() + _escape_name(name[-16:])


def unescape_file_name(path: Column | str) -> Column:
    """Invert ``safe_file_name``. A path that cannot be decoded is returned unchanged."""
    escaped = F.replace(path, F.lit(_NAME_SPLIT_MARKER), F.lit(""))
    return F.coalesce(
        F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B"))), path
    )


def encode_object_path(name: str) -> str:
    """Return an image's relative path: its name if safe, with slashes as folder separators, or else its escaped name.

    In an unescaped path only the file name contains a dot, so a file can never collide with a folder.
    """
    *folders, file_name = parts = name.split("/")
    is_safe = all(part and part == safe_file_name(part) for part in parts)
    is_valid_path = (
        len(name.encode()) <= _MAX_PATH_BYTES
        and "." in file_name
        and "." not in "".join(folders)
    )
    return (
        name
        if is_safe and is_valid_path
        else _ESCAPED_OBJECTS_PREFIX + safe_file_name(name)
    )


def decode_object_path(path: Column) -> Column:
    """Invert ``encode_object_path``. Names of files added by external writers are returned unchanged."""
    escaped = F.substr(path, F.lit(len(_ESCAPED_OBJECTS_PREFIX) + 1))
    return F.when(
        path.startswith(_ESCAPED_OBJECTS_PREFIX), unescape_file_name(escaped)
    ).otherwise(path)


def _escape_name(name: str) -> str:
    return _UNSAFE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)


def write_named_files(
    files_df: DataFrame,
    name: Column,
    content: Column,
    folder: SharedPath,
    path_of: Callable[[str], str] = safe_file_name,
) -> None:
    """Write each row's text or bytes to ``folder/<name>`` from the executors, overwriting any existing file.

    Each file is written atomically, so task retries are safe. Names must be unique.
    """
    folder.make_folder()
    contents_df = files_df.select(
        name.alias("name"), content.cast("binary").alias("content")
    )
    file_counts_df = contents_df.mapInArrow(
        partial(_write_batches, str(folder), path_of), "n_files long"
    )
    file_counts_df.write.format("noop").mode("append").save()


def _write_batches(
    location: str, path_of: Callable[[str], str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(location)

    def write_file(name: str, content: bytes) -> None:
        with folder.replacing(path_of(name)) as stream:
            stream.write(content)

    for batch in batches:
        with folder.drafting_apart():
            n_files = len(folder.for_each(write_file, *batch.to_pydict().values()))
        yield pa.record_batch({"n_files": [n_files]})


def copy_images(
    files_df: DataFrame, name: Column, source: SharedPath, target: SharedPath
) -> DataFrame:
    """Copy the file at each row's ``path`` in ``source`` to its unique ``name`` in ``target``, skipping null names.

    Returns the rows with each file's ``sha256``, which is null if the file no longer exists. The bytes are streamed
    between stores in the executors' Python workers, so files are never shuffled or fully loaded into memory.
    """
    locations = str(source), str(target)

    def copy_batch(paths: pa.Array, names: pa.Array) -> pa.Array:
        source_folder, target_folder = map(Folder, locations)

        def copy_file(path: str, name: str | None) -> str | None:
            if (reader := source_folder.open(path)) is None:
                return None
            digest = hashlib.sha256()
            with reader, (
                target_folder.replacing(encode_object_path(name))
                if name
                else nullcontext(pa.MockOutputStream())
            ) as writer:
                while chunk := reader.read(_COPY_BUFFER_BYTES):
                    digest.update(chunk)
                    writer.write(chunk)
            return digest.hexdigest()

        with target_folder.drafting_apart():
            return pa.array(
                source_folder.for_each(copy_file, paths.to_pylist(), names.to_pylist()),
                pa.string(),
            )

    copy_udf = F.arrow_udf(copy_batch, "string").asNondeterministic()
    return materialize(
        spread(files_df, "path").withColumn("sha256", copy_udf("path", name))
    )
