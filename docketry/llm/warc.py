"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so it only lists the
*candidates* in its split: each offset that looks like a record, paired with the offset of the next record. The real
records are those on the chain from offset 0. Pointer jumping finds them, first within each split and then across
splits, using a logarithmic number of joins over the few offsets at which chains enter a split.

Tasks open the archives through ``pyarrow.fs``, so they must be stored on a file system that it supports.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from docketry.llm import warc_records
from docketry.llm.arrays import chunk_slices
from docketry.llm.corpus import deduplicate_by_key
from docketry.llm.scratch import leaving_only_its_result, save
from docketry.object_store import resolve_filesystem
from docketry.operators.relational import salted_join
from docketry.settings import require
from docketry.sources.folders import list_entries, resolve_location
from docketry.storage import SharedPath

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 8 << 20
DAMAGED = "damaged"

_BATCH_BYTES = 2 << 20
_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(
            ["record_type", "record_id", "refers_to", "url", "date"], pa.string()
        ),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    compressed: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as records in a new folder and return each file's ``path`` and ``size``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a response record and
    the others get revisit records. Null html becomes an empty payload, and a null url becomes ``about:blank``. Rows
    with a null id are dropped, duplicate ids keep the greatest html, and other columns are ignored. An empty table
    writes no files.

    Each task writes one archive to a hidden temporary file and renames it on completion, so a retry overwrites it.
    """
    target = SharedPath(pages.sparkSession, folder)
    require(not target.exists(), f"{folder} exists already")
    folder, date = str(target), (captured_at or datetime.now(UTC)).astimezone(
        UTC
    ).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(filter(len, batches), None)) is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06}.warc{'.gz' * compressed}"
        file_system, root = resolve_filesystem(folder)
        file_system.create_dir(root)
        with file_system.open_output_stream(
            temp_path := f"{root}/.{uuid.uuid4().hex}", None, 1 << 20
        ) as file:
            for batch in chain([first_batch], batches):
                for record_id, url, payload, refers_to in zip(
                    *batch.to_pydict().values(), strict=True
                ):
                    record = warc_records.format_record(
                        record_id, url, date, payload, refers_to
                    )
                    file.write(warc_records.compress(record) if compressed else record)
            size = file.tell()
        file_system.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"], "size": [size]})

    columns = (
        "cast(page_id AS long)",
        "cast(url AS string)",
        "cast(coalesce(html, '') AS binary) AS payload",
    )
    unique_pages = deduplicate_by_key(pages.selectExpr(*columns), "page_id", "payload")
    records = unique_pages.join(
        _find_duplicate_payloads(unique_pages, min_revisit_bytes), "page_id", "left"
    )
    ids = [
        F.concat(F.lit("<urn:page:"), name, F.lit(">")).alias(name)
        for name in ("page_id", "original")
    ]
    return save(
        records.select(ids[0], "url", "payload", ids[1]).mapInArrow(
            write_partition, "path string, size long"
        )
    )


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_archives``, or return null for any other id."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``size`` of every ``.warc`` and ``.warc.gz`` file under a folder, including hidden ones."""
    files = list_entries(spark, folder).where(F.col("path").rlike(r"\.warc(\.gz)?\z"))
    path = F.concat(F.lit(f"{resolve_location(spark, folder)[0]}/"), "path")
    return save(files.select(path.alias("path"), F.col("size_bytes").alias("size")))


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read all records from the archives listed by ``path`` and ``size``, in splits of ``split_bytes``.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``date``, ``payload_bytes``,
    ``payload_digest`` and ``payload``. A revisit record has no payload and reports its declared size and digest. A
    record may span any number of splits. If a file's record chain is broken, a ``damaged`` row marks the offset from
    which the data is unreliable. Null paths and empty files are skipped, and duplicate paths are read once.
    """

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            offsets, successors = _scan_record_offsets(**split)
            exits = successors[_resolve_record_chains(offsets, successors)[0]]
            candidates = {
                "offsets": [offsets],
                "successors": [successors],
                "exits": [exits],
            }
            yield pa.record_batch(
                {name: [value] for name, value in split.items()} | candidates
            )

    files = (
        archives.selectExpr("path", "cast(size AS long)")
        .where("path IS NOT NULL AND size > 0")
        .distinct()
    )
    splits_per_file = F.ceil(F.col("size") / split_bytes)
    n_splits, longest_chain = (
        n or 1
        for n in files.agg(F.sum(splits_per_file), F.max(splits_per_file)).first()
    )
    splits = files.withColumn(
        "start", F.expr(f"explode(sequence(0L, size - 1, {split_bytes}L))")
    )
    splits = splits.withColumn("end", F.least("size", F.col("start") + split_bytes))
    schema = f"{splits.schema.toDDL()}, offsets array<long>, successors array<long>, exits array<long>"
    scanned = save(
        splits.repartition(n_splits, "path", "start").mapInArrow(scan_splits, schema)
    )
    entries = _find_split_entry_offsets(scanned, longest_chain).withColumn(
        "start", F.expr(f"entry - entry % {split_bytes}")
    )
    reachable_splits = (
        scanned.drop("exits").join(entries, ["path", "start"]).where("entry < size")
    )
    return reachable_splits.repartition(n_splits, "path", "entry").mapInArrow(
        _read_splits, from_arrow_schema(_RECORDS_SCHEMA)
    )


@leaving_only_its_result
def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate's ``page_id`` to ``original``, the smallest id with its payload. Only digests are shuffled."""
    large_pages = pages.where(F.length("payload") >= min_bytes)
    digests = save(
        large_pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    groups = (
        digests.groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = salted_join(
        digests, groups, "digest", spread_by="page_id", how="inner"
    )
    return duplicates.where("page_id != original").select("page_id", "original")


@leaving_only_its_result
def _find_split_entry_offsets(scanned: DataFrame, longest_chain: int) -> DataFrame:
    """For each ``path``, find every ``entry`` offset at which the record chain from offset 0 enters a split."""
    exits = scanned.selectExpr("path", "inline(arrays_zip(offsets, exits))").toDF(
        "path", "entry", "target"
    )
    reachable = scanned.where("start = 0").selectExpr("path", "start AS entry")
    candidates = exits.selectExpr("path", "target AS entry").union(reachable).distinct()
    edges = exits.join(candidates, ["path", "entry"], "left_semi")
    for _ in range((longest_chain - 1).bit_length()):
        edges = save(edges)
        reachable = save(
            reachable.union(
                edges.join(reachable, ["path", "entry"]).select("path", "target")
            )
        )
        first_hop = edges.toDF("path", "entry", "via")
        second_hop = edges.toDF("path", "via", "target")
        edges = first_hop.join(second_hop, ["path", "via"]).drop("via")
    return reachable


def _resolve_record_chains(
    offsets: np.ndarray, successors: np.ndarray, entry: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Use pointer jumping within a split to find each candidate's chain end and mask those reachable from ``entry``."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    is_reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return pointers, is_reachable


def _scan_record_offsets(path: str, size: int, start: int, end: int) -> np.ndarray:
    """Return the offsets of the well-formed records in a split and the offsets of their successors."""
    compressed = path.endswith(".gz")
    magic = warc_records.GZIP_MAGIC if compressed else warc_records.WARC_MAGIC
    with _open(path) as file:
        file.seek(start)
        content = file.read(end - start + len(magic) - 1)
        offsets = [
            start + match.start() for match in re.finditer(re.escape(magic), content)
        ]
        pairs = [
            (
                offset,
                warc_records.find_next_record_offset(file, offset, size, compressed),
            )
            for offset in offsets
        ]
    return (
        np.array([pair for pair in pairs if pair[1]], np.int64).reshape(-1, 2).T.copy()
    )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path, entry = split["path"], split["entry"]
        offsets, successors = np.array(
            [split["offsets"], split["successors"]], np.int64
        )
        _, is_reachable = _resolve_record_chains(offsets, successors, entry)
        offsets, successors = offsets[is_reachable], successors[is_reachable]
        with _open(path) as file:
            file.seek(entry)
            for chunk in chunk_slices(successors - offsets, _BATCH_BYTES):
                rows = [
                    {
                        "path": path,
                        "offset": offset,
                        **(record or {"record_type": DAMAGED}),
                    }
                    for offset, end in zip(
                        offsets[chunk].tolist(), successors[chunk].tolist(), strict=True
                    )
                    for record in warc_records.parse_records(
                        file.read(end - offset), path.endswith(".gz")
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
        if (stop := successors.max(initial=entry)) < split["end"]:
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "offset": stop, "record_type": DAMAGED}],
                _RECORDS_SCHEMA,
            )


def _open(path: str) -> BinaryIO:
    file_system, resolved_path = resolve_filesystem(path)
    return io.BufferedReader(file_system.open_input_file(resolved_path), 1 << 18)
