"""Compress vectors to one byte per subvector using product quantization with exact integer arithmetic.

Each iteration scans all rows without a shuffle and saves them with distance bounds, which let the next iteration skip
most comparisons; see ``docketry.llm.stamped_bounds``. Only per-centroid sums are shuffled and collected, and only the
codebook history is sent to tasks. Neither grows with the row count.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docketry.llm.arrays import (
    make_binary_array,
    elements,
    make_list_array,
    parent_indices,
    ranges,
)
from docketry.llm.scratch import save
from docketry.llm.stamped_bounds import Assignment, assign_nearest_entries
from docketry.settings import require
from docketry.storage import create_scratch_folder, scratch_scope

# The codebooks of all iterations are serialized with each task, so their total component count is capped.
MAX_HISTORY_COMPONENTS = 1 << 24

_COMPONENTS_PER_BATCH = 1 << 20
_STATE_SCHEMA = ", ".join(
    f"{name} array<long>" for name in ("point", *Assignment._fields)
)


@dataclass(frozen=True)
class QuantizationSettings:
    """Vectors are scaled by ``scale``, floored and split into ``n_parts`` subvectors with ``n_entries`` centroids each."""

    n_parts: int = 16
    n_entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self):
        require(
            self.n_parts > 0 and self.rounds >= 0 and self.scale > 0,
            "parts and scale must be positive",
        )
        require(0 < self.n_entries <= 256, "a codebook has 1 to 256 entries")


@dataclass(frozen=True)
class CompressedVectors:
    """The ``codes`` of all rows and the final ``codebooks``, indexed by subvector, centroid and component."""

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def digest(self) -> str:
        """Return the SHA-256 of all centroid components, formatted as comma-separated decimal integers."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: Column | str) -> Column:
        """Reconstruct a vector from its code using quantization step midpoints. Invalid codes decode to null."""
        codebooks, scale = self.codebooks, self.scale

        def decode(codes: pa.Array) -> pa.Array:
            values = codes.fill_null(b"").to_pylist()
            is_valid = np.array(
                [
                    len(value) == len(codebooks) and max(value) < codebooks.shape[1]
                    for value in values
                ],
                bool,
            )
            entries = np.frombuffer(
                b"".join(codes.filter(is_valid).to_pylist()), np.uint8
            ).reshape(-1, len(codebooks))
            vectors = _to_list_array(
                (codebooks[np.arange(len(codebooks)), entries] + 0.5) / scale
            )
            return vectors.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        return F.arrow_udf(decode, "array<double>")(code)


def compress_vectors(
    vectors: DataFrame, settings: QuantizationSettings = QuantizationSettings()
) -> CompressedVectors:
    """Train codebooks on the full ``embedding`` column and encode every row.

    Codebooks are initialized from the rows with the smallest ``vec_id``, with nulls last and ties broken by vector.
    Each iteration assigns every subvector to its nearest centroid (the lowest index on ties) and updates each non-empty
    cluster's centroid to its floored mean. A final assignment pass follows the last iteration.

    ``codes`` contains ``row``, the other input columns nested in a struct to avoid name collisions; ``code``, one byte
    per subvector; ``error``, the squared error in quantization steps; and ``n_rescans``, the number of subvectors that
    the final assignment compared against all centroids.

    Null vectors and vectors with a null or non-finite component are dropped. The rest, including empty vectors, are
    zero-padded to the maximum length, rounded up to a multiple of ``n_parts``. Duplicate rows are all counted and
    returned. Codebooks have at most one centroid per row, so an empty table produces no centroids and no codes.
    Components large enough for the error to overflow 64 bits are rejected.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    other_columns = F.struct("*").dropFields("embedding").alias("row")
    valid_df = vectors.select(
        other_columns, F.col("embedding").cast("array<double>")
    ).where(is_finite)
    history = _init_codebooks(valid_df, settings)[None]

    def apply_step(rows: DataFrame, step: Callable, columns_ddl: str) -> DataFrame:
        schema = StructType([valid_df.schema["row"], *StructType.fromDDL(columns_ddl)])
        return rows.mapInArrow(
            partial(step, history=history, scale=settings.scale), schema
        )

    rows, output_folder = valid_df, create_scratch_folder(vectors.sparkSession, "codes")
    with scratch_scope():
        for _ in range(settings.rounds):
            rows = save(apply_step(rows, _assign_rows, _STATE_SCHEMA))
            history = np.concatenate(
                [history, _update_centroids(rows, history[-1])[None]]
            )
        codes = save(
            apply_step(rows, _encode_rows, "code binary, error long, n_rescans long"),
            output_folder,
        )
    return CompressedVectors(codes, history[-1], settings.scale)


def _init_codebooks(valid_df: DataFrame, settings: QuantizationSettings) -> np.ndarray:
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    max_length, magnitude = valid_df.agg(
        F.max(F.size("embedding")), F.max(max_abs)
    ).first()
    width = math.ceil((max_length or 0) / settings.n_parts)
    n_components = settings.n_parts * width
    max_diff = 2 * ((magnitude or 0) * settings.scale + 1)
    require(
        n_components * max_diff * max_diff < 2**63,
        f"components up to {magnitude} are too large for this scale",
    )
    history_size = (settings.rounds + 1) * settings.n_entries * n_components
    require(
        history_size <= MAX_HISTORY_COMPONENTS,
        f"vectors of {max_length} components are too long for these codebooks",
    )

    seed_df = valid_df.orderBy(F.asc_nulls_last("row.vec_id"), "embedding").limit(
        settings.n_entries
    )
    seeds = _quantize(
        seed_df.select("embedding").toArrow()["embedding"], settings.scale, n_components
    )
    return seeds.reshape(len(seeds), settings.n_parts, width).transpose(1, 0, 2)


def _quantize(vectors: pa.Array, scale: int, n_components: int) -> np.ndarray:
    values, offsets = elements(vectors)
    points = np.zeros((len(vectors), n_components), np.int64)
    lengths = np.diff(offsets)
    points[parent_indices(lengths), ranges(0, lengths)] = np.floor(values * scale)
    return points


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return make_list_array(
        rows.ravel(), np.arange(len(rows) + 1) * math.prod(rows.shape[1:])
    )


def _iter_assignments(
    batches: Iterator[pa.RecordBatch], history: np.ndarray, scale: int
) -> Iterator[tuple[pa.Array, np.ndarray, Assignment]]:
    """Yield chunks of rows, their subvectors and assignments by row and subvector, from raw vectors or saved state."""
    _, n_parts, _, width = history.shape
    chunk_size = max(1, _COMPONENTS_PER_BATCH // (n_parts * width + 1))
    for rows in (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        if "point" in rows.column_names:
            points = elements(rows["point"])[0]
            saved_fields = [
                elements(rows[name])[0].reshape(-1, n_parts).T
                for name in Assignment._fields
            ]
            previous = list(map(Assignment, *saved_fields))
        else:
            points, previous = (
                _quantize(rows["embedding"], scale, n_parts * width),
                [None] * n_parts,
            )
        subvectors = points.reshape(len(rows), n_parts, width)
        assignments = [
            assign_nearest_entries(subvectors[:, i], history[:, i], previous[i])
            for i in range(n_parts)
        ]
        yield rows["row"], subvectors, Assignment(
            *map(np.column_stack, zip(*assignments, strict=True))
        )


def _assign_rows(
    batches: Iterator[pa.RecordBatch], history: np.ndarray, scale: int
) -> Iterator[pa.RecordBatch]:
    for rows, subvectors, assignment in _iter_assignments(batches, history, scale):
        yield pa.record_batch(
            [rows, *map(_to_list_array, (subvectors, *assignment))],
            ["row", "point", *Assignment._fields],
        )


def _encode_rows(
    batches: Iterator[pa.RecordBatch], history: np.ndarray, scale: int
) -> Iterator[pa.RecordBatch]:
    iteration = len(history) - 1
    n_parts = history.shape[1]
    for rows, subvectors, assignment in _iter_assignments(batches, history, scale):
        yield pa.record_batch(
            {
                "row": rows,
                "code": make_binary_array(
                    assignment.entry.astype(np.uint8),
                    np.arange(len(rows) + 1) * n_parts,
                ),
                "error": np.square(
                    subvectors
                    - history[iteration, np.arange(n_parts), assignment.entry]
                ).sum(axis=(1, 2)),
                "n_rescans": (assignment.lower_stamp == iteration).sum(axis=1),
            }
        )


def _update_centroids(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Recompute centroids by summing their subvectors within each partition, then aggregating the partial sums."""
    n_parts, n_entries, width = codebooks.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((2, codebooks.size), np.int64)
        for batch in batches:
            entries = (
                elements(batch["entry"])[0].reshape(-1, n_parts)
                + np.arange(n_parts) * n_entries
            )
            components = (entries[:, :, None] * width + np.arange(width)).ravel()
            np.add.at(totals, components, elements(batch["point"])[0])
            counts += np.bincount(components, minlength=codebooks.size)
        used_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "component": used_indices,
                "total": totals[used_indices],
                "n": counts[used_indices],
            }
        )

    partials = rows.select("point", "entry").mapInArrow(
        sum_partition, "component long, total long, n long"
    )
    component, total, n = (
        column.to_numpy()
        for column in partials.groupBy("component").sum("total", "n").toArrow()
    )
    updated_codebooks = codebooks.copy()
    updated_codebooks.reshape(-1)[component] = total // n
    return updated_codebooks
