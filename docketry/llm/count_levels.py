"""Look up the corpus-wide counts of each chunk's keys, regardless of key skew.

Counts are aggregated in levels. Each *cell* of a level owns one key range for one region of the corpus. At each level
the regions grow and the ranges shrink by the same factor, so a cell has a bounded number of requesters (``asker``) and
holds about as many keys as one chunk. The root level has a single region and therefore the global totals, which are
routed back along the request path. Keys are uniformly distributed 64-bit hashes and are only sent toward the root.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from docketry.llm.arrays import mix64, run_offsets, run_start_mask
from docketry.llm.scratch import save
from docketry.settings import require

FAN_IN = 128

MESSAGE_SCHEMA = "cell long, asker long, n_keys long, packed binary"

# Maps the keys and totals of one range to a few statistics that can be summed across ranges.
SummaryFunction = Callable[[np.ndarray, np.ndarray], list[int]]


@dataclass(frozen=True)
class AggregationLevel:
    """Cell layout of one aggregation level. On average, each cell has at most ``fan_in`` requesters.

    Regions are as large as this limit allows, because more requesters per cell means more overlapping keys.
    """

    n_regions: int
    n_ranges: int
    fan_in: int

    @classmethod
    def first(cls, n_chunks: int, fan_in: int = FAN_IN) -> Self:
        """Return the first level for ``n_chunks``. It is never the root, so all corpus sizes share one code path."""
        require(fan_in >= 2, "a cell must be able to hear from two askers")
        return cls(max(n_chunks, 1), 1, fan_in).above(least_regions=2)

    def above(self, least_regions: int = 1) -> Self:
        n_regions = max(least_regions, math.ceil(self.n_regions / self.fan_in))
        return type(self)(
            n_regions,
            self.n_ranges * math.ceil(self.n_regions / n_regions),
            self.fan_in,
        )

    def questions_of_chunk(
        self, chunk_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build ``MESSAGE_SCHEMA`` requests for a chunk's ascending, distinct ``keys``.

        ``counts`` has one row per kind of count.
        """
        return self.questions(
            chunk_id, int(mix64(np.array([chunk_id], np.uint64))[0]), keys, counts
        )

    def questions(
        self, requester: int, child_region: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        key_range = ((keys >> 32) * np.uint64(self.n_ranges) >> 32).view(np.int64)
        offsets = run_offsets(key_range)
        cells = child_region % self.n_regions * self.n_ranges + key_range[offsets[:-1]]
        return _messages(
            cells,
            np.full(len(cells), requester),
            np.vstack([keys.view(np.int64), counts]),
            offsets,
        )


def answer(
    questions: DataFrame,
    first_level: AggregationLevel,
    n_kinds: int,
    summary: SummaryFunction,
) -> tuple[DataFrame, list[int]]:
    """Return the responses to all chunk requests and the summary over all keys (empty if there are none).

    Group the responses by ``asker`` and decode each group with ``unpack_totals``.
    """
    level, routes = first_level, []
    while level.n_regions > 1:
        merged = save(
            _apply_per_cell(
                questions,
                partial(_forward_requests, level=level, n_kinds=n_kinds),
                "route binary",
            )
        )
        routes.append(
            merged.where("route IS NOT NULL").selectExpr(
                "cell", "asker", "n_keys", "route AS packed"
            )
        )
        questions = merged.where("packed IS NOT NULL").drop("route")
        level = level.above()

    root_responses = save(
        _apply_per_cell(
            questions,
            partial(_build_root_responses, summary=summary, n_kinds=n_kinds),
            "summary array<long>",
        )
    )
    summary_totals = (
        root_responses.selectExpr("posexplode(summary)")
        .groupBy("pos")
        .sum("col")
        .collect()
    )

    def route_responses(cell_routes: pa.Table, parent_responses: pa.Table) -> pa.Table:
        key_indices = np.concatenate(
            [deltas[0].cumsum() for deltas in _unpack_integers(cell_routes, 1)]
        )
        return _replies(
            cell_routes, unpack_totals(parent_responses, n_kinds)[:, key_indices]
        )

    responses = root_responses.drop("summary")
    for level_routes in reversed(routes):
        responses = (
            level_routes.groupBy("cell")
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(route_responses, MESSAGE_SCHEMA)
        )
    return responses, [total for _, total in sorted(summary_totals)]


def unpack_totals(responses: pa.Table, n_kinds: int) -> np.ndarray:
    """Unpack all responses to one requester into totals in ascending key order, with one row per kind of count."""
    return np.hstack(_unpack_integers(responses.sort_by("cell"), n_kinds))


def _apply_per_cell(
    questions: DataFrame, func: Callable[[pa.Table], pa.Table], extra_column: str
) -> DataFrame:
    return questions.groupBy("cell").applyInArrow(
        lambda rows: func(rows), f"{MESSAGE_SCHEMA}, {extra_column}"
    )


def _forward_requests(
    questions: pa.Table, level: AggregationLevel, n_kinds: int
) -> pa.Table:
    """Build a cell's requests to the next level, plus a ``route`` of delta-encoded key indices for each requester."""
    keys, sums, key_indices = _sum_counts_by_key(questions, n_kinds)
    cell = questions["cell"][0].as_py()
    parent_requests = level.above().questions(cell, cell // level.n_ranges, keys, sums)
    indices_per_request = np.split(key_indices, np.cumsum(questions["n_keys"])[:-1])
    deltas = pa.array(
        [
            _pack_integers(np.diff(indices, prepend=0)[None])
            for indices in indices_per_request
        ],
        pa.binary(),
    )
    routes = questions.drop_columns("packed").append_column("route", deltas)
    return pa.concat_tables(
        [pa.table(parent_requests), routes], promote_options="default"
    )


def _build_root_responses(
    questions: pa.Table, summary: SummaryFunction, n_kinds: int
) -> pa.Table:
    """Build the responses for a root-level cell. The first row also contains the cell's ``summary``."""
    keys, totals, key_indices = _sum_counts_by_key(questions, n_kinds)
    summaries = pa.array(
        [summary(keys, totals)] + [None] * (len(questions) - 1), pa.list_(pa.int64())
    )
    return _replies(questions, totals[:, key_indices]).append_column(
        "summary", summaries
    )


def _sum_counts_by_key(
    questions: pa.Table, n_kinds: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their summed counts, and each requested key's index into the distinct keys."""
    requested = np.hstack(_unpack_integers(questions, 1 + n_kinds))
    order = np.argsort(requested[0].view(np.uint64), kind="stable")
    keys = requested[0].view(np.uint64)[order]
    is_new_key = run_start_mask(keys)
    key_indices = np.empty_like(order)
    key_indices[order] = np.cumsum(is_new_key) - 1
    return (
        keys[is_new_key],
        np.array(
            [np.bincount(key_indices, counts) for counts in requested[1:]], np.int64
        ),
        key_indices,
    )


def _replies(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    offsets = np.append(0, np.cumsum(requests["n_keys"]))
    return pa.table(
        _messages(
            np.asarray(requests["cell"]), np.asarray(requests["asker"]), totals, offsets
        )
    )


def _messages(
    cells: np.ndarray, requesters: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    packed = pa.array(
        [_pack_integers(values[:, start:stop]) for start, stop in pairwise(offsets)],
        pa.binary(),
    )
    return pa.record_batch(
        {
            "cell": cells,
            "asker": requesters,
            "n_keys": np.diff(offsets),
            "packed": packed,
        }
    )


def _pack_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress rows of integers. Grouping bytes by significance makes small values compress well."""
    planes = (
        np.ascontiguousarray(values, "<i8")
        .view(np.uint8)
        .reshape(len(values), -1, 8)
        .transpose(0, 2, 1)
    )
    return pa.compress(np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True)


def _unpack_integers(messages: pa.Table, n_rows: int) -> list[np.ndarray]:
    def unpack_message(packed: pa.Scalar, n_keys: int) -> np.ndarray:
        planes = np.frombuffer(
            pa.decompress(packed.as_buffer(), 8 * n_rows * n_keys, "zstd"), np.uint8
        )
        return np.stack(
            list(planes.reshape(n_rows, 8, n_keys).swapaxes(0, 1)), axis=-1
        ).view("<i8")[..., 0]

    return [
        unpack_message(*message)
        for message in zip(
            messages["packed"], messages["n_keys"].to_pylist(), strict=True
        )
    ]
