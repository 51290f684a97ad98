"""Operations on skewed groups, where most groups are tiny but one may hold a large fraction of all rows."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.arrays import chunk_slices, run_offsets
from docketry.llm.scratch import save
from docketry.llm.token_sets import JaccardThreshold
from docketry.operators.relational import (
    find_hot_keys,
    salted_join,
    get_shuffle_partitions,
    sql_literal,
)

_ROWS_PER_CALL = 2048

# Groups below this total weight are never worth splitting for load balancing.
_MIN_CAPACITY = 100

GroupFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Like ``applyInArrow``, but call ``func`` with a batch of many complete groups and their offsets.

    ``keys`` must be non-null integer columns, and the caller is responsible for bounding the group size.
    """

    def apply_in_chunks(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_slices(np.diff(offsets), _ROWS_PER_CALL):
            bounds = offsets[chunk.start : chunk.stop + 1]
            yield func(
                batch.slice(bounds[0], bounds[-1] - bounds[0]), bounds - bounds[0]
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))
            yield from apply_in_chunks(batch, offsets[:-1])
            pending = [batch.slice(offsets[-2])]
        for batch in pending:
            yield func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def in_blocks(
    members: DataFrame, capacity: int, min_members: int = 2, crowds_stay: bool = False
) -> DataFrame:
    """Hash-partition each ``group`` into blocks with a total ``weight`` of at most roughly ``capacity``.

    ``member`` identifies a row within its group. Adds the ``block`` and ``n_blocks`` columns and drops groups with
    fewer than ``min_members`` rows. If ``crowds_stay`` is set, rows of hot groups are assigned a block without being
    shuffled. This costs an extra scan, which is worthwhile when rows may be wide.
    """
    sizes = members.groupBy("group").agg(
        F.sum("weight").alias("total"), F.count("*").alias("n_members")
    )
    sizes = sizes.where(F.col("n_members") >= min_members)
    counts = sizes.select(
        "group",
        F.ceil(F.col("total") / _balanced_capacity(capacity, sizes)).alias("n_blocks"),
    )
    join_stats = _skew_join_group_stats if crowds_stay else _join_group_stats
    joined = join_stats(members.drop("block", "n_blocks"), counts)
    return joined.withColumn(
        "block", F.expr("pmod(xxhash64(group, member, n_blocks), n_blocks)")
    )


def apply_positional_filter(
    members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Apply the positional filter to whole groups of sets, so that a common template does not create a hot group.

    ``size`` is the set size, and ``rest`` is the number of tokens from the first one that put the set in its group to
    the end. A member is dropped if ``rest`` is too small to match even the group's smallest set. It is flagged
    ``is_strong`` if ``rest`` is enough to match a set of its own size, which holds for the smaller of any similar pair.
    """
    joined = _join_group_stats(
        members, members.groupBy("group").agg(F.min("size").alias("least"))
    )
    rest, size = F.col("rest"), F.col("size")
    candidates = joined.where(threshold.is_met(rest, size, F.col("least")))
    return save(
        candidates.withColumn("is_strong", threshold.is_met(rest, size, size)).drop(
            "size", "rest", "least"
        )
    )


def assign_probe_cells(
    members: DataFrame, probes: DataFrame, capacity: int
) -> DataFrame:
    """Co-locate each probe with all ``members`` of its group where at least one of the pair ``is_strong``.

    ``probes`` is a subset of the members. Rows are replicated into cells of bounded weight, keyed by ``group``,
    ``block`` and ``part``. Within a cell, ``is_probe`` distinguishes probe rows from build-side rows.
    """
    build = members.selectExpr(
        "*",
        "false AS is_probe",
        "explode(array_distinct(array(true, NOT is_strong))) AS kind",
    )
    probe = probes.selectExpr("*", "true AS is_probe", "is_strong AS kind")
    rows = (
        build.unionByName(probe)
        .withColumn("group", F.xxhash64("group", "kind"))
        .drop("block", "n_blocks")
    )
    agg_exprs = (
        "sum(weight) FILTER (WHERE NOT is_probe) AS total",
        "sum(weight) FILTER (WHERE is_probe) AS asking",
    )
    sizes = rows.groupBy("group").agg(*map(F.expr, agg_exprs)).dropna()
    capacity = _balanced_capacity(capacity, sizes)
    counts = sizes.selectExpr(
        "group",
        f"ceil(total / {capacity}) AS n_blocks",
        f"ceil(asking / {capacity}) AS n_parts",
    )
    cells = _join_group_stats(rows, counts).selectExpr(
        "*",
        "pmod(xxhash64(member), IF(is_probe, n_parts, n_blocks)) AS own",
        "explode(sequence(0L, IF(is_probe, n_blocks, n_parts) - 1)) AS other",
    )
    return cells.selectExpr(
        "*", "IF(is_probe, other, own) AS block", "IF(is_probe, own, other) AS part"
    )


def _join_group_stats(members: DataFrame, figures: DataFrame) -> DataFrame:
    return salted_join(
        members, figures.hint("shuffle_hash"), "group", spread_by="member", how="inner"
    )


def _skew_join_group_stats(members: DataFrame, figures: DataFrame) -> DataFrame:
    """Broadcast-join the stats of hot groups (bounded in number, one row each) and shuffle-join the rest."""
    if not (hot_keys := find_hot_keys(members, "group")):
        return members.join(figures.hint("shuffle_hash"), "group")
    is_hot = F.expr(f"xxhash64(group) IN ({', '.join(map(sql_literal, hot_keys))})")
    hot_members = members.where(is_hot).join(
        F.broadcast(figures.where(is_hot)), "group"
    )
    return (
        members.where(~is_hot)
        .join(figures.hint("shuffle_hash"), "group")
        .union(hot_members)
    )


def _balanced_capacity(capacity: int, sizes: DataFrame) -> int:
    """Cap ``capacity`` at the average weight per shuffle partition or ``_MIN_CAPACITY``, whichever is larger."""
    weight_per_partition = (
        sizes.agg(F.sum("total")).first()[0] or 0
    ) // get_shuffle_partitions(sizes)
    return min(capacity, max(weight_per_partition, _MIN_CAPACITY))
