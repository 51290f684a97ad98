"""Exact order statistics and cumulative counts for large datasets, without a single-partition sort."""

from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docketry.operators.relational import get_shuffle_partitions
from docketry.storage import materialize

# Doubles span about 2,100 powers of two on either side of 0, which bounds the initial histogram size for any input.
_CELLS_PER_DOUBLING = 64
_SUBDIVISIONS = 4096


class HistogramCell(NamedTuple):
    """A histogram cell containing ``count`` values, with minimum ``low`` and maximum ``high``."""

    low: float
    high: float
    count: int


class OrderStatistics:
    """Exact order statistics for a DataFrame of finite values ``x`` with frequencies ``n``.

    The first pass builds a log-scale histogram. Each later pass subdivides only the cells that contain a requested
    rank, until each of those cells has a single distinct value. This takes at most five passes, usually two, and only
    the histogram is collected to the driver.
    """

    def __init__(self, df: DataFrame):
        self._numbers = df
        self.cells = self._count(
            df, F.signum("x"), F.floor(F.log2(F.abs("x")) * _CELLS_PER_DOUBLING)
        )
        self.count = sum(cell.count for cell in self.cells)

    def at(self, *ranks: int) -> list[float]:
        """Return the values at the given 1-based ranks, where rank 1 is the smallest value."""
        while True:
            cumulative_counts = list(accumulate(cell.count for cell in self.cells))
            target_cells = [
                self.cells[bisect_left(cumulative_counts, rank)] for rank in ranks
            ]
            cells_to_split = {cell for cell in target_cells if cell.low < cell.high}
            if not cells_to_split:
                return [cell.low for cell in target_cells]
            self.cells = sorted(
                set(self.cells)
                .difference(cells_to_split)
                .union(self._subdivide(cells_to_split))
            )

    def _subdivide(self, cells: set[HistogramCell]) -> list[HistogramCell]:
        x = F.col("x")
        in_cells = F.lit(False)
        subcell_ids = []
        for index, (low, high, _) in enumerate(cells):
            in_cells |= x.between(low, high)
            subcell_id = F.floor((x - low) / (high - low) * _SUBDIVISIONS) + index * (
                _SUBDIVISIONS + 1
            )
            subcell_ids.append(F.when(x.between(low, high), subcell_id))
        return self._count(self._numbers.where(in_cells), F.coalesce(*subcell_ids))

    @staticmethod
    def _count(df: DataFrame, *group_cols: Column) -> list[HistogramCell]:
        histogram = df.groupBy(*group_cols).agg(F.min("x"), F.max("x"), F.sum("n"))
        return sorted(
            HistogramCell(*row[len(group_cols) :]) for row in histogram.collect()
        )


def compute_cumulative_counts(df: DataFrame) -> DataFrame:
    """For each distinct ``x``, sum ``n`` over values <= ``x``, over values >= ``x``, and over all rows.

    The distinct values are range-partitioned. The running sum within each partition is then offset by the total of
    the preceding partitions.
    """
    n_partitions = get_shuffle_partitions(df)
    value_counts = df.groupBy("x").agg(F.sum("n").alias("n"))
    partitioned = materialize(
        value_counts.repartitionByRange(n_partitions, "x").withColumn(
            "range", F.spark_partition_id()
        )
    )

    totals = dict(partitioned.groupBy("range").sum("n").collect())
    offsets = list(
        accumulate((totals.get(index, 0) for index in range(n_partitions)), initial=0)
    )
    offset = F.expr(f"array({', '.join(f'{total}L' for total in offsets)})[range]")
    n_at_most = offset + F.sum("n").over(Window.partitionBy("range").orderBy("x"))
    return partitioned.withColumn("n_at_most", n_at_most).selectExpr(
        "x",
        "n_at_most",
        f"{offsets[-1]}L - n_at_most + n AS n_at_least",
        f"{offsets[-1]}L AS n_all",
    )
