"""Statistics on the reference weight distribution, used to validate extracted weights.

Non-finite weights are ignored. Duplicates are counted.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.probability import LOG_SQRT_TWO_PI, from_log, normal_log_density
from docketry.functions.text import parse_number
from docketry.operators.ranking import OrderStatistics, compute_cumulative_counts
from docketry.operators.relational import (
    with_row_number,
    salted_join,
    materialize_with_stats,
)

# A weight is an outlier if fewer than 1 in this many reference weights are at or below it, or at or above it.
TAIL_ONE_IN = 20

HISTOGRAM_BINS = 100

# Density curves are evaluated at CURVE_POINTS evenly spaced points from 0 to CURVE_END kilograms.
CURVE_POINTS = 10_000
CURVE_END = 10_000

# Critical value coefficient for the two-sample Kolmogorov-Smirnov test at the 5% significance level.
KS_CRITICAL_COEFFICIENT = 1.358

_SKETCH_ACCURACY = 10_000


def is_finite(col: Column | str) -> Column:
    return F.abs(col) < math.inf


def filter_finite_weights(weights: DataFrame) -> DataFrame:
    """Return the finite weights as values ``x``, each with a count ``n`` of 1."""
    return weights.where(is_finite("weight")).selectExpr("weight AS x", "1L AS n")


class PassBand(NamedTuple):
    """Inclusive range of non-outlier weights. Unbounded when there are no reference weights."""

    low: float | None = None
    high: float | None = None

    def admits(self, weight: Column) -> Column:
        return F.lit(True) if self.low is None else weight.between(self.low, self.high)

    def columns(self) -> list[Column]:
        return [
            F.lit(bound).cast("double").alias(name)
            for name, bound in self._asdict().items()
        ]


def compute_pass_band(weights: DataFrame) -> PassBand:
    """Compute the exact pass band from two order statistics, to avoid comparing each value with every reference weight."""
    order_stats = OrderStatistics(filter_finite_weights(weights))
    tail_rank = -(-order_stats.count // TAIL_ONE_IN)
    return (
        PassBand(*order_stats.at(tail_rank, order_stats.count + 1 - tail_rank))
        if order_stats.count
        else PassBand()
    )


def approximate_pass_band(weights: DataFrame) -> PassBand:
    """Estimate the pass band in a single scan. The bounds are reference weights, with a rank error of about 0.01%."""
    bounds = F.approx_percentile(
        "x", [1 / TAIL_ONE_IN, 1 - 1 / TAIL_ONE_IN], _SKETCH_ACCURACY
    )
    return PassBand(*filter_finite_weights(weights).select(bounds).first()[0] or ())


def summarize_pass_band(weights: DataFrame) -> DataFrame:
    """Return one row with the exact band, the mean, and counts of finite, ignored, below-band and above-band weights."""
    band = compute_pass_band(weights)
    weight = F.when(is_finite("weight"), F.col("weight"))
    return weights.agg(
        F.count(weight).alias("n_weights"),
        F.count_if(F.isnull(weight)).alias("n_ignored"),
        *band.columns(),
        F.count_if(weight < F.lit(band.low)).alias("n_below"),
        F.count_if(weight > F.lit(band.high)).alias("n_above"),
        F.avg(weight).alias("mean"),
    )


def with_tail_probability(
    values: DataFrame, weights: DataFrame, spread_by: str
) -> DataFrame:
    """Add the reference weight counts on either side of each extracted ``value``, and the smaller tail probability."""
    values = values.withColumn("x", parse_number(F.col("value")))
    ranks = compute_cumulative_counts(
        filter_finite_weights(weights).union(values.selectExpr("x", "0L"))
    )
    return (
        salted_join(values, ranks, "x", spread_by=spread_by, how="inner")
        .withColumn(
            "tail_probability",
            F.try_divide(F.least("n_at_most", "n_at_least"), "n_all"),
        )
        .withColumn(
            "is_extreme",
            F.expr(f"least(n_at_most, n_at_least) * {TAIL_ONE_IN} < n_all"),
        )
        .drop("x", "n_all")
    )


def compute_drift(
    values: DataFrame, weights: DataFrame, group_col: str, spread_by: str
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` between each group's ``x`` values and the reference weights.

    A group's empirical CDF only increases at its own values, so the maximum gap occurs at or just before one of them.
    All values are ranked against the weights together, and within their groups by a single distributed sort, so no
    group needs a separate join to the weights or has to fit in one task.
    """
    values, _, hot_keys = materialize_with_stats(values, "x")
    ranks = compute_cumulative_counts(
        filter_finite_weights(weights).union(values.selectExpr("x", "0L"))
    )
    ranked = salted_join(
        values, ranks, "x", spread_by=spread_by, how="inner", hot=hot_keys
    )
    numbered = with_row_number(ranked, "place", group_col, "x", spread_by)
    group_stats = numbered.groupBy(group_col).agg(
        F.min("place").alias("first_place"), F.count("*").alias("n_weights")
    )
    gap_at_value = (
        "(place - first_place + 1) / n_weights - try_divide(n_at_most, n_all)"
    )
    gap_before_value = (
        "try_divide(n_all - n_at_least, n_all) - (place - first_place) / n_weights"
    )
    return (
        salted_join(numbered, group_stats, group_col, spread_by="place")
        .groupBy(group_col, "n_weights", F.col("n_all").alias("n_reference"))
        .agg(F.expr(f"max(greatest({gap_at_value}, {gap_before_value})) AS distance"))
        .withColumn(
            "critical_distance",
            KS_CRITICAL_COEFFICIENT
            * F.expr("sqrt(1 / n_weights + try_divide(1, n_reference))"),
        )
        .withColumn("is_drifted", F.expr("nvl(distance > critical_distance, false)"))
    )


def fit_normal(weights: DataFrame) -> DataFrame:
    """Return one row with the maximum-likelihood normal fit to the weights and its log-likelihood."""
    moments = filter_finite_weights(weights).selectExpr(
        "count(*) AS n_weights", "avg(x) AS mean", "stddev_pop(x) AS stddev"
    )
    return moments.withColumn(
        "log_likelihood",
        F.expr(f"-n_weights * (ln(stddev) + {LOG_SQRT_TWO_PI}D + 0.5D)"),
    )


class Bins(NamedTuple):
    """Equal-width bins from ``low`` to ``high``. The last bin includes its upper edge."""

    low: float
    high: float
    n_weights: int

    @property
    def width(self) -> float:
        return (self.high - self.low) / HISTOGRAM_BINS

    def number_of(self, x: Column) -> Column:
        """Return the bin index of ``x``, or null if it is out of range."""
        bin_index = F.least(
            F.floor(F.try_divide(x - self.low, F.lit(self.width))),
            F.lit(HISTOGRAM_BINS - 1),
        )
        return F.when(x.between(self.low, self.high), bin_index.cast("int"))


def compute_bins(weights: DataFrame) -> Bins:
    """Return bins spanning the weights, or a 1 kg range centered on them if they are all equal."""
    low, high, n_weights = (
        filter_finite_weights(weights)
        .selectExpr("nvl(min(x), 0)", "nvl(max(x), 0)", "count(*)")
        .first()
    )
    margin = 0.5 if low == high else 0.0
    return Bins(low - margin, high + margin, n_weights)


def compute_histogram(weights: DataFrame, bins: Bins) -> DataFrame:
    """Return the count and density of each bin, including empty bins. The result is empty if there are no weights."""
    all_bins = weights.sparkSession.range(
        0, HISTOGRAM_BINS if bins.n_weights else 0, numPartitions=1
    )
    binned = filter_finite_weights(weights).select(
        bins.number_of(F.col("x")).alias("bin"), "n"
    )
    counts = (
        binned.union(all_bins.selectExpr("int(id)", "0L"))
        .groupBy("bin")
        .agg(F.sum("n").alias("n_weights"))
    )
    return counts.select(
        "bin",
        (F.col("bin") * bins.width + bins.low).alias("bin_low"),
        ((F.col("bin") + 1) * bins.width + bins.low).alias("bin_high"),
        "n_weights",
        (F.try_divide("n_weights", F.lit(bins.width)) / bins.n_weights).alias(
            "density"
        ),
    )


def build_curve_grid(spark: SparkSession) -> DataFrame:
    return spark.range(0, CURVE_POINTS, numPartitions=1).selectExpr(
        "int(id) AS point", f"id * {CURVE_END} / {CURVE_POINTS - 1} AS x"
    )


def compute_density_curves(
    histogram: DataFrame, bins: Bins, mean: float | None, stddev: float | None
) -> DataFrame:
    """Return the fitted normal and histogram densities at each grid point. Both are null if ``stddev`` is 0 or None."""
    grid = build_curve_grid(histogram.sparkSession)
    x = F.col("x")
    if not stddev:
        return grid.selectExpr(
            "*", "double(NULL) AS fitted_density", "double(NULL) AS observed_density"
        )
    return grid.join(histogram, bins.number_of(x) == F.col("bin"), "left").select(
        "point",
        "x",
        from_log(normal_log_density(x, mean, stddev)).alias("fitted_density"),
        F.coalesce("density", F.lit(0.0)).alias("observed_density"),
    )
