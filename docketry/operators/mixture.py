"""Gaussian mixture model of the reference weights, with components for light, medium and heavy loads.

The model is fitted by expectation-maximisation (EM), using one aggregation per iteration. To reduce iterations, EM is
initialized from an approximate fit to a bounded histogram or from the weight terciles, whichever scores higher.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from docketry.functions.probability import log_sum_exp, normal_log_density, total
from docketry.operators.ranking import HistogramCell, OrderStatistics
from docketry.operators.relational import explode_records
from docketry.operators.weights import filter_finite_weights
from docketry.settings import RawMixture
from docketry.storage import materialize

N_COMPONENTS = 3

# Standard loads repeat exactly; this floor prevents a component from collapsing onto a single value.
MIN_STDDEV = 0.001

# Larger values are treated as misreads (e.g. ticket numbers) and are not assigned a load class.
MAX_SCORED_WEIGHT = 1e9

_MIN_MASS = 1e-12
_CONVERGENCE_TOLERANCE = 2e-4
_HISTOGRAM_EM_STEPS = 200


class Mixture(NamedTuple):
    shares: tuple[float, ...]
    means: tuple[float, ...]
    stddevs: tuple[float, ...]

    @classmethod
    def from_raw(cls, raw: RawMixture) -> Self:
        logits = np.array([*raw.share_scores, 0.0])
        exp_logits = np.exp(logits - logits.max())
        shares = tuple((exp_logits / exp_logits.sum()).tolist())
        return cls(
            shares,
            tuple(map(math.exp, raw.log_means)),
            tuple(map(math.exp, raw.log_stddevs)),
        )

    @classmethod
    def from_moments(
        cls, masses: np.ndarray, means: np.ndarray, variances: np.ndarray
    ) -> Self:
        """Build a mixture from component masses and moments, with components sorted by mean."""
        order = np.argsort(means, kind="stable")
        stddevs = np.maximum(np.sqrt(np.maximum(variances, 0)), MIN_STDDEV)
        return cls(
            *(
                tuple(map(_round_for_determinism, values[order]))
                for values in (masses / masses.sum(), means, stddevs)
            )
        )

    @classmethod
    def from_rows(cls, components: Sequence[Row]) -> Self:
        sorted_rows = sorted(components, key=lambda row: row.component)
        return cls(
            *(
                tuple(row[name] for row in sorted_rows)
                for name in ("share", "mean", "stddev")
            )
        )

    def components(self) -> list[tuple[float, float, float]]:
        return list(zip(self.shares, self.means, self.stddevs, strict=True))

    def log_terms(self, x: Column) -> list[Column]:
        """Return ``log(share * density)`` at ``x`` for each component."""
        return [
            normal_log_density(x, mean, stddev) + math.log(share)
            for share, mean, stddev in self.components()
        ]

    def log_density(self, x: Column) -> Column:
        return log_sum_exp(self.log_terms(x))

    def columns(self) -> list[Column]:
        return [
            F.lit(list(values)).alias(name) for name, values in self._asdict().items()
        ]


class MixtureFit(NamedTuple):
    """Result of an EM step: ``score`` is the mean log density under ``mixture``; ``improved`` is the next estimate."""

    score: float
    mixture: Mixture
    improved: Mixture
    n_weights: int


def fit_mixture(weights: DataFrame) -> MixtureFit | None:
    """Fit the mixture by running EM to convergence. Return None if there are fewer than three distinct weights."""
    weight_counts = materialize(
        filter_finite_weights(weights).groupBy("x").agg(F.sum("n").alias("n"))
    )
    order_stats = OrderStatistics(weight_counts)
    if len(order_stats.cells) < N_COMPONENTS and weight_counts.count() < N_COMPONENTS:
        return None

    tercile_mixture = _init_from_terciles(weight_counts, order_stats)
    fit = max(
        _run_em_step(weight_counts, tercile_mixture),
        _run_em_step(
            weight_counts, _fit_on_histogram(order_stats.cells, tercile_mixture)
        ),
    )
    while (
        next_fit := _run_em_step(weight_counts, fit.improved)
    ).score - fit.score >= _CONVERGENCE_TOLERANCE:
        fit = next_fit
    return fit


def _init_from_terciles(
    weight_counts: DataFrame, order_stats: OrderStatistics
) -> Mixture:
    """Initialize one component per weight tercile. Ties at a boundary are split between the adjacent terciles."""
    sizes = [
        (order_stats.count + N_COMPONENTS - 1 - tercile) // N_COMPONENTS
        for tercile in range(N_COMPONENTS)
    ]
    rank_bounds = list(accumulate(sizes, initial=0))
    value_bounds = order_stats.at(1, *rank_bounds[1:])
    cumulative_counts = {
        bound: sum(cell.count for cell in order_stats.cells if cell.high <= bound)
        for bound in value_bounds
    }

    x, masses = F.col("x"), []
    for (start, stop), (low, high) in zip(
        pairwise(rank_bounds), pairwise(value_bounds), strict=True
    ):
        low_mass = min(cumulative_counts[low], stop) - start
        high_mass = F.col("n") - (cumulative_counts[high] - stop)
        interior_mass = F.when(x.between(low, high), F.col("n")).otherwise(0)
        masses.append(
            F.when(x == low, low_mass)
            .when(x == high, high_mass)
            .otherwise(interior_mass)
        )
    return _run_m_step(weight_counts, masses, centres=value_bounds[1:])[0]


def _run_em_step(weight_counts: DataFrame, mixture: Mixture) -> MixtureFit:
    """Score the mixture on all weights and run one EM update in a single pass."""
    log_terms = {
        f"term_{k}": term for k, term in enumerate(mixture.log_terms(F.col("x")))
    }
    scored = weight_counts.withColumns(log_terms).withColumn(
        "log_density", log_sum_exp([F.col(name) for name in log_terms])
    )
    masses = [F.expr(f"n * exp({name} - log_density)") for name in log_terms]
    extra_aggs = F.expr("sum(n * log_density) / sum(n)"), F.sum("n")
    updated_mixture, (score, n_weights) = _run_m_step(
        scored, masses, mixture.means, *extra_aggs
    )
    return MixtureFit(
        _round_for_determinism(score), mixture, updated_mixture, n_weights
    )


def _run_m_step(
    weight_counts: DataFrame,
    masses: Sequence[Column],
    centres: Sequence[float],
    *extra_aggs: Column,
) -> tuple[Mixture, tuple]:
    """Estimate a mixture from per-row component masses, computing ``extra_aggs`` in the same pass.

    Moments are computed about a nearby centre to keep the variance of narrow components numerically stable.
    """
    moment_aggs = []
    for mass, centre in zip(masses, centres, strict=True):
        offset = F.col("x") - centre
        moment_aggs += [
            F.sum(mass),
            F.sum(mass * offset),
            F.sum(mass * offset * offset),
        ]
    row = weight_counts.agg(F.array(*moment_aggs), *extra_aggs).first()

    mass, offset_sum, squared_offset_sum = np.reshape(row[0], (-1, 3)).T
    mass = np.maximum(mass, _MIN_MASS)
    mean_offset = offset_sum / mass
    return (
        Mixture.from_moments(
            mass, centres + mean_offset, squared_offset_sum / mass - mean_offset**2
        ),
        row[1:],
    )


def _fit_on_histogram(
    cells: Sequence[HistogramCell], initial_mixture: Mixture
) -> Mixture:
    """Run EM locally on the histogram, assuming weights are uniformly distributed within each cell."""
    low, high, counts = np.array(cells).T[:, :, None]
    x = (low + high) / 2
    cell_variance = (high - low) ** 2 / 12
    mixture = initial_mixture
    for _ in range(_HISTOGRAM_EM_STEPS):
        shares, means, stddevs = np.array(mixture)
        log_terms = np.log(shares / stddevs) - ((x - means) ** 2 + cell_variance) / (
            2 * stddevs**2
        )
        masses = counts * np.exp(
            log_terms - np.logaddexp.reduce(log_terms, axis=1, keepdims=True)
        )
        mass = np.maximum(masses.sum(axis=0), _MIN_MASS)
        means = (masses * x).sum(axis=0) / mass
        mixture = Mixture.from_moments(
            mass,
            means,
            (masses * ((x - means) ** 2 + cell_variance)).sum(axis=0) / mass,
        )
    return mixture


def _round_for_determinism(value: float) -> float:
    """Round to 12 significant digits, since the trailing digits of a distributed sum depend on partitioning."""
    return float(f"{value:.11e}")


def compute_objective_terms(weights: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the mixture's true log-likelihood and the share-weighted sum of its component log-likelihoods.

    The weighted sum is a lower bound on the log-likelihood, and peaks when every component equals the single
    Gaussian fit.
    """
    x, components = F.col("x"), []
    for k, (share, mean, stddev) in enumerate(mixture.components()):
        objective_part = (
            F.zeroifnull(F.sum(normal_log_density(x, mean, stddev))) * share
        )
        components.append(
            {
                "component": k,
                "mean": mean,
                "stddev": stddev,
                "share": share,
                "objective_part": objective_part,
            }
        )
    return filter_finite_weights(weights).select(
        explode_records(components),
        total(component["objective_part"] for component in components).alias(
            "objective"
        ),
        F.zeroifnull(F.sum(mixture.log_density(x))).alias("log_likelihood"),
    )


def with_load_class(df: DataFrame, weight: Column, mixture: Mixture) -> DataFrame:
    """Add each weight's ``log_density``, most likely ``component`` and ``membership`` probability for that component."""
    log_terms = [F.col("terms")[k] for k in range(len(mixture.shares))]
    return (
        df.withColumn(
            "terms",
            F.when(weight <= MAX_SCORED_WEIGHT, F.array(*mixture.log_terms(weight))),
        )
        .withColumns(
            {
                "log_density": log_sum_exp(log_terms),
                "component": F.expr("int(array_position(terms, array_max(terms))) - 1"),
                "membership": 1
                / total(F.exp(term - F.array_max("terms")) for term in log_terms),
            }
        )
        .drop("terms")
    )
