"""Poisson and normal probabilities, computed in log space for numerical stability with long labels and far tails."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.edits import EDIT_COUNT_FIELDS
from docketry.settings import NoiseRates

# A probability or density below this is reported as 0.
MIN_PROBABILITY = 1e-300

LOG_SQRT_TWO_PI = math.log(2 * math.pi) / 2

_FACTORIAL_TABLE_SIZE = 32


def total(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def array_sum(array_expr: str) -> Column:
    """Sum an array of doubles, given as a SQL expression."""
    return F.expr(f"aggregate({array_expr}, 0D, (sum, term) -> sum + term)")


def log_factorial(count: Column) -> Column:
    """Compute ln(k!) from a lookup table, or for larger k with Stirling's series (accurate to 13 digits there)."""
    lookup = F.expr(
        f"array({', '.join(f'{math.lgamma(k + 1)}D' for k in range(_FACTORIAL_TABLE_SIZE))})"
    )
    k = count.cast("double")
    corrections = (1 / 12 - (1 / 360 - 1 / 1260 / (k * k)) / (k * k)) / k
    return F.coalesce(
        F.get(lookup, count), (k + 0.5) * F.ln(k) - k + LOG_SQRT_TWO_PI + corrections
    )


def noise_log_likelihood(
    edits: Column, rates: NoiseRates, scale: Column | None = None
) -> Column:
    """Compute the log-likelihood of ``edit_counts`` as three independent Poisson counts.

    The means are ``rates`` times ``scale``. A mean of 0 puts all probability mass on a count of 0.
    """
    counts, scale = [edits[name] for name in EDIT_COUNT_FIELDS], (
        F.lit(1.0) if scale is None else scale
    )
    terms = (
        xlogy(count, scale * rate) - log_factorial(count)
        for count, rate in zip(counts, rates, strict=True)
    )
    return total(terms) - scale * sum(rates)


def xlogy(count: Column, mean: Column) -> Column:
    """Return ``count * ln(mean)``, or 0 when ``count`` is 0 regardless of the mean."""
    return F.when(count == 0, 0.0).otherwise(
        count * F.coalesce(F.ln(mean), F.lit(-math.inf))
    )


def from_log(log_value: Column) -> Column:
    return F.when(log_value < math.log(MIN_PROBABILITY), 0.0).otherwise(
        F.exp(log_value)
    )


def normal_log_density(x: Column, mean: float, stddev: float) -> Column:
    z = (x - mean) / stddev
    return z * z * -0.5 - (math.log(stddev) + LOG_SQRT_TWO_PI)


def log_sum_exp(log_terms: Sequence[Column]) -> Column:
    """Compute the log-sum-exp of two or more terms whose exponentials may each underflow a double."""
    max_term = F.greatest(*log_terms)
    return max_term + F.ln(total(F.exp(term - max_term) for term in log_terms))
