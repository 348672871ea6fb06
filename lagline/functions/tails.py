"""Survival functions (upper-tail probabilities) for significance tests, evaluated as series in native Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this cutoff the Kolmogorov tail probability is 1 to double precision; above it, this many terms suffice.
_KOLMOGOROV_FLOOR = 0.15
_KOLMOGOROV_TERMS = 40


def kolmogorov_tail(x: Column) -> Column:
    """Return P(K > x) for the asymptotic distribution of the Kolmogorov-Smirnov statistic."""

    def add_term(acc: Column, k: Column) -> Column:
        return acc + (k % 2 * 4 - 2) * F.exp(-2 * F.pow(k * x, 2))

    series = F.aggregate(
        F.sequence(F.lit(_KOLMOGOROV_TERMS), F.lit(1)), F.lit(0.0), add_term
    )
    return F.when(x < _KOLMOGOROV_FLOOR, 1.0).otherwise(F.least(series, F.lit(1.0)))


def _log_factorial_of_half(k: Column) -> Column:
    """Return ln Gamma(k/2 + 1) for a positive integer k."""
    base = (k % 2) * math.lgamma(0.5)
    return F.aggregate(
        F.sequence(k, F.lit(1), F.lit(-2)), base, lambda acc, i: acc + F.log(i / 2)
    )


def chi_square_tail(x: Column, dof: Column) -> Column:
    """Return P(X > x) for a chi-square distribution, accurate to about 1e-14, via the lower incomplete gamma series."""
    half_x, shape = x / 2, dof / 2
    n_terms = (half_x + 10 * F.sqrt(half_x) + 30).cast("int")
    series = F.aggregate(
        F.sequence(n_terms, F.lit(1)),
        F.lit(1.0),
        lambda acc, i: 1 + acc * half_x / (shape + i),
    )
    cdf = F.exp(shape * F.log(half_x) - half_x - _log_factorial_of_half(dof)) * series
    # Beyond this bound the tail probability is below exp(-36) (Laurent and Massart, 2000).
    is_negligible = x > dof + 12 * F.sqrt(dof) + 72
    return (
        F.when((x <= 0) | (dof < 1), 1.0)
        .when(is_negligible, 0.0)
        .otherwise(F.greatest(1 - cdf, F.lit(0.0)))
    )
