"""Finiteness checks, population statistics and normal tail probabilities."""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUADRATURE_STEP = 0.5
_QUADRATURE_NODES = [(k + 0.5) * _QUADRATURE_STEP for k in range(12)]
_ERFC_UNDERFLOW = 28.0


def is_finite(value: Column) -> Column:
    """Return true unless `value` is null, NaN or infinite. The result is never null."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null so that aggregates ignore them."""
    return F.when(F.abs(value) < math.inf, value)


def all_finite(values: Column) -> Column:
    """Return true if the array `values` is non-empty and all elements are finite. The result is never null."""
    # Unlike `forall`, these functions support codegen. `array_contains` returns false only if the
    # array contains neither the value nor a null.
    no_nan_or_null = ~F.array_contains(values, math.nan)
    bounded = (F.array_min(values) > -math.inf) & (F.array_max(values) < math.inf)
    return F.coalesce(no_nan_or_null & bounded, F.lit(False))


def variance(value: Column) -> Column:
    """Aggregate function: return the population variance, exactly 0 for constant input.

    Rounding errors from merging partial aggregates can leave `var_pop` slightly above 0, which would
    give z-scores a near-zero denominator.
    """
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))


def stddev(value: Column) -> Column:
    """Aggregate function: return the population standard deviation, exactly 0 for constant input."""
    return F.sqrt(variance(value))


def correlation(left: Column, right: Column) -> Column:
    """Aggregate function: return the Pearson correlation, or null if either column is constant."""
    return F.try_divide(F.covar_pop(left, right), stddev(left) * stddev(right))


def z_score(value: Column, mean: Column, std: Column) -> Column:
    """Return `(value - mean) / std`, or null if `std` is 0."""
    return F.try_divide(value - mean, std)


def critical_z(alpha: float) -> float:
    """Return the two-sided critical z-value for significance level `alpha`."""
    return -NormalDist().inv_cdf(alpha / 2)


def two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of `z`: twice the standard normal CDF at `-abs(z)`.

    Spark SQL has no error function, so this evaluates erfc by the midpoint rule with a pole
    correction (Hunter and Regan, Mathematics of Computation 26, 1972). Twelve nodes reach double
    precision. `z` is inlined repeatedly, so pass a column reference rather than a complex expression.
    """
    x = F.abs(z) / math.sqrt(2)
    x_squared = z * z / 2
    series = sum(
        math.exp(-node * node) / (x_squared + node * node) for node in _QUADRATURE_NODES
    )
    integral = 2 * _QUADRATURE_STEP / math.pi * x * F.exp(-x_squared) * series
    pole = F.when(
        x < math.pi / _QUADRATURE_STEP,
        2 / (1 + F.exp(2 * math.pi / _QUADRATURE_STEP * x)),
    ).otherwise(0.0)
    return F.when(x.between(_ERFC_UNDERFLOW, math.inf), 0.0).otherwise(integral + pole)
