"""Decision rules and test statistics based on a feature's hit count across trials."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESCALING_BITS = 512


def exceeds_vote_threshold(hits: Column, n_trials: Column, ratio: float) -> Column:
    """Return `hits > ratio * (n_trials - 1)`, using decimal arithmetic so that the threshold is exact."""
    return hits > F.lit(Decimal(str(ratio))) * (n_trials - 1)


def proportion_z(hits: Column, n_trials: Column) -> Column:
    """Return the one-proportion z-statistic of `hits` under the null hypothesis p = 0.5."""
    return (2 * hits - n_trials) / F.sqrt(n_trials)


def extreme_z(hits: Column, n_trials: Column) -> Column:
    """Return the z-score with the largest magnitude in a series of misses (0) and hits (1).

    This is the z-score of the less frequent outcome, or of a miss on a tie. Null if all outcomes are equal.
    """
    misses = n_trials - hits
    magnitude = F.sqrt(F.try_divide(F.greatest(hits, misses), F.least(hits, misses)))
    return F.when(hits >= misses, -magnitude).otherwise(magnitude)


def binomial_p_value(hits: Column, n_trials: Column) -> Column:
    """Return the p-value of an exact two-sided binomial test with p = 0.5: twice the smaller tail, capped at 1.

    The binomial coefficients are summed iteratively. The division by `2 ** n_trials` is applied
    incrementally to avoid overflow for any number of trials.
    """

    def add_term(acc: Column, k: Column) -> Column:
        scale_bits = F.when(
            acc.total > 2.0**_RESCALING_BITS, _RESCALING_BITS
        ).otherwise(0)
        term, total = (
            value * F.pow(0.5, scale_bits) for value in (acc.term, acc.total)
        )
        return F.struct(
            term * (n_trials - k) / (k + 1), total + term, acc.owed - scale_bits
        )

    initial = F.struct(
        F.lit(1.0).alias("term"),
        F.lit(0.0).alias("total"),
        (n_trials - 1).alias("owed"),
    )
    k_values = F.sequence(F.lit(0), F.least(hits, n_trials - hits))
    return F.aggregate(
        k_values,
        initial,
        add_term,
        lambda acc: F.least(acc.total * F.pow(0.5, acc.owed), F.lit(1.0)),
    )
