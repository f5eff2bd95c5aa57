"""Population moments, z-scores and prediction error. Non-finite values are ignored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.names import quoted_col, quote_identifiers
from shadowsift.functions.numeric import (
    finite_or_null,
    z_score,
    stddev,
    two_sided_p_value,
    variance,
)
from shadowsift.operators.joins import join_group_values
from shadowsift.operators.reshape import unpivot_to_cells
from shadowsift.operators.validation import append_null_row

_EXTREME_TIE_TOLERANCE = 1e-6


def compute_column_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n`, `mean`, `variance`, `stddev`, `lowest` and `highest` per group and `feature`.

    Uses the population variance (divided by n). A column with no finite values has n = 0 and nulls for the rest.
    """
    projected_df = df.select(quote_identifiers([*by, *columns]))
    reading = F.col("reading")
    return (
        unpivot_to_cells(
            projected_df if by else append_null_row(projected_df), by, columns
        )
        .withColumn("reading", finite_or_null(reading))
        .groupBy(*quote_identifiers(by), "feature")
        .agg(
            F.count(reading).alias("n"),
            F.avg(reading).alias("mean"),
            variance(reading).alias("variance"),
            stddev(reading).alias("stddev"),
            F.min(reading).alias("lowest"),
            F.max(reading).alias("highest"),
        )
    )


def column_mean(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `mean` per group and `feature`."""
    return compute_column_moments(df, columns, by).select(
        *quote_identifiers(by), "feature", "mean"
    )


def column_variance(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the population `variance` per group and `feature`."""
    return compute_column_moments(df, columns, by).select(
        *quote_identifiers(by), "feature", "variance"
    )


def column_stddev(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the population `stddev` per group and `feature`."""
    return compute_column_moments(df, columns, by).select(
        *quote_identifiers(by), "feature", "stddev"
    )


def merge_moments(
    left: DataFrame, right: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge the `compute_column_moments` results of two disjoint tables into the moments of their union.

    Sums squared deviations rather than raw squares, which preserves precision when the variance is
    small relative to the mean.
    """
    n, total_count = F.col("n"), F.sum("n")
    lowest = F.min("lowest")
    highest = F.max("highest")
    ss_within = F.sum(n * F.col("variance"))
    ss_between = (
        F.try_divide(F.product(n), total_count) * (F.max("mean") - F.min("mean")) ** 2
    )
    merged_variance = F.when(lowest == highest, 0.0).otherwise(
        F.try_divide(ss_within + ss_between, total_count)
    )
    return (
        left.unionByName(right)
        .groupBy(*quote_identifiers(by), "feature")
        .agg(
            total_count.alias("n"),
            F.try_divide(F.sum(n * F.col("mean")), total_count).alias("mean"),
            merged_variance.alias("variance"),
            F.sqrt(merged_variance).alias("stddev"),
            lowest.alias("lowest"),
            highest.alias("highest"),
        )
    )


def add_zscores(
    df: DataFrame, column_map: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add z-scores computed within groups. `column_map` maps each output column to its source column.

    A z-score is null if the value is not finite or the group's finite values are all equal.
    """
    values = [
        finite_or_null(quoted_col(source_col)) for source_col in column_map.values()
    ]
    aggregates, zscore_cols = [], []
    for index, (name, value) in enumerate(zip(column_map, values)):
        mean_col = f"_mean_{index}"
        stddev_col = f"_spread_{index}"
        aggregates += [F.avg(value).alias(mean_col), stddev(value).alias(stddev_col)]
        zscore_cols.append(
            z_score(value, F.col(mean_col), F.col(stddev_col)).alias(name)
        )
    group_stats_df = df.groupBy(quote_identifiers(by)).agg(*aggregates)
    return join_group_values(df, group_stats_df, by).select(
        *quote_identifiers(df.columns), *zscore_cols
    )


def compute_extreme_zscores(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the signed `z` of largest magnitude and its `reading`, per group and `feature` with `n` > 0.

    The extreme is always the minimum or the maximum, so one aggregation is enough. Ties, within
    rounding tolerance, resolve to the minimum. Constant columns yield nulls.
    """
    mean, std = F.col("mean"), F.col("stddev")
    min_z, max_z = (z_score(F.col(bound), mean, std) for bound in ("lowest", "highest"))
    reading = F.when(max_z + min_z >= _EXTREME_TIE_TOLERANCE, F.col("highest")).when(
        std > 0, F.col("lowest")
    )
    return (
        compute_column_moments(df, columns, by)
        .where(F.col("n") > 0)
        .withColumn("reading", reading)
        .select(
            *quote_identifiers(by),
            "feature",
            "n",
            "reading",
            z_score(F.col("reading"), mean, std).alias("z"),
        )
    )


def add_normal_p_value(df: DataFrame, z_col: str = "z") -> DataFrame:
    """Add `p_value`, the two-sided standard normal p-value of `z_col`."""
    return df.withColumn("p_value", two_sided_p_value(quoted_col(z_col)))


def compute_rmse(
    df: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `rmse` per group over the `n_rows` rows where both values are finite; `n_skipped` counts the rest."""
    residual = finite_or_null(quoted_col(label)) - finite_or_null(
        quoted_col(prediction)
    )
    return df.groupBy(quote_identifiers(by)).agg(
        F.count(residual).alias("n_rows"),
        F.count_if(residual.isNull()).alias("n_skipped"),
        F.sqrt(F.avg(residual * residual)).alias("rmse"),
    )
