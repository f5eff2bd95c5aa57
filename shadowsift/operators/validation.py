"""Data quality checks that detect rows and columns unsuitable for training a forest."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.names import quoted_col, quote_identifiers
from shadowsift.functions.numeric import all_finite, finite_or_null, is_finite
from shadowsift.operators.reshape import unpivot_to_cells


class ValidationResult(NamedTuple):
    """A table split into disjoint sets of valid and quarantined rows."""

    usable: DataFrame
    quarantined: DataFrame


def is_valid_row(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all of `columns` are finite."""
    return all_finite(F.array(quote_identifiers(columns)))


def find_non_finite_columns(columns: Sequence[str]) -> Column:
    """Return an array of the names of the `columns` that are not finite in each row."""
    values = F.array(quote_identifiers(columns))
    return F.array_compact(
        F.zip_with(
            F.lit(list(columns)), values, lambda name, x: F.when(~is_finite(x), name)
        )
    )


def validate_rows(
    df: DataFrame, columns: Sequence[str], once_per: Sequence[str] = ()
) -> ValidationResult:
    """Quarantine rows with a non-finite value in any of `columns`, listing those columns in `faulty_columns`.

    If `once_per` is given, the valid and quarantined rows are each deduplicated on those columns.
    """
    splits = [df.where(is_valid_row(columns)), df.where(~is_valid_row(columns))]
    valid_df, invalid_df = (
        split_df.dropDuplicates(list(once_per)) if once_per else split_df
        for split_df in splits
    )
    return ValidationResult(
        valid_df,
        invalid_df.withColumn("faulty_columns", find_non_finite_columns(columns)),
    )


def validate_arrays(df: DataFrame, column: str, width: int) -> ValidationResult:
    """Quarantine rows whose array does not hold exactly `width` finite numbers, adding a `reason` column."""
    has_expected_width = F.array_size(quoted_col(column)).eqNullSafe(width)
    is_valid = has_expected_width & all_finite(quoted_col(column))
    reason = F.when(has_expected_width, "not_finite").otherwise("width")
    return ValidationResult(
        df.where(is_valid), df.where(~is_valid).withColumn("reason", reason)
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of data quality metrics per column, even if the table is empty.

    The metrics are `n_null`, `n_nan`, `n_infinite`, `n_only_fault` (rows that are invalid only because
    of this column), `is_constant` (at most one distinct finite value), `n_rows` and `n_usable`.
    """
    invalid_count_expr = F.when(is_valid_row(columns), 0).otherwise(
        F.size(find_non_finite_columns(columns))
    )
    padded_df = append_null_row(
        df.select(*quote_identifiers(columns), invalid_count_expr.alias("_faults"))
    )
    reading = F.col("reading")
    n_invalid_cols = F.col("_faults")
    finite_reading = finite_or_null(reading)
    return (
        unpivot_to_cells(padded_df, ["_faults"], columns)
        .groupBy("feature")
        .agg(
            (F.count(n_invalid_cols) - F.count(reading)).alias("n_null"),
            F.count_if(F.isnan(reading)).alias("n_nan"),
            F.count_if(F.abs(reading) == math.inf).alias("n_infinite"),
            F.count_if(finite_reading.isNull() & (n_invalid_cols == 1)).alias(
                "n_only_fault"
            ),
            F.min(finite_reading)
            .eqNullSafe(F.max(finite_reading))
            .alias("is_constant"),
            F.count(n_invalid_cols).alias("n_rows"),
            F.count_if(n_invalid_cols == 0).alias("n_usable"),
        )
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that per-column reports list every column even when `df` is empty."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).select(), allowMissingColumns=True
    )
