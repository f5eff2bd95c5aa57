"""Moments, z-scores and p-values of the plant's measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.defaults import ALPHA
from shadowsift.functions.numeric import is_finite
from shadowsift.operators import statistics
from shadowsift.operators.reshape import get_latest_cells
from shadowsift.sources.plant_tables import (
    MEASURES,
    PREDICTORS,
    read_distinct_observations,
    read_table,
)


def column_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean, population variance and standard deviation of each predictor and the label."""
    return statistics.compute_column_moments(
        read_distinct_observations(spark, sf_dir), MEASURES
    ).drop("lowest", "highest")


def column_moments_by_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the moments of each column per unit. Observations with a null `unit_id` form one group."""
    moments_df = statistics.compute_column_moments(
        read_distinct_observations(spark, sf_dir), MEASURES, by=["unit_id"]
    )
    return moments_df.drop("lowest", "highest")


def zscore_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardise each predictor over the whole table and return the z-scores as `z1` to `z12`."""
    zscore_cols = {
        f"z{col_no}": predictor for col_no, predictor in enumerate(PREDICTORS, start=1)
    }
    return statistics.add_zscores(
        read_distinct_observations(spark, sf_dir), zscore_cols
    ).select("obs_id", *zscore_cols)


def zscore_within_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the z-score of each cell within its unit and column."""
    cells_df = get_latest_cells(read_table(spark, sf_dir, "cells"), carry=["unit_id"])
    zscores_df = statistics.add_zscores(
        cells_df, {"z": "reading"}, by=["unit_id", "col_no"]
    )
    return zscores_df.select("row_id", "col_no", "unit_id", "reading", "z")


def extreme_zscore_by_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the reading furthest from the mean for each unit and predictor, with its signed z-score."""
    return statistics.compute_extreme_zscores(
        read_distinct_observations(spark, sf_dir), PREDICTORS, by=["unit_id"]
    )


def flag_by_p_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each finite cell's z-score and p-value within its column, and flag p-values below 0.01."""
    cells_df = get_latest_cells(read_table(spark, sf_dir, "cells")).where(
        is_finite(F.col("reading"))
    )
    p_values_df = statistics.add_normal_p_value(
        statistics.add_zscores(cells_df, {"z": "reading"}, by=["col_no"])
    )
    is_outlier = F.coalesce(F.col("p_value") < ALPHA, F.lit(False))
    return p_values_df.select(
        "row_id", "col_no", "z", "p_value", is_outlier.alias("flagged")
    )
