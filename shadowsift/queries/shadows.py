"""Queries for the randomized steps of feature selection: permutation, shadow features and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.operators import permutation
from shadowsift.operators.validation import validate_arrays
from shadowsift.plans import studies
from shadowsift.plans.preparation import write_split
from shadowsift.queries.common import QUICK_VOTE, observation_rows
from shadowsift.sources.plant_tables import (
    MEASURES,
    PREDICTORS,
    SPECTRUM_PREDICTORS,
    read_distinct_observations,
    read_table,
)


def permute_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Permute each predictor of the observations independently to break its association with the label."""
    observations_df = read_distinct_observations(spark, sf_dir).select(
        "obs_id", *MEASURES
    )
    return permutation.permute_columns(observations_df, "obs_id", PREDICTORS)


def permute_within_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Permute each predictor of the observations within each unit."""
    observations_df = read_distinct_observations(spark, sf_dir).select(
        "obs_id", "unit_id", *MEASURES
    )
    return permutation.permute_columns(
        observations_df, "obs_id", PREDICTORS, by=["unit_id"]
    )


def add_shadows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid spectra with a shadow feature for each predictor."""
    valid_df = validate_arrays(
        read_table(spark, sf_dir, "spectra"), "vals", SPECTRUM_PREDICTORS + 1
    ).usable
    samples_df = valid_df.select(
        "sample_id",
        F.slice("vals", 1, SPECTRUM_PREDICTORS).alias("predictors"),
        F.element_at("vals", -1).alias("label"),
    )
    with_shadows_df = permutation.add_shadows(
        samples_df, "sample_id", SPECTRUM_PREDICTORS
    )
    return with_shadows_df.select("sample_id", "predictors", "shadows", "label")


def check_shadows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that a vote round's shadow features keep their distribution and are uncorrelated with the label."""
    return studies.check_shadows(observation_rows(spark, sf_dir), QUICK_VOTE)


def train_test_split(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write a roughly 70/30 train/test split of the observations and return each row's assignment."""
    train_df, test_df = write_split(
        read_table(spark, sf_dir, "observations"), "obs_id", output=output
    )
    assignments_df = train_df.withColumn("side", F.lit("train")).unionByName(
        test_df.withColumn("side", F.lit("test"))
    )
    return assignments_df.select("obs_id", "unit_id", "side")
