"""Queries that validate, reshape and export the plant's data matrices."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.functions.text import is_blank
from shadowsift.operators import catalog
from shadowsift.operators.indexing import with_row_index
from shadowsift.operators.reshape import (
    select_feature_columns,
    unpivot_to_cells,
    pivot_cells,
    transpose,
)
from shadowsift.operators.validation import is_valid_row
from shadowsift.plans.preparation import validate_table, write_training_table
from shadowsift.plans.reports import write_report
from shadowsift.sources.headers import read_header_list
from shadowsift.sources.numeric_text import export_matrix, parse_lines, read_numeric_csv
from shadowsift.sources.plant_tables import (
    CELL_COLUMNS,
    MEASURES,
    PREDICTORS,
    SPECTRUM_PREDICTORS,
    TIMED_LINE_FIELDS,
    TRAIN_LINE_FIELDS,
    read_dataset_headers,
    read_distinct_observations,
    read_table,
)

EXPORTED_PREDICTORS = ["x7", "x1", "x3"]


def read_header_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the position, name and role of every column from each dataset's header file."""
    return read_dataset_headers(spark, sf_dir)


def quarantine_matrix_lines(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid input lines and return the location and rejection reason of each."""

    def get_rejected_lines(dataset: str, n_fields: int) -> DataFrame:
        lines_df = read_table(spark, sf_dir, f"{dataset}_lines")
        return parse_lines(lines_df, n_fields).rejected.withColumn(
            "dataset", F.lit(dataset)
        )

    rejected_df = get_rejected_lines("train", len(TRAIN_LINE_FIELDS)).unionByName(
        get_rejected_lines("timed", len(TIMED_LINE_FIELDS))
    )
    quarantine_df = write_report({"quarantine": rejected_df}, output)["quarantine"]
    return quarantine_df.select(
        "dataset", "file_name", "line_no", "n_fields", "reason", "field_no"
    )


def validate_observations(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Split observations into valid and quarantined rows, and count the invalid values per column."""
    profile_df = validate_table(
        read_table(spark, sf_dir, "observations"), "obs_id", MEASURES, output
    )
    return profile_df.select(
        "feature",
        "n_null",
        "n_nan",
        "n_infinite",
        "n_only_fault",
        "is_constant",
        "n_rows",
        "n_repeats",
        "n_usable",
    )


def export_selected_matrix(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export the key, label and three predictors as CSV with a separate header file, and read them back."""
    selected_df = select_feature_columns(
        read_table(spark, sf_dir, "observations"),
        EXPORTED_PREDICTORS,
        keep=["obs_id", "label"],
    )
    export = export_matrix(
        selected_df.where(is_valid_row([*EXPORTED_PREDICTORS, "label"])).dropDuplicates(
            ["obs_id"]
        ),
        output,
    )
    return read_numeric_csv(
        spark,
        export.data_path,
        read_header_list(spark, export.header_path),
        key="obs_id",
    )


def index_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each non-blank training line a zero-based index across all files, as a surrogate key."""
    lines_df = read_table(spark, sf_dir, "train_lines").where(~is_blank(F.col("line")))
    return with_row_index(
        lines_df.select("file_name", "line_no"), ["file_name", "line_no"]
    )


def observations_to_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot the observations to one record per cell, with its row key and column position."""
    return unpivot_to_cells(
        read_distinct_observations(spark, sf_dir), ["obs_id"], MEASURES
    )


def cells_to_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot cells into matrix rows, using the latest version of each cell."""
    return pivot_cells(read_table(spark, sf_dir, "cells"), CELL_COLUMNS).drop(
        "updated_at"
    )


def transpose_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transpose the spectra that have the expected length, in chunks of 1024 samples."""
    spectra_df = read_table(spark, sf_dir, "spectra").where(
        F.array_size("vals") == SPECTRUM_PREDICTORS + 1
    )
    return transpose(spectra_df, "sample_id", "vals")


def column_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the column positions present in the spectra with the names in their header."""
    header_df = read_dataset_headers(spark, sf_dir).where(F.col("dataset") == "spectra")
    return catalog.build_column_catalog(
        read_table(spark, sf_dir, "spectra"), "vals", header_df
    )


def assemble_features(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the usable observations with a feature vector, and show that vector as an array."""
    training_df = write_training_table(
        read_table(spark, sf_dir, "observations"), "obs_id", "label", PREDICTORS, output
    )
    return training_df.withColumn("features", vector_to_array("features"))
