"""Schemas and readers for a process plant's Parquet tables: measurements and past selection logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.sources.folders import Folder
from shadowsift.sources.headers import parse_header_names

PREDICTORS = [f"x{col_no}" for col_no in range(1, 13)]
MEASURES = [*PREDICTORS, "label"]
CELL_COLUMNS = [*PREDICTORS[:8], "label"]
TRAIN_LINE_FIELDS = CELL_COLUMNS
TIMED_LINE_FIELDS = ["epoch_s", *CELL_COLUMNS]
SPECTRUM_PREDICTORS = 120

_LINES_SCHEMA = "file_name string, line_no bigint, line string"
SCHEMAS = {
    "header_files": "dataset string, has_timestamp boolean, header_text string",
    "train_lines": _LINES_SCHEMA,
    "timed_lines": _LINES_SCHEMA,
    "observations": (
        "obs_id bigint, unit_id bigint, ts timestamp_ntz, received_at timestamp_ntz, "
        + ", ".join(f"{name} double" for name in MEASURES)
    ),
    "cells": "row_id bigint, unit_id bigint, col_no int, reading double, received_at timestamp_ntz",
    "spectra": "sample_id bigint, vals array<double>",
    "selection_runs": (
        "run_id bigint, unit_id bigint, dataset string, rule_name string, n_trials int, started_at timestamp_ntz"
    ),
    "trial_scores": (
        "run_id bigint, round_no int, trial_no int, col_no int, is_shadow boolean, importance double, "
        "logged_at timestamp_ntz"
    ),
    "holdout_scores": "run_id bigint, round_no int, trial_no int, row_no bigint, label double, prediction double",
}

_MAX_BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` as a file stream with size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", _MAX_BYTES_PER_BATCH
    )
    # The streaming file source only accepts a single file as a glob pattern, hence the braces.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")


def table_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Return the total size of a table's files in bytes."""
    return Folder(spark, f"{folder}/{name}.parquet").size()


def read_distinct_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the observations, deduplicating redelivered rows by `obs_id`."""
    return read_table(spark, folder, "observations").dropDuplicates(["obs_id"])


def read_dataset_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each header into `dataset`, `col_no`, `feature` and `role`, skipping any leading timestamp."""
    headers_df = read_table(spark, folder, "header_files")
    return parse_header_names(
        headers_df, "header_text", skip=F.col("has_timestamp").cast("int")
    ).drop("has_timestamp")
