"""End-to-end feature selection from numeric text files and a separate header file."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shadowsift.functions.names import make_unique_names
from shadowsift.operators.indexing import add_array_hash_key
from shadowsift.operators.reshape import unpack_array
from shadowsift.operators.validation import ValidationResult
from shadowsift.plans.selection import Selection, run_selection
from shadowsift.plans.settings import Settings
from shadowsift.sources.headers import read_header_list
from shadowsift.sources.numeric_text import parse_lines, read_lines


class HeaderError(ValueError):
    """The header file does not name at least one predictor and a label."""


def select_from_files(
    spark: SparkSession,
    data_path: str,
    header_path: str,
    settings: Settings,
    *,
    skip: int = 0,
    output: str | None = None,
    max_trials: int | None = None,
) -> Selection:
    """Run feature selection on headerless CSV files whose last field is the label.

    A line is valid if it has exactly one finite number per name in the header file; all other
    non-blank lines are quarantined. The first `skip` fields, such as a timestamp, are dropped
    after validation. Duplicate lines are kept.
    """
    header = read_header_list(spark, header_path)
    names = header[skip:]
    if len(names) < 2:
        raise HeaderError(
            f"{header_path} must name at least one predictor and the label, but has {names}"
        )
    parsed_df, rejected_df = parse_lines(read_lines(spark, data_path), len(header))
    valid_df = unpack_array(
        add_array_hash_key(parsed_df, "vals"),
        "vals",
        make_unique_names(names, reserved=["row_id"]),
        skip,
    )
    return run_selection(
        ValidationResult(valid_df, rejected_df),
        settings,
        names=names[:-1],
        output=output,
        max_trials=max_trials,
    )
