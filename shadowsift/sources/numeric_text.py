"""Read, load and export headerless numeric CSV files, quarantining invalid lines on load."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.functions.names import make_unique_names
from shadowsift.functions.numeric import all_finite
from shadowsift.functions.text import (
    field_error_reason,
    is_blank,
    has_only_numeric_chars,
    is_simple_numeric_row,
    split_fields,
)
from shadowsift.operators.reshape import unpack_array
from shadowsift.sources.journal import publish

FILE_PATH_COL = "file_path"


class ParsedLines(NamedTuple):
    """Loaded and rejected lines. Every non-blank line appears in exactly one of the two."""

    loaded: DataFrame
    rejected: DataFrame


class ExportedMatrix(NamedTuple):
    """Output paths of an exported matrix."""

    data_path: str
    header_path: str


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` as (`file_path`, `line`) rows, accepting LF or CRLF endings."""
    raw_line = F.col("value")
    line = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return raw_df.select(
        F.col("_metadata.file_path").alias(FILE_PATH_COL), line.alias("line")
    )


def parse_lines(
    lines_df: DataFrame, width: int, finite_only: bool = True
) -> ParsedLines:
    """Parse the `line` column, loading lines of exactly `width` numbers and rejecting the rest.

    Both outputs keep the other columns of `lines_df`; blank lines are dropped. Loaded rows hold the
    parsed numbers in the `vals` array. Rejected rows keep the raw line and add `n_fields`, `reason`
    and `field_no`. The reason is 'width', or the `field_error_reason` of the first invalid field.

    If `finite_only` is false, empty fields load as null, and NaN and infinite values are preserved.
    """
    parsed_df = _parse_numeric_fields(lines_df)
    is_valid = _is_valid_line(width, finite_only)
    n_fields = F.size("vals")
    invalid_field = F.element_at(split_fields(F.col("line")), F.col("field_no"))
    # Both outputs scan all lines, but the rejected output only casts those that may be invalid.
    candidates_df = _parse_numeric_fields(
        lines_df.where(~is_simple_numeric_row(F.col("line"), width))
    )
    rejected_df = (
        candidates_df.where(~is_valid)
        .withColumns(
            {
                "n_fields": n_fields,
                "field_no": F.when(
                    n_fields == width, _first_invalid_field_position(finite_only)
                ),
            }
        )
        .withColumn(
            "reason",
            F.when(n_fields == width, field_error_reason(invalid_field)).otherwise(
                "width"
            ),
        )
    )
    return ParsedLines(parsed_df.where(is_valid).drop("line"), rejected_df.drop("vals"))


def load_numeric_files(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    *,
    skip: int = 0,
    finite_only: bool = True,
    output: str | None = None,
) -> ParsedLines:
    """Load text files with one field per name into the `matrix` and `quarantine` tables.

    The matrix has `file_path` and one double column per name (see `make_unique_names`). The first
    `skip` fields, such as a timestamp, are validated like the rest and then dropped.
    """
    loaded_df, rejected_df = parse_lines(
        read_lines(spark, path), len(names), finite_only
    )
    matrix_df = unpack_array(
        loaded_df,
        "vals",
        make_unique_names(names[skip:], reserved=[FILE_PATH_COL]),
        skip,
    )
    with publish(spark, output, "load") as folder:
        return ParsedLines(
            *folder.write_all({"matrix": matrix_df, "quarantine": rejected_df})
        )


def read_numeric_csv(
    spark: SparkSession, path: str, names: Sequence[str], key: str | None = None
) -> DataFrame:
    """Read numeric CSV files, failing the job on a wrong field count or a non-numeric field.

    Unlike the CSV source's FAILFAST mode, this validates entire lines regardless of column pruning.
    Every column is a double except `key`, which is a bigint so that 64-bit IDs stay exact.
    """
    parse_error = F.raise_error(
        F.format_string(
            f"expected {len(names)} numbers in %s: %s", FILE_PATH_COL, "line"
        )
    )
    valid_or_raise = F.when(
        _is_valid_line(len(names), finite_only=False), True
    ).otherwise(parse_error)

    def build_typed_column(index: int, name: str) -> Column:
        value = (
            split_fields(F.col("line"))[index].cast("bigint")
            if name == key
            else F.col("vals")[index]
        )
        return value.alias(name)

    columns = [
        build_typed_column(index, name)
        for index, name in enumerate(make_unique_names(names))
    ]
    return (
        _parse_numeric_fields(read_lines(spark, path))
        .where(valid_or_raise)
        .select(columns)
    )


def export_matrix(df: DataFrame, output: str | None = None) -> ExportedMatrix:
    """Write a numeric table as headerless CSV under `data`, with column names in a `header` file.

    Doubles are written with enough precision to round-trip exactly. A rerun overwrites the export.
    """
    invalid_names = [name for name in df.columns if set(name) & set(",\r\n")]
    if invalid_names:
        raise ValueError(f"a header file cannot hold the names {invalid_names}")
    with publish(df.sparkSession, output, "export") as folder:
        df.write.csv((folder / "data").path)
        folder.write_text("header", ",".join(df.columns) + "\n")
        return ExportedMatrix((folder / "data").path, (folder / "header").path)


def _parse_numeric_fields(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and add `vals`: each field cast to double, or null if the cast fails."""
    parsed_values = split_fields(F.col("line")).try_cast("array<double>")
    # Exploding a single-element array stops downstream filters from inlining the cast and re-parsing the line.
    return lines_df.where(~is_blank(F.col("line"))).withColumn(
        "vals", F.explode(F.array(parsed_values))
    )


def _is_valid_line(width: int, finite_only: bool) -> Column:
    """Return a predicate for valid lines. Per-field checks only run if the fast check fails."""
    passes_fast_check = has_only_numeric_chars(F.col("line")) & all_finite(
        F.col("vals")
    )
    return (F.size("vals") == width) & (
        passes_fast_check
        if finite_only
        else passes_fast_check | (_first_invalid_field_position(finite_only) == 0)
    )


def _first_invalid_field_position(finite_only: bool) -> Column:
    """Return the 1-based position of the first invalid field, or 0 if all fields are valid."""

    def is_invalid(field: Column) -> Column:
        return (
            field_error_reason(field).isNotNull()
            if finite_only
            else field_error_reason(field) == "not_numeric"
        )

    return F.array_position(
        F.transform(split_fields(F.col("line")), is_invalid), True
    ).cast("int")
