"""Readers for header files, which hold the column names of headerless data files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.functions.names import quoted_col, quote_identifiers
from shadowsift.functions.text import parse_header_fields


def parse_header_names(
    headers_df: DataFrame, text_col: str, skip: Column | int = 0
) -> DataFrame:
    """Explode each header into one row per name: the other input columns, then `col_no`, `feature` and `role`.

    `text_col` holds a whole header file, whose last non-blank line lists the names. The first
    `skip` names, such as a timestamp, are dropped and `col_no` numbers the rest from 1. The
    last name has the role 'label' and the others 'predictor'. Empty and duplicate names are kept.
    """
    passthrough_cols = quote_identifiers(
        column for column in headers_df.columns if column != text_col
    )
    names = parse_header_fields(quoted_col(text_col))
    position = F.col("_index") + 1
    role = F.when(position == F.col("_width"), "label").otherwise("predictor")
    return (
        headers_df.withColumn("_width", F.size(names))
        .select("*", F.posexplode(names).alias("_index", "feature"))
        .select(
            *passthrough_cols,
            (position - skip).alias("col_no"),
            "feature",
            role.alias("role"),
        )
        .where(F.col("col_no") >= 1)
    )


def read_header(spark: SparkSession, path: str, skip: int = 0) -> DataFrame:
    """Return `col_no`, `feature` and `role` for each name in the header file at `path`."""
    return parse_header_names(spark.read.text(path, wholetext=True), "value", skip)


def read_header_list(spark: SparkSession, path: str) -> list[str]:
    """Return the column names in the header file at `path`, in order, for building a schema."""
    header_rows = sorted(read_header(spark, path).collect())
    if header_rows and header_rows[-1].col_no != len(header_rows):
        raise ValueError(f"{path} holds more than one header file")
    return [row.feature for row in header_rows]
