"""Test helpers for creating Spark sessions, locating test data and comparing results."""

from __future__ import annotations

import io
import math
import os
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from shadowsift.sources.plant_tables import SCHEMAS

NAN, INF = math.nan, math.inf


def start_session(checkpoint_dir: Path) -> SparkSession:
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan with expression IDs stripped."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    initial_plan_pattern = r"\n( *)\+- == Initial Plan ==(\n\1 .*)*"
    return re.sub(r"#\d+L?", "", re.sub(initial_plan_pattern, "", buffer.getvalue()))


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows in any order. Floats are compared approximately; NaN equals NaN."""
    left, right = (
        sorted(
            (
                tuple(row)
                for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
            ),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(left) == len(
        right
    ), f"{len(left)} rows instead of {len(right)}: {left[:5]} and {right[:5]}"
    mismatches = [
        (left_row, right_row)
        for left_row, right_row in zip(left, right)
        if not _values_match(left_row, right_row)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` has the same columns and rows as DuckDB's result for `sql` on the tables in `folder`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float, non-array columns first, so that floating-point error cannot reorder keyed rows."""
    exact_key = tuple(
        _order(value) for value in row if not isinstance(value, (float, list))
    )
    return exact_key, _order(row)


def _order(value: object) -> tuple:
    if value is None:
        return ("",)
    if isinstance(value, (list, tuple)):
        return ("list", [_order(element) for element in value])
    if isinstance(value, (int, float)):
        return ("nan",) if math.isnan(value) else ("number", value)
    return (type(value).__name__, value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
