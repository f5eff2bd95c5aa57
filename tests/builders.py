"""Builders for small synthetic test tables with known expected results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shadowsift import ForestSize, Settings
from shadowsift.sources.local import create_local_df

LOG_SCHEMA = "run_id bigint, round_no int, trial_no int, col_no int, is_shadow boolean, importance double"

TINY_FOREST = ForestSize(num_trees=8, max_depth=4)
SHORT_VOTE_SETTINGS = Settings(n_trials=4, ratio=1.0, size=TINY_FOREST)


def make_synthetic_columns(n_rows: int = 400, seed: int = 0) -> dict[str, np.ndarray]:
    """Generate columns whose label depends on `strong` and `weak`, but not on `noise` or `flat`."""
    strong, noise, weak, error = np.random.default_rng(seed).normal(size=(4, n_rows))
    return {
        "id": np.arange(n_rows),
        "strong": strong,
        "noise": noise,
        "flat": np.full(n_rows, 42.7),
        "weak": weak,
        "label": 100 + 3 * strong - 2 * weak + 0.1 * error,
    }


def make_df_from_columns(
    spark: SparkSession, columns: Mapping[str, Sequence]
) -> DataFrame:
    return spark.createDataFrame(pa.table(dict(columns)))


def make_synthetic_df(
    spark: SparkSession, n_rows: int = 400, seed: int = 0
) -> DataFrame:
    return make_df_from_columns(spark, make_synthetic_columns(n_rows, seed))


def make_round_log_rows(
    hits_by_col: Mapping[int, int],
    n_trials: int = 13,
    run_id: int = 1,
    round_no: int = 1,
) -> list[tuple]:
    """Build one round's log rows, where each column scores a hit in its first `hits_by_col[col_no]` trials."""
    return [
        (
            run_id,
            round_no,
            trial_no,
            col_no,
            is_shadow,
            0.2 if is_shadow else 0.3 if trial_no <= n_hits else 0.1,
        )
        for trial_no in range(1, n_trials + 1)
        for col_no, n_hits in hits_by_col.items()
        for is_shadow in (False, True)
    ]


def make_importance_log(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, LOG_SCHEMA)
