import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from shadowsift.operators.statistics import (
    column_mean,
    compute_column_moments,
    column_stddev,
    column_variance,
    compute_extreme_zscores,
    merge_moments,
    compute_rmse,
    add_zscores,
)
from shadowsift.sources.local import create_local_df
from tests.builders import make_df_from_columns
from tests.support import INF, NAN, assert_rows_equal

VALUES = [2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0, None, NAN, INF]


@pytest.mark.parametrize(
    ("moment", "expected"),
    [(column_mean, 5.0), (column_variance, 4.0), (column_stddev, 2.0)],
)
def test_moments_are_population_statistics_of_finite_values(spark, moment, expected):
    assert_rows_equal(
        moment(make_df_from_columns(spark, {"x": VALUES}), ["x"]), [("x", expected)]
    )


def test_add_zscores(spark):
    scores = [-1.5, -0.5, -0.5, -0.5, 0.0, 0.0, 1.0, 2.0, None, None, None]
    assert_rows_equal(
        add_zscores(make_df_from_columns(spark, {"x": VALUES}), {"z": "x"}),
        zip(VALUES, scores),
    )


def test_extreme_zscore_prefers_negative_on_tie(spark):
    df = make_df_from_columns(
        spark,
        {
            "tie": [0.1, 0.7, None],
            "high": [0.0, 0.0, 3.0],
            "flat": [1.0] * 3,
            "none": [NAN] * 3,
        },
    )
    expected = [
        ("tie", 2, 0.1, -1.0),
        ("high", 3, 3.0, 2**0.5),
        ("flat", 3, None, None),
    ]
    assert_rows_equal(compute_extreme_zscores(df, df.columns), expected)


def test_merge_moments_is_numerically_stable_for_large_mean(spark):
    large_values = 1e9 + np.random.default_rng(0).normal(size=100)
    df = make_df_from_columns(
        spark,
        {
            "id": range(100),
            "large": large_values,
            "flat": [42.7] * 100,
            "late": [None] * 99 + [1.0],
        },
    )
    partial_moments = [
        compute_column_moments(df.where(predicate), ["large", "flat", "late"])
        for predicate in ("id < 37", "id >= 37")
    ]
    merged = {row.feature: row for row in merge_moments(*partial_moments).collect()}
    assert merged["large"].variance == pytest.approx(large_values.var(), rel=1e-6)
    assert (merged["flat"].n, merged["flat"].stddev) == (100, 0.0)
    assert (merged["late"].n, merged["late"].mean, merged["late"].stddev) == (
        1,
        1.0,
        0.0,
    )


def test_rmse_matches_spark_ml_on_finite_rows(spark):
    finite_rows = [(1.0, 2.0), (3.0, 1.5), (0.0, 0.0)]
    schema = "label double, prediction double"
    expected = RegressionEvaluator().evaluate(
        create_local_df(spark, finite_rows, schema)
    )
    assert_rows_equal(
        compute_rmse(
            create_local_df(spark, [*finite_rows, (None, 1.0), (1.0, INF)], schema)
        ),
        [(3, 2, expected)],
    )
