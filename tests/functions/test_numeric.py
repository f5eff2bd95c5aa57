import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shadowsift.functions.numeric import (
    all_finite,
    correlation,
    critical_z,
    is_finite,
    two_sided_p_value,
    variance,
)
from shadowsift.sources.local import create_local_df
from tests.support import INF, NAN, assert_rows_equal


def test_is_finite_never_returns_null(spark):
    df = create_local_df(
        spark, [(x,) for x in (0.0, -1.7e308, None, NAN, INF, -INF)], "x double"
    )
    assert [row[0] for row in df.select(is_finite(F.col("x"))).collect()] == [
        True,
        True,
        *[False] * 4,
    ]


def test_all_finite_requires_non_empty_array_of_finite_values(spark):
    arrays = [
        [1.0, -2.0],
        [1.0, None],
        [NAN, 1.0],
        [1.0, INF],
        [-INF],
        [None],
        [],
        None,
    ]
    df = create_local_df(spark, [(array,) for array in arrays], "x array<double>")
    assert [row[0] for row in df.select(all_finite(F.col("x"))).collect()] == [
        True,
        *[False] * 7,
    ]


def test_p_values_keep_relative_precision_in_extreme_tails(spark):
    z_scores = [*np.linspace(-37, 37, 2961), 1e-300, 1e-9, math.sqrt(8) * math.pi]
    df = create_local_df(spark, [(z,) for z in z_scores], "z double")
    for z, p_value in df.select("z", two_sided_p_value(F.col("z"))).collect():
        assert p_value == pytest.approx(
            math.erfc(abs(z) / math.sqrt(2)), rel=1e-12, abs=0
        )


def test_p_values_for_edge_case_z_scores(spark):
    expected = [
        (0.0, 1.0),
        (None, None),
        (NAN, NAN),
        (INF, 0.0),
        (-INF, 0.0),
        (1e200, 0.0),
    ]
    df = create_local_df(spark, [row[:1] for row in expected], "z double")
    assert_rows_equal(df.select("z", two_sided_p_value(F.col("z"))), expected)


def test_critical_z_matches_known_value():
    assert critical_z(0.01) == pytest.approx(2.575829, abs=1e-6)


def test_constant_column_has_zero_variance_and_null_correlation_across_partitions(
    spark,
):
    df = spark.range(0, 1001, 1, 7).withColumn("x", F.when(F.col("id") >= 0, 42.7))
    assert tuple(
        df.agg(variance(F.col("x")), correlation(F.col("x"), F.col("id"))).first()
    ) == (0.0, None)
