"""Check that the randomized queries preserve every value, including on edge-case tables."""

import math

import pytest
from pyspark.sql import functions as F

from shadowsift.queries import shadows
from shadowsift.sources.plant_tables import PREDICTORS, read_table
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("query", "by"),
    [(shadows.permute_columns, []), (shadows.permute_within_unit, ["unit_id"])],
)
def test_permutation_only_reorders_predictors(spark, odd_folder, query, by):
    permuted_df = query(spark, odd_folder)
    original_df = read_table(spark, odd_folder, "observations").distinct()
    assert_rows_equal(
        *(
            df.unpivot(by, PREDICTORS, "feature", "reading")
            for df in (permuted_df, original_df)
        )
    )
    assert_rows_equal(
        *(df.select("obs_id", *by, "label") for df in (permuted_df, original_df))
    )
    assert permuted_df.join(original_df, ["obs_id", "x1"]).count() < 15


def test_each_shadow_is_a_permutation_of_its_absorbance_column(spark, odd_folder):
    valid_rows = [
        (sample_id, vals[:120], vals[120])
        for sample_id, vals in make_edge_case_tables()["spectra"]
        if vals
        and len(vals) == 121
        and all(value is not None and math.isfinite(value) for value in vals)
    ]
    shadowed_df = shadows.add_shadows(spark, odd_folder)
    assert_rows_equal(shadowed_df.drop("shadows"), valid_rows)
    assert_rows_equal(
        shadowed_df.select(F.posexplode("shadows")),
        shadowed_df.select(F.posexplode("predictors")),
    )
    assert shadowed_df.where("shadows = predictors").isEmpty()


def test_shadows_preserve_moments_and_are_uncorrelated_with_label(
    spark, plant_folder, usable
):
    stats_df = shadows.check_shadows(spark, plant_folder)
    moments = [
        (name, len(usable), usable[name].mean(), usable[name].std(ddof=0))
        for name in PREDICTORS
    ]
    assert_rows_equal(
        stats_df.drop("label_corr"),
        [(trial_no, *row) for trial_no in range(1, 14) for row in moments],
    )
    stats_pdf = stats_df.toPandas()
    assert stats_pdf.label_corr.isna().equals(stats_pdf.stddev == 0)
    assert stats_pdf.label_corr.abs().max() < 4.5 / math.sqrt(len(usable))
    assert stats_pdf.label_corr.dropna().is_unique


def test_each_observation_is_assigned_to_exactly_one_split(spark, odd_folder):
    split_df = shadows.train_test_split(spark, odd_folder)
    assert_rows_equal(
        split_df.drop("side"),
        {row[:2] for row in make_edge_case_tables()["observations"]},
    )
    n_rows = split_df.count()
    assert split_df.where("side = 'train'").count() == pytest.approx(
        0.7 * n_rows, abs=2.5 * math.sqrt(n_rows)
    )


@pytest.mark.parametrize(
    "query",
    [
        shadows.permute_columns,
        shadows.permute_within_unit,
        shadows.add_shadows,
        shadows.check_shadows,
        shadows.train_test_split,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
