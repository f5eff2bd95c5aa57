"""Test the binned-block implementation used for large tables and compare it with Spark ML."""

from contextlib import contextmanager
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shadowsift import (
    QUICK_FOREST,
    ForestSize,
    Settings,
    resume_selection,
    run_selection,
    run_trials,
    training_rows,
)
from shadowsift.models import binned_forest
from shadowsift.operators import blocks, permutation
from shadowsift.plans import selection
from tests.builders import SHORT_VOTE_SETTINGS, make_synthetic_df
from tests.support import assert_rows_equal


@contextmanager
def as_if_large():
    """Force the large-table code path with multiple blocks. Row-based fitting or permutation raises an error."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(binned_forest, "MIN_CELLS", 1)
        patch.setattr(blocks, "_BLOCK_ROWS", 1000)
        patch.delattr(ForestSize, "regressor")
        patch.delattr(permutation, "_permute_blocks")
        yield


@pytest.fixture(scope="module")
def table(spark):
    return make_synthetic_df(spark, 3000)


@pytest.fixture(scope="module")
def rows(table):
    return training_rows(table, "id")


def test_resumed_run_on_reordered_rows_matches_uninterrupted_run(
    spark, table, rows, output
):
    with as_if_large():
        uninterrupted = run_selection(rows, SHORT_VOTE_SETTINGS)
        run_selection(
            training_rows(table.orderBy("noise"), "id"),
            SHORT_VOTE_SETTINGS,
            output=output,
            max_trials=2,
        )
        resumed = resume_selection(spark, output)
    assert resumed.selected_names() == ["strong", "weak"]
    assert sorted(resumed.importances.drop("attempt").collect()) == sorted(
        uninterrupted.importances.drop("attempt").collect()
    )


@pytest.mark.parametrize("max_bins", [32, 256])
def test_importances_and_rmse_match_spark_ml(rows, max_bins):
    size = replace(QUICK_FOREST, num_trees=100, max_bins=max_bins)
    settings = Settings.for_rule("proportion", n_trials=2, redraw="both", size=size)
    with as_if_large():
        binned_log = run_trials(rows, settings)
    logs = [binned_log, run_trials(rows, settings)]
    assert_rows_equal(*(log.drop("importance", "rmse") for log in logs))
    actual, expected = (
        log.toPandas().groupby(["is_shadow", "col_no"])[["importance", "rmse"]].mean()
        for log in logs
    )
    assert list(actual.importance) == pytest.approx(list(expected.importance), abs=0.03)
    assert list(actual.rmse) == pytest.approx(list(expected.rmse), rel=0.1)
    assert actual.importance[False, 3] == actual.importance[True, 3] == 0


@pytest.mark.parametrize(("step", "importance"), [(0.0, 0), (0.3, 1)])
def test_trees_split_on_rare_value_unless_label_is_constant(spark, step, importance):
    rare = (F.col("id") % 100 == 0).cast("double")
    df = spark.range(3000).select(
        "id", rare.alias("rare"), (1e9 + 0.1 + step * rare).alias("label")
    )
    with as_if_large():
        log = run_trials(
            training_rows(df, "id"), Settings(n_trials=1, size=ForestSize(20, 7))
        ).toPandas()
    assert log.importance.sum() == pytest.approx(importance)
    assert np.allclose(log.importance[~log.is_shadow], importance, atol=0.25)


def test_trials_without_redraw_reuse_and_unpersist_shadows(spark, rows, monkeypatch):
    salts = []
    original_with_shadows = blocks.BlockedMatrix.with_shadows
    monkeypatch.setattr(
        blocks.BlockedMatrix,
        "with_shadows",
        lambda self, salt: salts.append(salt) or original_with_shadows(self, salt),
    )
    settings = replace(SHORT_VOTE_SETTINGS, n_trials=2, train_share=0.7, seed=1)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with as_if_large():
        shared_log, redrawn_log = (
            run_trials(rows, replace(settings, redraw=redraw))
            for redraw in ("none", "shadows")
        )
    assert sorted(salts) == ["1/1/1", "1/1/1", "1/1/2"]
    assert_rows_equal(
        shared_log.where("trial_no = 1"), redrawn_log.where("trial_no = 1")
    )
    assert shared_log.union(redrawn_log).select("rmse").distinct().count() == 3
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_select_from_arrays_without_key_preserves_duplicates(table):
    arrays = table.select(F.array(table.columns[1:]).alias("vals"))
    with as_if_large():
        run = selection.select_from_arrays(
            arrays.union(arrays.limit(9)), "vals", **vars(SHORT_VOTE_SETTINGS)
        )
    assert_rows_equal(run.selected.select("col_no"), [(1,), (4,)])
    assert_rows_equal(run.importances.select("n_train").distinct(), [(3009,)])
