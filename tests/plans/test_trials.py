from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shadowsift import training_rows
from shadowsift.models.matrix import TrainingMatrix
from shadowsift.operators.sampling import is_training_row
from shadowsift.plans import trials
from shadowsift.plans.trials import Round
from shadowsift.sources.folders import materialize
from tests.builders import SHORT_VOTE_SETTINGS, make_synthetic_df
from tests.support import get_executed_plan


@pytest.fixture(scope="module")
def matrix(spark):
    return TrainingMatrix.of(
        materialize(training_rows(make_synthetic_df(spark), "id").usable)
    )


@pytest.mark.parametrize(
    ("redraw", "new_shadows", "new_split"),
    [("none", 0, 0), ("shadows", 1, 0), ("both", 1, 1)],
)
def test_redraw_setting_controls_resampling_of_shadows_and_split(
    matrix, redraw, new_shadows, new_split
):
    settings = replace(SHORT_VOTE_SETTINGS, redraw=redraw, train_share=0.7)
    round_ = Round(matrix, settings, 1, matrix.col_nos)
    assert (round_.shadowed(1).collect() != round_.shadowed(2).collect()) == new_shadows
    train_masks = [
        is_training_row("row_key", 0.7, settings.split_seed(trial_no))
        for trial_no in (1, 2)
    ]
    assert (
        matrix.rows.agg(F.bool_or(train_masks[0] != train_masks[1])).first()[0]
        == new_split
    )


def test_later_round_prunes_unused_columns(matrix):
    assert "FileScan parquet [id,weak,label]" in get_executed_plan(
        Round(matrix, SHORT_VOTE_SETTINGS, 2, [4]).shadowed(1)
    )


def test_multi_partition_trial_is_deterministic_when_pool_is_recomputed(
    matrix, monkeypatch
):
    monkeypatch.setattr(trials, "MIN_PARTITION_CELLS", 400)
    round_ = Round(matrix, SHORT_VOTE_SETTINGS, 1, matrix.col_nos)
    with round_.prepared():
        assert round_.shadowed(1).select(F.spark_partition_id()).distinct().count() == 4
        result = round_.fit(1)
    assert result.real[[0, 3]].min() > result.shadow.max()
    assert round_.fit(1).real.tolist() == result.real.tolist()


def test_large_table_bounds_partition_size_and_runs_trials_sequentially(matrix):
    large_matrix = replace(matrix, n_rows=10**11)
    assert (
        large_matrix.n_rows * 4 * 8 / large_matrix.partitions(4, min_cells=1)
        <= 128 << 20
    )
    assert (
        Round(
            large_matrix, SHORT_VOTE_SETTINGS, 1, large_matrix.col_nos
        ).concurrent_trials
        == 1
    )
