"""Fit forests on different predictor subsets and evaluate them on the same holdout set."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shadowsift.models.binned_forest import (
    BinnedForest,
    Binning,
    should_use_binned_forest,
)
from shadowsift.models.forest import Forest, ForestSize, predict
from shadowsift.models.matrix import TrainingMatrix
from shadowsift.operators.blocks import BlockedMatrix
from shadowsift.operators.statistics import compute_rmse


class HoldoutEvaluation(NamedTuple):
    """A forest's feature importances and holdout RMSE."""

    importances: np.ndarray
    rmse: float


@contextmanager
def binned_sides(
    train: TrainingMatrix, test: DataFrame, size: ForestSize, seed: int
) -> Iterator[tuple[BlockedMatrix, BlockedMatrix]]:
    """Yield the training and test sets, both binned by the quantiles of the training set."""
    binning = Binning.of(train, train.col_nos, size.max_bins, str(seed))
    with (
        binning.blocks(train.rows, train.n_rows) as binned_train,
        binning.blocks(test.toDF(*train.rows.columns), test.count()) as binned_test,
    ):
        yield binned_train, binned_test


@contextmanager
def holdout_fits(
    train: TrainingMatrix, test: DataFrame, size: ForestSize, seed: int
) -> Iterator[Callable[[Sequence[int]], HoldoutEvaluation]]:
    """Yield a function that fits a new forest on the given `col_nos` and evaluates it on `test`.

    `test` must contain the key, `train.names` and the label, in that order.
    """

    def fit(col_nos: Sequence[int]) -> HoldoutEvaluation:
        forest = Forest.fit(train, col_nos, size, seed)
        metrics = compute_rmse(predict(forest, test), test.columns[-1]).first()
        return HoldoutEvaluation(
            forest.model.featureImportances.toArray(), metrics.rmse
        )

    def fit_binned(col_nos: Sequence[int]) -> HoldoutEvaluation:
        feature_indices = [col_no - 1 for col_no in col_nos]
        forest = BinnedForest.fit(
            binned_train.blocks.values(), train.n_rows, feature_indices, size, seed
        )
        return HoldoutEvaluation(
            forest.importances,
            forest.error(binned_test.blocks.values())[1] * train.labels.unit,
        )

    if should_use_binned_forest(train, size):
        with binned_sides(train, test, size, seed) as (binned_train, binned_test):
            yield fit_binned
    else:
        yield fit
