"""Jobs that use a single forest to predict the label."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.defaults import SEED, TRAIN_FRACTION
from shadowsift.functions.names import quoted_col, quote_identifier
from shadowsift.functions.numeric import is_finite
from shadowsift.models.forest import (
    FULL_FOREST,
    Forest,
    ForestSize,
    fit_forest,
    predict,
)
from shadowsift.models.matrix import TrainingMatrix, training_rows
from shadowsift.operators.reshape import build_feature_table
from shadowsift.operators.sampling import assign_split, train_test_split
from shadowsift.operators.statistics import compute_rmse
from shadowsift.sources.journal import publish

logger = logging.getLogger(__name__)


def predict_holdout(
    df: DataFrame,
    key: str,
    label: str,
    predictors: Sequence[str],
    *,
    train_fraction: float = TRAIN_FRACTION,
    size: ForestSize = FULL_FOREST,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Split the valid rows, fit a forest on the training set and score the test set.

    Writes and returns `predictions`: the key, the label, `side`, and a `prediction` that is null
    for training rows. The holdout RMSE is written to the `error` table.
    """
    valid_df = training_rows(df, key, label, predictors).usable
    split_col = assign_split(key, train_fraction, seed).alias("side")
    with publish(df.sparkSession, output, "holdout") as folder:
        train_df, test_df = train_test_split(
            folder.write("matrix", valid_df), key, train_fraction, seed
        )
        matrix = TrainingMatrix.of(train_df)
        forest = (
            Forest.fit(matrix, matrix.col_nos, size, seed) if matrix.n_rows else None
        )
        scored_df = predict(forest, test_df).unionByName(
            train_df, allowMissingColumns=True
        )
        predictions_df = folder.write(
            "predictions",
            scored_df.select(
                quote_identifier(key), quote_identifier(label), split_col, "prediction"
            ),
        )
        metrics = folder.write(
            "error", compute_rmse(predictions_df.where(F.col("side") == "test"), label)
        ).first()
    logger.info("held-out RMSE over %d rows: %s", metrics.n_rows, metrics.rmse)
    return predictions_df


def score_unlabelled_rows(
    df: DataFrame,
    key: str,
    label: str,
    predictors: Sequence[str],
    *,
    size: ForestSize = FULL_FOREST,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Train on the labelled rows, save the forest, and score the rows whose label is null or non-finite.

    Writes and returns `predictions`. The model is reloaded from the `forest` folder before scoring,
    so downstream jobs that load it produce the same predictions.
    """
    forest = fit_forest(df, key, label, predictors, size=size, seed=seed)
    unlabelled_df = (
        build_feature_table(df, key, label, predictors)
        .where(~is_finite(quoted_col(label)))
        .dropDuplicates([key])
    )
    with publish(df.sparkSession, output, "scoring") as folder:
        if forest:
            forest.save(folder / "forest")
            forest = Forest.load(folder / "forest")
        return folder.write(
            "predictions",
            predict(forest, unlabelled_df).select(quote_identifier(key), "prediction"),
        )
