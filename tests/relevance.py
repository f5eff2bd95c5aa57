"""A model-free measure of feature relevance, used to validate feature selection results."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd

STRONG_VARIANCE_RATIO = 0.1


def compute_explained_variance_ratios(
    predictors: pd.DataFrame, label: pd.Series
) -> pd.Series:
    """Return the fraction of label variance explained by each predictor's decile bins."""
    deciles = (predictors.rank(method="min") - 1) * 10 // len(label)
    return deciles.apply(
        lambda decile: label.groupby(decile).transform("mean").var() / label.var()
    )


def assert_valid_selection(
    selected: Iterable, predictors: pd.DataFrame, label: pd.Series
) -> None:
    """Assert that `selected` has all strong predictors, no constant ones, and at most half of the irrelevant ones."""
    variance_ratios = compute_explained_variance_ratios(predictors, label)
    noise_threshold = 20 / len(label)
    is_selected = variance_ratios.index.isin(list(selected))
    is_strong = variance_ratios > max(STRONG_VARIANCE_RATIO, noise_threshold)
    assert is_strong.any() and is_selected[is_strong].all()
    assert not is_selected[predictors.nunique() == 1].any()
    assert is_selected[variance_ratios < noise_threshold].mean() <= 0.5
