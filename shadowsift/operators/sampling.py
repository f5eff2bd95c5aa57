"""Deterministic splits and samples, implemented as filters on a hash of the key so they need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.defaults import SEED, TRAIN_FRACTION
from shadowsift.functions.hashing import uniform_draw
from shadowsift.functions.names import quoted_col


def is_training_row(
    key: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Return a predicate that is true with probability `train_fraction` and identical for rows with the same key."""
    return uniform_draw(f"split/{seed}", quoted_col(key)) < train_fraction


def assign_split(
    key: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Label each row 'train' or 'test', consistent with `train_test_split`."""
    return F.when(is_training_row(key, train_fraction, seed), "train").otherwise("test")


def train_test_split(
    df: DataFrame, key: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into a training set and a test set."""
    is_train = is_training_row(key, train_fraction, seed)
    return df.where(is_train), df.where(~is_train)


def sample_rows(
    df: DataFrame, key: str, fraction: float, seed: int = SEED
) -> DataFrame:
    """Sample each key with probability `fraction`, independently of any split with the same seed."""
    return df.where(uniform_draw(f"sample/{seed}", quoted_col(key)) < fraction)
