"""Jobs that prepare and write tables for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.defaults import SEED, TRAIN_FRACTION
from shadowsift.functions.names import quote_identifier
from shadowsift.models.matrix import training_rows
from shadowsift.operators.reshape import assemble_features
from shadowsift.operators.sampling import train_test_split
from shadowsift.operators.validation import validate_rows, profile_columns
from shadowsift.plans.estimator import ShadowSelector, ShadowSelectorModel
from shadowsift.sources.journal import publish


def validate_table(
    df: DataFrame, key: str, columns: Sequence[str], output: str | None = None
) -> DataFrame:
    """Write the `usable` and `quarantine` tables, each deduplicated on `key`, and profile `columns`.

    Returns the `profile_columns` result plus `n_repeats`, the number of duplicate rows dropped.
    """
    validation = validate_rows(df, columns, once_per=[key])
    with publish(df.sparkSession, output, "validation") as folder:
        valid_df, quarantined_df = folder.write_all(
            {"usable": validation.usable, "quarantine": validation.quarantined}
        )
    profile_df = profile_columns(
        valid_df.unionByName(quarantined_df.drop("faulty_columns")), columns
    )
    return profile_df.withColumn(
        "n_repeats", df.select(F.count("*")).scalar() - F.col("n_rows")
    )


def write_split(
    df: DataFrame,
    key: str,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
    output: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate on `key`, then write and return the `train` and `test` tables."""
    train_df, test_df = train_test_split(
        df.dropDuplicates([key]), key, train_fraction, seed
    )
    with publish(df.sparkSession, output, "split") as folder:
        train_df, test_df = folder.write_all({"train": train_df, "test": test_df})
    return train_df, test_df


def write_training_table(
    df: DataFrame,
    key: str,
    label: str,
    predictors: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """Write and return the valid rows as the key, the Spark ML vector `features`, and the label.

    Feature names are stored both in the column metadata and in `slots.json`.
    """
    assembled_df = assemble_features(
        training_rows(df, key, label, predictors).usable, predictors
    )
    with publish(df.sparkSession, output, "training") as folder:
        folder.write_json("slots.json", list(predictors))
        return folder.write(
            "training",
            assembled_df.select(
                quote_identifier(key), "features", quote_identifier(label)
            ),
        )


def select_and_reduce(
    df: DataFrame, selector: ShadowSelector, output: str | None = None
) -> DataFrame:
    """Fit `selector`, save the fitted model as `model`, and write the transformed `df` as `reduced`.

    The output has one row per key, including keys whose rows were invalid for training.
    """
    with publish(df.sparkSession, output, "reduction") as folder:
        selector.fit(df, {selector.outputPath: (folder / "selection").path}).save(
            (folder / "model").path
        )
        reduced_df = ShadowSelectorModel.load((folder / "model").path).transform(df)
        return folder.write(
            "reduced",
            reduced_df.dropDuplicates([selector.getOrDefault(selector.keyCol)]),
        )
