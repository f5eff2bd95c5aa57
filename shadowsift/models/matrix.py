"""Validate training data and prepare it for random forest fitting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.hashing import salted_hash
from shadowsift.functions.names import quoted_col, quote_identifier, quote_identifiers
from shadowsift.operators.indexing import add_array_hash_key
from shadowsift.operators.reshape import build_feature_table, unpack_array
from shadowsift.operators.validation import (
    ValidationResult,
    validate_arrays,
    validate_rows,
)

ROW_KEY = "row_key"

_FULL_PARTITION_CELLS = 1 << 24
_MAX_SMALL_PARTITIONS = 64


def training_rows(
    df: DataFrame,
    key: str,
    label: str | None = None,
    predictors: Sequence[str] | None = None,
    passthrough_cols: Sequence[str] = (),
) -> ValidationResult:
    """Deduplicate the output of `build_feature_table` and quarantine rows with non-finite values."""
    features_df = build_feature_table(df, key, label, predictors, passthrough_cols)
    # Keep rows with the same key but different values, so that `TrainingMatrix.of` can reject them.
    hashed_df = features_df.withColumn(
        "_content", F.xxhash64(*quote_identifiers(features_df.columns))
    )
    result = validate_rows(
        hashed_df,
        features_df.columns[len(passthrough_cols) + 1 :],
        once_per=[key, "_content"],
    )
    return ValidationResult(*(split_df.drop("_content") for split_df in result))


def training_rows_from_arrays(
    df: DataFrame, key: str, column: str, n_predictors: int
) -> ValidationResult:
    """Like `training_rows`, for arrays of `n_predictors` values followed by the label."""
    arrays_df = df.select(
        quote_identifier(key), quoted_col(column).cast("array<double>").alias(column)
    ).distinct()
    valid_df, quarantined_df = validate_arrays(arrays_df, column, n_predictors + 1)
    return ValidationResult(
        _unpack_training_columns(valid_df, column, n_predictors), quarantined_df
    )


def keyless_training_rows(df: DataFrame, column: str) -> ValidationResult:
    """Like `training_rows_from_arrays`, but generate the key and infer the width. Duplicates are kept.

    The width is the most common length among arrays of two or more elements; ties go to the larger.
    """
    arrays_df = df.select(quoted_col(column).cast("array<double>").alias("vals"))
    width_counts = (
        arrays_df.groupBy(F.array_size("vals").alias("width"))
        .count()
        .where(F.col("width") >= 2)
    )
    width = width_counts.agg(F.max(F.struct("count", "width"))["width"]).first()[0] or 2
    valid_df, quarantined_df = validate_arrays(arrays_df, "vals", width)
    return ValidationResult(
        _unpack_training_columns(
            add_array_hash_key(valid_df, "vals"), "vals", width - 1
        ),
        quarantined_df,
    )


def _unpack_training_columns(
    df: DataFrame, column: str, n_predictors: int
) -> DataFrame:
    return unpack_array(
        df,
        column,
        [*(f"{column}_{col_no}" for col_no in range(1, n_predictors + 1)), "label"],
    )


@dataclass(frozen=True)
class LabelScaler:
    """Scales labels using their minimum, their maximum and one sampled label (`typical`).

    Labels are centred on `typical` and scaled to a magnitude of at most 1 for training. Spark ML
    derives variances from sums of squares and compares them with a fixed epsilon, so it would split
    on rounding noise when the mean is far larger than the spread, and stop early when the spread is tiny.
    """

    lowest: float
    typical: float
    highest: float

    @property
    def unit(self) -> float:
        """The scale factor. It is a power of two, so that scaling is exact."""
        return math.ldexp(1, math.frexp(self.highest - self.lowest)[1])

    def normalise(self, label: Column) -> Column:
        """Centre and scale `label` for training."""
        return (label - self.typical) / self.unit

    def restore(self, prediction: Column) -> Column:
        """Convert a prediction back to the label scale, clamped so that rounding cannot push it out of range."""
        unscaled = prediction * self.unit + self.typical
        return F.least(F.greatest(unscaled, F.lit(self.lowest)), F.lit(self.highest))


@dataclass(frozen=True)
class TrainingMatrix:
    """Validated rows with positional column names, so that any predictor name is allowed."""

    rows: DataFrame
    names: Sequence[str]
    n_rows: int
    labels: LabelScaler

    @classmethod
    def of(
        cls, valid_df: DataFrame, names: Sequence[str] | None = None
    ) -> TrainingMatrix:
        """Build a matrix from `valid_df`, whose columns are the key, the predictors and the label.

        Raises ValueError unless the key is unique and non-null, since all randomness derives from it.
        """
        key, *predictors, _ = valid_df.columns
        renamed_df = valid_df.toDF(
            ROW_KEY,
            *(f"p{col_no}" for col_no in range(1, len(predictors) + 1)),
            "label",
        )
        n_rows, n_keys, *label_stats = renamed_df.agg(
            F.count("*"),
            F.count_distinct(ROW_KEY),
            F.min("label"),
            F.min_by("label", salted_hash("typical", ROW_KEY)),
            F.max("label"),
        ).first()
        if n_keys != n_rows:
            raise ValueError(
                f"{key!r} must identify the rows, but it is null or shared by rows that differ"
            )
        scaler = LabelScaler(*label_stats) if n_rows else LabelScaler(0.0, 0.0, 0.0)
        return cls(
            renamed_df, list(predictors if names is None else names), n_rows, scaler
        )

    @property
    def col_nos(self) -> list[int]:
        """The 1-based positions of all predictors."""
        return list(range(1, len(self.names) + 1))

    def packed(self, col_nos: Sequence[int]) -> DataFrame:
        """Select the key, a `predictors` array and the normalised `label`. Other columns are not read."""
        predictors = F.array([f"p{col_no}" for col_no in col_nos]).alias("predictors")
        return self.rows.select(
            ROW_KEY, predictors, self.labels.normalise(F.col("label")).alias("label")
        )

    def partitions(self, width: int, min_cells: int) -> int:
        """Return the partition count for fitting `width` columns, with `min_cells` as the target minimum size.

        Spark ML draws bootstrap samples per partition. Deriving the count from the data alone makes
        a fit reproducible on a cluster of any size.
        """
        n_cells = self.n_rows * width
        n_small_partitions = min(math.ceil(n_cells / min_cells), _MAX_SMALL_PARTITIONS)
        return max(n_small_partitions, math.ceil(n_cells / _FULL_PARTITION_CELLS), 1)
