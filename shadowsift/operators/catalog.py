"""Map column positions to feature names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.names import quoted_col
from shadowsift.functions.numeric import is_finite
from shadowsift.operators.joins import join_group_values


def build_column_catalog(df: DataFrame, column: str, header: DataFrame) -> DataFrame:
    """Full outer join the array positions found in `column` with the names in `header`.

    Returns one row per `col_no`: `feature`, `role` ('extra' if missing from the header),
    `n_rows` (arrays that have the position) and `n_finite` (those with a finite element there).
    """
    position_counts = (
        df.select(F.posexplode(quoted_col(column)).alias("index", "reading"))
        .groupBy((F.col("index") + 1).alias("col_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_finite(F.col("reading"))).alias("n_finite"),
        )
    )
    catalog_df = header.select("col_no", "feature", "role").join(
        position_counts, "col_no", "full"
    )
    return catalog_df.fillna({"role": "extra", "n_rows": 0, "n_finite": 0})


def resolve_feature_names(
    df: DataFrame, header: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `feature` by looking up `col_no` in `header`, or null if unmatched. `by` lists extra join keys."""
    join_keys = [*by, "col_no"]
    return join_group_values(df, header.select(*join_keys, "feature"), join_keys)
