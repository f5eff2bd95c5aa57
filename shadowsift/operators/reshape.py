"""Reshape a matrix between wide (column per feature), array (array per row) and long (row per cell) formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.names import quoted_col, quote_identifier, quote_identifiers
from shadowsift.operators.indexing import with_row_index


def drop_leading_columns(df: DataFrame, n: int = 1) -> DataFrame:
    """Drop the first `n` columns of `df`, such as a leading timestamp."""
    return df.select(quote_identifiers(df.columns[n:]))


def build_feature_table(
    df: DataFrame,
    key: str,
    label: str | None = None,
    predictors: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select the `carry` columns and the key unchanged, then the predictors and the label cast to double.

    By default the label is the last of the remaining columns and the others are the predictors.
    Non-numeric strings become null, which invalidates the row instead of failing the job.
    """
    remaining_cols = [column for column in df.columns if column not in (*carry, key)]
    label = remaining_cols[-1] if label is None else label
    predictors = (
        [column for column in remaining_cols if column != label]
        if predictors is None
        else predictors
    )
    if not predictors:
        raise ValueError("there must be at least one predictor")
    if len({key, label, *predictors}) != len(predictors) + 2:
        raise ValueError(
            "the key, the label and the predictors must be different columns"
        )
    cast_exprs = [
        f"try_cast({name} AS double) AS {name}"
        for name in quote_identifiers([*predictors, label])
    ]
    return df.selectExpr(*quote_identifiers([*carry, key]), *cast_exprs)


def select_feature_columns(
    df: DataFrame, selected: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Project `df` to the `selected` predictors and the `keep` columns (key, label), preserving column order."""
    required_cols = {*selected, *keep}
    if missing_cols := required_cols.difference(df.columns):
        raise ValueError(f"the table has no columns {sorted(missing_cols)}")
    return df.select(
        quote_identifiers(column for column in df.columns if column in required_cols)
    )


def assemble_features(
    df: DataFrame, predictors: Sequence[str], output_col: str = "features"
) -> DataFrame:
    """Add a dense Spark ML vector of `predictors`, which must be finite, with feature names in its metadata.

    Unlike `VectorAssembler`, this supports column names with dots.
    """
    attributes = [{"idx": index, "name": name} for index, name in enumerate(predictors)]
    metadata = {
        "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(attributes)}
    }
    return df.select(
        "*",
        array_to_vector(F.array(quote_identifiers(predictors))).alias(
            output_col, metadata=metadata
        ),
    )


def unpack_array(
    df: DataFrame, column: str, names: Sequence[str], skip: int = 0
) -> DataFrame:
    """Expand the array `column` into one column per name, skipping its first `skip` elements."""
    element_exprs = [
        f"{quote_identifier(column)}[{index}] AS {quote_identifier(name)}"
        for index, name in enumerate(names, skip)
    ]
    return df.selectExpr(
        *quote_identifiers(other for other in df.columns if other != column),
        *element_exprs,
    )


def unpivot_to_cells(
    df: DataFrame, keep: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell, including nulls: `keep`, then `col_no` (1-based), `feature` and `reading`."""
    id_cols = quote_identifiers(keep)
    cells_df = df.select(
        *id_cols,
        F.posexplode(F.array(quote_identifiers(columns))).alias("_index", "reading"),
    )
    index = F.col("_index")
    return cells_df.select(
        *id_cols,
        (index + 1).alias("col_no"),
        F.lit(list(columns))[index].alias("feature"),
        "reading",
    )


def get_latest_cells(cells_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the latest version of each cell (`row_id`, `col_no`) by `received_at`.

    Ties are broken by the larger `reading` (NaN is largest, null smallest), then by the larger `carry` values.
    """
    version = F.struct("received_at", "reading", *quote_identifiers(carry))
    return (
        cells_df.groupBy("row_id", "col_no")
        .agg(F.max(version).alias("_cell"))
        .select("row_id", "col_no", "_cell.*")
    )


def pivot_cells(
    cells_df: DataFrame,
    names: Sequence[str],
    key: str = "row_id",
    order_by: str | None = "received_at",
) -> DataFrame:
    """Pivot cells to wide format: `key`, the reading of `col_no` i under the i-th name, and `n_cells`.

    Missing cells become null and a `col_no` without a name is ignored. Duplicate cells resolve to
    the latest by `order_by`, then the larger reading, and `updated_at` is the row's maximum
    `order_by`. This is a single aggregation, so it also works on streaming DataFrames.
    """
    col_no = F.col("col_no")
    version = (
        F.struct(quote_identifier(order_by), "reading")
        if order_by
        else F.struct("reading")
    )
    latest_cells = [
        F.max(F.when(col_no == position, version))
        for position in range(1, len(names) + 1)
    ]
    aggregates = [
        cell["reading"].alias(name) for cell, name in zip(latest_cells, names)
    ]
    aggregates.append(F.size(F.array_compact(F.array(latest_cells))).alias("n_cells"))
    if order_by:
        aggregates.append(F.max(quoted_col(order_by)).alias("updated_at"))
    return (
        cells_df.where(col_no.between(1, len(names)))
        .groupBy(quote_identifier(key))
        .agg(*aggregates)
    )


def transpose(
    df: DataFrame, order_by: str, column: str, chunk_rows: int = 1024
) -> DataFrame:
    """Transpose a matrix whose rows are the equal-length arrays in `column`.

    Returns `col_no` (1-based), `chunk_no` (0-based) and `column`, which now holds one column's
    elements for `chunk_rows` consecutive rows. Record size stays bounded as the table grows, and
    the shuffle moves whole rows rather than individual cells.
    """
    indexed_df = with_row_index(
        df.select(
            quoted_col(order_by).alias("_order"), quoted_col(column).alias("_row")
        ),
        ["_order"],
    )
    chunks_df = indexed_df.groupBy(
        F.expr(f"row_id div {chunk_rows:d}").alias("chunk_no")
    ).agg(
        F.sort_array(F.collect_list(F.struct("row_id", "_row")))["_row"].alias("_rows")
    )
    rows = F.col("_rows")
    columns = F.transform(
        rows[0], lambda _, index: F.transform(rows, lambda row: row[index])
    )
    return chunks_df.select(
        "chunk_no", F.posexplode(columns).alias("_index", column)
    ).select(
        (F.col("_index") + 1).alias("col_no"), "chunk_no", quote_identifier(column)
    )
