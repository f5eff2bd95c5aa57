import pytest
from pyspark.sql import functions as F

from shadowsift.operators.indexing import with_row_index
from shadowsift.operators.reshape import (
    assemble_features,
    drop_leading_columns,
    build_feature_table,
    select_feature_columns,
    unpivot_to_cells,
    pivot_cells,
    transpose,
)
from shadowsift.session import session_settings
from shadowsift.sources.local import create_local_df
from tests.support import INF, NAN, assert_rows_equal


@pytest.fixture
def table(spark):
    return create_local_df(
        spark,
        [(9, 1, "2.5", 3), (8, 2, "off", 4)],
        "ts int, id int, `a.b` string, y int",
    )


def test_feature_table_uses_last_column_as_label(table):
    feature_df = build_feature_table(drop_leading_columns(table), "id")
    assert feature_df.dtypes == [("id", "int"), ("a.b", "double"), ("y", "double")]
    assert_rows_equal(feature_df, [(1, 2.5, 3.0), (2, None, 4.0)])


@pytest.mark.parametrize("predictors", [[], ["y"], ["ts", "ts"], ["id"]])
def test_feature_table_rejects_invalid_predictors(table, predictors):
    with pytest.raises(ValueError):
        build_feature_table(table, "id", "y", predictors)


def test_select_feature_columns_preserves_column_order(table):
    assert select_feature_columns(table, ["a.b", "ts"], keep=["y"]).columns == [
        "ts",
        "a.b",
        "y",
    ]
    with pytest.raises(ValueError, match="missing"):
        select_feature_columns(table, ["missing"], keep=["y"])


def test_assemble_features_stores_predictor_names_in_metadata(table):
    assembled = assemble_features(
        build_feature_table(table.where("id = 1"), "id"), ["ts", "a.b"]
    )
    attrs = assembled.schema["features"].metadata["ml_attr"]["attrs"]["numeric"]
    assert [attr["name"] for attr in attrs] == ["ts", "a.b"]
    assert list(assembled.first().features) == [9.0, 2.5]


def test_unpivot_and_pivot_round_trip(spark):
    wide_df = create_local_df(
        spark,
        [(1, None, NAN), (2, INF, 0.0), (3, None, None)],
        "id int, `a.b` double, c double",
    )
    pivoted = pivot_cells(
        unpivot_to_cells(wide_df, ["id"], ["a.b", "c"]),
        ["a.b", "c"],
        key="id",
        order_by=None,
    )
    assert_rows_equal(pivoted, wide_df.withColumn("n_cells", F.lit(2)))


def test_pivot_uses_latest_cell_version_and_fills_missing_cells_with_null(spark):
    versions = [
        (1, 5.0, 1),
        (1, None, 2),
        (3, None, 1),
        (3, 1.0, 1),
        (4, INF, 1),
        (4, NAN, 1),
        (5, 9.0, 7),
    ]
    cells = create_local_df(
        spark, versions, "col_no int, reading double, received_at int"
    ).withColumn("row_id", F.lit(1))
    assert_rows_equal(
        pivot_cells(cells, ["a", "b", "c", "d"]), [(1, None, None, 1.0, NAN, 3, 2)]
    )


def test_transpose_preserves_row_and_column_order_in_bounded_chunks(spark):
    rows = [(30, [5.0, 6.0]), (10, [1.0, None]), (20, [NAN, 4.0])]
    transposed = transpose(
        create_local_df(spark, rows, "id int, vals array<double>"),
        "id",
        "vals",
        chunk_rows=2,
    )
    assert_rows_equal(
        transposed,
        [(1, 0, [1.0, NAN]), (2, 0, [None, 4.0]), (1, 1, [5.0]), (2, 1, [6.0])],
    )


def test_row_index_is_contiguous_across_range_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7).alias("n")).repartition(5)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed = with_row_index(df, [F.desc("n")])
    assert len(indexed.inputFiles()) > 1
    assert_rows_equal(indexed, [(7 * i, 4999 - i) for i in range(5000)])
