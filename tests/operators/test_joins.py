import pytest
from pyspark.sql import functions as F

from shadowsift.operators.joins import join_group_values, join_stream_with_lookup
from shadowsift.session import session_settings
from shadowsift.sources.local import create_local_df
from tests.support import assert_rows_equal, get_executed_plan

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": 32,
}


def test_group_join_is_null_safe(spark):
    df = create_local_df(spark, [(1, 1), (1, 2), (None, 5), (None, 6)], "g int, x int")
    totals = df.groupBy("g").agg(F.sum("x").alias("total"))
    assert_rows_equal(
        join_group_values(df, totals, ["g"]),
        [(1, 1, 3), (1, 2, 3), (None, 5, 11), (None, 6, 11)],
    )


def test_global_aggregates_are_added_without_join(spark):
    df = spark.range(3)
    result = join_group_values(
        df, df.agg(F.sum("id").alias("total"), F.max("id").alias("top")), []
    )
    assert_rows_equal(result, [(0, 3, 2), (1, 3, 2), (2, 3, 2)])
    assert "Join" not in get_executed_plan(result)


@pytest.mark.parametrize("hot_group", [None, 0])
def test_skewed_group_is_split_across_tasks(spark, hot_group):
    group_key = F.when(F.col("id") % 3 == 0, F.lit(hot_group)).otherwise(
        F.col("id").bitwiseAND(1023)
    )
    df = spark.range(0, 90_000, 1, 8).select(
        group_key.alias("g"), F.xxhash64("id").alias("x")
    )
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        joined = join_group_values(
            df, df.groupBy("g").agg(F.max("x").alias("top")), ["g"]
        )
        assert "skew=true" in get_executed_plan(
            joined.agg(F.count_if(F.col("x") < F.col("top")))
        )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, limit, strategy):
    df = spark.range(100).withColumn("g", F.col("id") % 3)
    lookup = create_local_df(spark, [(0, "a"), (1, "b")], "g bigint, name string")
    joined = join_stream_with_lookup(
        df, lookup, ["g"], spread_by="id", max_broadcast_rows=limit
    )
    assert_rows_equal(
        joined, [(i % 3, i, "ab"[i % 3]) for i in range(100) if i % 3 < 2]
    )
    assert strategy in get_executed_plan(joined)
