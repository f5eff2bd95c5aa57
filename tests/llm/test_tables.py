import numpy as np
from pyspark.sql import functions as F

from shadowsift.llm import array_sums
from shadowsift.llm.array_sums import ARRAY_BLOCKS_SCHEMA, array_to_blocks, sum_blocks
from shadowsift.llm.batches import map_partitions
from shadowsift.llm.tables import bounded_sample, select_clean_texts
from tests.support import assert_rows_equal


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_df = bounded_sample(spark.range(5000, numPartitions=7), "id", 50)
    assert sample_df.count() == 50
    assert_rows_equal(
        sample_df, bounded_sample(spark.range(5000, numPartitions=2), "id", 50)
    )
    assert bounded_sample(spark.range(30), "id", 50).count() == 30


def test_replaces_invalid_utf8_bytes(spark):
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.unhex(F.lit("61FF62")).cast("string").alias("text"),
    )
    assert_rows_equal(select_clean_texts(docs_df), [(0, "a\ufffdb")])


def test_sums_arrays_with_multilevel_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(array_sums, "_FAN_IN", 2)
    array = np.arange(10_000.0).reshape(100, 100)
    blocks_df = map_partitions(
        spark.range(7, numPartitions=7),
        lambda _: [array_to_blocks(array)],
        ARRAY_BLOCKS_SCHEMA,
    )
    assert (sum_blocks(blocks_df, array.shape, 7) == 7 * array).all()
