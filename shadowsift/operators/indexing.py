"""Generate row numbers and surrogate keys without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.hashing import salted_hash
from shadowsift.functions.names import quoted_col
from shadowsift.sources.folders import materialize

# `monotonically_increasing_id` is the partition ID followed by this many bits of row number.
_ROW_BITS = 33
_COPIES_PER_CHUNK = 100_000


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "row_id"
) -> DataFrame:
    """Add the column `name`, a consecutive 0-based row index ordered by `order_by`.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected, to compute the offsets. The sorted rows are materialized first because
    Spark samples the range boundaries, so they could change on re-evaluation.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    partitioned_df = sorted_df.withColumn("_range", F.shiftright("_place", _ROW_BITS))
    partition_sizes = (
        partitioned_df.groupBy("_range").count().toArrow().sort_by("_range")
    )
    counts = partition_sizes["count"].to_numpy()
    offsets_df = df.sparkSession.createDataFrame(
        partition_sizes.set_column(1, "_offset", [np.cumsum(counts) - counts])
    )
    return (
        partitioned_df.join(F.broadcast(offsets_df), "_range")
        .withColumn(name, F.col("_offset") + F.col("_place") % (1 << _ROW_BITS))
        .drop("_range", "_place", "_offset")
    )


def add_array_hash_key(df: DataFrame, column: str, name: str = "row_id") -> DataFrame:
    """Return a surrogate key `name` and `column` (an array without nulls) for every row, including duplicates.

    The key is a 128-bit hash of the array and its occurrence number, so it needs no sort and does not
    depend on row order or file layout. Duplicates are counted before the shuffle, and
    those beyond the first chunk are expanded again across many tasks.
    """
    counts_df = df.groupBy(quoted_col(column)).agg(F.count("*").alias("_copies"))
    chunk_starts = F.sequence(
        F.lit(_COPIES_PER_CHUNK), F.col("_copies") - 1, F.lit(_COPIES_PER_CHUNK)
    )
    overflow_chunks = counts_df.where(F.col("_copies") > _COPIES_PER_CHUNK).withColumn(
        "_first", F.explode(chunk_starts)
    )
    # An explicit partition count stops Spark from coalescing the partitions based on their byte size.
    overflow_chunks = overflow_chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    occurrence_nos = F.sequence(
        "_first", F.least(F.col("_first") + _COPIES_PER_CHUNK, "_copies") - 1
    )
    exploded_df = (
        counts_df.withColumn("_first", F.lit(0))
        .union(overflow_chunks)
        .withColumn("_copy", F.explode(occurrence_nos))
    )
    hash_parts = [
        salted_hash(part, quoted_col(column), "_copy").alias(part)
        for part in ("high", "low")
    ]
    return exploded_df.select(F.struct(hash_parts).alias(name), quoted_col(column))
