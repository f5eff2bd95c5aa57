"""Helpers for reading a corpus's Parquet tables and materializing intermediate tables in shared storage.

A corpus is a directory containing `documents` (doc_id, text, lang, source, n_chars), `labels` for a subset
of the documents (doc_id, toxic), `benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings`
(vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.functions.hashing import uniform_draw
from shadowsift.session import SHUFFLE_CLEANUP_CONF, session_settings
from shadowsift.sources.folders import Folder, materialize

_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory of files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_table_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning across all cores if it is too small to be split on read."""
    df = read_table(spark, folder, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{folder}/{name}.parquet").size() < n_cores * _BYTES_PER_CORE
    )
    return df.repartition(n_cores) if is_small else df


def select_clean_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text"),
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows with the smallest hashes of `key`. A pre-filter limits the shuffle to about twice that."""
    uniform_hash = uniform_draw("bounded-sample", F.col(key))
    return (
        df.where(uniform_hash * df.count() < 2 * max_rows + 20)
        .orderBy(uniform_hash)
        .limit(max_rows)
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` and immediately clean up its shuffle files, since they can hold the entire corpus."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)
