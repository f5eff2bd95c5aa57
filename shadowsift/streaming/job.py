"""Shared support for streaming jobs: exactly-once output and disk-backed state."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shadowsift.functions.names import quoted_col, quote_identifiers
from shadowsift.session import session_settings
from shadowsift.sources.folders import Folder
from shadowsift.sources.journal import Journal, resolve_output_folder

# These jobs accept arbitrarily late data, so they set no watermark and keep their unbounded state on disk.
# Each setting is a default that applies only if the session has not configured it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state partition on an executor allocates its own off-heap write buffers.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


class StreamJob(ABC):
    """Base class for streaming jobs that commit all tables of a micro-batch as one journal entry.

    On restart, Spark replays the in-flight batch. It is skipped if its entry was committed and
    rewritten otherwise, so restarting on the same `output` neither loses nor duplicates data.
    Batch IDs tie the checkpoint to the journal entries: to start from scratch, use a new `output`.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.folder = resolve_output_folder(spark, output, type(self).__name__)
        self.journal = Journal(self.folder / "batches")

    def start(
        self,
        stream_df: DataFrame,
        state_partitions: int | None = None,
        **trigger_options: Any,
    ) -> StreamingQuery:
        """Start the query, passing `trigger_options` such as `processingTime="1 hour"` to Spark.

        The number of `state_partitions` is fixed on the first start and cannot be changed later.
        It defaults to the session's number of shuffle partitions.
        """
        spark = self.folder.spark
        conf_overrides = {
            key: value
            for key, value in _STATE_STORE_CONF.items()
            if spark.conf.get(key, None) is None
        }
        if state_partitions:
            conf_overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self._commit)
        )
        with session_settings(spark, conf_overrides):
            return (
                writer.trigger(**trigger_options) if trigger_options else writer
            ).start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all data available since the last checkpoint, then stop and return `result()`."""
        self.start(stream_df, state_partitions, availableNow=True).awaitTermination()
        return self.result()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before `foreachBatch`."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int, entry: Folder) -> None:
        """Write one micro-batch of the transformed stream to its uncommitted journal entry."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last committed batch."""

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in self.journal.by_tag():
            # Already committed, but Spark only updates the state store when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.journal.append(tag) as entry:
            self.store(batch_df, batch_id, entry)


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by `keys`, emitting each row in the first micro-batch that contains it.

    A streaming `dropDuplicates` shuffles every duplicate of a row to one task. This uses an
    aggregation instead, which combines duplicates before the shuffle, and detects new keys by
    comparing their batch timestamps.
    """
    value_aggs = [
        F.first(quoted_col(column)).alias(column)
        for column in stream_df.columns
        if column not in keys
    ]
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(quote_identifiers(keys))
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"), *value_aggs)
        .where("_new")
        .select(quote_identifiers(stream_df.columns))
    )
