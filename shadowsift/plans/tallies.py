"""Incrementally maintained hit counts for an importance log that arrives in batches.

The counts are not additive: a trial can span batches, and a late-arriving shadow can invalidate a hit.
The log rows are therefore retained, and each batch recomputes only the rounds it affects.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.operators.hits import ROUND_KEYS, filter_finite_rows, count_hits
from shadowsift.operators.joins import join_group_values
from shadowsift.sources.folders import Folder
from shadowsift.sources.journal import Journal, resolve_output_folder
from shadowsift.sources.keyed_table import KeyedTable

HIT_COUNT_KEYS = (*ROUND_KEYS, "col_no")
_HIT_COUNT_SCHEMA = "run_id bigint, round_no int, col_no int, hits bigint, n_trials bigint, last_batch int"


class HitCountTable:
    """A stored table of `count_hits` output plus `last_batch`, the highest batch number with rows for the round."""

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self._journal = Journal(resolve_output_folder(spark, output, "tally"))
        self._table = KeyedTable(
            self._journal, "tally", HIT_COUNT_KEYS, _HIT_COUNT_SCHEMA
        )

    def merge(self, batch: DataFrame, batch_no: int) -> None:
        """Upsert a batch of log rows. Batches may arrive out of order.

        Merges are idempotent: an already merged `batch_no` is skipped. Until a merge commits, `read`
        returns the previous counts.
        """
        tag = f"batch-{batch_no}"
        if tag not in self._journal.by_tag():
            with self._journal.append(tag) as entry:
                log_df = BucketedLog(self._journal).add(batch, batch_no, entry)
                last_batches = log_df.groupBy(*ROUND_KEYS).agg(
                    F.max("batch_no").alias("last_batch")
                )
                self._table.upsert(
                    entry,
                    join_group_values(count_hits(log_df), last_batches, ROUND_KEYS),
                )

    def read(self) -> DataFrame:
        """Return the current hit counts, equal to a full recompute over all merged batches."""
        return self._table.read()


@dataclass(frozen=True)
class BucketedLog:
    """The log rows of all batches in a journal, bucketed by `run_id`.

    Run IDs are assigned in start order, so a batch affects few buckets and a late row adds only one more.
    Only affected buckets are read. Each has at most `max_parts` parts: a batch that exceeds the limit compacts
    the bucket into one part. Every entry has a manifest of all buckets' parts, so older manifests are not needed.
    """

    journal: Journal
    runs_per_bucket: int = 64
    n_buckets: int = 4096
    max_parts: int = 8

    def add(self, batch: DataFrame, batch_no: int, entry: Folder) -> DataFrame:
        """Write `batch` to the uncommitted `entry` and return all existing and new rows of the affected rounds."""
        prior_entries = self.journal.entries()
        manifest = prior_entries[-1].read_json("parts.json") if prior_entries else {}
        new_df = self._write(
            entry,
            "log",
            filter_finite_rows(batch).withColumn("batch_no", F.lit(batch_no)),
        )
        affected_buckets = [
            name for name in (entry / "log").names() if name.startswith("bucket=")
        ]

        def read_buckets(buckets: list[str]) -> DataFrame:
            paths = [
                (self.journal.folder / part / bucket).path
                for bucket in buckets
                for part in manifest[bucket]
            ]
            return entry.spark.read.schema(new_df.schema).parquet(*paths)

        affected_df = new_df
        if existing_buckets := [
            bucket for bucket in affected_buckets if bucket in manifest
        ]:
            affected_df = join_group_values(
                read_buckets(existing_buckets),
                new_df.select(*ROUND_KEYS).distinct(),
                ROUND_KEYS,
                "left_semi",
            ).unionByName(new_df)
        manifest |= {
            bucket: [*manifest.get(bucket, []), f"{entry.name}/log"]
            for bucket in affected_buckets
        }
        if buckets_to_compact := [
            bucket
            for bucket in affected_buckets
            if len(manifest[bucket]) > self.max_parts
        ]:
            self._write(entry, "compacted", read_buckets(buckets_to_compact))
            manifest |= dict.fromkeys(buckets_to_compact, [f"{entry.name}/compacted"])
        entry.write_json("parts.json", manifest)
        return affected_df

    def _write(self, entry: Folder, name: str, df: DataFrame) -> DataFrame:
        # Rebalance to avoid small files without forcing a single task to write a whole bucket.
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        return entry.write(name, bucketed_df, partition_by=["bucket"]).drop("bucket")

    def _bucket(self) -> Column:
        return F.expr(f"pmod(run_id div {self.runs_per_bucket}, {self.n_buckets})")
