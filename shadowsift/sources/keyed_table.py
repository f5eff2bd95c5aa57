"""Upserts and deletes on plain Parquet."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.names import quoted_col, quote_identifiers
from shadowsift.sources.folders import Folder, read_from_folders
from shadowsift.sources.journal import Journal
from shadowsift.sources.local import create_empty_df

_DELETED_COL = "_deleted"
_VERSION_COL = "_version"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as one update per `journal` entry.

    An update stores only the changed rows, and reads keep the latest row for each key. Once at least
    `min_updates` deltas have accumulated and their total size reaches that of the last snapshot, the
    next upsert compacts them into a new snapshot. This bounds read and write amplification.
    """

    journal: Journal
    name: str
    keys: Sequence[str]
    schema: str
    min_updates: int = 16

    def upsert(
        self, entry: Folder, changes_df: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Write `changes_df`, which must have one row per key, to the uncommitted journal `entry`.

        Rows that match `delete_where` delete their key. Changes become visible when the entry is committed.
        """
        active_entries, sizes = self._parts()
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        update_df = changes_df.withColumns(
            {_DELETED_COL: is_deleted, _VERSION_COL: F.lit(len(active_entries))}
        )
        if len(active_entries) > self.min_updates and sum(sizes[1:]) >= sizes[0]:
            update_df = self._newest(
                read_from_folders(active_entries, self.name).unionByName(update_df)
            )
            update_df = update_df.where(~F.col(_DELETED_COL)).withColumn(
                _VERSION_COL, F.lit(0)
            )
            sizes = []
        entry.write(self.name, update_df)
        entry.write_json(
            f"{self.name}.sizes.json", [*sizes, (entry / self.name).size()]
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest committed entry."""
        active_entries, _ = self._parts()
        if not active_entries:
            return create_empty_df(self.journal.folder.spark, self.schema)
        df = read_from_folders(active_entries, self.name)
        return (
            (self._newest(df) if len(active_entries) > 1 else df)
            .where(~F.col(_DELETED_COL))
            .drop(_DELETED_COL, _VERSION_COL)
        )

    def _parts(self) -> tuple[list[Folder], list[int]]:
        """Return the entries from the last snapshot onward, and this table's size in bytes in each."""
        entries = self.journal.entries()
        sizes = entries[-1].read_json(f"{self.name}.sizes.json") if entries else []
        return entries[len(entries) - len(sizes) :], sizes

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(quoted_col(column), _VERSION_COL).alias(column)
            for column in df.columns
            if column not in self.keys
        ]
        return (
            df.groupBy(quote_identifiers(self.keys))
            .agg(*latest_values)
            .select(quote_identifiers(df.columns))
        )
