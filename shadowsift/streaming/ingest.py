"""Streaming jobs that ingest raw lines and cells into training rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shadowsift.functions.names import double_fields_ddl, quoted_col, quote_identifiers
from shadowsift.functions.text import is_blank
from shadowsift.operators.reshape import pivot_cells, unpack_array
from shadowsift.operators.validation import is_valid_row
from shadowsift.sources.folders import Folder
from shadowsift.sources.keyed_table import KeyedTable
from shadowsift.sources.numeric_text import parse_lines
from shadowsift.streaming.job import StreamJob

_LINE_KEY_SCHEMA = "file_name string, line_no bigint"
_COUNTS_SCHEMA = "file_name string, n_lines bigint, n_blank bigint, n_loaded bigint, label_sum double"


class LineIngestion(StreamJob):
    """Appends a stream of (`file_name`, `line_no`, `line`) to a typed table and a quarantine table.

    A valid line has one finite number for each of `names`. The first `skip` fields are dropped
    after validation.
    """

    def __init__(
        self,
        spark: SparkSession,
        names: Sequence[str],
        skip: int = 0,
        output: str | None = None,
    ) -> None:
        super().__init__(spark, output)
        self._width = len(names)
        self._skip = skip
        self._names = names[skip:]

    def store(self, batch_df: DataFrame, batch_id: int, entry: Folder) -> None:
        loaded_df, rejected_df = parse_lines(batch_df, self._width)
        typed_df = unpack_array(loaded_df, "vals", self._names, self._skip)
        matrix_df, _ = entry.write_all({"matrix": typed_df, "quarantine": rejected_df})
        lines_df = batch_df.select("file_name", is_blank(F.col("line")).alias("blank"))
        labels_df = matrix_df.select(
            "file_name", quoted_col(self._names[-1]).alias("label")
        )
        counts_df = (
            labels_df.unionByName(lines_df, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                F.count("blank").alias("n_lines"),
                F.count_if("blank").alias("n_blank"),
                F.count("label").alias("n_loaded"),
                F.sum("label").alias("label_sum"),
            )
        )
        entry.write("counts", counts_df)

    def matrix(self) -> DataFrame:
        """Return the loaded rows: `file_name`, `line_no` and one double column per name."""
        return self.journal.read(
            "matrix", f"{_LINE_KEY_SCHEMA}, {double_fields_ddl(self._names)}"
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with the error columns added by `parse_lines`."""
        return self.journal.read(
            "quarantine",
            f"{_LINE_KEY_SCHEMA}, line string, n_fields int, field_no int, reason string",
        )

    def result(self) -> DataFrame:
        """Return `n_loaded`, `n_rejected`, `n_blank` and the loaded rows' `label_mean` per `file_name`."""
        n_lines = F.sum("n_lines")
        n_blank = F.sum("n_blank")
        n_loaded = F.sum("n_loaded")
        return (
            self.journal.read("counts", _COUNTS_SCHEMA)
            .groupBy("file_name")
            .agg(
                n_loaded.alias("n_loaded"),
                (n_lines - n_blank - n_loaded).alias("n_rejected"),
                n_blank.alias("n_blank"),
                F.try_divide(F.sum("label_sum"), n_loaded).alias("label_mean"),
            )
        )


class RowAssembly(StreamJob):
    """Maintains a table of valid matrix rows from a stream of cells and cell corrections.

    The state holds the current version of each cell (see `pivot_cells`). A row stays in the table
    only while all its cells are present and finite, so a correction can delete it and a later one
    can restore it.
    """

    def __init__(
        self, spark: SparkSession, names: Sequence[str], output: str | None = None
    ) -> None:
        super().__init__(spark, output)
        self._names = names
        schema = f"row_id bigint, {double_fields_ddl(names)}, updated_at timestamp_ntz"
        self._rows = KeyedTable(self.journal, "rows", ["row_id"], schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        # Cells are never retracted, so an incomplete row was never stored and needs no delete.
        complete_df = pivot_cells(stream_df, self._names).where(
            F.col("n_cells") == len(self._names)
        )
        return complete_df.select(
            "row_id", *quote_identifiers(self._names), "updated_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int, entry: Folder) -> None:
        self._rows.upsert(entry, batch_df, delete_where=~is_valid_row(self._names))

    def result(self) -> DataFrame:
        """Return the current valid rows: `row_id`, one column per name, and `updated_at`."""
        return self._rows.read()
