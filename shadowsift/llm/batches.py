"""Running NumPy code on a table in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shadowsift.llm.arrays import is_run_start

MAX_CHUNK_BYTES = 1 << 20

_ROWS_PER_CALL = 2000

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]


def map_partitions(
    df: DataFrame, task: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run `task` on the batches of each partition. It yields columns, which are cast to `schema`."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in task(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(run, struct)


def map_chunks(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    max_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Run `compute` on each of the `slabs` of a table."""
    return map_partitions(
        df,
        lambda batches: map(compute, iter_chunks(batches, sized_by, max_bytes)),
        schema,
    )


def iter_chunks(
    batches: Batches, sized_by: str = "text", max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `max_bytes` of the column `sized_by`, plus one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[sized_by]).fill_null(0).to_numpy().astype(np.int64)
        )
        cuts = np.flatnonzero(is_run_start((np.cumsum(sizes) - sizes) // max_bytes))
        for start, end in pairwise([*cuts, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_group_batches(
    df: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Run `compute` on batches of whole groups, sorted by the integer `key`.

    The caller bounds the size of a group. Many small groups share one call.
    """

    def task(batches: Batches) -> Iterator[Columns]:
        unfinished = []
        tables = (pa.Table.from_batches([batch]) for batch in batches)
        for piece in (
            piece for table in tables for piece in table.to_batches(_ROWS_PER_CALL)
        ):
            rows = pa.concat_batches([*unfinished, piece])
            keys = rows[key].to_numpy()
            last_group = int(np.searchsorted(keys, keys[-1]))
            unfinished = [rows.slice(last_group)]
            if last_group:
                yield compute(rows.slice(0, last_group))
        yield from map(compute, unfinished)

    grouped = df.repartition(partitions, key) if partitions else df.repartition(key)
    return map_partitions(grouped.sortWithinPartitions(key), task, schema)
