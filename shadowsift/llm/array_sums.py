"""Tree aggregation of fixed-size arrays, one per task, without collecting the inputs on a single node."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.llm.arrays import build_list_array, lengths_to_offsets
from shadowsift.llm.batches import Batches, Columns, map_partitions

ARRAY_BLOCKS_SCHEMA = "block int, cells array<float>"

_BLOCK_CELLS = 1 << 12
_FAN_IN = 4096


def array_to_blocks(array: np.ndarray) -> Columns:
    """Flatten `array` and split it into rows matching `ARRAY_BLOCKS_SCHEMA`."""
    offsets = np.append(np.arange(0, array.size, _BLOCK_CELLS), array.size)
    return np.arange(len(offsets) - 1, dtype=np.int32), build_list_array(
        array.astype(np.float32).ravel(), offsets
    )


def sum_blocks(
    blocks_df: DataFrame, shape: tuple[int, ...], n_arrays: int
) -> np.ndarray:
    """Sum the roughly `n_arrays` arrays in `blocks_df` by tree aggregation. Only the sum is collected."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        totals = defaultdict(np.float64)
        for batch in batches:
            for block_id, cells in zip(batch["block"].to_pylist(), batch["cells"]):
                totals[block_id] = totals[block_id] + cells.values.to_numpy()
        if totals:
            cells = np.concatenate(list(totals.values()), dtype=np.float32)
            yield list(totals), build_list_array(
                cells, lengths_to_offsets(list(map(len, totals.values())))
            )

    while n_arrays > _FAN_IN:
        n_arrays = math.ceil(n_arrays / _FAN_IN)
        partitioned_df = blocks_df.withColumn(
            "branch", F.spark_partition_id() % n_arrays
        ).repartition("block", "branch")
        blocks_df = map_partitions(partitioned_df, sum_partition, ARRAY_BLOCKS_SCHEMA)
    sums = (
        map_partitions(
            blocks_df.repartition("block"), sum_partition, ARRAY_BLOCKS_SCHEMA
        )
        .toArrow()
        .sort_by("block")
    )
    cells = sums["cells"].combine_chunks().flatten().to_numpy()
    return cells.reshape(shape) if cells.size else np.zeros(shape, np.float32)
