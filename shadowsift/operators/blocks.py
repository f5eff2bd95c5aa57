"""Store a large matrix as columnar NumPy blocks and generate shadow features by shuffling between them.

Spark has a per-row cost for shuffling, caching and transferring data to Python. For workloads that scan the
same rows dozens of times, this module transfers them to Python once, on read, and then only moves arrays.

Shadows are generated as in `permutation`: each block permutes each of its columns, scatters its rows
across all blocks, and permutes the rows it receives. Rows are hash-partitioned into blocks and sorted within
them, and each block is seeded by its number, so the result depends only on the rows and the salt.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.hashing import salted_hash

_BLOCK_ROWS = 1 << 17
_BLOCK_CELLS = 1 << 23
# Target partition size in doubles (8 bytes each), regardless of how the values are encoded.
_PARTITION_CELLS = 1 << 24
_BUNDLED_BYTES = 1 << 24
_SERIALIZED_BLOCK_SCHEMA = "block_no int, keys binary, records binary"


class _ShuffleChunk(NamedTuple):
    """Rows sent from block `source` to one partition, whose k-th block receives rows `ends[k]:ends[k + 1]`."""

    source: int
    ends: list[int]
    cells: np.ndarray


class Block(NamedTuple):
    """A columnar batch of rows. `cells` and `flags` hold one array per column, each as long as `labels`."""

    number: int
    cells: np.ndarray
    labels: np.ndarray
    flags: np.ndarray

    def where(self, mask: np.ndarray) -> Block:
        """Return the rows where `mask` is true."""
        return Block(
            self.number, *(array.compress(mask, axis=-1) for array in self[1:])
        )


@dataclass(frozen=True)
class BlockedMatrix:
    """An RDD of (block number, `Block`) pairs. Block k holds rows `offsets[k]:offsets[k + 1]`."""

    blocks: RDD
    offsets: np.ndarray

    def with_shadows(self, salt: str) -> RDD:
        """Return the blocks with their original columns followed by a copy of each, permuted across all rows."""
        return self._beside(self.blocks, salt)

    def shadows(self, salt: str) -> RDD:
        """Like `with_shadows`, but without the original columns."""
        return self._beside(
            self.blocks.mapValues(lambda block: block._replace(cells=block.cells[:0])),
            salt,
        )

    def _beside(self, blocks: RDD, salt: str) -> RDD:
        partitions = blocks.getNumPartitions()
        # Co-partition the chunks with the blocks to avoid shuffling the blocks.
        scatter = partial(
            _scatter_rows, offsets=self.offsets, partitions=partitions, salt=salt
        )
        chunks = self.blocks.flatMap(scatter).partitionBy(partitions)
        keyed_blocks = blocks.map(
            lambda numbered: (numbered[0] % partitions, numbered[1]),
            preservesPartitioning=True,
        )
        return keyed_blocks.cogroup(chunks, partitions).flatMap(
            partial(_gather_rows, partitions=partitions, salt=salt)
        )


@contextmanager
def blocked(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    n_rows: int,
    *,
    flags: Sequence[Column] = (),
    encode: Callable[[int, np.ndarray], np.ndarray] = lambda index, values: values,
) -> Iterator[BlockedMatrix]:
    """Persist the `n_rows` rows of `df` as a `BlockedMatrix` for the duration of a `with` statement.

    Args:
        df: Rows with a unique `key`, and non-null doubles in `columns` and `label`.
        flags: Boolean expressions to evaluate for each row.
        encode: Takes an index into `columns` and that column's values, and returns the values to store.
    """
    width = len(columns)
    flag_names = [f"_flag_{index}" for index in range(len(flags))]
    n_blocks = max(
        math.ceil(n_rows / _BLOCK_ROWS), math.ceil(n_rows * width / _BLOCK_CELLS), 1
    )
    array_fields = [
        ("cells", encode(0, np.zeros(0)).dtype, (width,)),
        ("flags", bool, (len(flags),)),
    ]
    record_dtype = np.dtype([("block_no", np.int32), ("label", float), *array_fields])
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_doubles = n_rows * record_dtype.itemsize // 8
    partitions = min(
        n_blocks, n_cores * (n_doubles // (n_cores * _PARTITION_CELLS) + 1)
    )

    def encode_batch(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        records = np.empty(batch.num_rows, record_dtype)
        *values, labels = (
            batch["values"].flatten().to_numpy().reshape(-1, width + 1).T.copy()
        )
        records["block_no"], records["label"] = batch["block_no"].to_numpy(), labels
        records["cells"] = np.stack(
            [encode(index, column) for index, column in enumerate(values)]
        ).T
        for index, name in enumerate(flag_names):
            records["flags"][:, index] = batch[name].to_numpy(zero_copy_only=False)
        return batch.select(["key"]), records

    block_no = F.pmod(salted_hash("blocks", key), F.lit(n_blocks)).cast("int")
    # Spark converts a single array column to Arrow faster than the equivalent separate columns.
    packed_df = df.select(key, block_no, F.array(*columns, "label"), *flags).toDF(
        "key", "block_no", "values", *flag_names
    )
    serialized = packed_df.mapInArrow(
        lambda batches: _serialize_batches(map(encode_batch, batches)),
        _SERIALIZED_BLOCK_SCHEMA,
    ).rdd
    grouped = serialized.map(lambda row: (row[0], row[1:])).groupByKey(partitions)
    with kept(
        grouped.mapValues(partial(_assemble_block, record=record_dtype))
    ) as blocks:
        block_sizes = blocks.mapValues(lambda block: len(block.labels)).collectAsMap()
        blocks.cleanShuffleDependencies(blocking=True)
        yield BlockedMatrix(
            blocks,
            np.cumsum([0, *(block_sizes.get(index, 0) for index in range(n_blocks))]),
        )


@contextmanager
def kept(rdd: RDD) -> Iterator[RDD]:
    """Persist `rdd` for the duration of a `with` statement, then unpersist it and remove its shuffle files."""
    # Blocks are already bytes. A serialized storage level would compress them and decompress them on every pass.
    rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rdd
    finally:
        rdd.unpersist()
        rdd.cleanShuffleDependencies()


def make_rng(*seed_parts: object) -> np.random.Generator:
    """Return a random generator seeded deterministically from `seed_parts`."""
    return np.random.default_rng(
        random.Random("/".join(map(str, seed_parts))).getrandbits(128)
    )


def _serialize_batches(
    batches: Iterable[tuple[pa.RecordBatch, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Buffer a task's keys and records, flushing them through `_serialize_by_block` to bound memory use."""
    buffer, n_bytes = [], 0
    for keys, records in batches:
        buffer.append((keys, records))
        n_bytes += keys.nbytes + records.nbytes
        if n_bytes >= _BUNDLED_BYTES:
            yield _serialize_by_block(*zip(*buffer))
            buffer, n_bytes = [], 0
    if buffer:
        yield _serialize_by_block(*zip(*buffer))


def _serialize_by_block(
    key_parts: Sequence[pa.RecordBatch], record_parts: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Serialize the keys and records into one row per destination block."""
    records = np.concatenate(record_parts)
    order = records["block_no"].argsort()
    keys, records = pa.concat_batches(key_parts), records.take(order)
    block_nos, starts = np.unique(records["block_no"], return_index=True)
    spans = [slice(*span) for span in pairwise([*starts, len(order)])]
    header = keys.schema.serialize().to_pybytes()
    key_streams = pa.array(
        [header + keys.take(order[span]).serialize().to_pybytes() for span in spans],
        pa.binary(),
    )
    record_bytes = pa.array([records[span].tobytes() for span in spans], pa.binary())
    return pa.record_batch(
        {"block_no": block_nos, "keys": key_streams, "records": record_bytes}
    )


def _assemble_block(bundles: Iterable[tuple[bytes, bytes]], record: np.dtype) -> Block:
    """Deserialize the (keys, records) pairs in `bundles` into a single block, sorted by key."""
    key_parts, record_parts = zip(*bundles)
    keys = pa.concat_tables(
        pa.ipc.open_stream(part).read_all() for part in key_parts
    ).combine_chunks()
    order = pc.sort_indices(keys, [(keys.column_names[0], "ascending")]).to_numpy()
    records = np.frombuffer(b"".join(record_parts), record).take(order)
    return Block(
        int(records["block_no"][0]),
        *(records[name].T.copy() for name in ("cells", "label", "flags")),
    )


def _permute_columns(cells: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    # This is several times as fast as `Generator.permuted`.
    return np.stack(
        [rng.choice(column, len(column), replace=False) for column in cells]
    )


def _scatter_rows(
    numbered: tuple[int, Block], offsets: np.ndarray, partitions: int, salt: str
) -> Iterator[tuple[int, _ShuffleChunk]]:
    """Distribute rows round-robin into one bucket per block, then split the concatenated buckets at `offsets`.

    Blocks in the same partition share one chunk, so that Spark does not shuffle a record for every pair of blocks.
    """
    block_no, block = numbered
    cells = _permute_columns(block.cells, make_rng("deal", salt, block_no))
    bounds = _shuffle_chunk_bounds(block_no, offsets)
    block_slices = [cells[:, start:stop] for start, stop in pairwise(bounds.tolist())]
    for partition in range(partitions):
        partition_slices = block_slices[partition::partitions]
        ends = list(
            accumulate(
                (block_slice.shape[1] for block_slice in partition_slices), initial=0
            )
        )
        if ends[-1]:
            yield partition, _ShuffleChunk(
                block_no, ends, np.concatenate(partition_slices, axis=1)
            )


def _shuffle_chunk_bounds(block_no: int, offsets: np.ndarray) -> np.ndarray:
    """Count a block's rows before each offset in the concatenated buckets. They are contiguous within a bucket."""
    n_buckets = len(offsets) - 1
    block_starts, block_ends, bucket_sizes = (
        offsets[[block_no, block_no + 1, -1], None] + np.arange(n_buckets)[::-1]
    ) // n_buckets
    row_counts = block_ends - block_starts
    bucket_starts = np.cumsum(bucket_sizes) - bucket_sizes
    bucket_ids = np.searchsorted(bucket_starts, offsets, side="right") - 1
    return (np.cumsum(row_counts) - row_counts)[bucket_ids] + (
        offsets - (bucket_starts + block_starts)[bucket_ids]
    ).clip(0, row_counts[bucket_ids])


def _gather_rows(
    numbered: tuple[int, tuple[Iterable[Block], Iterable[_ShuffleChunk]]],
    partitions: int,
    salt: str,
) -> Iterator[Block]:
    _, (blocks, chunks) = numbered
    sorted_chunks = sorted(chunks, key=attrgetter("source"))
    for block in blocks:
        index = block.number // partitions
        received = np.concatenate(
            [
                cells[:, ends[index] : ends[index + 1]]
                for _, ends, cells in sorted_chunks
            ],
            axis=1,
        )
        shadows = _permute_columns(received, make_rng("receive", salt, block.number))
        yield block._replace(cells=np.concatenate([block.cells, shadows]))
