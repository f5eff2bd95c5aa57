"""Generate shadow features by permuting each column of a matrix independently across all rows.

Sorting every column by a random key would shuffle the matrix cell by cell, and joining the cells
back would do so again. This module shuffles whole rows instead, in two passes:

1. Hash the rows into blocks of bounded size, and permute each column within each block.
2. Rehash the rows into independent blocks, and permute again.

A value is first moved to a random row of its block. That row is then hashed to a new block, where
the value is again moved to a random row. Any value can therefore end up in any row, each column
keeps exactly its original values, and the cost is two shuffles regardless of width. This is the
square-lattice shuffle (Håstad, Random Structures and Algorithms 29, 2006) with hashed blocks.

Blocks are sorted by key and seeded by block number, so the result depends only on the rows, the
seed and the trial. A task that is retried after an executor failure produces the same permutation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.defaults import SEED
from shadowsift.functions.hashing import salted_hash
from shadowsift.functions.names import quote_identifiers
from shadowsift.operators.joins import join_group_values
from shadowsift.operators.reshape import unpack_array
from shadowsift.sources.folders import materialize

_BLOCK_COL = "_block"
_BLOCK_CELLS = 1 << 18
_MIN_BLOCK_ROWS = 2048


def add_shadows(
    df: DataFrame,
    key: str,
    width: int,
    *,
    seed: int = SEED,
    trial: int = 1,
    by: Sequence[str] = (),
    block_rows: int | None = None,
) -> DataFrame:
    """Add the array column `shadows`, whose i-th element is `predictors[i]` permuted across rows.

    Args:
        df: Rows with a unique `key` and a `predictors` array of exactly `width` elements.
        seed, trial: Each combination produces different permutations.
        by: Permute within these groups. The block count scales with each group's size, so a
            large group is spread across tasks and no group's result depends on another.
        block_rows: Approximate number of rows a task permutes at a time. Defaults to a few megabytes of rows.
    """
    block_rows = block_rows or _block_rows(width)
    salt = f"{seed}/{trial}"
    # `applyInArrow` cannot resolve column names with dots.
    aliases = {
        name: name if name == "predictors" else f"_column_{index}"
        for index, name in enumerate(df.columns)
    }
    aliased_df = df.toDF(*aliases.values())
    if by:
        shadow_df = _permute_groups(
            aliased_df, aliases[key], salt, block_rows, [aliases[name] for name in by]
        )
    else:
        shadow_df = _permute_table(
            aliased_df, aliases[key], salt, math.ceil(aliased_df.count() / block_rows)
        )
    return shadow_df.select(*aliases.values(), "shadows").toDF(*df.columns, "shadows")


def permute_columns(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    seed: int = SEED,
    trial: int = 1,
    by: Sequence[str] = (),
    block_rows: int | None = None,
) -> DataFrame:
    """Replace each of `columns` with its shadow. Nulls and NaNs are permuted like any other value."""
    packed_df = df.withColumn("predictors", F.array(quote_identifiers(columns))).drop(
        *columns
    )
    shadow_df = add_shadows(
        packed_df,
        key,
        len(columns),
        seed=seed,
        trial=trial,
        by=by,
        block_rows=block_rows,
    )
    return unpack_array(shadow_df, "shadows", columns).select(
        quote_identifiers(df.columns)
    )


def max_packed_rows(width: int) -> int:
    """Return the maximum group size, in rows, that `add_packed_shadows` supports."""
    return _block_rows(width)


def add_packed_shadows(
    df: DataFrame, width: int, by: Sequence[str], *, seed: int = SEED, trial: int = 1
) -> DataFrame:
    """Add the same shadows as `add_shadows`, without a shuffle, when each group is packed into one row.

    Both `predictors` and `shadows` hold the group's rows in row-major order, sorted by key.
    """
    salts = [
        _pass_salt(source_col, f"{seed}/{trial}")
        for source_col in ("predictors", "shadows")
    ]
    seeds = F.array([salted_hash(salt, F.lit(0).cast("long"), *by) for salt in salts])

    def permute_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (
            batch.slice(index, 1)
            for batch in batches
            for index in range(batch.num_rows)
        ):
            values = group["predictors"].flatten()
            for block_seed in group[_BLOCK_COL][0].as_py():
                values = values.take(
                    _permutation_indices(block_seed, len(values) // width, width)
                )
            shadows = pa.ListArray.from_arrays(
                [0, len(values)], values, type=group["predictors"].type
            )
            yield group.drop_columns(_BLOCK_COL).append_column("shadows", shadows)

    return df.withColumn(_BLOCK_COL, seeds).mapInArrow(
        permute_batches, df.withColumn("shadows", F.col("predictors")).schema
    )


class ShadowPool:
    """Generates shadows like `add_shadows` repeatedly for a table of `n_rows` rows, at one shuffle per draw.

    All draws share the first pass, `rows`, which is worth persisting. Each draw rehashes the rows into
    its own blocks for the second pass, so a value's destination row is independent across draws.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        width: int,
        n_rows: int,
        partitions: int,
        salt: str,
    ) -> None:
        self._key = key
        self._partitions = partitions
        self._salt = salt
        self._n_blocks = F.lit(
            partitions * max(math.ceil(n_rows / _block_rows(width) / partitions), 1)
        )
        self.rows = _permute_blocks(df, key, "predictors", salt, self._n_blocks).drop(
            _BLOCK_COL
        )

    def draw(self, trial: int) -> DataFrame:
        """Return the rows with new `shadows`, deterministically split into exactly `partitions` partitions."""
        salt = f"{self._salt}/{trial}"
        shadow_df = _permute_blocks(
            self.rows,
            self._key,
            "shadows",
            salt,
            self._n_blocks,
            partitions=self._partitions,
        )
        return shadow_df.drop(_BLOCK_COL)


def _block_rows(width: int) -> int:
    return max(_BLOCK_CELLS // width, _MIN_BLOCK_ROWS)


def _pass_salt(source_col: str, salt: str) -> str:
    return f"permute/{source_col}/{salt}"


def _permutation_indices(seed: int, n_rows: int, width: int) -> np.ndarray:
    """Return flat, row-major source indices that permute each column of a block independently."""
    indices = np.arange(n_rows * width).reshape(n_rows, width)
    return np.random.default_rng(seed % 2**64).permuted(indices, axis=0).ravel()


def _permute_table(df: DataFrame, key: str, salt: str, n_blocks: int) -> DataFrame:
    first_pass_df = _permute_blocks(
        df, key, "predictors", salt, F.lit(max(n_blocks, 1))
    )
    return (
        _permute_blocks(first_pass_df, key, "shadows", salt, F.lit(n_blocks))
        if n_blocks > 1
        else first_pass_df
    )


def _permute_groups(
    df: DataFrame, key: str, salt: str, block_rows: int, by: Sequence[str]
) -> DataFrame:
    # Materialize the block counts so Spark knows their size and can broadcast them to avoid a shuffle.
    block_counts_df = materialize(
        df.groupBy(*by).agg(F.ceil(F.count("*") / block_rows).alias("_n_blocks"))
    )
    first_pass_df = _permute_blocks(
        join_group_values(df, block_counts_df, by),
        key,
        "predictors",
        salt,
        F.col("_n_blocks"),
        by,
    )
    return _permute_blocks(first_pass_df, key, "shadows", salt, F.col("_n_blocks"), by)


def _permute_blocks(
    df: DataFrame,
    key: str,
    source_col: str,
    salt: str,
    n_blocks: Column,
    by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Run one pass: set `shadows` to the array `source_col`, permuting each position within each block."""
    salt = _pass_salt(source_col, salt)
    block_no = F.pmod(salted_hash(salt, key), n_blocks)
    block_keys = [_BLOCK_COL, *by]
    blocked_df = df.withColumn(_BLOCK_COL, salted_hash(salt, block_no, *by))
    if partitions:
        blocked_df = blocked_df.withColumn(
            "_partition", (block_no % partitions).cast("int")
        )
        blocked_df = blocked_df.repartitionById(partitions, "_partition")
        block_keys.append("_partition")

    def sort_and_permute(block: pa.Table) -> pa.Table:
        return _permute_block(block.sort_by(key), source_col)

    schema = blocked_df.withColumn("shadows", F.col(source_col)).schema
    return (
        blocked_df.groupBy(block_keys)
        .applyInArrow(sort_and_permute, schema)
        .drop("_partition")
    )


def _permute_block(block: pa.Table, source_col: str) -> pa.Table:
    arrays = block[source_col].combine_chunks()
    values = arrays.flatten()
    width = len(values) // len(block)
    source_indices = _permutation_indices(
        block[_BLOCK_COL][0].as_py(), len(block), width
    )
    offsets = np.arange(len(block) + 1, dtype=np.int32) * width
    shadows = pa.ListArray.from_arrays(
        offsets, values.take(source_indices), type=arrays.type
    )
    return pa.table(
        {**dict(zip(block.column_names, block.columns)), "shadows": shadows}
    )
