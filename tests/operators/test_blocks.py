import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shadowsift.operators import blocks
from tests.operators.test_permutation import assert_independent_permutations


def draw_permutations(spark, n_rows, salts, partitions=2):
    """Return one shadowed matrix per salt. Each value is its row ID, so permuted values identify their source row."""
    df = spark.range(n_rows).withColumns(
        dict.fromkeys(["a", "b", "label"], F.col("id").cast("double"))
    )
    with blocks.blocked(df.repartition(partitions), "id", ["a", "b"], n_rows) as matrix:
        draws = [
            np.hstack([block.cells for block in matrix.with_shadows(salt).collect()])
            for salt in salts
        ]
    return [cells[:, np.argsort(cells[0])] for cells in draws]


def test_shadows_are_independent_global_permutations_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 150)
    first, second = draw_permutations(spark, 3001, "xy")
    assert (first[:2] == np.arange(3001)).all()
    assert_independent_permutations(first[0], *first[2:], *second[2:])
    assert (first[2:] == second[2:]).sum() < 10
    monkeypatch.setattr(blocks, "_PARTITION_CELLS", 1)
    assert (draw_permutations(spark, 3001, "x", partitions=5)[0] == first).all()


@pytest.mark.parametrize("n_rows", [1, 7])
def test_empty_blocks_receive_no_rows(spark, monkeypatch, n_rows):
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 1)
    assert (
        np.sort(draw_permutations(spark, n_rows, "x")[0]) == np.arange(n_rows)
    ).all()


@pytest.mark.parametrize(
    "key",
    [
        "-id",
        "struct(id % 3 AS high, -id AS low)",
        "string(id)",
        "timestamp_seconds(-id)",
    ],
)
def test_blocks_are_sorted_by_key_without_row_level_shuffle(spark, monkeypatch, key):
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 100)
    df = spark.range(300, numPartitions=2).selectExpr(
        f"{key} AS key", "double(id) AS a", "double(id) AS label"
    )
    encoding = {
        "flags": [F.col("a") < 50],
        "encode": lambda index, values: (values % 7).astype(np.uint8),
    }
    with blocks.blocked(df, "key", ["a"], 300, **encoding) as matrix:
        blocks_by_no = matrix.blocks.collectAsMap()
        lineage = matrix.blocks.toDebugString()
    rows = (
        df.orderBy("key")
        .select(F.pmod(blocks.salted_hash("blocks", "key"), F.lit(3)), "label")
        .collect()
    )
    assert sorted(blocks_by_no) == [0, 1, 2]
    for number, block in blocks_by_no.items():
        assert block.labels.tolist() == [
            label for block_no, label in rows if block_no == number == block.number
        ]
        assert np.array_equal(block.cells, [block.labels % 7]) and np.array_equal(
            block.flags, [block.labels < 50]
        )
    assert b"ShuffledRowRDD" not in lineage


def test_serialized_batches_are_size_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(blocks, "_BUNDLED_BYTES", 400)
    records = np.zeros(
        50,
        [
            ("block_no", np.int32),
            ("label", float),
            ("cells", np.uint8, (1,)),
            ("flags", bool, (0,)),
        ],
    )
    records["label"] = np.arange(50)[::-1]
    batches = [
        (pa.record_batch({"key": part["label"].copy()}), part)
        for part in np.split(records, 5)
    ]
    serialized = pa.Table.from_batches(blocks._serialize_batches(batches)).to_pydict()
    assert serialized["block_no"] == [0, 0, 0]
    assert blocks._assemble_block(
        zip(serialized["keys"], serialized["records"]), records.dtype
    ).labels.tolist() == list(range(50))


@pytest.mark.parametrize("sizes", [[5], [0, 1, 0, 0], [7, 0, 31, 2, 16], [8, 8, 8, 8]])
def test_chunk_bounds_match_round_robin_assignment(sizes):
    offsets = np.cumsum([0, *sizes])
    sources = np.repeat(range(len(sizes)), sizes)
    stacked = np.concatenate(
        [sources[bucket :: len(sizes)] for bucket in range(len(sizes))]
    )
    for block_no in range(len(sizes)):
        expected = [(stacked[:offset] == block_no).sum() for offset in offsets]
        assert blocks._shuffle_chunk_bounds(block_no, offsets).tolist() == expected


def test_chunk_bounds_are_computed_without_materializing_rows():
    assert (
        np.diff(blocks._shuffle_chunk_bounds(1, np.arange(5) * 4 * 10**12)).tolist()
        == [10**12] * 4
    )


def test_persisted_blocks_are_not_reserialized_and_can_spill_to_disk(spark):
    with blocks.kept(spark.sparkContext.parallelize([b"block"], 1)) as rdd:
        assert rdd.getStorageLevel().deserialized and rdd.getStorageLevel().useDisk
        assert rdd.collect() == [b"block"]


def test_partition_count_scales_with_encoded_size(spark, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(blocks, "_BLOCK_ROWS", 10)
    monkeypatch.setattr(blocks, "_PARTITION_CELLS", 1000)
    df = spark.range(100 * cores, numPartitions=1).selectExpr(
        "id", "double(id % 7) AS a", "double(id) AS label"
    )
    for encode, per_core in [
        (lambda index, values: values.astype(np.uint8), 1),
        (lambda index, values: values, 2),
    ]:
        with blocks.blocked(df, "id", ["a"] * 12, 100 * cores, encode=encode) as matrix:
            assert (matrix.blocks.getNumPartitions(), matrix.offsets[-1]) == (
                per_core * cores,
                100 * cores,
            )


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_scatter_gather_sends_one_chunk_per_partition_and_matches_blockwise_shuffle(
    partitions,
):
    offsets = np.cumsum([0, 40, 0, 31, 2, 56, 40, 17, 40])
    parts = np.split(np.arange(2 * offsets[-1]).reshape(2, -1), offsets[1:-1], axis=1)
    blocks_by_no = {
        block_no: blocks.Block(block_no, cells, cells[0], cells[:0])
        for block_no, cells in enumerate(parts)
        if cells.size
    }
    scattered = [
        chunk
        for item in blocks_by_no.items()
        for chunk in blocks._scatter_rows(item, offsets, partitions, "x")
    ]
    assert len({(partition, chunk.source) for partition, chunk in scattered}) == len(
        scattered
    )
    permuted = {
        block_no: blocks._permute_columns(
            block.cells, blocks.make_rng("deal", "x", block_no)
        )
        for block_no, block in blocks_by_no.items()
    }
    splits = [
        np.hsplit(cells, blocks._shuffle_chunk_bounds(block_no, offsets)[1:-1])
        for block_no, cells in permuted.items()
    ]
    for block_no, block in blocks_by_no.items():
        chunks = [
            chunk
            for partition, chunk in reversed(scattered)
            if partition == block_no % partitions
        ]
        (shadowed,) = blocks._gather_rows(
            (block_no % partitions, ([block], chunks)), partitions, "x"
        )
        shadows = blocks._permute_columns(
            np.hstack([split[block_no] for split in splits]),
            blocks.make_rng("receive", "x", block_no),
        )
        assert np.array_equal(shadowed.cells, np.vstack([block.cells, shadows]))
