import numpy as np
import pytest

from shadowsift.models import binned_forest
from shadowsift.operators.blocks import Block, make_rng

QUANTIZATION_STEPS = 2.0**32


def make_mixed_block(n_rows, n_bins):
    """Build a block with uniform, constant, skewed and duplicate columns, and labels spanning their full range."""
    rng = np.random.default_rng(1)
    bins = rng.integers(0, n_bins, (7, n_rows)).astype(np.uint8)
    bins[3], bins[4], bins[5] = 0, bins[4] == 0, bins[0]
    labels = (
        np.where(bins[1] > n_bins // 2, 1, rng.random(n_rows) * bins[0] / n_bins) - 0.25
    )
    return Block(3, bins, labels, np.zeros((0, n_rows), bool))


def compute_reference_histograms(block, tree, n_bins):
    n_rows = len(block.labels)
    random_bits = make_rng(
        "bootstrap", tree.seed, block.number
    ).bit_generator.random_raw(n_rows // 4 + 1)
    weights = np.searchsorted(
        binned_forest._POISSON_CDF_BOUNDS, random_bits.view(np.uint16)[:n_rows]
    )
    row_stats = np.stack(
        [
            weights,
            weights * np.rint(QUANTIZATION_STEPS * block.labels).astype(np.int64),
        ],
        axis=1,
    )
    row_nodes = np.ones(n_rows, int)
    for node, (feature_idx, last_left_bin) in sorted(tree.splits.items()):
        row_nodes = np.where(
            row_nodes == node,
            2 * node + (block.cells[feature_idx] > last_left_bin),
            row_nodes,
        )
    for node, feature_indices in tree.candidates.items():
        histograms = np.zeros((len(feature_indices), n_bins, 2), np.int64)
        for histogram, feature_idx in zip(histograms, feature_indices):
            np.add.at(
                histogram,
                block.cells[feature_idx, row_nodes == node],
                row_stats[row_nodes == node],
            )
        yield histograms


@pytest.mark.parametrize("n_bins", [2, 16, 32, 48, 256])
def test_histograms_match_reference_at_every_depth_for_large_small_and_empty_blocks(
    n_bins,
):
    large_block = make_mixed_block(40_000, n_bins)
    trees = [binned_forest._Tree(str(tree_no)) for tree_no in range(4)]
    for depth in range(7):
        for tree in trees:
            tree.open_level(depth, range(7))
            if not tree.candidates:
                continue
            for block in (
                make_mixed_block(0, n_bins),
                make_mixed_block(5, n_bins),
                large_block,
            ):
                histograms = binned_forest._compute_histograms(
                    block, [tree], n_bins, QUANTIZATION_STEPS
                )
                assert np.array_equal(
                    histograms, list(compute_reference_histograms(block, tree, n_bins))
                )
            for node, histogram in zip(tree.candidates, histograms):
                tree.split(node, histogram, QUANTIZATION_STEPS, min_leaf=1)


def test_growing_rows_returns_only_selected_rows_of_active_nodes():
    tree = binned_forest._Tree("seed", splits={1: (0, 3), 3: (0, 5)})
    tree.open_level(2, [0])
    rows, spans = tree.growing_rows(
        np.array([[7, 0, 4, 6, 5, 3]], np.uint8), np.arange(6) != 3
    )
    assert [rows[span].tolist() for span in spans] == [[2, 4], [0]]


@pytest.mark.parametrize("weight", [1, 2, 8])
def test_packed_sums_do_not_overflow_when_all_rows_share_one_bin_and_max_label(weight):
    weights = np.full(100_001, weight, np.uint8)
    bins = np.zeros((3, 100_001), np.uint8)
    packed_stats = weights * np.uint64(
        binned_forest._WEIGHT_UNIT + int(QUANTIZATION_STEPS)
    )
    chunks = binned_forest._iter_row_chunks(
        weights, 0, len(weights), binned_forest._ROWS_PER_CHUNK
    )
    histograms = sum(
        binned_forest._contiguous_node_sums(
            np.array([len(packed_stats[chunk])]), bins[:, chunk], packed_stats[chunk], 2
        )
        for chunk in chunks
    )
    assert histograms.tolist() == [
        [[[100_001 * weight, 100_001 * weight * int(QUANTIZATION_STEPS)], [0, 0]]] * 3
    ]


def test_candidate_bins_reads_one_column_at_a_time():
    access_order = []

    class RecordingColumns(list):
        def __getitem__(self, feature_idx):
            access_order.append(feature_idx)
            return super().__getitem__(feature_idx)

    tree = binned_forest._Tree("seed", candidates={2: [2, 0], 3: [1, 2]})
    columns = RecordingColumns(np.arange(12, dtype=np.uint8).reshape(3, 4))
    bins = tree.candidate_bins(columns, np.array([1, 3, 0]), [slice(0, 2), slice(2, 3)])
    assert bins.tolist() == [[9, 11, 4], [1, 3, 8]]
    assert access_order == [0, 1, 2, 2]


@pytest.mark.parametrize("n_slots", [2, 4, 7])
def test_levels_with_few_candidates_are_aggregated_without_gathering_rows(
    monkeypatch, n_slots
):
    monkeypatch.delattr(binned_forest._Tree, "growing_rows")
    block = make_mixed_block(70_000, 32)
    # Node 2 is a terminal leaf in the last two trees, and no row reaches node 15.
    splits = [(1, (0, 9)), (3, (1, 20)), (7, (1, 31))]
    for depth in range(4):
        tree = binned_forest._Tree("seed", splits=dict(splits[:depth]))
        tree.open_level(depth, range(n_slots))
        histograms = binned_forest._compute_histograms(
            block, [tree], 32, QUANTIZATION_STEPS
        )
        assert np.array_equal(
            histograms, list(compute_reference_histograms(block, tree, 32))
        )


def test_deep_tree_routes_rows_without_per_leaf_masks(monkeypatch):
    block = make_mixed_block(3000, 32)
    splits = {
        node: (node % 3, 5 * node % 32)
        for node in range(1, 128)
        if not f"{node:b}".startswith(("101", "1100"))
    }
    tree = binned_forest._Tree("seed", splits=splits, means=np.arange(256.0))
    expected = sum(
        node * mask for node, mask in tree.members(block.cells, np.ones(3000, bool))
    )
    monkeypatch.delattr(binned_forest._Tree, "members")
    assert np.array_equal(tree.predict(block.cells), expected)
    tree.splits = {node: split for node, split in splits.items() if node < 64}
    tree.open_level(6, range(7))
    histograms = binned_forest._compute_histograms(
        block, [tree], 32, QUANTIZATION_STEPS
    )
    assert np.array_equal(
        histograms, list(compute_reference_histograms(block, tree, 32))
    )
