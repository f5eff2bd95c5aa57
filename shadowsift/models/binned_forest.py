"""Shallow, histogram-based regression forests for jobs that fit many models on one large table.

Spark ML samples, bins, bootstraps and caches every row as objects for each fit. Here the rows are
binned once, to one byte per value, and all fits share the resulting blocks. Trees grow level-wise, one job
per level: tasks build histograms for their blocks, Spark aggregates them, and each node picks its best split.

The algorithm matches `ForestSize.regressor`: thresholds at sample quantiles, Poisson bootstrap weights
on all rows, a random third of the features at each node, and splits by variance reduction. The random
draws differ. Labels are quantized to integers, so sums are exact regardless of aggregation order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.hashing import uniform_draw
from shadowsift.models.forest import ForestSize
from shadowsift.models.matrix import ROW_KEY, TrainingMatrix
from shadowsift.operators.blocks import Block, BlockedMatrix, blocked, make_rng

MIN_CELLS = 1 << 21

# Each node requires a block scan, and node ids and bin indices must fit in one byte.
_MAX_DEPTH = 7
_MAX_BINS = 256
_MAX_PAIRED_BINS = 48
# Up to this many nodes, scanning a block once per node is faster than sorting it by node.
_MAX_SCANNED_NODES = 4
# Up to this many candidate features per level, masking whole columns is faster than gathering each node's rows.
_MAX_MASKED_CANDIDATES = 32
_MAX_QUANTIZATION_STEPS = 2.0**32
# Below this total weight, a chunk's label sum stays under `_WEIGHT_UNIT`, so both sums can be packed into 64 bits.
_MAX_PACKED_WEIGHT = 1 << 16
_WEIGHT_UNIT = _MAX_PACKED_WEIGHT * int(_MAX_QUANTIZATION_STEPS)
# Sized so that a chunk stays in the CPU cache from one column to the next.
_ROWS_PER_CHUNK = 1 << 15
_QUANTILE_SAMPLE_ROWS = 10_000
_HISTOGRAM_CELLS = 1 << 20
_SUMS_PER_TASK = 16
_POISSON_CDF_BOUNDS = (
    np.cumsum([2**16 / math.e / math.factorial(count) for count in range(8)]) - 0.5
).astype(np.uint16)


def should_use_binned_forest(matrix: TrainingMatrix, size: ForestSize) -> bool:
    """Return whether the table is large enough, and the trees shallow enough, to benefit from `BinnedForest`."""
    is_large = matrix.n_rows * len(matrix.names) >= MIN_CELLS
    return is_large and 1 <= size.max_depth <= _MAX_DEPTH and size.max_bins <= _MAX_BINS


@dataclass(frozen=True)
class Binning:
    """Candidate split thresholds for a subset of a matrix's predictors."""

    matrix: TrainingMatrix
    columns: Sequence[str]
    thresholds: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, matrix: TrainingMatrix, col_nos: Sequence[int], max_bins: int, salt: str
    ) -> Binning:
        """Compute quantile thresholds from a sample of about 10,000 rows, as in Spark ML. Labels are not used."""
        columns = [matrix.rows.columns[col_no] for col_no in col_nos]
        is_sampled = (
            uniform_draw(f"quantiles/{salt}", F.col(ROW_KEY)) * matrix.n_rows
            < _QUANTILE_SAMPLE_ROWS
        )
        sample = matrix.rows.where(is_sampled).select(columns).toArrow()
        return cls(
            matrix,
            columns,
            [
                _compute_bin_thresholds(values.to_numpy(), max_bins)
                for values in sample.columns
            ],
        )

    def blocks(
        self, rows: DataFrame, n_rows: int, flags: Sequence[Column] = ()
    ) -> AbstractContextManager[BlockedMatrix]:
        """Encode `rows` as blocks of bin indices and normalised labels. `rows` must have the matrix's columns."""
        thresholds = self.thresholds

        def bin_values(index: int, values: np.ndarray) -> np.ndarray:
            return _count_bounds_below(values, thresholds[index])

        normalised_df = rows.withColumn(
            "label", self.matrix.labels.normalise(F.col("label"))
        )
        return blocked(
            normalised_df, ROW_KEY, self.columns, n_rows, flags=flags, encode=bin_values
        )


@dataclass
class _Tree:
    """A regression tree in which node k has children 2k and 2k + 1. A split is (feature index, last left bin).

    `candidates` maps each active node (a node on the level being grown) to the feature indices it may split on.
    """

    seed: str
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    means: np.ndarray = field(default_factory=lambda: np.zeros(2 << _MAX_DEPTH))
    candidates: dict[int, list[int]] = field(default_factory=dict)

    def members(
        self, cells: np.ndarray, rows: np.ndarray, node: int = 1
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf under `node`, left to right, with the subset of the `rows` mask that reaches it."""
        if node not in self.splits:
            yield node, rows
            return
        feature, last_left_bin = self.splits[node]
        left_mask = rows & (cells[feature] <= last_left_bin)
        yield from self.members(cells, left_mask, 2 * node)
        yield from self.members(cells, rows ^ left_mask, 2 * node + 1)

    def leaves(self, cells: np.ndarray, node: int = 1) -> np.ndarray:
        """Return the leaf under `node` that each row reaches. Unlike `members`, this needs no mask per leaf."""
        if node not in self.splits:
            return np.full(cells.shape[1], node, np.uint8)
        feature, last_left_bin = self.splits[node]
        goes_right = (cells[feature] > last_left_bin).view(np.uint8)
        if 2 * node not in self.splits and 2 * node + 1 not in self.splits:
            return np.add(goes_right, 2 * node, out=goes_right)
        left_leaf_ids = self.leaves(cells, 2 * node)
        leaf_ids = self.leaves(cells, 2 * node + 1)
        # uint8 arithmetic wraps around, so this is a branchless `np.where`.
        leaf_ids -= left_leaf_ids
        leaf_ids *= goes_right
        leaf_ids += left_leaf_ids
        return leaf_ids

    def growing_rows(
        self, cells: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, list[slice]]:
        """Return the row indices selected by the `rows` mask, grouped by active node, and each node's slice."""
        if len(self.candidates) <= _MAX_SCANNED_NODES:
            node_rows = [
                np.flatnonzero(mask)
                for node, mask in self.members(cells, rows)
                if node in self.candidates
            ]
            order, offsets = np.concatenate(node_rows), list(
                accumulate(map(len, node_rows), initial=0)
            )
        else:
            # Active nodes have the highest ids, so all other rows sort first.
            nodes = self.leaves(cells) * rows.view(np.uint8)
            order = nodes.argsort(kind="stable")
            offsets = [
                *nodes.searchsorted(
                    np.fromiter(self.candidates, np.uint8), sorter=order
                ).tolist(),
                len(rows),
            ]
        return order[offsets[0] :], [
            slice(start - offsets[0], stop - offsets[0])
            for start, stop in pairwise(offsets)
        ]

    def candidate_bins(
        self, columns: Sequence[np.ndarray], rows: np.ndarray, spans: Sequence[slice]
    ) -> np.ndarray:
        """Gather the bins for the output of `growing_rows`. `result[i]` holds the bins of each node's i-th candidate.

        A wide block does not fit in the CPU cache, so all nodes gather from one column before the next is read.
        """
        features = np.array(list(self.candidates.values()))
        bins = np.empty((features.shape[1], len(rows)), np.uint8)
        node_views = [(rows[span], bins[:, span]) for span in spans]
        node_indices, ranks = np.divmod(features.argsort(axis=None), features.shape[1])
        for feature, node_index, rank in zip(
            features[node_indices, ranks].tolist(),
            node_indices.tolist(),
            ranks.tolist(),
        ):
            node_rows, node_bins = node_views[node_index]
            # All indices are in bounds; "wrap" is used because it is the fastest `take` mode.
            columns[feature].take(node_rows, out=node_bins[rank], mode="wrap")
        return bins

    def masked_bins(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's active node index and its `candidate_bins`, preserving row order.

        Rows in finalised leaves get a sentinel index one past the last active node.
        """
        node_indices, buffer = np.zeros((2, cells.shape[1]), np.uint8)
        if not self.splits:
            return node_indices, cells[self.candidates[1]]
        masks = {
            node: row_mask.view(np.uint8)
            for node, row_mask in self.members(cells, np.ones(len(node_indices), bool))
        }
        first_node, *other_nodes = self.candidates
        bins = cells[self.candidates[first_node]]
        bins *= masks.pop(first_node)
        for node_index, node in enumerate(other_nodes, 1):
            mask = masks.pop(node)
            node_indices += np.multiply(mask, node_index, out=buffer)
            for feature_bins, feature in zip(bins, self.candidates[node]):
                feature_bins += np.multiply(mask, cells[feature], out=buffer)
        for leaf_mask in masks.values():
            node_indices += np.multiply(leaf_mask, len(self.candidates), out=buffer)
        return node_indices, bins

    def predict(self, cells: np.ndarray) -> np.ndarray:
        return self.means.take(self.leaves(cells))

    def open_level(self, depth: int, slots: Sequence[int]) -> None:
        """Sample the candidate features for each node at `depth` from the feature indices in `slots`."""
        nodes = [
            node
            for node in range(1 << depth, 2 << depth)
            if node == 1 or node // 2 in self.splits
        ]
        rng = make_rng("slots", self.seed, depth)
        n_candidates = math.ceil(len(slots) / 3)
        self.candidates = {
            node: rng.permutation(slots)[:n_candidates].tolist() for node in nodes
        }

    def split(
        self, node: int, histogram: np.ndarray, steps: float, min_leaf: int
    ) -> None:
        """Apply the split with the largest variance reduction to `node`, if a valid split exists."""
        left_n, left_sum = np.moveaxis(histogram.cumsum(axis=1), -1, 0)
        right_n = left_n[:, -1:] - left_n
        right_sum = left_sum[:, -1:] - left_sum
        n = max(left_n[0, -1], 1)
        left_mean = left_sum / left_n.clip(1)
        right_mean = right_sum / right_n.clip(1)
        self.means[node] = left_sum[0, -1] / n / steps
        # Rounding error alone can make the two means differ by one quantization step.
        is_valid = (np.minimum(left_n, right_n) >= min_leaf) & (
            np.abs(left_mean - right_mean) > 2
        )
        gains = np.where(
            is_valid, (left_mean - right_mean) ** 2 * left_n * right_n / n, 0
        )
        best = divmod(int(gains.argmax()), gains.shape[1])
        if gains[best] > 0:
            self.splits[node], self.gains[node] = (
                self.candidates[node][best[0]],
                best[1],
            ), float(gains[best])
            self.means[2 * node : 2 * node + 2] = (
                left_mean[best] / steps,
                right_mean[best] / steps,
            )


@dataclass(frozen=True)
class BinnedForest:
    """A forest trained on the output of `Binning.blocks`. `slots` holds the feature indices it uses."""

    trees: Sequence[_Tree]
    slots: Sequence[int]

    @classmethod
    def fit(
        cls, blocks: RDD, n_rows: int, slots: Sequence[int], size: ForestSize, seed: int
    ) -> BinnedForest:
        """Fit a forest on all rows of `blocks`. `n_rows` is an upper bound on the row count."""
        trees = [_Tree(f"{seed}/{tree_no}") for tree_no in range(size.num_trees)]
        steps = min(_MAX_QUANTIZATION_STEPS, 2.0 ** (60 - n_rows.bit_length()))
        reduce_depth = max(
            math.ceil(math.log(blocks.getNumPartitions(), _SUMS_PER_TASK)), 1
        )
        for depth in range(size.max_depth):
            for tree in trees:
                tree.open_level(depth, slots)
            active_trees = [tree for tree in trees if tree.candidates]
            batch_size = max(
                _HISTOGRAM_CELLS
                // ((math.ceil(len(slots) / 3) * size.max_bins) << depth),
                1,
            )
            for start in range(0, len(active_trees), batch_size):
                batch = active_trees[start : start + batch_size]
                histograms = blocks.map(
                    partial(
                        _compute_histograms,
                        trees=batch,
                        n_bins=size.max_bins,
                        steps=steps,
                    )
                )
                nodes = [(tree, node) for tree in batch for node in tree.candidates]
                for (tree, node), histogram in zip(
                    nodes, histograms.treeReduce(np.add, reduce_depth), strict=True
                ):
                    tree.split(node, histogram, steps, size.min_leaf)
        return cls(trees, slots)

    @property
    def importances(self) -> np.ndarray:
        """The importance of each feature in `slots`, as defined in `feature_importances`."""
        totals = np.zeros(max(self.slots) + 1)
        for tree in self.trees:
            total_gain = sum(tree.gains.values())
            for node, (feature, _) in tree.splits.items():
                totals[feature] += tree.gains[node] / total_gain
        return totals[list(self.slots)] / (totals.sum() or 1)

    def predict(self, cells: np.ndarray) -> np.ndarray:
        """Return each row's prediction, averaged over all trees."""
        return sum(tree.predict(cells) for tree in self.trees) / len(self.trees)

    def squared_error(self, block: Block) -> float:
        """Return the sum of squared errors for a block."""
        return np.square(self.predict(block.cells) - block.labels).sum()

    def error(self, blocks: RDD) -> tuple[int, float]:
        """Return the row count of `blocks` and the RMSE on their normalised labels."""
        row_counts, squared_errors = zip(
            *blocks.map(
                lambda block: (len(block.labels), self.squared_error(block))
            ).collect()
        )
        return sum(row_counts), math.sqrt(math.fsum(squared_errors) / sum(row_counts))


def _compute_bin_thresholds(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute quantile thresholds. A value gets its own bin if cardinality is low or it spans several quantiles."""
    values = np.unique(sample)
    if len(values) <= max_bins:
        return values[:-1]
    quantiles, counts = np.unique(
        np.sort(sample)[np.arange(1, max_bins) * len(sample) // max_bins],
        return_counts=True,
    )
    return np.union1d(quantiles, np.nextafter(quantiles[counts > 1], -np.inf))


def _compute_histograms(
    block: Block, trees: Sequence[_Tree], n_bins: int, steps: float
) -> np.ndarray:
    """Sum a block's weights and weighted labels (scaled by `steps`) by active node, candidate feature and bin."""
    labels = np.rint(steps * block.labels).astype(np.int64)
    histograms = []
    min_label = labels.min(initial=0)
    packed = (labels - min_label + _WEIGHT_UNIT).view(np.uint64)
    for tree in trees:
        random_bits = make_rng(
            "bootstrap", tree.seed, block.number
        ).bit_generator.random_raw(len(labels) // 4 + 1)
        bootstrap_draws = random_bits.view(np.uint16)[: len(labels)]
        use_masking = sum(map(len, tree.candidates.values())) <= _MAX_MASKED_CANDIDATES
        histograms.append(
            (_masked_sums if use_masking else _gathered_sums)(
                tree, block.cells, bootstrap_draws, packed, n_bins
            )
        )
    sums = np.concatenate(histograms)
    sums[..., 1] += sums[..., 0] * min_label
    return sums


def _masked_sums(
    tree: _Tree, cells: np.ndarray, lots: np.ndarray, packed: np.ndarray, n_bins: int
) -> np.ndarray:
    """Build histograms for a tree's active nodes without reordering rows. Out-of-bag rows have zero weight."""
    (node_indices, bins), weights = tree.masked_bins(cells), _count_bounds_below(
        lots, _POISSON_CDF_BOUNDS
    )
    n_nodes = int(node_indices.max(initial=len(tree.candidates) - 1)) + 1
    sums = np.zeros((n_nodes, len(bins), n_bins, 2), np.int64)
    for chunk in _iter_row_chunks(weights, 0, len(weights), _ROWS_PER_CHUNK):
        sums += _node_sums(
            node_indices[chunk],
            n_nodes,
            bins[:, chunk],
            packed[chunk] * weights[chunk],
            n_bins,
        )
    return sums[: len(tree.candidates)]


def _gathered_sums(
    tree: _Tree, cells: np.ndarray, lots: np.ndarray, packed: np.ndarray, n_bins: int
) -> np.ndarray:
    """Build histograms for a tree's active nodes by gathering the in-bag rows of each node."""
    rows, spans = tree.growing_rows(cells, lots > _POISSON_CDF_BOUNDS[0])
    bins = tree.candidate_bins(list(cells), rows, spans)
    weights = _count_bounds_below(lots.take(rows, mode="wrap"), _POISSON_CDF_BOUNDS)
    sums = np.zeros((len(spans), len(bins), n_bins, 2), np.int64)
    for chunk in _iter_row_chunks(weights, 0, len(rows), _ROWS_PER_CHUNK):
        terms = packed.take(rows[chunk], mode="wrap")
        terms *= weights[chunk]
        node_sizes = np.array(
            [
                min(span.stop, chunk.stop) - max(span.start, chunk.start)
                for span in spans
            ]
        )
        first, last = np.flatnonzero(node_sizes > 0)[[0, -1]]
        sums[first : last + 1] += _contiguous_node_sums(
            node_sizes[first : last + 1], bins[:, chunk], terms, n_bins
        )
    return sums


def _count_bounds_below(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count how many `bounds` each value exceeds. With few bounds, this is much faster than a binary search."""
    counts = np.zeros(len(values), np.uint8)
    for bound in bounds:
        counts += (values > bound).view(np.uint8)
    return counts


def _iter_row_chunks(
    weights: np.ndarray, start: int, stop: int, chunk_size: int
) -> Iterator[slice]:
    """Split rows `start:stop` into slices of at most `chunk_size`, each with total weight below `_MAX_PACKED_WEIGHT`."""
    for bounds in pairwise([*range(start, stop, chunk_size), stop]):
        chunk = slice(*bounds)
        if weights[chunk].sum(dtype=np.uint32) < _MAX_PACKED_WEIGHT:
            yield chunk
        else:
            yield from _iter_row_chunks(weights, *bounds, chunk_size // 2)


def _contiguous_node_sums(
    node_sizes: np.ndarray, bins: np.ndarray, terms: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute `_node_sums` for a chunk sorted by node, given the row count of each node."""
    return _node_sums(
        np.repeat(np.arange(len(node_sizes), dtype=np.uint8), node_sizes),
        len(node_sizes),
        bins,
        terms,
        n_bins,
    )


def _node_sums(
    node_indices: np.ndarray,
    n_nodes: int,
    bins: np.ndarray,
    terms: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Return the exact sums of weights and weighted labels by node, column and bin for a chunk of rows.

    Each term is `weight * (_WEIGHT_UNIT + label)`, with a label from 0 to `_MAX_QUANTIZATION_STEPS`, so one pass
    sums the weights in the high bits and the labels in the low bits. Two columns can share a pass by taking the
    marginals of their joint histogram.
    """
    shape = (
        n_nodes,
        n_bins,
        n_bins if n_bins <= _MAX_PAIRED_BINS and len(bins) > 1 else 1,
    )
    index_type = np.min_scalar_type(math.prod(shape)).type
    cols_per_pass = min(shape[2], 2)
    node_offsets = (
        [node_indices.astype(index_type) * index_type(shape[1] * shape[2])]
        if n_nodes > 1
        else []
    )
    packed_sums = np.empty((n_nodes, len(bins), n_bins), np.uint64)
    joint = np.empty(shape, np.uint64)
    for col in range(0, len(bins), cols_per_pass):
        flat_indices = np.multiply(bins[col], shape[2], dtype=index_type)
        paired_bins = bins[col + 1 : col + cols_per_pass]
        for offset in (*node_offsets, *paired_bins):
            flat_indices += offset
        joint.fill(0)
        np.add.at(joint.ravel(), flat_indices.astype(np.intp), terms)
        np.einsum("nij->ni", joint, out=packed_sums[:, col])
        if len(paired_bins):
            np.einsum("nij->nj", joint, out=packed_sums[:, col + 1])
    return np.stack(
        [packed_sums // _WEIGHT_UNIT, packed_sums & (_WEIGHT_UNIT - 1)], axis=-1
    ).view(np.int64)
