"""Find near-duplicate embeddings with an epsilon grid order join (Böhm et al., SIGMOD 2001).

Unit vectors with cosine similarity of at least t are within distance epsilon = sqrt(2 - 2t), and
projection never increases that distance. Vectors are therefore sorted by their cell in an epsilon grid
over the top principal components, and intervals of the sorted order are joined recursively: pairs whose
bounding boxes are more than epsilon apart are pruned, and the rest are split. Spark runs the recursion
down to block pairs, and each task continues it locally. The join is exact, with no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.hashing import salted_hash
from shadowsift.llm.arrays import (
    build_list_array,
    concat_ranges,
    offsets_to_row_indices,
    flatten_list_array,
)
from shadowsift.llm.batches import Batches, Columns, map_partitions
from shadowsift.llm.components import connected_components, local_components
from shadowsift.llm.tables import store
from shadowsift.operators.indexing import with_row_index
from shadowsift.operators.joins import join_group_values

_GROUP_KEYS = ["label", "width"]
_MAX_PROJECTED_WIDTH = 512
_FAN_OUT = 16
_LEAF_ROWS = 128
_ROUNDING_TOLERANCE = 1e-7


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    grid_dimensions: int = 8,
    block_rows: int = 1024,
) -> DataFrame:
    """Link rows (`vec_id`, `embedding`, `label`) with the same label and cosine similarity of at least `min_cosine`.

    Returns one row per `vec_id` with `n_links` (number of other vectors linked directly), `component_id`
    (smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`). Links
    are counted within tasks and never materialized as rows. A task processes two blocks of `block_rows`
    distinct vectors at a time, regardless of label skew or the number of exact duplicates.

    A vector has no links if its label is null, if it is null, empty or all zeros, or if it has a null or
    non-finite element. Vectors of different dimensions are never linked. Rows are deduplicated by id,
    rows with a null id are dropped, and an empty input produces an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    epsilon = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_TOLERANCE
    rows = vectors.select(F.col("vec_id").cast("long"), "label", "embedding").where(
        "vec_id IS NOT NULL"
    )
    digest = F.struct(
        *(
            salted_hash(salt, "label", "embedding").alias(salt)
            for salt in ("high", "low")
        )
    )
    rows = rows.withColumn("digest", F.when(_is_valid_vector(), digest))
    id_digests = store(rows.select("vec_id", "digest").dropDuplicates(["vec_id"]))
    digest_groups = id_digests.where("digest IS NOT NULL").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    unique_vectors = store(
        rows.dropDuplicates(["digest"])
        .join(digest_groups, "digest")
        .drop("vec_id", "digest")
    )

    blocks = _build_grid_blocks(unique_vectors, epsilon, grid_dimensions, block_rows)
    pairs = _find_candidate_block_pairs(
        blocks, math.ceil(unique_vectors.count() / block_rows), epsilon, grid_dimensions
    )
    for side in ("left", "right"):
        members = blocks.select(
            *_GROUP_KEYS,
            F.col("block").alias(side),
            F.col("members").alias(f"{side}_members"),
        )
        pairs = pairs.join(members, [*_GROUP_KEYS, side])
    pairs = pairs.select("left_members", "right_members")
    join_blocks = partial(_join_blocks, min_cosine=min_cosine, epsilon=epsilon)
    matches = store(
        map_partitions(pairs, join_blocks, "node long, root long, links long")
    )

    node_stats = digest_groups.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    node_stats = node_stats.join(
        connected_components(matches.select("node", "root")), "node", "left"
    )
    component_id = F.coalesce("root", "node", "vec_id")
    return join_group_values(id_digests, node_stats, ["digest"]).select(
        "vec_id",
        F.expr("coalesce(links, 0) + coalesce(copies - 1, 0)").alias("n_links"),
        component_id.alias("component_id"),
        (F.col("vec_id") == component_id).alias("kept"),
    )


def find_candidate_intervals(
    left: np.ndarray, right: np.ndarray, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of short slices of `left` and `right` that cover every pair of points within `epsilon`."""
    stack = [(slice(0, len(left)), slice(0, len(right)))]
    while stack:
        left_slice, right_slice = stack.pop()
        left_points = left[left_slice]
        right_points = right[right_slice]
        gaps = np.maximum(
            left_points.min(axis=0) - right_points.max(axis=0),
            right_points.min(axis=0) - left_points.max(axis=0),
        )
        if np.linalg.norm(gaps.clip(min=0)) > epsilon:
            continue
        if max(len(left_points), len(right_points)) <= _LEAF_ROWS:
            yield left_slice, right_slice
        elif len(left_points) >= len(right_points):
            stack += [(half, right_slice) for half in _split_interval(left_slice)]
        else:
            stack += [(left_slice, half) for half in _split_interval(right_slice)]


def _split_interval(interval: slice) -> tuple[slice, slice]:
    middle = (interval.start + interval.stop) // 2
    return slice(interval.start, middle), slice(middle, interval.stop)


def _is_valid_vector() -> Column:
    all_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return (
        F.col("label").isNotNull()
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _normalize_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """L2-normalize the vectors in double precision, then truncate or zero-pad them to `width` dimensions."""
    values, offsets = flatten_list_array(embeddings)
    row_idx = offsets_to_row_indices(offsets)
    lengths = np.diff(offsets)
    values = values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row_idx]
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[row_idx]
    col_idx = concat_ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(lengths), width))
    matrix[row_idx[col_idx < width], col_idx[col_idx < width]] = values[col_idx < width]
    return matrix


def _compute_principal_axes(vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Return the top `n_axes` principal axes of the normalized vectors as columns, zero-padded if there are fewer."""
    width = min(
        vectors.agg(F.max(F.size("embedding"))).first()[0] or 1, _MAX_PROJECTED_WIDTH
    )

    def accumulate_moments(batches: Batches) -> Iterator[Columns]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [_normalize_vectors(batch["embedding"], width), np.ones(batch.num_rows)]
            )
            total += augmented.T @ augmented
        yield np.arange(total.size), total.ravel()

    partial_moments = map_partitions(
        vectors.select("embedding"), accumulate_moments, "cell int, moment double"
    )
    sums = (
        partial_moments.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = np.zeros((width + 1, width + 1))
    moments.flat[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    axes = np.linalg.eigh(scatter)[1][:, ::-1][:, :n_axes]
    return np.pad(axes, [(0, 0), (0, n_axes - axes.shape[1])])


def _bounding_box(low_col: str, high_col: str, dimensions: int) -> list[Column]:
    return [
        F.array(*(F.min(F.col(low_col)[axis]) for axis in range(dimensions))).alias(
            "low"
        ),
        F.array(*(F.max(F.col(high_col)[axis]) for axis in range(dimensions))).alias(
            "high"
        ),
    ]


def _build_grid_blocks(
    vectors: DataFrame, epsilon: float, dimensions: int, block_rows: int
) -> DataFrame:
    """Sort vectors in grid order and return one row per block: `label`, `width`, `block`, `members`, `low`, `high`."""
    axes = _compute_principal_axes(vectors, dimensions)

    @F.arrow_udf("array<double>")
    def project(embeddings: pa.Array) -> pa.Array:
        points = _normalize_vectors(embeddings, len(axes)) @ axes
        return build_list_array(points.ravel(), np.arange(len(points) + 1) * dimensions)

    projected = vectors.withColumns(
        {"width": F.size("embedding"), "point": project("embedding")}
    )
    cell = F.transform("point", lambda coordinate: F.floor(coordinate / epsilon))
    ordered = with_row_index(
        projected.withColumn("cell", cell), [*_GROUP_KEYS, "cell", "node"], "place"
    )
    members = F.sort_array(
        F.collect_list(F.struct("place", "node", "copies", "point", "embedding"))
    )
    blocks = ordered.groupBy(
        *_GROUP_KEYS, F.expr(f"place div {block_rows}").alias("block")
    )
    return store(
        blocks.agg(
            members.alias("members"), *_bounding_box("point", "point", dimensions)
        )
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, n_blocks: int, epsilon: float, dimensions: int
) -> DataFrame:
    """Find the block pairs (`left` <= `right`) that may contain a link by repeatedly splitting nearby intervals."""
    gaps = [
        f"greatest(left_low[{axis}] - right_high[{axis}], right_low[{axis}] - left_high[{axis}], 0)"
        for axis in range(dimensions)
    ]
    within_epsilon = F.expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= epsilon**2
    interval_sizes = [1]
    while interval_sizes[-1] * _FAN_OUT < n_blocks:
        interval_sizes.append(interval_sizes[-1] * _FAN_OUT)

    pairs = blocks.select(
        *_GROUP_KEYS, F.lit(0).alias("left"), F.lit(0).alias("right")
    ).distinct()
    for interval_size in reversed(interval_sizes):
        intervals = blocks.groupBy(
            *_GROUP_KEYS, F.expr(f"block div {interval_size}").alias("number")
        )
        boxes = intervals.agg(*_bounding_box("low", "high", dimensions))
        for side in ("left", "right"):
            child_boxes = boxes.selectExpr(
                *_GROUP_KEYS,
                f"number div {_FAN_OUT} AS `{side}`",
                "number",
                f"low AS {side}_low",
                f"high AS {side}_high",
            )
            pairs = (
                pairs.join(child_boxes, [*_GROUP_KEYS, side])
                .drop(side)
                .withColumnRenamed("number", side)
            )
        pairs = pairs.where((F.col("left") <= F.col("right")) & within_epsilon).select(
            *_GROUP_KEYS, "left", "right"
        )
    return pairs


def _join_blocks(
    batches: Batches, min_cosine: float, epsilon: float
) -> Iterator[Columns]:
    """For each block pair, yield the linked nodes, their component roots within the pair and their link counts."""
    for batch in batches:
        for left, right in zip(batch["left_members"], batch["right_members"]):
            members, split_at = pa.concat_arrays([left.values, right.values]), [
                len(left)
            ]
            nodes = members.field("node").to_numpy()
            embeddings = members.field("embedding")
            unit_vectors = np.split(
                _normalize_vectors(embeddings, len(embeddings[0])), split_at
            )
            points = np.split(
                members.field("point").flatten().to_numpy().reshape(len(members), -1),
                split_at,
            )
            positions, copy_counts = (
                np.split(members.field(name).to_numpy(), split_at)
                for name in ("place", "copies")
            )

            adjacency = np.zeros((len(left), len(right)), dtype=bool)
            for left_slice, right_slice in find_candidate_intervals(*points, epsilon):
                is_ordered = positions[0][left_slice, None] < positions[1][right_slice]
                if is_ordered.any():
                    adjacency[left_slice, right_slice] = is_ordered & (
                        unit_vectors[0][left_slice] @ unit_vectors[1][right_slice].T
                        >= min_cosine
                    )

            if adjacency.any():
                link_counts = np.concatenate(
                    [adjacency @ copy_counts[1], copy_counts[0] @ adjacency]
                )
                left_idx, right_idx = np.nonzero(adjacency)
                roots = nodes[
                    local_components(len(nodes), left_idx, right_idx + len(left))
                ]
                yield nodes[link_counts > 0], roots[link_counts > 0], link_counts[
                    link_counts > 0
                ]
