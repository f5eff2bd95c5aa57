"""Near-duplicate document detection with min-max hashing (Ji et al., ICDM 2013).

Each permutation of the shingles yields two signature values, its minimum and its maximum. Each value
matches between two documents with probability equal to their Jaccard similarity, so a signature needs
half the hashing of MinHash. Documents that match on a band share an LSH bucket, and a pair within a
bucket is linked if its full shingle sets meet the similarity threshold.

Candidate pairs are never materialized. Documents are shuffled into tiles of bounded size, and each task
compares only pairs that are not yet connected. The first pass co-locates likely duplicates. The second
handles buckets that still span several components, so the result equals an all-pairs comparison per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shadowsift.functions.hashing import mix64
from shadowsift.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    is_run_start,
    flatten_list_array,
)
from shadowsift.llm.batches import Columns, map_chunks, map_group_batches
from shadowsift.llm.components import connected_components
from shadowsift.llm.tables import store, select_clean_texts
from shadowsift.llm.words import hash_shingles, tokenize_on_whitespace
from shadowsift.operators.joins import join_group_values

# Fixed overhead added to each document's byte size, which bounds the number of short documents per block.
_BYTES_PER_DOCUMENT = 1024


@dataclass(frozen=True)
class MinMaxScheme:
    """Similarity threshold and hashing parameters for near-duplicate detection.

    A band holds the minima and maxima of `permutations_per_band` permutations. With the defaults, the
    probability that a pair shares no band is 5e-6 at exactly 80% Jaccard similarity and 6e-9 at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    permutations_per_band: int = 3
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, with offsets."""
        words = tokenize_on_whitespace(texts)
        hashes, offsets = hash_shingles(
            words.hashes(), words.offsets, self.shingle_words
        )
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_distinct = is_run_start(hashes)
        is_distinct[offsets[offsets < len(hashes)]] = True
        return hashes[is_distinct], lengths_to_offsets(is_distinct)[offsets]

    def signatures(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return signatures, indexed by (set, permutation, min/max), for the non-empty sets beginning at `starts`."""
        n_permutations = self.bands * self.permutations_per_band
        masks, multipliers = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, n_permutations), dtype=np.uint32
        )
        values = hashes.astype(np.uint32)
        permuted = np.empty_like(values)
        signatures = np.empty((len(starts), n_permutations, 2), np.uint32)
        for i, (mask, multiplier) in enumerate(zip(masks, multipliers | 1)):
            np.bitwise_xor(values, mask, out=permuted)
            permuted *= multiplier
            signatures[:, i, 0] = np.minimum.reduceat(permuted, starts)
            signatures[:, i, 1] = np.maximum.reduceat(permuted, starts)
        return signatures

    def sketch(self, docs: pa.RecordBatch) -> Columns:
        """Return each document's id, weight, shingle count, shingle set digest and LSH buckets."""
        hashes, offsets = self.shingle_sets(docs["text"])
        sizes = np.diff(offsets)
        signatures = self.signatures(hashes, offsets[:-1][sizes > 0])
        banded = signatures.view(np.uint64).reshape(
            -1, self.bands, self.permutations_per_band
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for i in range(self.permutations_per_band):
            buckets = mix64(mix64(buckets) + banded[:, :, i])
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end].tobytes())
            for start, end in pairwise(offsets)
        ]
        bucket_lists = build_list_array(
            buckets.ravel().view(np.int64), lengths_to_offsets((sizes > 0) * self.bands)
        )
        return docs["doc_id"], docs["weight"], sizes, digests, bucket_lists

    def link_tiles(self, docs: pa.RecordBatch) -> Columns:
        """Return edges between components that are connected by similar documents in the same tile."""
        components = docs["component"].to_numpy()
        tile_offsets = [
            *np.flatnonzero(is_run_start(docs["tile"].to_numpy())),
            docs.num_rows,
        ]
        merged = np.concatenate(
            [
                self._merge(docs.slice(start, end - start))
                for start, end in pairwise(tile_offsets)
            ]
        )
        return components[merged != components], merged[merged != components]

    def _merge(self, tile: pa.RecordBatch) -> np.ndarray:
        """Return each document's component after linking. A two-block tile compares only cross-block pairs."""
        components = tile["component"].to_numpy().copy()
        blocks = tile["block"].to_numpy()
        group_ids = blocks if (blocks != blocks[0]).any() else np.arange(tile.num_rows)
        shingles = _ShingleSets(*self.shingle_sets(tile["text"]))
        buckets = _ShingleSets(*flatten_list_array(tile["buckets"]))
        for row in range(1, tile.num_rows):
            candidates = np.flatnonzero(
                (components[:row] != components[row])
                & (group_ids[:row] != group_ids[row])
            )
            candidates = candidates[
                self._similar(
                    shingles,
                    row,
                    candidates,
                    np.minimum(shingles.sizes[row], shingles.sizes[candidates]),
                )
            ]
            candidates = candidates[buckets.overlaps(row, candidates) > 0]
            candidates = candidates[
                self._similar(
                    shingles, row, candidates, shingles.overlaps(row, candidates)
                )
            ]
            for component in np.unique(components[candidates]):
                components[components == component] = components[row]
        return components

    def _similar(
        self,
        shingles: _ShingleSets,
        row: int,
        candidates: np.ndarray,
        intersection_sizes: np.ndarray,
    ) -> np.ndarray:
        return 100 * intersection_sizes >= self.min_percent * (
            shingles.sizes[row] + shingles.sizes[candidates] - intersection_sizes
        )


class _ShingleSets:
    """Integer sets, dictionary-encoded so that one set can be intersected with many via a boolean lookup table."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        unique_values, self._numbers = np.unique(values, return_inverse=True)
        self._flags = np.zeros(len(unique_values), dtype=bool)
        self._offsets = offsets
        self.sizes = np.diff(offsets)

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_codes = self._numbers[self._offsets[row] : self._offsets[row + 1]]
        self._flags[row_codes] = True
        is_shared = self._flags[
            self._numbers[
                concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        self._flags[row_codes] = False
        return row_sums(is_shared, lengths_to_offsets(self.sizes[candidates]))


def find_near_duplicates(
    docs: DataFrame, scheme: MinMaxScheme = MinMaxScheme(), block_bytes: int = 2 << 20
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) whose word shingle sets are similar under `scheme`.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its connected component)
    and `kept` (whether `doc_id` equals `component_id`). Text is split on ASCII whitespace and ASCII-lowercased.
    A tile holds one or two blocks of about `block_bytes` of text. The block size does not affect the result.

    Text shorter than a shingle counts as one shingle. Null or blank text has no shingles and never matches.
    Rows with the same id count as one document, rows with a null id are dropped, and empty input
    returns no rows.
    """
    texts = select_clean_texts(docs).where("doc_id IS NOT NULL")
    weighted_texts = texts.withColumn(
        "weight", F.octet_length("text") + F.lit(_BYTES_PER_DOCUMENT).cast("long")
    )
    schema = (
        "doc_id long, weight long, n_shingles long, digest binary, buckets array<long>"
    )
    sketches = store(map_chunks(weighted_texts, scheme.sketch, schema))

    non_empty = sketches.where("n_shingles > 0")
    canonical_ids = non_empty.groupBy("digest").agg(F.min("doc_id").alias("original"))
    exact_match_edges = join_group_values(
        non_empty.select("doc_id", "digest"), canonical_ids, ["digest"]
    ).select("doc_id", "original")

    with_block_counts = _with_block_count(
        _find_bucket_candidates(non_empty), ["leader"], block_bytes
    )
    candidates = store(
        with_block_counts.withColumn("block", _salted_block_id(["leader"]))
        .join(texts, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    roots = connected_components(
        _links(_build_initial_tiles(candidates), scheme).union(exact_match_edges)
    )

    unresolved = store(_find_unresolved_buckets(candidates, roots))
    if not unresolved.isEmpty():
        tiles = _build_remaining_tiles(unresolved, block_bytes).join(
            candidates.select("doc_id", "buckets", "text"), "doc_id"
        )
        roots = connected_components(_links(tiles, scheme).union(roots))

    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    clustered = _with_component(shingle_counts, roots).withColumnRenamed(
        "component", "component_id"
    )
    return clustered.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(
    docs: DataFrame, scheme: MinMaxScheme = MinMaxScheme()
) -> DataFrame:
    """Deduplicate `docs`, keeping one row (smallest id, all columns) per `find_near_duplicates` cluster."""
    canonical_ids = find_near_duplicates(docs, scheme).where("kept").select("doc_id")
    return docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def _with_component(docs: DataFrame, roots: DataFrame) -> DataFrame:
    joined = docs.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("root", "doc_id")).drop("root")


def _links(tiles: DataFrame, scheme: MinMaxScheme) -> DataFrame:
    rows = tiles.select("tile", "block", "component", "buckets", "text")
    return map_group_batches(rows, "tile", scheme.link_tiles, "one long, other long")


def _find_bucket_candidates(sketches: DataFrame) -> DataFrame:
    """Return one document per distinct shingle set with a bucket collision, with `buckets`, `weight` and `leader`.

    `mate` is the smallest id in any of a document's buckets. `leader` is that document's own `mate`, which
    most documents in a cluster have in common.
    """
    max_weight = F.max("weight").alias("weight")
    distinct_sets = sketches.groupBy("digest", "buckets").agg(
        F.min("doc_id").alias("doc_id"), max_weight
    )
    members = distinct_sets.select(
        "doc_id", "weight", F.explode("buckets").alias("bucket")
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("mate"), F.count("*").alias("size")
    )
    collisions_by_doc = join_group_values(
        members, bucket_stats.where("size > 1").drop("size"), ["bucket"], "inner"
    ).groupBy("doc_id")
    candidates = store(
        collisions_by_doc.agg(
            F.collect_set("bucket").alias("buckets"),
            max_weight,
            F.min("mate").alias("mate"),
        )
    )
    return join_group_values(
        candidates, candidates.selectExpr("doc_id AS mate", "mate AS leader"), ["mate"]
    ).drop("mate")


def _with_block_count(
    docs: DataFrame, group_cols: Sequence[str], block_bytes: int
) -> DataFrame:
    return join_group_values(
        docs,
        docs.groupBy(*group_cols).agg(
            F.ceil(F.sum("weight") / block_bytes).alias("n_blocks")
        ),
        group_cols,
    )


def _salted_block_id(group_cols: Sequence[str], deal: int = 0) -> Column:
    return F.xxhash64(
        F.lit(deal),
        *group_cols,
        F.pmod(F.xxhash64(F.lit(deal), "doc_id"), F.col("n_blocks")),
    )


def _build_initial_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block. Multi-block groups are also split with a second hash seed to connect their blocks."""
    block_ids = F.array_compact(
        F.array(
            "block", F.when(F.col("n_blocks") > 1, _salted_block_id(["leader"], deal=1))
        )
    )
    tiles = candidates.withColumn("tile", F.explode(block_ids))
    return tiles.withColumns({"block": F.col("tile"), "component": F.col("doc_id")})


def _find_unresolved_buckets(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple blocks and components.

    `stray` flags members outside the bucket's largest component.
    """
    members = _with_component(candidates, roots).select(
        "doc_id",
        "weight",
        "leader",
        "block",
        "component",
        F.explode("buckets").alias("bucket"),
    )
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("unsettled"),
    )
    members = join_group_values(
        members, bucket_stats.where("unsettled"), ["bucket"], "inner"
    )
    return members.selectExpr(
        "bucket",
        "doc_id",
        "weight",
        "leader",
        "component",
        "component != largest AS stray",
    )


def _build_remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that co-locate each outlier (`stray`) with every other member of its buckets.

    Outliers are assigned to separate blocks to keep the number of tiles small.
    """
    docs = members.groupBy("doc_id", "weight", "leader").agg(
        F.max("stray").alias("stray")
    )
    group_cols = ["leader", "stray"]
    block_assignments = _with_block_count(docs, group_cols, block_bytes).select(
        "doc_id", _salted_block_id(group_cols).alias("block")
    )
    assigned_members = store(members.join(block_assignments, "doc_id"))
    bucket_blocks = assigned_members.groupBy(
        "bucket", F.col("block").alias("other")
    ).agg(F.max("stray").alias("has_stray"))
    output_cols = [
        "doc_id",
        "component",
        "block",
        F.xxhash64(F.sort_array(F.array("block", "other"))).alias("tile"),
    ]
    outlier_rows = join_group_values(
        assigned_members.where("stray"), bucket_blocks, ["bucket"], "inner"
    )
    largest_component_rows = join_group_values(
        assigned_members.where("NOT stray"),
        bucket_blocks.where("has_stray"),
        ["bucket"],
        "inner",
    )
    return (
        outlier_rows.select(output_cols)
        .union(largest_component_rows.select(output_cols))
        .distinct()
    )
