"""Distributed connected components for graphs too large for a single machine.

Uses the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014. After each round, every task also contracts the edges in its own partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shadowsift.llm.batches import Batches, Columns, map_partitions
from shadowsift.llm.tables import store
from shadowsift.operators.joins import join_group_values

_BATCHES_PER_CONTRACTION = 100


def connected_components(
    pairs: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return each `node` with its `root`, the smallest node id in its connected component.

    `pairs` is an edge list with two id columns. Nodes that are their own root are omitted from the result.
    """
    edges = _contract_edges(_distinct_edges(pairs))
    while not _is_star_forest(edges):
        # Coalesce because neither step adds edges, and larger partitions allow more local contraction.
        n_partitions = math.ceil(edges.count() / edges_per_task)
        edges = _contract_edges(
            _distinct_edges(_small_star(_large_star(edges))).coalesce(n_partitions)
        )
    return edges


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with nodes 0 to `n_nodes` - 1."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    return edges.where("node != root").distinct()


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(batches: Batches) -> Iterator[Columns]:
        while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.concat_batches(chunk).columns]
            )
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            roots = nodes[local_components(len(nodes), *np.split(node_indices, 2))]
            yield nodes[nodes != roots], roots[nodes != roots]

    return store(map_partitions(edges, contract_partition, "node long, root long"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.select("node", F.lit(1).alias("outgoing")).union(
        edges.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("outgoing").alias("outgoing"), F.count("*").alias("degree")
    )
    return degrees.where("outgoing = 1 AND degree > 1").isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_group_values(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    relinked_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_group_values(edges, _min_neighbours(edges), ["node"]).select(
        relinked_node.alias("moved"), "lowest"
    )
