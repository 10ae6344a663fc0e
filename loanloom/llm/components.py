"""Connected components for graphs of any size, using per-partition edge contraction until no edges remain."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.execution import checkpoint, checkpoint_with_stats
from loanloom.operators.joins import salted_join

EDGE_SCHEMA = "node long, root long"

# Maximum number of edges a task holds in memory at once.
MAX_EDGES_IN_MEMORY = 2_000_000


def union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given the current roots and a (2, n) array of new edges."""
    while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly ``target_rows`` rows."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, MAX_EDGES_IN_MEMORY):
        nodes, endpoints = np.unique(
            [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[union_components(np.arange(len(nodes)), endpoints)],
            }
        )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, identified by the component's smallest node.

    Each edge points from a ``node`` to a smaller ``root``. Each task contracts its edges into star graphs. If tasks
    assign a node to different stars, their roots are connected in the next, smaller graph. Edges are partitioned by
    their larger endpoint, which spreads a star's edges across all tasks. If node IDs are hashes, so that their order
    is independent of the graph structure, the number of iterations is logarithmic in the largest component's size.
    """
    parallelism = edges_df.sparkSession.sparkContext.defaultParallelism
    root_mappings = []
    remaining_edges = checkpoint_with_stats(edges_df)
    while remaining_edges.n_rows:
        n_partitions = max(
            parallelism, math.ceil(2 * remaining_edges.n_rows / MAX_EDGES_IN_MEMORY)
        )
        stars_df = checkpoint(
            remaining_edges.table.repartition(n_partitions, "node")
            .coalesce(n_partitions)
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        # A node has at most one root per Arrow table processed, which bounds the collected set.
        roots_df = stars_df.groupBy("node").agg(
            F.collect_set("root").alias("roots"), F.min("root").alias("leader")
        )
        merged_df = checkpoint(roots_df.coalesce(n_partitions))
        root_mappings.append(merged_df.select("node", "leader"))
        remaining_edges = checkpoint_with_stats(
            merged_df.selectExpr(
                "explode(array_remove(roots, leader)) AS node", "leader AS root"
            )
        )

    components_df = remaining_edges.table.selectExpr("node", "root AS component")
    for mapping_df in reversed(root_mappings):
        joined_df = salted_join(
            mapping_df,
            components_df.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        components_df = checkpoint(
            joined_df.selectExpr("node", "coalesce(component, leader) AS component")
        )
    return components_df
