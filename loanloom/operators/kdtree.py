"""The k-d tree and per-task local search used by the nearest-neighbour join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

POINTS_PER_LEAF = 96
QUERY_BATCH_SIZE = 4_096


class KdTree:
    """Partitions space into ``2 ** depth`` cells, each holding an equal share of the given points.

    Ties on a split value are broken by id, so even duplicate points are distributed evenly.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, depth: int) -> None:
        n_internal_nodes = 2**depth - 1
        self.depth = depth
        self.axis = np.zeros(n_internal_nodes, np.intp)
        self.cut = np.full(n_internal_nodes, np.inf)
        self.cut_id = np.zeros(n_internal_nodes, np.int64)
        node_rows = [np.arange(len(ids))]
        for node in range(n_internal_nodes):
            rows = node_rows[node]
            mid = len(node_rows[node]) // 2
            if len(rows):
                self.axis[node] = axis = _widest_axis(points[rows])
                rows = rows[np.lexsort((ids[rows], points[rows, axis]))]
                self.cut[node], self.cut_id[node] = (
                    points[rows[mid], axis],
                    ids[rows[mid]],
                )
            node_rows += [rows[:mid], rows[mid:]]

    def cell_of(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell that contains each point."""
        node = np.zeros(len(ids), np.intp)
        for _ in range(self.depth):
            value = points[np.arange(len(ids)), self.axis[node]]
            split = self.cut[node]
            node = (
                2 * node
                + 1
                + ((value > split) | ((value == split) & (ids >= self.cut_id[node])))
            )
        return node - len(self.cut)

    def other_cells_within(
        self, points: np.ndarray, own_cells: np.ndarray, radius_sq: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return paired point indices and cells at squared distance below ``radius_sq``, except a point's own cell."""
        rows = np.arange(len(points))
        node = np.zeros(len(points), np.intp)
        axis_dists = np.zeros(points.shape)
        for _ in range(self.depth):
            split_offset = points[rows, self.axis[node]] - self.cut[node]
            axis_idx = np.arange(2 * len(rows)), np.tile(self.axis[node], 2)
            rows = np.tile(rows, 2)
            node = np.concatenate([2 * node + 1, 2 * node + 2])
            axis_dists = np.tile(axis_dists, (2, 1))
            axis_dists[axis_idx] = np.maximum(
                axis_dists[axis_idx], np.concatenate([split_offset, -split_offset])
            )
            in_radius = np.einsum("ij,ij->i", axis_dists, axis_dists) < radius_sq[rows]
            rows = rows[in_radius]
            node = node[in_radius]
            axis_dists = axis_dists[in_radius]
        cells = node - len(self.cut)
        return rows[cells != own_cells[rows]], cells[cells != own_cells[rows]]


def _widest_axis(points: np.ndarray) -> int:
    """Return the axis with the widest 10th-90th percentile range, using the full range if that is 0 on every axis."""
    ordered = np.sort(points, axis=0)
    trim = len(points) // 10
    trimmed_range = ordered[-1 - trim] - ordered[trim]
    return int(
        np.argmax(trimmed_range if trimmed_range.any() else ordered[-1] - ordered[0])
    )


def _group_by_cell(
    rows: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return zip(unique_cells, np.split(rows[order], starts[1:]))


def find_k_nearest(
    ids: np.ndarray,
    points: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    radius_sq: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distances and ids of each query's k nearest neighbours, excluding the query itself.

    Only squared distances below ``radius_sq`` qualify. Unfilled entries have infinite distance.
    """
    tree = KdTree(ids, points, max(0, math.ceil(math.log2(len(ids) / POINTS_PER_LEAF))))
    id_order = np.argsort(ids)
    leaves = dict(
        _group_by_cell(id_order, tree.cell_of(ids[id_order], points[id_order]))
    )
    best_dists = np.full((len(queries), k), np.inf)
    best_ids = np.zeros((len(queries), k), np.int64)

    def update_nearest(rows: np.ndarray, leaf_rows: np.ndarray) -> None:
        dists = sum(
            (queries[rows, axis, None] - points[leaf_rows, axis]) ** 2
            for axis in range(points.shape[1])
        )
        dists[query_ids[rows, None] == ids[leaf_rows]] = np.inf
        candidate_ids = np.hstack(
            [best_ids[rows], np.broadcast_to(ids[leaf_rows], dists.shape)]
        )
        dists = np.hstack([best_dists[rows], dists])
        top_k = np.argpartition(dists, k - 1, axis=1)[:, :k]
        best_dists[rows], best_ids[rows] = np.take_along_axis(
            dists, top_k, 1
        ), np.take_along_axis(candidate_ids, top_k, 1)

    def search_cells(rows: np.ndarray, cells: np.ndarray) -> None:
        for cell, query_rows in _group_by_cell(rows, cells):
            for start in range(0, len(query_rows), QUERY_BATCH_SIZE):
                update_nearest(
                    query_rows[start : start + QUERY_BATCH_SIZE], leaves[cell]
                )

    own_cells = tree.cell_of(query_ids, queries)
    search_cells(np.arange(len(queries)), own_cells)
    search_cells(
        *tree.other_cells_within(
            queries, own_cells, np.minimum(radius_sq, best_dists.max(axis=1))
        )
    )
    return (
        np.where(best_dists < np.reshape(radius_sq, (-1, 1)), best_dists, np.inf),
        best_ids,
    )
