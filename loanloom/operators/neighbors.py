"""An exact, distributed k-nearest-neighbour join for low-dimensional points.

Space is partitioned into cells with equal point counts. Each query first searches its own cell, which bounds its
search radius, and is then shuffled only to the few other cells within that radius.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.arrays import to_list_array, to_matrix
from loanloom.execution import checkpoint
from loanloom.functions.sql import to_column_exprs, literal
from loanloom.operators.kdtree import KdTree, find_k_nearest
from loanloom.operators.sampling import uniform_sql

POINTS_PER_CELL = 100_000
MIN_CELL_SIZE = 2_000
FEWEST_CELLS, MOST_CELLS = 8, 2**15
SAMPLE_PER_CELL = 32

_NEIGHBORS_SCHEMA = (
    "point_id bigint, distances array<double>, neighbor_ids array<bigint>"
)


def nearest_neighbors(
    points: DataFrame, n_points: int, k: int, query_filter: str = "true"
) -> DataFrame:
    """For each point matching ``query_filter``, return ``neighbor_ids``: its k nearest other points, nearest first.

    ``points`` has about ``n_points`` rows with a unique ``point_id`` and ``coordinates``, and is scanned twice.
    """
    tree = _build_partition_tree(points, n_points)
    n_partitions = 2**tree.depth

    @F.arrow_udf("int")
    def assign_cell(ids: pa.Array, coordinates: pa.Array) -> pa.Array:
        return pa.array(
            tree.cell_of(ids.to_numpy(), to_matrix(coordinates)), pa.int32()
        )

    def search_local(cell_table: pa.Table) -> pa.Table:
        return _search_own_cell(cell_table, tree, k)

    def search_remote(query_table: pa.Table, cell_table: pa.Table) -> pa.Table:
        return _search_other_cell(query_table, cell_table, k)

    flagged_points = points.select(
        "point_id", "coordinates", F.expr(query_filter).alias("is_query")
    )
    by_cell = flagged_points.withColumn(
        "cell", assign_cell("point_id", "coordinates")
    ).repartitionById(n_partitions, "cell")
    schema = f"{_NEIGHBORS_SCHEMA}, coordinates array<double>, is_query boolean, cell int, reach double, visits array<int>"
    local_results = checkpoint(
        by_cell.groupBy("cell").applyInArrow(search_local, schema)
    )

    remote_queries = local_results.selectExpr(
        "point_id", "coordinates", "reach", "explode(visits) AS cell"
    )
    cell_points = local_results.select("point_id", "coordinates", "cell")
    remote_queries, cell_points = (
        df.repartition(n_partitions, "cell").groupBy("cell")
        for df in (remote_queries, cell_points)
    )
    remote_results = remote_queries.cogroup(cell_points).applyInArrow(
        search_remote, _NEIGHBORS_SCHEMA
    )

    candidates = (
        local_results.filter("is_query")
        .select(*remote_results.columns)
        .union(remote_results)
    )
    top_k_sql = f"slice(array_sort(flatten(collect_list(arrays_zip(distances, neighbor_ids)))), 1, {k})"
    return candidates.groupBy("point_id").agg(
        *to_column_exprs(
            f"transform({top_k_sql}, pair -> pair.neighbor_ids) AS neighbor_ids"
        )
    )


def _build_partition_tree(points: DataFrame, n_points: int) -> KdTree:
    """Build a k-d tree from a bounded sample. The sample affects only how the work is partitioned."""
    n_cells = max(
        1, n_points / POINTS_PER_CELL, min(FEWEST_CELLS, n_points / MIN_CELL_SIZE)
    )
    depth = math.ceil(math.log2(min(n_cells, MOST_CELLS)))
    fraction = SAMPLE_PER_CELL * 2**depth / max(n_points, 1) if depth else 0.0
    sample = points.filter(
        f"{uniform_sql('point_id', 'cells', 0)} < {literal(fraction)}"
    ).select("point_id", "coordinates")
    return KdTree(*_ids_and_points(sample.toArrow()), depth)


def _ids_and_points(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["point_id"].to_numpy(), to_matrix(table["coordinates"])


def _to_neighbor_columns(
    ids: np.ndarray, distances: np.ndarray, neighbor_ids: np.ndarray
) -> dict[str, pa.Array]:
    is_valid = np.isfinite(distances)
    return {
        "point_id": pa.array(ids, pa.int64()),
        "distances": to_list_array(distances[is_valid], is_valid.sum(axis=1)),
        "neighbor_ids": to_list_array(neighbor_ids[is_valid], is_valid.sum(axis=1)),
    }


def _search_own_cell(cell_table: pa.Table, tree: KdTree, k: int) -> pa.Table:
    """Return the cell's points with their local neighbours and the other cells that may contain closer ones."""
    ids, points = _ids_and_points(cell_table)
    is_query = cell_table["is_query"].to_numpy()
    distances = np.full((len(ids), k), np.inf)
    neighbor_ids = np.zeros((len(ids), k), np.int64)
    distances[is_query], neighbor_ids[is_query] = find_k_nearest(
        ids, points, ids[is_query], points[is_query], k, np.inf
    )
    radius_sq = np.where(is_query, distances.max(axis=1), 0.0)
    rows, cells = tree.other_cells_within(
        points, cell_table["cell"].to_numpy(), radius_sq
    )
    cells_to_search = to_list_array(
        cells[np.argsort(rows)].astype(np.int32), np.bincount(rows, minlength=len(ids))
    )
    passthrough = {
        name: cell_table[name] for name in ("coordinates", "is_query", "cell")
    }
    return pa.table(
        {
            **_to_neighbor_columns(ids, distances, neighbor_ids),
            **passthrough,
            "reach": radius_sq,
            "visits": cells_to_search,
        }
    )


def _search_other_cell(query_table: pa.Table, cell_table: pa.Table, k: int) -> pa.Table:
    """For each query from another cell, find up to k nearest points in this cell within its search radius."""
    if not query_table.num_rows or not cell_table.num_rows:
        return pa.table(
            _to_neighbor_columns(
                np.zeros(0, np.int64), np.zeros((0, k)), np.zeros((0, k), np.int64)
            )
        )
    ids, points = _ids_and_points(query_table)
    distances, neighbor_ids = find_k_nearest(
        *_ids_and_points(cell_table), ids, points, k, query_table["reach"].to_numpy()
    )
    has_match = np.isfinite(distances).any(axis=1)
    return pa.table(
        _to_neighbor_columns(
            ids[has_match], distances[has_match], neighbor_ids[has_match]
        )
    )
