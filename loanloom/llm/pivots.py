"""Link all 64-bit fingerprints within a Hamming radius using blocking and pivot filtering.

Each fingerprint is represented by its distances to a fixed set of pivots. By the triangle inequality, the difference
between two fingerprints' distances to a pivot is a lower bound on their Hamming distance, so a pair is pruned as soon
as one difference exceeds the radius. The few remaining candidate pairs are verified exactly.

Pivot filtering alone would still examine every pair, so fingerprints are first blocked into cells. With the bits split
into radius + k blocks, any pair within the radius matches exactly on at least k blocks. There is one cell for each
combination of k blocks and their values. Neither step produces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.execution import Stored, checkpoint_with_stats
from loanloom.llm.components import EDGE_SCHEMA, coalesce_batches, union_components
from loanloom.operators.joins import join_stored_lookup

# Rows of the Walsh-Hadamard matrix. Any two differ in half their bits, which makes the pivot distances uncorrelated.
PIVOTS = np.array(
    [
        sum(((row & bit).bit_count() % 2) << bit for bit in range(64))
        for row in range(64)
    ],
    np.uint64,
)

# Target cell size for uniformly distributed fingerprints. Blocks are added until it is met, up to the combination cap.
USUAL_CELL = 256
MAX_BLOCK_CHOICES = 128

# To handle skew from near-duplicates, cells larger than this are split into slices. Each pair of slices forms a tile.
# From four slices up, both slice count and slice size grow with the square root of the cell size.
SLICE_ROWS = 1_024

ROWS_IN_MEMORY, PAIRS_IN_MEMORY = 50_000, 500_000


def build_blocking_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Build bit masks, as signed integers, such that any two fingerprints within the radius match under at least one."""
    n_matching_blocks = 1
    while (
        n_fingerprints
        > USUAL_CELL * 2 ** (64 * n_matching_blocks / (radius + n_matching_blocks))
        and math.comb(radius + n_matching_blocks + 1, radius) <= MAX_BLOCK_CHOICES
    ):
        n_matching_blocks += 1
    n_blocks = radius + n_matching_blocks
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return (
        np.array(
            [
                sum(combination)
                for combination in combinations(blocks, n_matching_blocks)
            ],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return a Hamming distance matrix with one row per fingerprint and one column per pivot."""
    return np.bitwise_count(fingerprints[:, None] ^ PIVOTS).view(np.int8)


def find_candidate_pairs(
    pivot_distances: np.ndarray,
    groups: np.ndarray,
    partner_groups: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with the rows in its partner group whose pivot distances all differ by at most ``radius``.

    Rows are sorted by distance to the first pivot to allow a range lookup. Other pivots are compared eight at a time.
    Pairs are yielded as batches of row indices. Each appears once, with the row that sorts first on the left.
    """
    order = np.lexsort((pivot_distances[:, 0], groups))
    first_distances = pivot_distances[order, 0].astype(np.int64)
    keys = groups[order] * 256 + first_distances
    probe_keys = partner_groups[order] * 256 + first_distances
    range_starts = np.maximum(
        keys.searchsorted(probe_keys - radius), np.arange(1, len(keys) + 1)
    )
    counts = np.maximum(
        keys.searchsorted(probe_keys + radius, "right") - range_starts, 0
    )
    offsets = np.cumsum(counts) - counts
    packed_distances = np.ascontiguousarray(pivot_distances[order].view(np.uint64).T)

    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(offsets // PAIRS_IN_MEMORY)) + 1), len(keys)]
    ):
        left = np.repeat(np.arange(start, end), counts[start:end])
        right = (
            np.repeat((range_starts - offsets)[start:end], counts[start:end])
            + offsets[start]
            + np.arange(len(left))
        )
        for packed in packed_distances:
            exceeds_radius = (
                np.abs(packed[left].view(np.int8) - packed[right].view(np.int8))
                > radius
            )
            candidate_indices = np.flatnonzero(exceeds_radius.view(np.uint64) == 0)
            left = left[candidate_indices]
            right = right[candidate_indices]
        yield order[left], order[right]


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by tile into tables of bounded size without splitting a tile."""
    pending = []
    for table in coalesce_batches(batches, ROWS_IN_MEMORY):
        rows = pa.concat_tables([*pending, table])
        tiles = rows["tile"].to_numpy()
        last_tile_start = tiles.searchsorted(tiles[-1])
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending


def _link_tiles(rows: pa.Table, radius: int) -> pa.RecordBatch:
    """Return node-to-root edges for the connected components of the verified pairs, at most one per input row."""
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    sides = rows["side"].to_numpy()
    (nodes, node_indices), (_, tiles) = (
        np.unique(rows[name].to_numpy(), return_inverse=True)
        for name in ("node", "tile")
    )
    roots = np.arange(len(nodes))
    for left, right in find_candidate_pairs(
        compute_pivot_distances(fingerprints),
        3 * tiles + sides,
        3 * tiles - sides,
        radius,
    ):
        within_radius = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        )
        roots = union_components(
            roots, node_indices[[left[within_radius], right[within_radius]]]
        )
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def link_fingerprints(distinct_fingerprints: Stored, radius: int) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as the graph of pairs within the radius.

    The input must have one row per ``fingerprint``, with ``node`` as its identifier.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be between 0 and 63")
    masks = F.lit(build_blocking_masks(distinct_fingerprints.n_rows, radius)).cast(
        "array<long>"
    )
    cells = F.transform(
        masks, lambda mask: F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask))
    )
    cell_assignments = distinct_fingerprints.table.select(
        "node", "fingerprint", F.explode(cells).alias("cell")
    )
    n_slices = F.expr(
        f"ceil(least(count(*) / {SLICE_ROWS}, 2 * sqrt(count(*) / {SLICE_ROWS}))) AS n_slices"
    )
    skewed_cells = cell_assignments.groupBy("cell").agg(n_slices).filter("n_slices > 1")
    sliced = join_stored_lookup(
        cell_assignments, checkpoint_with_stats(skewed_cells), ["cell"], "left"
    ).selectExpr(
        "*",
        "pmod(node, coalesce(n_slices, 1)) AS own",
        "explode(sequence(0, coalesce(n_slices, 1) - 1)) AS other",
    )
    tiled = sliced.selectExpr(
        "node",
        "fingerprint",
        "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
        "tinyint(sign(own - other)) AS side",
    )

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_link_tiles(rows, radius) for rows in _rebatch_by_tile(batches))

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_partition, EDGE_SCHEMA)
    )
