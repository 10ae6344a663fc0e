"""Bagged decision trees, grown level by level from class histograms that Spark shuffles by tree.

All sampling is derived by hashing the seed, the tree index and either a row or a node's path. Each tree is therefore
independent of the partitioning and of the other trees, and a shallow tree equals the top levels of a deeper one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from loanloom.models.blocks import Block, CachedBlocks

BINS = 33
ROWS_PER_BUNDLE = 100_000

# A node's children are at ``left`` and ``left + 1``. A leaf's ``left`` points to itself, and no bin exceeds its ``cut``.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("cut", "u1"),
        ("left", "i4"),
        ("depth", "u1"),
        ("draw", "u8"),
        ("n", "f8"),
        ("bad", "f8"),
    ]
)

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_BOOTSTRAP_WEIGHT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

# A sparse histogram: sorted flat indices of the non-empty (sampled feature, node, bin) cells, and their class counts.
Counts = tuple[np.ndarray, np.ndarray]


class SplitCandidates(NamedTuple):
    """Candidate split features. Each is the bin of ``column`` if ``slot`` is 0, otherwise an indicator for that slot."""

    column: np.ndarray
    slot: np.ndarray

    @classmethod
    def of(cls, n_binned: int, slot_counts: Sequence[int] = ()) -> SplitCandidates:
        """Build candidates for ``n_binned`` binned columns, plus one indicator per slot of each remaining column."""
        column = np.repeat(
            np.arange(n_binned + len(slot_counts)), [1] * n_binned + list(slot_counts)
        )
        return cls(
            column,
            np.concatenate(
                [
                    np.zeros(n_binned, int),
                    *(np.arange(1, size + 1) for size in slot_counts),
                ]
            ),
        )

    def read(
        self,
        bins: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        features: np.ndarray,
    ) -> np.ndarray:
        """Return each row's bin for the feature assigned to its node."""
        values = bins.take((self.column[features] * bins.shape[1]).take(nodes) + rows)
        if not self.slot[-1]:
            return values
        slots = self.slot[features].take(nodes)
        return np.where(slots > 0, values == slots, values)

    def drawn(self, node_seeds: np.ndarray) -> np.ndarray:
        """Sample ``ceil(sqrt(n_features))`` distinct features with Floyd's algorithm, returning one column per node."""
        n_features = len(self.column)
        sampled = np.empty((math.ceil(math.sqrt(n_features)), len(node_seeds)), np.intp)
        for step, max_index in enumerate(range(n_features - len(sampled), n_features)):
            proposal = (
                _splitmix64(node_seeds + np.uint64(3 + step)) % np.uint64(max_index + 1)
            ).astype(np.intp)
            sampled[step] = np.where(
                (sampled[:step] == proposal).any(axis=0), max_index, proposal
            )
        return sampled


class Tree(NamedTuple):
    """A tree trained on one ``subset`` of the examples. ``open`` indexes the leaves in ``nodes`` that may still split."""

    subset: int
    min_leaf_rows: int
    max_depth: int
    nodes: np.ndarray
    open: np.ndarray

    @classmethod
    def plant(
        cls, subset: int, min_leaf_rows: int, seed: int, tree_index: int, max_depth: int
    ) -> Tree:
        """Create a root-only tree, seeded by ``seed`` and its index in the forest."""
        root = np.zeros(1, NODE_DTYPE)
        root["cut"], root["draw"] = BINS, _splitmix64(
            _splitmix64(np.array([seed % 2**64], np.uint64)) + np.uint64(tree_index)
        )
        return cls(subset, min_leaf_rows, max_depth, root, np.arange(1))

    def gains(self, n_features: int) -> np.ndarray:
        """Return the total impurity decrease for each feature."""
        nodes = self.nodes
        internal = np.flatnonzero(nodes["cut"] < BINS)
        left = nodes[nodes["left"][internal]]
        right = nodes[nodes["left"][internal] + 1]
        return np.bincount(
            nodes["feature"][internal],
            _split_gain(left["n"], left["bad"], right["n"], right["bad"]),
            n_features,
        )


def build_binned_blocks(
    examples: DataFrame, bin_edges: Sequence[np.ndarray], subsets: Sequence[str]
) -> CachedBlocks:
    """Cache the examples with features encoded as ``bins``. Trailing features without bin edges keep their slot values."""

    def bin_features(block: Block) -> Block:
        columns = block.pop("features").T
        bins = np.array(
            [
                *map(np.searchsorted, bin_edges, columns),
                *columns[len(bin_edges) :].astype(np.intp),
            ]
        )
        return block | {"bins": bins.astype(np.min_scalar_type(bins.max()))}

    hashed_df = examples.selectExpr("*", "xxhash64(row_key, label, features) AS draw")
    return CachedBlocks(
        hashed_df, ["draw", "label", "features"], subsets, bin_features, merged=True
    )


def grow_trees(
    blocks: CachedBlocks,
    candidates: SplitCandidates,
    trees: Sequence[Tree],
    row_threshold: int = 0,
) -> list[Tree]:
    """Split the roots, then every node with more than ``row_threshold`` rows. Smaller nodes are left open."""
    trees, deferred_leaves = list(trees), [[] for _ in trees]
    while active_trees := {
        index: tree for index, tree in enumerate(trees) if len(tree.open)
    }:
        steps = (
            partial(_build_level_histograms, candidates),
            _merge_histograms,
            partial(_split_level, candidates),
        )
        for index, (nodes, leaves) in blocks.by_key(active_trees, *steps):
            is_large = nodes["n"][leaves] > row_threshold
            deferred_leaves[index].append(leaves[~is_large])
            trees[index] = trees[index]._replace(nodes=nodes, open=leaves[is_large])
    return [
        tree._replace(open=np.concatenate(leaves))
        for tree, leaves in zip(trees, deferred_leaves)
    ]


def final_gains(
    blocks: CachedBlocks, candidates: SplitCandidates, trees: Sequence[Tree]
) -> np.ndarray:
    """Finish growing each tree and return its per-feature ``gains``.

    Deep trees are about as large as the data, so the rows in open leaves are shuffled into bundles of bounded size.
    Each task fully grows the subtrees for its bundles, and only their gains are collected to the driver.
    """
    gains = np.array([tree.gains(len(candidates.column)) for tree in trees], float)
    steps = (
        partial(_partition_rows, candidates),
        _concat_blocks,
        partial(_grow_subtrees, candidates),
    )
    for (index, _), (features, subtree_gains) in sorted(
        blocks.by_key(trees, *steps), key=lambda pair: pair[0]
    ):
        gains[index, features] += subtree_gains
    return gains


def _splitmix64(x: np.ndarray) -> np.ndarray:
    """Hash values with SplitMix64 so that similar inputs give uncorrelated outputs."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> 27)) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> 31)


def _split_gain(
    n_left: np.ndarray, bad_left: np.ndarray, n_right: np.ndarray, bad_right: np.ndarray
) -> np.ndarray:
    return (bad_left * n_right - bad_right * n_left) ** 2 / np.maximum(
        n_left * n_right * (n_left + n_right), 1
    )


def _route_to_leaves(
    candidates: SplitCandidates,
    tree: Tree,
    bins: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    n_levels: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Route rows ``n_levels`` down from ``nodes``. Return those in open leaves and their indices into ``tree.open``."""
    feature = tree.nodes["feature"]
    cut = tree.nodes["cut"].copy()
    left = tree.nodes["left"].astype(np.intp)
    for _ in range(n_levels):
        nodes = left.take(nodes) + (
            candidates.read(bins, rows, nodes, feature) > cut.take(nodes)
        )
    leaf_indices = np.full(len(left), -1)
    leaf_indices[tree.open] = np.arange(len(tree.open))
    leaf_indices = leaf_indices.take(nodes)
    in_open_leaf = leaf_indices >= 0
    return rows[in_open_leaf], leaf_indices[in_open_leaf]


def _bootstrap_sample(
    candidates: SplitCandidates, tree: Tree, block: Block
) -> tuple[np.ndarray, ...]:
    """Return every row's bootstrap weight, the sampled rows in open leaves, and their indices into ``tree.open``."""
    weight = _BOOTSTRAP_WEIGHT_LOOKUP.take(
        (block["draw"].view(np.uint64) * (tree.nodes["draw"][0] | 1) >> 48).view(
            np.int64
        )
    )
    rows = np.flatnonzero((weight > 0) & block["picks"][:, tree.subset])
    return weight, *_route_to_leaves(
        candidates,
        tree,
        block["bins"],
        rows,
        np.zeros_like(rows),
        tree.nodes["depth"][-1],
    )


def _build_histograms(
    candidates: SplitCandidates, sampled_features: np.ndarray, samples: Iterable[tuple]
) -> Counts:
    """Build one class histogram per sampled feature across blocks, each passed with its ``_bootstrap_sample`` result."""
    n_cells = sampled_features.shape[1] * BINS
    cells = []
    counts = []
    parts = []
    for block, weight, rows, leaf_indices in samples:
        offsets = block["label"].take(rows) * np.intp(n_cells) + leaf_indices * BINS
        parts.append(
            (
                block["bins"],
                rows,
                leaf_indices,
                offsets,
                weight.take(rows).astype(np.uint32),
            )
        )
    for i, features in enumerate(sampled_features):
        histogram = np.zeros((2, n_cells), np.uint32)
        for bins, rows, leaf_indices, offsets, weight in parts:
            np.add.at(
                histogram.ravel(),
                offsets + candidates.read(bins, rows, leaf_indices, features),
                weight,
            )
        nonempty_cells = np.flatnonzero(histogram[0] + histogram[1] > 0)
        cells.append(nonempty_cells + i * n_cells)
        counts.append(histogram.take(nonempty_cells, axis=1))
    return _downcast(np.concatenate(cells)), _downcast(np.hstack(counts))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _merge_histograms(parts: Sequence[Counts]) -> Counts:
    all_cells = np.concatenate([cells for cells, _ in parts], dtype=np.intp)
    is_nonempty = np.zeros(all_cells.max(initial=0) + 1, bool)
    is_nonempty[all_cells] = True
    cells = np.flatnonzero(is_nonempty)
    cell_to_index = np.empty(len(is_nonempty), np.min_scalar_type(len(all_cells)))
    cell_to_index[cells] = np.arange(len(cells))
    indices = cell_to_index.take(all_cells).astype(np.intp)
    counts = np.hstack([counts for _, counts in parts])
    return _downcast(cells), _downcast(
        np.array([np.bincount(indices, class_counts) for class_counts in counts])
    )


def _build_level_histograms(
    candidates: SplitCandidates, trees: dict[int, Tree], blocks: Iterable[Block]
) -> Iterator[tuple]:
    if blocks := list(blocks):
        for index, tree in trees.items():
            sampled_features = candidates.drawn(tree.nodes["draw"][tree.open])
            yield index, _build_histograms(
                candidates,
                sampled_features,
                (
                    (block, *_bootstrap_sample(candidates, tree, block))
                    for block in blocks
                ),
            )


def _split_level(
    candidates: SplitCandidates, trees: dict[int, Tree], index: int, counts: Counts
) -> tuple:
    tree = trees[index]
    updated_tree = _split_leaves(
        tree, candidates.drawn(tree.nodes["draw"][tree.open]), *counts
    )
    return updated_tree.nodes, updated_tree.open


def _split_leaves(
    tree: Tree, sampled_features: np.ndarray, cells: np.ndarray, counts: np.ndarray
) -> Tree:
    """Apply each open leaf's best split if its gain is positive. Ties go to the feature sampled first."""
    if not len(cells):
        return tree._replace(open=tree.open[:0])
    histogram_ids, cuts = np.divmod(cells.astype(np.intp), BINS)
    leaf_indices = histogram_ids % len(tree.open)
    starts = np.flatnonzero(np.diff(histogram_ids, prepend=-1))
    lengths = np.diff(starts, append=len(histogram_ids))
    bin_stats = np.array([counts.sum(axis=0), counts[1]], float)
    cumulative = bin_stats.cumsum(axis=1)
    left = cumulative - (cumulative - bin_stats).take(starts, axis=1).repeat(
        lengths, axis=1
    )
    right = left.take(starts + lengths - 1, axis=1).repeat(lengths, axis=1) - left
    gain = _split_gain(*left, *right) * (
        np.minimum(left[0], right[0]) >= tree.min_leaf_rows
    )
    max_gain = np.zeros(len(tree.open))
    np.maximum.at(max_gain, leaf_indices, gain)
    best = np.flatnonzero(
        (gain == max_gain[leaf_indices]) & (gain > 0) & (tree.max_depth > 0)
    )
    best = best[np.unique(leaf_indices[best], return_index=True)[1]]

    nodes = np.concatenate([tree.nodes, np.zeros(2 * len(best), NODE_DTYPE)])
    parents = tree.open[leaf_indices[best]]
    if len(tree.nodes) == 1:
        nodes["n"][0], nodes["bad"][0] = left[:, 0] + right[:, 0]
    children = nodes[len(tree.nodes) :]
    child_ids = np.arange(len(tree.nodes), len(nodes))
    nodes["feature"][parents], nodes["cut"][parents] = (
        sampled_features.take(histogram_ids[best]),
        cuts[best],
    )
    nodes["left"][parents] = child_ids[::2]
    children["cut"], children["left"], children["depth"] = (
        BINS,
        child_ids,
        nodes["depth"][parents].repeat(2) + 1,
    )
    children["draw"] = _splitmix64(
        nodes["draw"][parents, None] + np.array([1, 2], np.uint64)
    ).ravel()
    children["n"], children["bad"] = np.stack(
        [left[:, best], right[:, best]], axis=2
    ).reshape(2, len(children))
    is_impure = (children["bad"] > 0) & (children["bad"] < children["n"])
    can_split = (
        is_impure
        & (children["n"] >= 2 * tree.min_leaf_rows)
        & (children["depth"] < tree.max_depth)
    )
    return tree._replace(nodes=nodes, open=child_ids[can_split])


def _partition_rows(
    candidates: SplitCandidates, trees: Sequence[Tree], blocks: Iterable[Block]
) -> Iterator[tuple]:
    for block in blocks:
        for index, tree in enumerate(trees):
            weight, rows, leaf_indices = _bootstrap_sample(candidates, tree, block)
            bundle_ids = (
                tree.nodes["n"][tree.open].cumsum()
                // target_bundle_size(tree.nodes["n"][0])
            ).astype(int)[leaf_indices]
            order = np.argsort(_downcast(bundle_ids), kind="stable")
            unique_ids, starts = np.unique(bundle_ids[order], return_index=True)
            columns = {
                "bins": block["bins"],
                "label": _downcast(block["label"]),
                "weight": weight,
            }
            for bundle_id, positions in zip(
                unique_ids.tolist(), np.split(order, starts[1:])
            ):
                bundle_columns = {
                    name: values.take(rows[positions], axis=-1)
                    for name, values in columns.items()
                }
                yield (index, bundle_id), bundle_columns | {
                    "place": _downcast(leaf_indices[positions])
                }


def target_bundle_size(n_rows: float) -> int:
    """Return the approximate number of rows per subtree task: a small fraction of the tree's rows, up to a fixed cap."""
    return min(ROWS_PER_BUNDLE, math.ceil(n_rows / 8))


def _concat_blocks(parts: Sequence[Block]) -> Block:
    return {
        name: np.concatenate([part[name] for part in parts], axis=-1)
        for name in parts[0]
    }


def _grow_subtrees(
    candidates: SplitCandidates,
    trees: Sequence[Tree],
    key: tuple[int, int],
    bundle: Block,
) -> tuple:
    base_tree = trees[key[0]]
    n_features = len(candidates.column)
    bundle_leaves, leaf_indices = np.unique(bundle["place"], return_inverse=True)
    tree = base_tree._replace(open=base_tree.open[bundle_leaves])
    rows = np.arange(len(leaf_indices))
    while len(tree.open):
        sampled_features = candidates.drawn(tree.nodes["draw"][tree.open])
        nodes = tree.open[leaf_indices]
        tree = _split_leaves(
            tree,
            sampled_features,
            *_build_histograms(
                candidates,
                sampled_features,
                [(bundle, bundle["weight"], rows, leaf_indices)],
            ),
        )
        rows, leaf_indices = _route_to_leaves(
            candidates, tree, bundle["bins"], rows, nodes, 1
        )
    subtree_gains = tree.gains(n_features) - base_tree.gains(n_features)
    return np.flatnonzero(subtree_gains), subtree_gains[subtree_gains != 0]
