"""Vectorized batch prediction and SHAP values for shallow decision trees stored as arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

NODE_TESTS_PER_BATCH = 2**18


class Trees(NamedTuple):
    """Complete binary trees of equal depth, one per array row. Node i has children 2i + 1 and 2i + 2.

    A sample goes right when its ``feature`` exceeds ``threshold``; a node without a split sends all samples left.
    ``value`` and ``cover`` (the training weight) are stored per leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray


def find_leaves(
    columns: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Return the leaf index for each tree and row. ``columns`` has shape (n_features, n_rows).

    Evaluates every split and reduces the leaves pairwise, which is faster than traversing the tree for each row.
    """
    n_trees, n_internal_nodes = feature.shape
    leaves = np.empty((n_trees, columns.shape[1]), np.uint8)
    trees_per_batch = max(
        1, NODE_TESTS_PER_BATCH // (1 + n_internal_nodes * columns.shape[1])
    )
    for start in range(0, n_trees, trees_per_batch):
        batch = slice(start, start + trees_per_batch)
        goes_right = (columns[feature[batch]] > threshold[batch, :, None]).view(
            np.uint8
        )
        leaf = np.arange(n_internal_nodes + 1).astype(np.uint8)[None, :, None]
        while (width := leaf.shape[1] // 2) > 0:
            left, right = leaf[:, ::2], leaf[:, 1::2]
            leaf = left + goes_right[:, width - 1 : 2 * width - 1] * (right - left)
        leaves[batch] = leaf[:, 0]
    return leaves


def sum_leaf_values(
    columns: np.ndarray, feature: np.ndarray, threshold: np.ndarray, value: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values across all trees."""
    total = np.zeros(columns.shape[1])
    for leaf_values, leaves in zip(value, find_leaves(columns, feature, threshold)):
        total += leaf_values.take(leaves)
    return total


def sum_perturbed_leaf_values(
    columns: np.ndarray,
    trees: Trees,
    perturbations: Iterable[tuple[Sequence[int], np.ndarray]],
) -> Iterator[np.ndarray]:
    """Yield ``sum_leaf_values`` with shape (n_variants, n_rows) for each perturbation.

    A perturbation pairs feature indices with replacement values indexed by feature, variant and row. Only trees that
    split on a perturbed feature are re-evaluated, and only those splits are tested per variant.
    """
    baseline_outputs = list(
        map(np.take, trees.value, find_leaves(columns, trees.feature, trees.threshold))
    )
    for feature_indices, replacements in perturbations:
        perturbed_columns = dict(enumerate(columns)) | dict(
            zip(feature_indices, replacements)
        )
        affected_mask = (
            np.isin(trees.feature, feature_indices)
            & (trees.threshold < np.finfo(float).max)
        ).any(axis=1)
        total = np.zeros(replacements.shape[1:])
        for feature, threshold, value, is_affected, output in zip(
            *trees[:3], affected_mask, baseline_outputs
        ):
            if is_affected:
                leaf = [None] * len(feature) + list(
                    np.arange(len(value)).astype(np.uint8)
                )
                for node in reversed(range(len(feature))):
                    left, right = leaf[2 * node + 1 : 2 * node + 3]
                    leaf[node] = left + (
                        perturbed_columns[feature[node]] > threshold[node]
                    ).view(np.uint8) * (right - left)
                output = value.take(leaf[0])
            total += output
        yield total


def compute_expected_value(trees: Trees) -> float:
    """Return the SHAP base value: the sum of the trees' cover-weighted mean leaf values."""
    return float(
        sum(
            value @ _path_cover_fractions(cover).prod(axis=1)
            for value, cover in zip(trees.value, trees.cover)
        )
    )


def build_shap_explainer(
    trees: Trees, n_features: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes exact, path-dependent SHAP values for a batch of rows (Lundberg et al., 2020).

    A leaf's contribution to each feature depends only on which split conditions on its path a row satisfies, so it is
    precomputed for every such pattern (Yang, 2021). Rows with identical decisions throughout a tree are explained once.
    """
    depth = trees.feature.shape[1].bit_length()
    leaf = np.arange(2**depth)[:, None]
    level = np.arange(depth)
    path = 2**level - 1 + (leaf >> (depth - level))
    goes_right = (leaf >> (depth - 1 - level)) & 1
    tables = [
        _build_contribution_table(feature[path], value, cover)
        for feature, _, value, cover in zip(*trees)
    ]
    # The pattern index is linear in the row's decisions: start from all-left and flip one bit per right branch.
    all_left_indices = (1 - goes_right) @ 2**level + leaf[:, 0] * 2**depth
    bit_flips = np.zeros((2**depth - 1, 2**depth))
    bit_flips[path, leaf] = (2 * goes_right - 1) * 2**level

    def explain(x: np.ndarray) -> np.ndarray:
        columns = x.T.copy()
        shap_values = np.zeros((n_features, len(x)))
        for feature, threshold, table in zip(trees.feature, trees.threshold, tables):
            decisions, row_to_pattern = _deduplicate_decision_patterns(
                columns[feature] > threshold[:, None]
            )
            table_indices = all_left_indices + (decisions.T @ bit_flips).astype(np.intp)
            used_features, feature_inverse = np.unique(
                feature[path], return_inverse=True
            )
            path_contributions = table.take(table_indices, axis=0).reshape(
                len(table_indices), path.size
            )
            for feature_index, contributions in zip(
                used_features,
                (
                    path_contributions
                    @ np.eye(len(used_features))[feature_inverse.ravel()]
                ).T,
            ):
                shap_values[feature_index] += contributions.take(row_to_pattern)
        return shap_values.T

    return explain


def _deduplicate_decision_patterns(
    decisions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique columns of an (n_nodes, n_rows) decision matrix and each row's index into them.

    Deduplication is skipped for trees with more than 64 internal nodes, which have too many possible patterns.
    """
    if len(decisions) > 64:
        return decisions, np.arange(decisions.shape[1])
    bitmasks = np.zeros(decisions.shape[1], np.min_scalar_type(2 ** len(decisions) - 1))
    for decision in decisions:
        bitmasks += bitmasks + decision
    _, first_indices, row_to_pattern = np.unique(
        bitmasks, return_index=True, return_inverse=True
    )
    return decisions[:, first_indices], row_to_pattern


def _path_cover_fractions(cover: np.ndarray) -> np.ndarray:
    """Return, for each leaf and level, the fraction of the node's cover that follows the branch to that leaf."""
    widths = [len(cover) >> level for level in range(len(cover).bit_length())]
    node_cover = np.column_stack(
        [cover.reshape(-1, width).sum(axis=1).repeat(width) for width in widths]
    )
    return node_cover[:, 1:] / np.where(node_cover[:, :-1] > 0, node_cover[:, :-1], 1)


def _build_contribution_table(
    path_features: np.ndarray, value: np.ndarray, cover: np.ndarray
) -> np.ndarray:
    """Build a lookup table of SHAP contributions, with a row per (leaf, pattern) and a column per path level."""
    depth = path_features.shape[1]
    level = np.arange(depth)
    satisfies_split = (np.arange(2**depth)[:, None] >> level) & 1
    # A feature that repeats on a path is a single Shapley player, assigned to the level where it first appears.
    first_level = (path_features[:, :, None] == path_features[:, None, :]).argmax(
        axis=2
    )
    feature_mask = first_level[:, None, :] == level[:, None]
    weight_absent = np.where(
        feature_mask, _path_cover_fractions(cover)[:, None, :], 1
    ).prod(axis=2)[:, None, :]
    weight_present = np.where(
        feature_mask[:, None], satisfies_split[:, None, :], 1
    ).prod(axis=3)
    # A Shapley value is the expected marginal contribution when each other feature is present with probability p,
    # where p is uniform on [0, 1].
    integral = np.zeros(weight_present.shape)
    for point, weight in zip(*np.polynomial.legendre.leggauss((depth + 1) // 2)):
        factors = weight_absent + (point + 1) / 2 * (weight_present - weight_absent)
        integral += (
            weight
            / 2
            * np.where(np.eye(depth, dtype=bool), 1, factors[:, :, None, :]).prod(
                axis=3
            )
        )
    return (value[:, None, None] * (weight_present - weight_absent) * integral).reshape(
        -1, depth
    )
