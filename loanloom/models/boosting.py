"""Gradient-boosted trees, trained on histograms that Spark aggregates across partitions.

Each split depends on the gradients left by all previous trees, so training takes one pass per level per tree.
MLlib's ``GBTClassifier`` repeats those passes per fold and parameter set: about 45,000 for the standard search.
Here the binned examples are cached once and all folds and parameter sets share each pass, reducing that to 1,500.
Only the smaller of two sibling nodes is aggregated; the other is derived by histogram subtraction from their parent.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import count
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loanloom.models.base import (
    Classifier,
    Fit,
    Learner,
    Predictor,
    Rescorer,
    score_with_predictor,
    sigmoid,
)
from loanloom.models.blocks import Block, CachedBlocks, PickledFunction
from loanloom.models.borders import feature_quantiles
from loanloom.models.trees import Trees, sum_perturbed_leaf_values, sum_leaf_values
from loanloom.operators.ordering import needs_bucketing
from loanloom.operators.quantiles import (
    evenly_spaced_levels,
    order_statistics,
    quantile_rank_sql,
)

# Bin and leaf indices are stored as uint8. The ``mllib_boosting`` model type supports more of both.
MAX_BINS, MAX_DEPTH = 255, 8

LEAF_L2_PENALTY = 1.0
MIN_LEAF_HESSIAN = 1.0
PASSES_PER_UPDATE = 20

# Maximum number of bin combinations in a group of features that share a joint histogram.
MAX_JOINT_CELLS = 1_100

# Aggregate rows in chunks so that their indices and derivatives stay in the CPU cache.
ROWS_PER_CHUNK = 16_384

# Derivatives are quantized to single-precision fixed point, so their sums do not depend on how rows are partitioned.
QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class BoostedClassifier(Classifier):
    """Predicts log-odds as a prior plus the sum of the trees' leaf values."""

    prior: float
    trees: Trees

    def score(self, df: DataFrame, column: str = "default_probability") -> DataFrame:
        return score_with_predictor(self.predictor(), df, column)

    def predictor(self) -> Predictor:
        prior, trees = self.prior, self.trees
        return lambda features: sigmoid(
            prior
            + sum_leaf_values(
                features.T.copy(), trees.feature, trees.threshold, trees.value
            )
        )

    def rescorer(self) -> Rescorer:
        prior, trees = self.prior, self.trees
        return lambda features, perturbations: [
            sigmoid(prior + total)
            for total in sum_perturbed_leaf_values(
                features.T.copy(), trees, perturbations
            )
        ]

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {
            "prior": self.prior,
            "trees": {
                name: array.tolist() for name, array in self.trees._asdict().items()
            },
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: dict[str, Any]
    ) -> BoostedClassifier:
        return cls(
            saved["prior"],
            Trees(**{name: np.array(rows) for name, rows in saved["trees"].items()}),
        )


@dataclass(frozen=True)
class Boosting(Learner):
    """Log-loss boosting with Newton steps. Rows and features are randomly subsampled for each tree.

    Candidate split thresholds are the edges of each feature's ``bins`` quantile bins.
    """

    SETTINGS_AT_ONCE = 8
    SHARES_PASSES = True

    n_trees: int = 200
    learning_rate: float = 0.05
    max_depth: int = 4
    row_share: float = 0.8
    column_share: float = 1.0
    seed: int = 42
    bins: int = 32

    def __post_init__(self) -> None:
        if (
            self.n_trees < 1
            or not 1 <= self.max_depth <= MAX_DEPTH
            or not 2 <= self.bins <= MAX_BINS
        ):
            raise ValueError(
                f"boosting needs at least one tree, a depth up to {MAX_DEPTH} and 2 to {MAX_BINS} bins"
            )
        if not all(
            0 < rate <= 1
            for rate in (self.learning_rate, self.row_share, self.column_share)
        ):
            raise ValueError(
                "learning_rate, row_share and column_share must lie within (0, 1]"
            )

    @classmethod
    def fit_together(
        cls, examples: DataFrame, fits: Sequence[Fit]
    ) -> list[BoostedClassifier]:
        fitted = {}
        for bins in {fit.learner.bins for fit in fits}:
            fitted |= _grow(
                examples,
                candidate_cuts(examples, bins),
                [fit for fit in fits if fit.learner.bins == bins],
            )
        return [fitted[fit] for fit in fits]


def candidate_cuts(examples: DataFrame, bins: int) -> list[np.ndarray]:
    """Return each feature's candidate split thresholds: its distinct exact quantiles below the maximum."""
    values_df = examples.selectExpr("posexplode(features) AS (feature, value)")
    if needs_bucketing(values_df):
        quantiles = feature_quantiles(examples, bins).tolist()
    else:
        ranks = [quantile_rank_sql(level) for level in evenly_spaced_levels(bins)]
        quantiles = [
            row.picks
            for row in sorted(
                order_statistics(values_df, ["feature"], "value", ranks).collect()
            )
        ]
    if not quantiles:
        raise ValueError("there are no examples to learn from")
    return [
        np.unique([edges[0], *(x for x in edges if x < edges[-1])])
        for edges in quantiles
    ]


def _grow(
    examples: DataFrame, cuts: list[np.ndarray], fits: Sequence[Fit]
) -> dict[Fit, BoostedClassifier]:
    # Learners that differ only in n_trees produce prefixes of the same model, so they share a grower.
    fits_by_config = defaultdict(list)
    subsets = list(dict.fromkeys(fit.rows for fit in fits))
    for fit in fits:
        fits_by_config[replace(fit.learner, n_trees=1)].append(fit)

    groups = _feature_groups(cuts)
    encode = partial(_to_bins, cuts, groups, len(fits_by_config))
    aggregate = PickledFunction(
        partial(_compute_histograms, groups, sum(map(len, cuts)) + 1)
    )
    with CachedBlocks(
        examples,
        ["row_key", "tinyint(label) AS label", "features"],
        subsets,
        encode,
        merged=True,
    ) as blocks:
        class_sizes, growers = blocks.class_sizes(), {}
        for config, specs in fits_by_config.items():
            largest = replace(config, n_trees=max(fit.learner.n_trees for fit in specs))
            growers[config] = _TreeGrower(
                largest,
                cuts,
                sorted({subsets.index(fit.rows) for fit in specs}),
                class_sizes,
            )
        for step in count(1):
            active_growers = {
                index: grower
                for index, grower in enumerate(growers.values())
                if not grower.is_done
            }
            if not active_growers:
                break
            requests = {
                index: grower.request() for index, grower in active_growers.items()
            }
            sums = blocks.total(
                partial(
                    aggregate,
                    {index: tuple(request) for index, request in requests.items()},
                )
            )
            end_offsets = np.cumsum(
                [request.n_histograms for request in requests.values()]
            )
            for grower, histograms in zip(
                active_growers.values(), np.split(sums, end_offsets[:-1], axis=1)
            ):
                grower.advance(histograms)
            if step % PASSES_PER_UPDATE == 0:
                blocks.update(
                    partial(
                        _update_outputs,
                        groups,
                        [grower.hand_over() for grower in growers.values()],
                    )
                )
    return {
        Fit(learner, rows): growers[replace(learner, n_trees=1)].classifier(
            subsets.index(rows), learner.n_trees
        )
        for learner, rows in fits
    }


class _HistogramRequest(NamedTuple):
    """The state a pass needs to compute the histograms for one grower's next tree level."""

    subsets: list[int]
    priors: np.ndarray
    new_splits: np.ndarray
    new_values: np.ndarray
    splits: np.ndarray
    salt: np.uint64
    row_share: float
    wanted: np.ndarray

    @property
    def n_histograms(self) -> int:
        return np.count_nonzero(self.wanted)


class _TreeGrower:
    """Selects splits from aggregated histograms, for one model per subset. Arrays are indexed by (model, tree, node)."""

    def __init__(
        self,
        learner: Boosting,
        cuts: list[np.ndarray],
        subsets: list[int],
        sizes: np.ndarray,
    ) -> None:
        self.learner = learner
        self.subsets = subsets
        class_sizes = sizes[subsets]
        self.priors = np.log(
            np.maximum(class_sizes[:, 1], 0.5) / np.maximum(class_sizes[:, 0], 0.5)
        )

        # All candidate splits in feature order, followed by a "no split" sentinel.
        sizes = [len(thresholds) for thresholds in cuts]
        self.cut_feature = np.append(np.repeat(np.arange(len(cuts)), sizes), 0)
        self.cut_value = np.concatenate([*cuts, [np.finfo(float).max]])
        self.last_of_feature = np.append(np.repeat(np.cumsum(sizes) - 1, sizes), -1)

        self.split = np.full(
            (len(class_sizes), learner.n_trees, 2**learner.max_depth - 1), -1
        )
        self.value, self.cover = np.zeros(
            (2, len(class_sizes), learner.n_trees, 2**learner.max_depth)
        )

        # Each tree gets an odd multiplier to hash row keys for row sampling, and a mask of sampled features.
        row_rng, column_rng = np.random.default_rng(learner.seed).spawn(2)
        self.salts = row_rng.integers(
            2**64, size=learner.n_trees, dtype=np.uint64
        ) | np.uint64(1)
        permutations = column_rng.random((learner.n_trees, len(cuts))).argsort(axis=1)
        self.columns = permutations < max(1, round(learner.column_share * len(cuts)))

        self.n_handed_over = 0
        self._begin(0)

    def _begin(self, tree: int) -> None:
        self.tree, self.level, self.parents = tree, 0, None
        self.wanted = np.ones((len(self.priors), 1), bool)

    @property
    def is_done(self) -> bool:
        return self.tree == self.learner.n_trees

    def _new_trees(self) -> tuple[np.ndarray, np.ndarray]:
        pending = slice(self.n_handed_over, self.tree)
        return self.split[:, pending], self.value[:, pending]

    def hand_over(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Return the finished trees not yet in the cached outputs and mark them applied; None once training is done."""
        trees, self.n_handed_over = self._new_trees(), self.tree
        return None if self.is_done else trees

    def request(self) -> _HistogramRequest:
        splits = self.split[:, self.tree, : 2**self.level - 1]
        salt = self.salts[self.tree]
        row_share = self.learner.row_share
        return _HistogramRequest(
            self.subsets,
            self.priors,
            *self._new_trees(),
            splits,
            salt,
            row_share,
            self.wanted,
        )

    def advance(self, histogram: np.ndarray) -> None:
        """Select the best split for each node of the level. The histogram axes are (derivative, requested node, cut)."""
        if self.level:
            smaller_siblings = histogram
            histogram = np.repeat(histogram, 2, axis=1)
            histogram[:, ~self.wanted.ravel()] = self.parents - smaller_siblings
        cumulative = histogram.cumsum(axis=2)
        right = cumulative.take(self.last_of_feature, axis=2) - cumulative + histogram
        right[:, :, -1] = 0
        left = histogram[:, :, -1:] - right
        scores = sum(
            gradient**2 / (hessian + LEAF_L2_PENALTY)
            for gradient, hessian in (left, right)
        )
        meets_min_hessian = np.minimum(left[1], right[1]) >= MIN_LEAF_HESSIAN
        is_valid = (
            self.columns[self.tree, self.cut_feature]
            & meets_min_hessian
            & (scores > scores[:, -1:])
        )
        best = np.where(is_valid.any(axis=1), (scores * is_valid).argmax(axis=1), -1)
        self.split[:, self.tree, 2**self.level - 1 : 2 ** (self.level + 1) - 1] = (
            best.reshape(len(self.priors), -1)
        )

        children = np.stack(
            [side[:, np.arange(len(best)), best] for side in (left, right)], axis=2
        )
        if self.level + 1 < self.learner.max_depth:
            self.wanted = (children[1].argmin(axis=1, keepdims=True) == [0, 1]).reshape(
                len(self.priors), -1
            )
            self.level, self.parents = self.level + 1, histogram
            return
        gradient, hessian = children.reshape(2, len(self.priors), -1)
        self.value[:, self.tree] = (
            self.learner.learning_rate * gradient / (hessian + LEAF_L2_PENALTY)
        )
        self.cover[:, self.tree] = hessian
        self._begin(self.tree + 1)

    def classifier(self, subset: int, n_trees: int) -> BoostedClassifier:
        model = self.subsets.index(subset)
        split, value, cover = (
            array[model, :n_trees] for array in (self.split, self.value, self.cover)
        )
        trees = Trees(self.cut_feature[split], self.cut_value[split], value, cover)
        return BoostedClassifier(float(self.priors[model]), trees)


def _feature_groups(cuts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """Group features for joint aggregation. Each entry is (feature index, bin count, histogram offset)."""
    offsets = np.cumsum([0, *map(len, cuts)]).tolist()
    groups = [[]]
    for feature in sorted(range(len(cuts)), key=lambda feature: len(cuts[feature])):
        size = len(cuts[feature]) + 1
        if size * math.prod(n_bins for _, n_bins, _ in groups[-1]) > MAX_JOINT_CELLS:
            groups.append([])
        groups[-1].append((feature, size, offsets[feature]))
    return groups


def _to_bins(
    cuts: list[np.ndarray], groups: list[list[tuple]], n_growers: int, block: Block
) -> Block:
    """Replace the features with binned ``cells`` and initialize all ``outputs`` to 0.

    A value's bin is the number of cuts below it. ``cells`` holds each row's joint bin index per feature group, so ten
    dummies cost two bytes and one addition per row. Every pass reads the whole block, so per-feature bins are dropped.
    """
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(cuts, block.pop("features").T)],
        np.uint8,
    )
    cells = np.zeros((len(groups), bins.shape[1]), np.uint16)
    for cell, group in zip(cells, groups):
        for feature, n_bins, _ in group:
            cell[:] = cell * n_bins + bins[feature]
    subset_masks = block["picks"].T.copy().T
    return block | {"cells": cells, "picks": subset_masks, "outputs": [0.0] * n_growers}


class _SplitBitmaps:
    """Bitmaps of the branch each row in a block takes at the given cuts. Trees using the same cut share its bitmap."""

    def __init__(
        self, groups: list[list[tuple]], cells: np.ndarray, splits: Iterable[np.ndarray]
    ) -> None:
        self.cuts = np.unique(np.concatenate([[-1], *map(np.ravel, splits)]))
        self.n_rows = cells.shape[1]
        self.bits, cuts = (
            np.zeros((len(self.cuts), math.ceil(self.n_rows / 8)), np.uint8),
            self.cuts.tolist(),
        )
        for group, cell in zip(groups, cells):
            stride = math.prod(n_bins for _, n_bins, _ in group)
            for _, n_bins, offset in group:
                span, stride = stride, stride // n_bins
                if indices := range(
                    bisect_left(cuts, offset), bisect_left(cuts, offset + n_bins - 1)
                ):
                    remainder = cell - cell // span * span
                    for index in indices:
                        self.bits[index] = np.packbits(
                            remainder >= (cuts[index] - offset + 1) * stride
                        )

    def turns(self, splits: np.ndarray) -> list[np.ndarray]:
        """Return per-level bitmaps of the rows that branch right. ``splits`` holds cuts indexed by (tree, node)."""
        indices = self.cuts.searchsorted(splits.T)
        paths = []
        for level in range(len(indices).bit_length()):
            paths.append(
                _select_path_bits(
                    paths,
                    self.bits.take(
                        indices[2**level - 1 : 2 ** (level + 1) - 1], axis=0
                    ),
                )
            )
        return paths

    def nodes(self, paths: Sequence[np.ndarray], tree: int) -> np.ndarray:
        """Return the within-level index of the node that each row's decision path reaches in one tree."""
        nodes = np.zeros(self.n_rows, np.uint8)
        for goes_right in paths:
            nodes += nodes
            nodes += np.unpackbits(goes_right[tree], count=self.n_rows)
        return nodes

    def leaves(self, splits: np.ndarray) -> list[np.ndarray]:
        """Return each row's leaf index in each tree."""
        paths = self.turns(splits) if len(splits) else []
        return [self.nodes(paths, tree) for tree in range(len(splits))]


def _select_path_bits(paths: Sequence[np.ndarray], bits: np.ndarray) -> np.ndarray:
    """Select the bit of the node that each row's decision path reaches. ``bits`` is indexed by (node, tree, row)."""
    for goes_right in paths:
        left = bits[: len(bits) // 2]
        right = bits[len(bits) // 2 :]
        bits = left ^ ((left ^ right) & goes_right)
    return bits[0]


def _update_outputs(
    groups: list[list[tuple]], new_trees: Sequence[tuple | None], block: Block
) -> Block:
    bitmaps = _SplitBitmaps(
        groups, block["cells"], (splits for splits, _ in filter(None, new_trees))
    )

    def add_trees(
        outputs: np.ndarray, splits: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        outputs = np.broadcast_to(outputs, (len(splits), bitmaps.n_rows)).copy()
        for model, output in enumerate(outputs):
            for leaf_values, leaves in zip(
                values[model], bitmaps.leaves(splits[model])
            ):
                output += leaf_values.take(leaves)
        return outputs

    return block | {
        "outputs": [
            trees and add_trees(prev, *trees)
            for prev, trees in zip(block["outputs"], new_trees)
        ]
    }


def _compute_histograms(
    groups: list[list[tuple]],
    width: int,
    asked: dict[int, tuple],
    blocks: Iterable[Block],
) -> np.ndarray:
    """Sum gradients and Hessians for each requested node: one entry for the bin above each cut, then the node total.

    Both are accumulated in a single pass, as the real and imaginary parts of a complex number.
    """
    requests = {index: _HistogramRequest(*fields) for index, fields in asked.items()}
    sums = {
        index: np.zeros((request.n_histograms, width), complex)
        for index, request in requests.items()
    }
    splits = [
        array
        for request in requests.values()
        for array in (request.new_splits, request.splits)
    ]
    for block in blocks:
        bitmaps = _SplitBitmaps(groups, block["cells"], splits)
        for index, request in requests.items():
            model_batches = _iter_requested_rows(
                request, bitmaps, block, block["outputs"][index]
            )
            _accumulate_histograms(
                sums[index],
                groups,
                block["cells"],
                *map(np.concatenate, zip(*model_batches)),
            )
    stacked = np.vstack(list(sums.values()))
    return np.stack([stacked.real, stacked.imag])


def _iter_requested_rows(
    request: _HistogramRequest,
    bitmaps: _SplitBitmaps,
    block: Block,
    outputs: np.ndarray,
) -> Iterator[tuple]:
    """Yield (row indices, node indices, derivatives) for each model's sampled rows in the requested nodes."""
    is_sampled = (
        block["row_key"].view(np.uint64) * request.salt <= request.row_share * 2**64
    )
    outputs = np.broadcast_to(outputs, (len(request.subsets), bitmaps.n_rows))
    paths = bitmaps.turns(request.splits)
    requested_bits = _select_path_bits(
        paths, request.wanted.T[:, :, None] * np.uint8(255)
    ) & np.packbits(is_sampled)
    for model, subset in enumerate(request.subsets):
        is_requested = np.unpackbits(requested_bits[model], count=bitmaps.n_rows).view(
            bool
        )
        rows = np.flatnonzero(is_requested & block["picks"][:, subset])
        output = outputs[model].take(rows)
        for leaf_values, leaves in zip(
            request.new_values[model], bitmaps.leaves(request.new_splits[model])
        ):
            output += leaf_values.take(leaves.take(rows))
        p = sigmoid(request.priors[model] + output)
        derivatives = np.empty(len(rows), complex)
        derivatives.real, derivatives.imag = block["label"].take(rows) - p, p * (1 - p)
        components = derivatives.view(float)
        components *= 1 / QUANTIZATION_STEP
        np.rint(components, out=components)
        components *= QUANTIZATION_STEP
        # Exactly one node per sibling pair is requested, so it can be identified by its parent's index.
        parents = bitmaps.nodes(paths[:-1], model).take(rows)
        yield rows, parents + np.intp(model * 2 ** len(paths[:-1])), derivatives


def _accumulate_histograms(
    sums: np.ndarray,
    groups: list[list[tuple]],
    cells: np.ndarray,
    rows: np.ndarray,
    nodes: np.ndarray,
    by: np.ndarray,
) -> None:
    """Sum the derivatives ``by`` per node and joint bin, then add each feature's marginal histogram to ``sums``."""
    sizes = [math.prod(n_bins for _, n_bins, _ in group) for group in groups]
    starts = nodes * max(sizes)
    chunks = [slice(i, i + ROWS_PER_CHUNK) for i in range(0, len(rows), ROWS_PER_CHUNK)]
    for group, size, cell in zip(groups, sizes, cells):
        joint = np.zeros((len(sums), max(sizes)), complex)
        for chunk in chunks:
            np.add.at(joint.ravel(), starts[chunk] + cell.take(rows[chunk]), by[chunk])
        joint = joint[:, :size]
        for _, n_bins, offset in group:
            joint = joint.reshape(len(sums), n_bins, -1)
            sums[:, offset : offset + n_bins - 1] += joint[:, 1:].sum(axis=2)
            joint = joint.sum(axis=1)
    sums[:, -1] += joint[:, 0]
