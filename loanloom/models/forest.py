"""Random forests and MLlib-backed gradient-boosted trees."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from loanloom.models import bagging
from loanloom.models.bagging import BINS, SplitCandidates, Tree
from loanloom.models.base import (
    Classifier,
    Fit,
    Learner,
    Predictor,
    score_with_predictor,
)
from loanloom.models.boosting import candidate_cuts
from loanloom.models.mllib import MLlibEstimator

MAX_TREE_DEPTH = 30

# Batch sizes: trees grown in the same data passes, and trees whose rows are shuffled together.
TREES_AT_ONCE, DEALT_AT_ONCE = 400, 10


class MLlibSettings(Learner):
    """An MLlib estimator's hyperparameters as plain values that can be configured, tuned and serialized."""

    @classmethod
    def fit_together(cls, examples: DataFrame, fits: Sequence[Fit]) -> list[Classifier]:
        mllib_fits = [
            Fit(MLlibEstimator(learner.estimator()), row_filter)
            for learner, row_filter in fits
        ]
        return MLlibEstimator.fit_together(examples, mllib_fits)

    @abstractmethod
    def estimator(self) -> Estimator:
        """Build an MLlib estimator with these hyperparameters."""


class FittedTree(NamedTuple):
    """A decision tree stored as arrays indexed by node.

    A row goes to ``left + 1`` if its ``feature`` exceeds ``threshold``, and to ``left`` otherwise.
    A leaf points to itself, and its ``value`` is the default rate.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class ForestClassifier(Classifier):
    """A fitted forest that predicts the mean leaf default rate across its trees."""

    trees: list[FittedTree]
    depth: int
    shares: list[float]

    def score(self, df: DataFrame, column: str = "default_probability") -> DataFrame:
        return score_with_predictor(self.predictor(), df, column)

    def predictor(self) -> Predictor:
        trees, depth = self.trees, self.depth

        def predict(features: np.ndarray) -> np.ndarray:
            values = features.ravel()
            total = np.zeros(len(features))
            offsets = np.arange(len(features)) * features.shape[1]
            for tree in trees:
                feature = tree.feature.astype(np.intp)
                left = tree.left.astype(np.intp)
                nodes = np.zeros_like(offsets)
                for _ in range(depth):
                    nodes = left.take(nodes) + (
                        values.take(offsets + feature.take(nodes))
                        > tree.threshold.take(nodes)
                    )
                total += tree.value.take(nodes)
            return total / len(trees)

        return predict

    def importances(self) -> list[float]:
        """Return normalized impurity-based feature importances, weighting all trees equally."""
        return self.shares

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        trees = [
            {name: array.tolist() for name, array in tree._asdict().items()}
            for tree in self.trees
        ]
        return {"trees": trees, "depth": self.depth, "shares": self.shares}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: dict[str, Any]
    ) -> ForestClassifier:
        trees = [
            FittedTree(**{name: np.array(values) for name, values in tree.items()})
            for tree in saved["trees"]
        ]
        return cls(trees, saved["depth"], saved["shares"])


@dataclass(frozen=True)
class RandomForest(Learner):
    """Random forest learner whose predicted probability is the mean leaf default rate.

    Each tree is trained on a bootstrap sample. Each node picks the best Gini split among sqrt(n_features) features,
    using quantile bin edges as thresholds. Leaves hold at least half of ``min_split_rows``. Configurations that
    differ only in tree count and depth reuse the same trees.
    """

    SETTINGS_AT_ONCE = 36

    n_trees: int = 200
    max_depth: int = 10
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.n_trees < 1
            or self.min_leaf_rows < 1
            or not 0 <= self.max_depth <= MAX_TREE_DEPTH
        ):
            raise ValueError(
                f"a forest needs at least one tree, one row per leaf and a depth up to {MAX_TREE_DEPTH}"
            )

    @property
    def _leaf_rows(self) -> int:
        return max(self.min_leaf_rows, math.ceil(self.min_split_rows / 2))

    @classmethod
    def fit_together(
        cls, examples: DataFrame, fits: Sequence[Fit]
    ) -> list[ForestClassifier]:
        subsets = list(dict.fromkeys(fit.rows for fit in fits))
        cuts = _compute_split_candidates(examples)

        def get_tree_keys(
            learner: RandomForest, row_filter: str
        ) -> list[tuple[int, ...]]:
            return [
                (subsets.index(row_filter), learner._leaf_rows, learner.seed, i)
                for i in range(learner.n_trees)
            ]

        depths, fitted = defaultdict(set), {}
        for fit in fits:
            for key in get_tree_keys(*fit):
                depths[key].add(fit.learner.max_depth)
        with bagging.build_binned_blocks(examples, cuts, subsets) as blocks:
            class_counts = blocks.class_sizes()
            priors = class_counts[:, 1] / np.maximum(class_counts.sum(axis=1), 1)
            bin_edges = _pad_bin_edges(cuts)
            for batch in batched(depths, TREES_AT_ONCE):
                roots = [Tree.plant(*key, max(depths[key])) for key in batch]
                for key, tree in zip(
                    batch,
                    bagging.grow_trees(blocks, SplitCandidates.of(len(cuts)), roots),
                ):
                    fitted |= {
                        (key, depth): _truncate_tree(tree, depth, bin_edges, priors)
                        for depth in depths[key]
                    }

        def build_classifier(
            learner: RandomForest, row_filter: str
        ) -> ForestClassifier:
            trees, gains = zip(
                *(
                    fitted[key, learner.max_depth]
                    for key in get_tree_keys(learner, row_filter)
                )
            )
            return ForestClassifier(
                list(trees),
                learner.max_depth,
                _normalize_gains(sum(map(_normalize_gains, gains))).tolist(),
            )

        return [build_classifier(*fit) for fit in fits]

    def importances(
        self, examples: DataFrame, n_slots: Sequence[int] = ()
    ) -> list[float]:
        """Compute feature importances without collecting the full trees to the driver.

        The trailing features may be sparse, with their slot counts given by ``n_slots``. Each slot is treated as an
        indicator feature with its own importance.
        """
        cuts = _compute_split_candidates(examples)
        cuts = cuts[: len(cuts) - len(n_slots)]
        candidates = SplitCandidates.of(len(cuts), n_slots)
        total = 0
        with bagging.build_binned_blocks(examples, cuts, ["true"]) as blocks:
            bundle_size = bagging.target_bundle_size(blocks.class_sizes().sum())
            for tree_ids in batched(range(self.n_trees), TREES_AT_ONCE):
                roots = [
                    Tree.plant(0, self._leaf_rows, self.seed, tree_id, self.max_depth)
                    for tree_id in tree_ids
                ]
                for partial_trees in batched(
                    bagging.grow_trees(blocks, candidates, roots, bundle_size),
                    DEALT_AT_ONCE,
                ):
                    total += sum(
                        map(
                            _normalize_gains,
                            bagging.final_gains(blocks, candidates, partial_trees),
                        )
                    )
        return _normalize_gains(total).tolist()


def _compute_split_candidates(examples: DataFrame) -> list[np.ndarray]:
    # Each feature's minimum is also a cut point, which keeps rare dummies splittable but uses one bin.
    return candidate_cuts(examples, BINS - 1)


def _pad_bin_edges(cuts: Sequence[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.pad(
                edges, (0, BINS + 1 - len(edges)), constant_values=np.finfo(float).max
            )
            for edges in cuts
        ]
    )


def _truncate_tree(
    tree: Tree, depth: int, bin_edges: np.ndarray, priors: np.ndarray
) -> tuple[FittedTree, np.ndarray]:
    """Return the tree truncated to ``depth``, and its gains.

    A tree with an empty bootstrap sample predicts the default rate of its subset.
    """
    nodes = tree.nodes[tree.nodes["depth"] <= depth]
    leaves = np.flatnonzero(nodes["depth"] == depth)
    nodes["cut"][leaves], nodes["left"][leaves] = BINS, leaves
    value = np.where(
        nodes["n"] > 0, nodes["bad"] / np.maximum(nodes["n"], 1), priors[tree.subset]
    )
    fitted = FittedTree(
        nodes["feature"].copy(),
        bin_edges[nodes["feature"], nodes["cut"]],
        nodes["left"].copy(),
        value,
    )
    return fitted, tree._replace(nodes=nodes).gains(len(bin_edges))


def _normalize_gains(gains: np.ndarray) -> np.ndarray:
    return gains / (gains.sum() or 1)


@dataclass(frozen=True)
class MLlibBoosting(MLlibSettings):
    """Hyperparameters for MLlib's ``GBTClassifier``, which supports depths up to 30 and any number of bins."""

    n_trees: int = 200
    learning_rate: float = 0.05
    max_depth: int = 4
    row_share: float = 0.8
    seed: int = 42
    bins: int = 32

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.n_trees,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            subsamplingRate=self.row_share,
            maxBins=self.bins,
            seed=self.seed,
        )
