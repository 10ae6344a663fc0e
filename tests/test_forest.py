"""Tests for random forests against MLlib and exhaustive split search, and for data passes shared across fits."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from loanloom.models import bagging
from loanloom.models.base import Fit
from loanloom.models.blocks import CachedBlocks
from loanloom.models.forest import RandomForest
from loanloom.models.mllib import MLlibEstimator
from tests.support import make_examples_df, to_pandas, pairwise_auc
from tests.test_boosting import make_synthetic_examples

X, Y = make_synthetic_examples(1500, 5)


@pytest.fixture(scope="module")
def examples(spark):
    return make_examples_df(spark, X, Y)


def test_batched_fits_share_one_pass_per_level_and_match_individual_fit(
    examples, monkeypatch
):
    passes, original_by_key = [], CachedBlocks.by_key
    monkeypatch.setattr(
        CachedBlocks,
        "by_key",
        lambda *args: passes.append(len(args[1])) or original_by_key(*args),
    )
    specs = [
        Fit(RandomForest(*size), f"fold <> {fold}")
        for size in ((3, 2), (6, 4), (2, 3))
        for fold in range(3)
    ]
    batched_model, *_ = RandomForest.fit_together(examples, specs)
    assert len(passes) == 4 and passes[0] == 6 * 3
    (single_model,) = RandomForest.fit_together(
        examples.repartition(5, "fold"), specs[:1]
    )
    np.testing.assert_array_equal(
        batched_model.predictor()(X), single_model.predictor()(X)
    )


def test_holdout_auc_and_importances_are_comparable_to_mllib(spark, examples):
    holdout_df = make_examples_df(spark, *make_synthetic_examples(3000, 6))
    baseline = MLlibEstimator(
        RandomForestRegressor(
            numTrees=100, maxDepth=6, featureSubsetStrategy="sqrt", seed=42
        )
    )
    forest_model, mllib_model = (
        estimator.fit(examples) for estimator in (RandomForest(100, 6), baseline)
    )
    scored = [
        to_pandas(model.score(holdout_df)) for model in (forest_model, mllib_model)
    ]
    aucs = [pairwise_auc(scores.default_probability, scores.label) for scores in scored]
    assert aucs[0] > 0.8 and aucs[0] > aucs[1] - 0.01
    assert forest_model.importances() == pytest.approx(
        mllib_model.importances(), abs=0.03
    )


def test_each_node_uses_best_gini_split_among_sampled_features(examples):
    cuts = [np.linspace(-1, 1, 9)] * X.shape[1]
    candidates = bagging.SplitCandidates.of(X.shape[1])
    root = bagging.Tree.plant(0, 20, 42, 0, 4)
    with bagging.build_binned_blocks(examples, cuts, ["true"]) as blocks:
        (tree,), parts = (
            bagging.grow_trees(blocks, candidates, [root]),
            blocks._cached[-1].collect(),
        )
    weights = np.concatenate(
        [bagging._bootstrap_sample(candidates, root, part)[0] for part in parts]
    )
    bins, label = (
        np.hstack([part[name] for part in parts]).repeat(weights, axis=-1)
        for name in ("bins", "label")
    )
    assert (weights.mean(), weights.var()) == pytest.approx((1, 1), abs=0.15)

    def impurity(*masks):
        return sum(mask.sum() * label[mask].var() for mask in masks)

    node_masks = {0: np.ones(len(label), bool)}
    for node_id, (node, features) in enumerate(
        zip(tree.nodes, candidates.drawn(tree.nodes["draw"]).T)
    ):
        mask = node_masks[node_id]
        assert (node["n"], node["bad"]) == (mask.sum(), label[mask].sum()) and len(
            set(features)
        ) == 3
        splits = {
            (f, cut): (mask & (bins[f] <= cut), mask & (bins[f] > cut))
            for f in features
            for cut in range(9)
        }
        valid_splits = [
            masks
            for masks in splits.values()
            if min(map(np.sum, masks)) >= 20 and node["depth"] < 4
        ]
        chosen_split = splits.get((node["feature"], node["cut"]), [mask])
        assert impurity(*chosen_split) == pytest.approx(
            min(impurity(*masks) for masks in [[mask], *valid_splits])
        )
        node_masks.update(enumerate(chosen_split, start=node["left"]))
