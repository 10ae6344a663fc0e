"""Tests for gradient boosting against a reference implementation and MLlib, and SHAP values against brute force."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from loanloom.models import blocks
from loanloom.models.base import Fit
from loanloom.models.boosting import Boosting
from loanloom.models.forest import MLlibBoosting
from loanloom.models.trees import compute_expected_value, build_shap_explainer
from tests.support import make_examples_df, to_pandas, pairwise_auc

FULL_SAMPLE_BOOSTING = Boosting(
    n_trees=8, learning_rate=0.3, max_depth=3, row_share=1.0
)


def make_synthetic_examples(n, seed):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=(n, 3)), rng.random(n) < 0.1, np.ones(n)])
    log_odds = x[:, 0] + 2 * x[:, 0] * x[:, 1] + 2 * x[:, 3] - 1
    return x, (log_odds + rng.logistic(size=n) > 0).astype(int)


@pytest.fixture(scope="module")
def data():
    return make_synthetic_examples(1500, 5)


@pytest.fixture(scope="module")
def examples(spark, data):
    return make_examples_df(spark, *data)


def reference_tree_predictions(x, gradient, hessian, splits, depth):
    """Return each row's Newton step from a greedy tree built by exhaustive split search."""

    def node_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    right_masks = (
        [x[:, feature] > threshold for feature, threshold in splits] if depth else []
    )
    right_masks = [
        right
        for right in right_masks
        if min(hessian[right].sum(), hessian[~right].sum()) >= 1
    ]
    best_mask = max(
        right_masks,
        key=lambda right: node_score(right) + node_score(~right),
        default=None,
    )
    step = np.full(len(x), gradient.sum() / (hessian.sum() + 1))
    if best_mask is not None and node_score(best_mask) + node_score(
        ~best_mask
    ) > node_score(slice(None)):
        for mask in (best_mask, ~best_mask):
            step[mask] = reference_tree_predictions(
                x[mask], gradient[mask], hessian[mask], splits, depth - 1
            )
    return step


@pytest.mark.parametrize("bins", [Boosting.bins, 5])
def test_matches_reference_newton_boosting(examples, data, bins):
    x, y = data
    splits = [
        (f, np.sort(x[:, f])[(len(x) - 1) * i // bins])
        for f in range(x.shape[1])
        for i in range(bins)
    ]
    log_odds = np.full(len(y), math.log(y.mean() / (1 - y.mean())))
    for _ in range(FULL_SAMPLE_BOOSTING.n_trees):
        p = 1 / (1 + np.exp(-log_odds))
        log_odds += FULL_SAMPLE_BOOSTING.learning_rate * reference_tree_predictions(
            x, y - p, p * (1 - p), splits, FULL_SAMPLE_BOOSTING.max_depth
        )
    scored = to_pandas(
        replace(FULL_SAMPLE_BOOSTING, bins=bins).fit(examples).score(examples)
    ).sort_values("id")
    np.testing.assert_allclose(
        scored.default_probability, 1 / (1 + np.exp(-log_odds)), atol=1e-7
    )


def test_holdout_auc_is_comparable_to_mllib(spark, examples):
    x, y = make_synthetic_examples(3000, 6)
    boosting = Boosting(n_trees=40, learning_rate=0.1, max_depth=3)
    mllib_boosting = MLlibBoosting(n_trees=40, learning_rate=0.1, max_depth=3)
    aucs = []
    for estimator in (boosting, mllib_boosting):
        scored = to_pandas(estimator.fit(examples).score(make_examples_df(spark, x, y)))
        aucs.append(pairwise_auc(scored.default_probability, scored.label))
    assert aucs[0] > 0.8 and aucs[0] > max(aucs) - 0.01


def test_batched_fits_match_individual_fits(examples, data):
    sampled = replace(FULL_SAMPLE_BOOSTING, row_share=0.8, column_share=0.8)
    specs = [
        Fit(replace(sampled, n_trees=5)),
        Fit(sampled),
        Fit(replace(sampled, max_depth=2, seed=1), "fold <> 1"),
    ]
    for spec, batched_model in zip(specs, Boosting.fit_together(examples, specs)):
        (single_model,) = Boosting.fit_together(examples, [spec])
        np.testing.assert_allclose(
            batched_model.predictor()(data[0]),
            single_model.predictor()(data[0]),
            rtol=1e-12,
        )


def test_folds_and_hyperparameters_share_data_passes(examples, monkeypatch):
    passes = []
    original_total = blocks.CachedBlocks.total
    monkeypatch.setattr(
        blocks.CachedBlocks,
        "total",
        lambda self, fn: passes.append(self) or original_total(self, fn),
    )
    estimators = [
        replace(FULL_SAMPLE_BOOSTING, n_trees=n_trees, max_depth=depth)
        for n_trees in (2, 4)
        for depth in (2, 3)
    ]
    Boosting.fit_together(
        examples,
        [
            Fit(estimator, f"fold <> {fold}")
            for estimator in estimators
            for fold in range(3)
        ],
    )
    assert len(passes) == 1 + 4 * 3 and len(set(passes)) == 1


def test_each_tree_subsamples_rows_and_features(examples, data):
    trees = (
        replace(
            FULL_SAMPLE_BOOSTING, learning_rate=1e-6, row_share=0.5, column_share=0.4
        )
        .fit(examples)
        .trees
    )
    rate = data[1].mean()
    assert trees.cover.sum(axis=1) / (rate * (1 - rate)) / len(
        data[1]
    ) == pytest.approx([0.5] * 8, abs=0.05)
    split_features = [
        set(feature[threshold < 1e300])
        for feature, threshold in zip(trees.feature, trees.threshold)
    ]
    assert max(map(len, split_features)) == 2 and len(set.union(*split_features)) > 2


def test_model_is_invariant_to_partitioning_and_cache_eviction(
    spark, examples, monkeypatch
):
    estimator = replace(FULL_SAMPLE_BOOSTING, n_trees=20, row_share=0.8)
    expected = estimator.fit(examples)
    original_total = blocks.CachedBlocks.total

    def total_after_cache_eviction(self, aggregate_fn):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            spark.sparkContext._jsc.sc().env().blockManager().removeRdd(rdd.id())
        return original_total(self, aggregate_fn)

    monkeypatch.setattr(blocks.CachedBlocks, "total", total_after_cache_eviction)
    monkeypatch.setattr("loanloom.models.boosting.PASSES_PER_UPDATE", 7)
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(blocks, "SUMS_PER_REDUCER", 3)
    actual = estimator.fit(examples.repartition(7, "fold"))
    for left, right in zip(expected.trees, actual.trees):
        np.testing.assert_array_equal(left, right)


def test_all_negative_labels_give_constant_low_probability(spark, data):
    x = data[0][:50]
    probabilities = (
        replace(FULL_SAMPLE_BOOSTING, n_trees=2)
        .fit(make_examples_df(spark, x, np.zeros(50, int)))
        .predictor()(x)
    )
    assert np.ptp(probabilities) == 0 and probabilities[0] < 0.02


def expected_output(trees, row, known_features):
    """Return the ensemble's expected output given the known features, weighting other splits' branches by cover."""

    def traverse(feature, threshold, value, cover, node):
        if len(value) == 1:
            return value[0]
        half = len(value) // 2
        halves = slice(half), slice(half, None)
        left, right = (
            traverse(feature, threshold, value[part], cover[part], 2 * node + 1 + i)
            for i, part in enumerate(halves)
        )
        if feature[node] in known_features:
            return right if row[feature[node]] > threshold[node] else left
        return (left * cover[:half].sum() + right * cover[half:].sum()) / (
            cover.sum() or 1
        )

    return sum(traverse(*tree, 0) for tree in zip(*trees))


def test_shap_values_match_brute_force(examples, data):
    trees = replace(FULL_SAMPLE_BOOSTING, n_trees=3, max_depth=5).fit(examples).trees
    n = data[0].shape[1]
    rows = data[0][:6]
    expected = np.zeros((len(rows), n))
    for (index, feature), _ in np.ndenumerate(expected):
        for size in range(n):
            for subset in combinations(set(range(n)) - {feature}, size):
                after, before = (
                    expected_output(trees, rows[index], known)
                    for known in ({*subset, feature}, subset)
                )
                expected[index, feature] += (
                    (after - before) / n / math.comb(n - 1, size)
                )
    np.testing.assert_allclose(
        build_shap_explainer(trees, n)(rows), expected, atol=1e-12
    )
    assert compute_expected_value(trees) == pytest.approx(
        expected_output(trees, rows[0], ())
    )
