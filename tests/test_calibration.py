"""Tests for calibration, risk tier cutpoints, approximate ROC curves and Kendall's tau against brute force."""

import logging
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from loanloom.models import calibration
from loanloom.operators import correlation, curves, thresholds
from loanloom.plans import evaluation, profiling
from loanloom.plans.common import BY_MODEL, read_loans, read_validation_scores
from loanloom.sources.storage import read_published
from tests.support import SYNTHETIC_ROLES, to_pandas, make_scores_df


@pytest.fixture
def by_model(spark, folder):
    return dict(
        list(to_pandas(read_validation_scores(spark, folder)).groupby("model_name"))
    )


def counts_by_score(scores):
    return scores.groupby("default_probability").default_flag.agg(["size", "sum"])


def pool_adjacent_violators(counts):
    stack = []
    for size, defaults in counts.itertuples(index=False):
        stack.append(np.array([size, defaults, 1]))
        while (
            len(stack) > 1 and stack[-2][1] * stack[-1][0] > stack[-1][1] * stack[-2][0]
        ):
            stack.append(stack.pop() + stack.pop())
    return [
        defaults / size for size, defaults, n_scores in stack for _ in range(n_scores)
    ]


@pytest.mark.parametrize("scores_per_task", [40, calibration.SCORES_PER_TASK])
def test_isotonic_fit_is_exact_regardless_of_partitioning(
    spark, folder, by_model, monkeypatch, scores_per_task
):
    monkeypatch.setattr(calibration, "SCORES_PER_TASK", scores_per_task)
    monkeypatch.setattr(calibration, "TASKS_PER_MERGE", 8)
    monkeypatch.setattr("loanloom.operators.ordering.UNSLICED_ROWS", scores_per_task)
    fitted = to_pandas(evaluation.calibrate_isotonic(spark, folder)).sort_values(
        "default_probability"
    )
    for name, rows in by_model.items():
        actual = fitted[fitted.model_name == name]
        counts = counts_by_score(rows)
        assert actual.n_loans.tolist() == counts["size"].tolist()
        assert actual.calibrated_probability.tolist() == pool_adjacent_violators(counts)


def test_isotonic_calibrator_maps_unseen_scores(spark):
    scores = make_scores_df(spark, m=([0.2, 0.3, 0.4, 0.8], [0, 1, 0, 1]))
    steps = calibration.fit_isotonic(
        calibration.count_by_score(scores, BY_MODEL), BY_MODEL
    )
    unseen_scores = make_scores_df(
        spark, m=([0, 0.25, 0.35, 0.6, 1, -1], [0] * 6), other=([0.5], [0])
    )
    calibrated = (
        calibration.apply_isotonic(unseen_scores, steps, BY_MODEL)
        .orderBy("model_name", "loan_id")
        .collect()
    )
    assert [row.calibrated_probability for row in calibrated] == pytest.approx(
        [0, 0.25, 0.5, 0.75, 1, None, None]
    )


def test_sigmoid_calibration_converges_to_optimum(spark, folder, by_model, tmp_path):
    fitted = to_pandas(evaluation.calibrate_sigmoid(spark, folder, str(tmp_path)))
    calibrator = to_pandas(
        read_published(spark, f"{tmp_path}/sigmoid_calibrator")
    ).set_index("model_name")
    for name, rows in by_model.items():
        joined = rows.merge(fitted)
        bad = joined.default_flag.sum()
        good = (1 - joined.default_flag).sum()
        p = joined.default_probability
        error = joined.calibrated_probability - np.where(
            joined.default_flag, (bad + 1) / (bad + 2), 1 / (good + 2)
        )
        assert len(joined) == len(rows) and (
            error.mean(),
            (error * p).mean(),
        ) == pytest.approx((0, 0), abs=1e-10)
        log_odds = calibrator.slope[name] * p + calibrator.intercept[name]
        np.testing.assert_allclose(
            joined.calibrated_probability, 1 / (1 + np.exp(-log_odds))
        )


def gini_cuts(counts, depth):
    cum_loans = counts["size"].cumsum().tolist()
    cum_defaults = counts["sum"].cumsum().tolist()
    if not depth or len(counts) < 2 or cum_defaults[-1] in (0, cum_loans[-1]):
        return []

    def impurity(i):
        children = (cum_loans[i], cum_defaults[i]), (
            cum_loans[-1] - cum_loans[i],
            cum_defaults[-1] - cum_defaults[i],
        )
        return sum(
            Fraction(defaults * (size - defaults), size) for size, defaults in children
        )

    split = min(range(len(counts) - 1), key=impurity) + 1
    cutpoint = (counts.index[split - 1] + counts.index[split]) / 2
    return [
        *gini_cuts(counts.iloc[:split], depth - 1),
        cutpoint,
        *gini_cuts(counts.iloc[split:], depth - 1),
    ]


def test_tier_cutpoints_match_exact_decision_tree(spark, folder, by_model):
    tiers = to_pandas(evaluation.risk_tier_cutpoints(spark, folder)).sort_values(
        "tier_number"
    )
    for name, rows in by_model.items():
        cutpoints = gini_cuts(counts_by_score(rows), 4)
        actual = tiers[tiers.model_name == name]
        assert list(zip(actual.lower_bound, actual.upper_bound)) == list(
            pairwise([0, *cutpoints, 1])
        )
        counts = rows.groupby(
            np.searchsorted(cutpoints, rows.default_probability)
        ).default_flag.agg(["size", "sum"])
        assert (
            actual[["n_loans", "n_defaults"]].values.tolist() == counts.values.tolist()
        )


def assert_close_to_the_exact_curve(curve, p, labels):
    bad = np.sort(p[labels == 1])
    good = np.sort(p[labels == 0])
    cutoffs = np.unique(p)
    tpr, fpr = (
        1 - np.searchsorted(scores, cutoffs) / len(scores) for scores in (bad, good)
    )
    assert (
        curve.fpr_percent.tolist() == list(range(101))
        and curve.tpr.is_monotonic_increasing
    )
    for f, estimate in zip(curve.fpr_percent / 100, curve.tpr):
        assert (
            tpr[fpr <= f - 0.001].max(initial=0) - 0.001
            <= estimate
            <= tpr[fpr <= f + 0.001].max(initial=0) + 0.001
        )
    auc = (
        (
            np.searchsorted(good, bad, "left") + np.searchsorted(good, bad, "right")
        ).mean()
        / 2
        / len(good)
    )
    assert curve.roc_auc.tolist() == pytest.approx([auc] * 101, abs=0.001)


def test_approximate_roc_on_validation_scores(spark, folder, by_model):
    roc_by_model = dict(
        list(
            to_pandas(evaluation.approx_roc_points(spark, folder))
            .sort_values("fpr_percent")
            .groupby("model_name")
        )
    )
    assert set(roc_by_model) == {
        name for name, rows in by_model.items() if rows.default_flag.nunique() == 2
    }
    for name, curve in roc_by_model.items():
        assert_close_to_the_exact_curve(
            curve, by_model[name].default_probability, by_model[name].default_flag
        )


def test_approximate_roc_when_input_exceeds_sketch_capacity(spark):
    scores = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0.2D, pow(rand(1), 3)) AS default_probability"
    )
    scores = scores.selectExpr(
        "*", "int(rand(2) < default_probability) AS default_flag", "'m' AS model_name"
    )
    rows = to_pandas(scores)
    curve = to_pandas(curves.approximate_roc_curve(scores, BY_MODEL)).sort_values(
        "fpr_percent"
    )
    assert_close_to_the_exact_curve(curve, rows.default_probability, rows.default_flag)


def tau_b(x, y):
    dx, dy = (np.sign(values[:, None] - values).astype(np.int8) for values in (x, y))
    scale = np.sqrt(float(np.count_nonzero(dx)) * np.count_nonzero(dy))
    return (dx * dy).sum() / scale if scale else None


def assert_kendall_is_close(result, loans):
    for a, b, n_loans, tau in result:
        valid = loans[np.isfinite(loans[a]) & np.isfinite(loans[b])]
        assert n_loans == len(valid) and tau == pytest.approx(
            tau_b(valid[a].to_numpy(), valid[b].to_numpy()), abs=0.003
        )


def test_kendall_on_loans_table(spark, folder):
    result = profiling.kendall_correlation(spark, folder).collect()
    assert len(result) == 10
    assert_kendall_is_close(result, to_pandas(read_loans(spark, folder)))


def test_kendall_with_skewed_and_mostly_null_columns(spark):
    loans = spark.range(4000).selectExpr(
        "double(id) AS a",
        "if(id < 3960, 0D, -id) AS b",
        "if(id BETWEEN 100 AND 110, sin(id), NULL) AS c",
    )
    assert_kendall_is_close(
        correlation.kendall_tau(loans, SYNTHETIC_ROLES).collect(), to_pandas(loans)
    )


def test_threshold_search_accepts_custom_metrics_and_thresholds(spark):
    scores = make_scores_df(spark, m=([0.1, 0.3, 0.3, 0.9], [0, 0, 1, 1]))
    metrics = {
        "youden": "tp / (tp + fn) - fp / (fp + tn)",
        "profit": thresholds.profit_metric(tn=2.5),
    }
    actual = (
        thresholds.search_thresholds(scores, BY_MODEL, metrics, [1, 0.3, 0.5, 0])
        .orderBy("threshold")
        .collect()
    )
    assert [(row.youden, row.best_youden) for row in actual] == [
        (0, False),
        (0.5, True),
        (0.5, False),
        (0, False),
    ]
    assert [(row.profit, row.best_profit) for row in actual] == [
        (0, False),
        (2.5, False),
        (5, True),
        (5, False),
    ]
