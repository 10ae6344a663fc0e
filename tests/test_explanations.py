"""Tests for permutation importance, feature attributions and scorecards."""

import logging
import math

import numpy as np
import pytest
from loanloom.models import scorecard
from loanloom.models.bundle import ModelBundle
from loanloom.plans import scoring, training
from loanloom.plans.common import ROLES, read_loans
from loanloom.sources.storage import read_published
from tests.support import (
    SYNTHETIC_ROLES,
    to_pandas,
    make_synthetic_loans,
    solve_logistic,
    table,
)


def probability(a, b, kind):
    return 1 / (1 + np.exp(1 - 1.5 * (a - 0.1) - 0.5 * b - ((kind == "x") - 0.3)))


def test_permutation_importance_covers_model_input_columns(spark, awkward_dir):
    importances = to_pandas(
        scoring.shuffled_feature_importance(spark, awkward_dir)
    ).set_index("feature")
    assert len(importances) == 12 and "num_missed_payments" not in importances.index
    assert importances.importance_mean["product_type"] == 0


def test_tree_attributions_sum_to_model_log_odds(spark, small_dir, tmp_path):
    values = to_pandas(
        training.tree_model_attributions(spark, small_dir, str(tmp_path))
    )
    model = ModelBundle.load(spark, f"{tmp_path}/model")
    scored = to_pandas(model.transform(read_loans(spark, small_dir, "test")))
    p = scored.set_index("loan_id").default_probability.sort_index()
    by_loan = values.groupby("loan_id")
    assert len(values) == len(p) * len(model.features)
    np.testing.assert_allclose(
        by_loan.shap_value.sum() + by_loan.base_value.first(),
        np.log(p / (1 - p)),
        atol=1e-9,
    )
    np.testing.assert_allclose(by_loan.default_probability.first(), p)
    by_rank = (
        values.assign(size=values.shap_value.abs())
        .groupby("feature_rank")[["size", "mean_abs_shap"]]
        .mean()
    )
    assert by_rank["size"].is_monotonic_decreasing
    np.testing.assert_allclose(by_rank["size"], by_rank.mean_abs_shap)


def test_occlusion_attributions_match_logistic_regression_terms(
    spark, small_dir, tmp_path
):
    values = to_pandas(training.occlusion_attributions(spark, small_dir, str(tmp_path)))
    model = ModelBundle.load(spark, f"{tmp_path}/model")
    weights = values.feature.map(
        dict(zip(model.features, model.classifier.coefficients))
    )
    expected = weights * (values.feature_value - values.feature.map(model.feature_list))
    unsaturated = values.default_probability.between(1e-6, 1 - 1e-6)
    assert len(values) == read_loans(spark, small_dir, "test").count() * len(
        model.features
    )
    assert unsaturated.mean() > 0.95 and np.isfinite(values.contribution).all()
    np.testing.assert_allclose(
        values.contribution[unsaturated], expected[unsaturated], atol=1e-6
    )


def bin_membership_mask(bin_row, loans):
    values = loans[bin_row.feature]
    if bin_row.kind == "range":
        return (
            values.notna()
            & ~(values < bin_row.lower_bound)
            & ~(values >= bin_row.upper_bound)
        )
    return values.isna() if bin_row.kind == "missing" else values == bin_row.category


def test_scorecard_matches_reference_bins_coefficients_and_scores(
    spark, folder, tmp_path
):
    train_df = ROLES.labelled(read_loans(spark, folder, "train"))
    loans = (
        to_pandas(train_df).sort_values("loan_id").replace([np.inf, -np.inf], np.nan)
    )
    card = to_pandas(training.build_scorecard(spark, folder, str(tmp_path)))
    (base,), labels, factor = (
        card[card.kind == "base"].itertuples(),
        loans.default_flag.to_numpy(),
        20 / math.log(2),
    )
    assert base.points == round(
        600 + factor * math.log(1 / 60) - factor * base.coefficient
    )

    woe_columns = []
    coefficients = [base.coefficient]
    points = base.points
    for _, bins in card[card.kind != "base"].groupby("feature"):
        masks = np.column_stack(
            [bin_membership_mask(row, loans) for row in bins.itertuples()]
        )
        assert (
            (masks.sum(axis=1) == 1).all()
            and masks.any(axis=0).all()
            and (bins.kind == "range").sum() <= 10
        )
        assert bins.bin_number.tolist() == list(range(1, len(bins) + 1))
        assert bins.n_bad.tolist() == (labels @ masks).tolist()
        assert bins.n_good.tolist() == ((1 - labels) @ masks).tolist()
        bad_share, good_share = (
            (counts / counts.sum()).replace(0, 0.001)
            for counts in (bins.n_bad, bins.n_good)
        )
        np.testing.assert_allclose(bins.woe, np.log(bad_share / good_share), atol=1e-12)
        assert (bins.points == np.rint(-factor * bins.coefficient * bins.woe)).all()
        woe_columns.append(masks @ bins.woe)
        coefficients.append(bins.coefficient.iloc[0])
        points += masks @ bins.points
    np.testing.assert_allclose(
        coefficients,
        solve_logistic(np.column_stack(woe_columns), labels, 0.1, True),
        atol=1e-8,
    )

    scored = to_pandas(
        scorecard.apply_scorecard(
            train_df, read_published(spark, f"{tmp_path}/scorecard_points")
        )
    )
    assert (
        scored.sort_values("loan_id").score.tolist() == points.tolist()
        and not scored.n_unmatched.any()
    )


def test_near_constant_feature_gets_two_bins(spark):
    loans = make_synthetic_loans(spark, 100).selectExpr(
        "* EXCEPT (a)", "if(a > 1.8, a, 0D) AS a"
    )
    assert (
        scorecard.build_scorecard(loans, SYNTHETIC_ROLES).where("feature = 'a'").count()
        == 2
    )
