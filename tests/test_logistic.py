"""Tests that logistic regression converges to a zero-gradient point of its objective."""

import math

import numpy as np
import pandas as pd
import pytest

from loanloom.models.base import Fit
from loanloom.models.ensembles import ensemble_weights
from loanloom.models.logistic import Logistic
from loanloom.plans import evaluation, training
from loanloom.plans.common import ROLES, read_loans, read_validation_scores
from tests.support import make_examples_df, to_pandas, make_scores_df, solve_logistic


def test_fit_together_converges_to_each_models_optimum(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 4)) * [1, 1e4, 1e-3, 0]
    x[0, 0] = 300
    y = (x[:, 0] + x[:, 1] / 1e4 + rng.logistic(size=600) > 1).astype(int)
    specs = [
        Fit(Logistic(0.1, True, True)),
        Fit(Logistic(10.0), "fold <> 0"),
        Fit(Logistic(0.001, True), "fold <> 0"),
    ]
    for (learner, row_filter), model in zip(
        specs, Logistic.fit_together(make_examples_df(spark, x, y), specs)
    ):
        mask = np.arange(600) % 3 != (-1 if row_filter == "true" else 0)
        expected = solve_logistic(
            x[mask],
            y[mask],
            learner.c_value,
            learner.balanced,
            learner.penalize_intercept,
        )
        assert [model.intercept, *model.coefficients] == pytest.approx(
            expected.tolist(), rel=1e-7, abs=1e-12
        )


def test_label_smoothing_keeps_coefficients_finite_for_separable_classes(spark):
    x = np.array([[0.1], [0.2], [0.8], [0.9]])
    model = Logistic(math.inf, smooth_labels=True).fit(
        make_examples_df(spark, x, np.array([0, 0, 1, 1]))
    )
    assert (
        model.predictor()(x).mean() == pytest.approx(0.5)
        and 0 < model.coefficients[0] < 5
    )


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="no examples"):
        Logistic().fit(
            make_examples_df(spark, np.zeros((2, 1)), np.zeros(2, int)).limit(0)
        )


def test_logistic_query_matches_single_machine_fit(spark, folder):
    loans = (
        to_pandas(read_loans(spark, folder))
        .set_index("loan_id")
        .replace([np.inf, -np.inf], np.nan)
    )
    is_train, features = loans.dataset == "train", []
    for column in ROLES.numerical:
        imputed = loans[column].fillna(loans[column][is_train].median())
        low, high = imputed[is_train].quantile([0.01, 0.99])
        features.append(
            (imputed.clip(low, high) - low) / (high - low)
            if low < high
            else imputed.clip(low, high)
        )
    for column in ROLES.categorical:
        imputed = loans[column].map(
            lambda value: "Unknown" if pd.isna(value) else value
        )
        features += [imputed == level for level in sorted(set(imputed[is_train]))[1:]]
    x = pd.concat(features, axis=1).astype(float)
    fit_mask = is_train & loans.default_flag.isin([0, 1])
    beta = solve_logistic(
        x[fit_mask].to_numpy(),
        loans.default_flag[fit_mask].to_numpy(int),
        0.1,
        True,
        True,
    )

    scores = to_pandas(training.train_logistic_regression(spark, folder)).set_index(
        "loan_id"
    )
    assert sorted(scores.index) == sorted(loans.index[loans.dataset == "test"])
    expected = 1 / (1 + np.exp(-beta[0] - x.loc[scores.index].to_numpy() @ beta[1:]))
    np.testing.assert_allclose(scores.default_probability, expected, rtol=1e-9)


def test_ensemble_weights_use_only_loans_scored_by_all_models(spark, data_dir):
    scores = to_pandas(read_validation_scores(spark, data_dir))
    wide = scores.pivot(
        index="loan_id", columns="model_name", values="default_probability"
    ).dropna()
    beta = solve_logistic(
        wide.to_numpy(),
        scores.groupby("loan_id").default_flag.max()[wide.index].to_numpy(),
        1.0,
    )[1:]
    weights = (
        to_pandas(evaluation.ensemble_weights(spark, data_dir))
        .set_index("model_name")
        .loc[wide.columns]
    )
    assert (weights.n_loans == len(wide)).all()
    np.testing.assert_allclose(
        weights[["coefficient", "weight"]],
        np.column_stack([beta, beta / beta.sum()]),
        rtol=1e-8,
    )


def test_ensemble_weights_require_both_classes(spark):
    scores_df = make_scores_df(spark, a=([0.1, 0.2], [0, 0]), b=([0.3], [0]))
    assert sorted(ensemble_weights(scores_df).collect()) == [
        ("a", 1, None, None),
        ("b", 1, None, None),
    ]
    assert ensemble_weights(scores_df.limit(0)).collect() == []
