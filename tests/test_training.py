"""Test preprocessing, hyperparameter search, ensembles and model persistence with round trips and holdout metrics."""

import logging
from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark import SparkContext

from loanloom.jobs.config import ModelSettings
from loanloom.jobs.training import fit_model
from loanloom.models import tuning
from loanloom.models.base import Fit
from loanloom.models.boosting import Boosting
from loanloom.models.bundle import ModelBundle
from loanloom.models.ensembles import Stacking
from loanloom.models.forest import RandomForest
from loanloom.models.inputs import build_training_examples
from loanloom.models.logistic import Logistic
from loanloom.models.preparation import Preparation
from loanloom.plans import training
from loanloom.plans.common import PREPARATION, ROLES, read_loans
from loanloom.sources.storage import read_published
from tests.support import (
    SYNTHETIC_ROLES,
    assert_same_rows,
    make_examples_df,
    to_pandas,
    make_synthetic_loans,
    pairwise_auc,
    run_concurrently,
    solve_logistic,
)

# Small models that train quickly, for integration tests.
FAST_SETTINGS = ModelSettings(
    folds=3,
    tune_boosting=False,
    gradient_boosting=Boosting(15, 0.2, 3),
    random_forest=RandomForest(15, 5),
    sampled_boosting=Boosting(15, 0.3, 2, column_share=0.8),
)
ENSEMBLE_SCORE_COLUMNS = ["p_logistic", "p_boosting", "p_forest", "p_sampled_boosting"]


@pytest.fixture(scope="module")
def standard(spark, data_dir, tmp_path_factory):
    """Run the slow queries with default settings; return a function from query to (result, output directory)."""
    output_dir = tmp_path_factory.mktemp("standard")
    queries = [
        training.train_voting_ensemble,
        training.train_default_model,
        training.full_workflow,
    ]
    queries += [
        training.random_search,
        training.train_stacking_ensemble,
        training.train_column_sampled_boosting,
    ]
    queries += [training.train_random_forest, training.grid_search]
    futures = run_concurrently(
        lambda query: to_pandas(
            query(spark, data_dir, f"{output_dir}/{query.__name__}")
        ),
        queries,
    )
    return lambda query: (futures[query].result(), f"{output_dir}/{query.__name__}")


def held_out_auc(scores, column="default_probability"):
    labelled = scores[scores.default_flag.notna()]
    assert scores[column].between(0, 1).all()
    return pairwise_auc(labelled[column], labelled.default_flag)


def test_search_reports_per_fold_auc_and_refits_first_best_trial(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 2)) * [0.1, 5]
    y = (20 * x[:, 0] + rng.logistic(size=300) > 1).astype(int)
    param_grid = tuning.build_param_grid(Logistic(), c_value=[0.001, 10.0, 10.0])
    trials, best, classifier = tuning.search(
        make_examples_df(spark, x, y), param_grid, folds=3
    )
    for trial in trials:
        for fold, auc in enumerate(trial.fold_scores):
            holdout = np.arange(300) % 3 == fold
            beta = solve_logistic(x[~holdout], y[~holdout], trial.learner.c_value)
            assert auc == pytest.approx(pairwise_auc(x[holdout] @ beta[1:], y[holdout]))
    assert best is trials[1]
    assert classifier.coefficients == pytest.approx(
        solve_logistic(x, y, 10.0)[1:].tolist()
    )


def test_param_grid_samples_are_distinct_and_deterministic():
    samples = tuning.sample_param_grid(RandomForest(), training.FOREST_SEARCH_SPACE)
    assert len(set(samples)) == 20 and samples == tuning.sample_param_grid(
        RandomForest(), training.FOREST_SEARCH_SPACE
    )


def test_search_supports_recall_metric(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 1))
    y = (x[:, 0] + rng.logistic(size=300) > 2).astype(int)
    param_grid = tuning.build_param_grid(Logistic(), balanced=[False, True])
    trials, best, _ = tuning.search(
        make_examples_df(spark, x, y), param_grid, folds=3, metric="recall"
    )
    holdout = np.arange(300) % 3 == 0
    beta = solve_logistic(x[~holdout], y[~holdout], 1.0, balanced=True)
    assert best is trials[1] and best.fold_scores[0] == np.mean(
        beta[0] + x[holdout & (y == 1)] @ beta[1:] >= 0
    )


def test_forest_is_independent_of_parallelism_and_jointly_fitted_models(
    spark, monkeypatch
):
    monkeypatch.setattr("loanloom.models.inputs.FEWEST_ROWS_PER_TASK", 100)
    loans = make_synthetic_loans(spark, 500)
    base_learner = RandomForest(5, 3)

    def fit_and_score(cores, *others):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        examples = build_training_examples(
            loans.repartition(cores),
            SYNTHETIC_ROLES,
            dict.fromkeys("abc", 0.0),
            500,
            3,
            42,
        )
        forest, *_ = RandomForest.fit_together(
            examples, [Fit(learner) for learner in (base_learner, *others)]
        )
        return sorted(
            forest.score(examples).select("row_key", "default_probability").collect()
        )

    assert fit_and_score(2) == fit_and_score(4, RandomForest(20, 6), RandomForest(2, 3))


def test_stacking_downweights_overfitted_member(spark):
    rng = np.random.default_rng(9)
    examples = make_examples_df(
        spark, rng.normal(size=(600, 4)), rng.integers(2, size=600)
    )
    ensemble = Stacking(
        {"memory": RandomForest(10, 20), "logistic": Logistic()}, folds=3
    ).fit(examples)
    in_sample = to_pandas(ensemble.score(examples))
    assert pairwise_auc(in_sample.p_memory, in_sample.label) > 0.95
    assert (
        solve_logistic(
            in_sample[["p_memory", "p_logistic"]].to_numpy(),
            in_sample.label.to_numpy(),
            1.0,
        )[1]
        > 5
    )
    assert abs(ensemble.combiner.coefficients[0]) < 1


def test_boosting_can_be_configured_with_max_depth():
    config = ModelSettings(gradient_boosting=Boosting(max_depth=8, bins=64))
    assert {(params.max_depth, params.bins) for params in config.learner.settings} == {
        (8, 64)
    }
    assert replace(config, type="mllib_boosting").learner == config.mllib_boosting


def test_default_param_grid_has_eight_combinations():
    grid = {
        (s.n_trees, s.learning_rate, s.max_depth, s.row_share)
        for s in ModelSettings().learner.settings
    }
    assert grid == {
        (trees, rate, depth, 0.8)
        for trees in (200, 300)
        for rate in (0.05, 0.025)
        for depth in (4, 5)
    }


@pytest.mark.parametrize(
    ("query", "size"), [(training.grid_search, 10), (training.random_search, 20)]
)
def test_search_flags_best_trial_and_saves_its_model(spark, standard, query, size):
    trials, output_dir = standard(query)
    assert (
        len(trials) == size
        and trials.is_best.tolist()
        == (trials.index == trials.mean_auc.idxmax()).tolist()
    )
    assert trials.mean_auc.tolist() == pytest.approx(
        trials.fold_aucs.map(np.mean).tolist()
    )
    assert (
        ModelBundle.load(spark, f"{output_dir}/model").details["cv_auc"]
        == trials.mean_auc.max()
        > 0.72
    )


def test_learning_curve_improves_with_training_size(spark, data_dir):
    curve = to_pandas(training.learning_curve(spark, data_dir))
    n = ROLES.labelled(read_loans(spark, data_dir, "train")).count()
    assert curve.n_train.tolist() == pytest.approx(
        (0.8 * n * curve.train_fraction).tolist(), abs=1
    )
    assert curve.cv_std.tolist() == pytest.approx(curve.cv_aucs.map(np.std).tolist())
    assert (
        curve.cv_mean.iloc[-1] > max(0.72, curve.cv_mean.iloc[0])
        and (curve.train_mean > curve.cv_mean).all()
    )


@pytest.mark.parametrize(
    "query", [training.train_random_forest, training.train_column_sampled_boosting]
)
def test_tree_models_meet_auc_threshold_and_are_calibrated(
    spark, data_dir, standard, query
):
    scores, _ = standard(query)
    assert (
        len(scores) == read_loans(spark, data_dir, "test").count()
        and held_out_auc(scores) > 0.72
    )
    default_rate = to_pandas(read_loans(spark, data_dir, "train")).default_flag.mean()
    assert scores.default_probability.mean() == pytest.approx(default_rate, abs=0.05)


def test_default_model_uses_grid_params_and_cv_auc_matches_holdout(standard):
    scores, _ = standard(training.train_default_model)
    ((n_trees, rate, depth, cv_auc),) = (
        scores.iloc[:, 3:].drop_duplicates().itertuples(index=False)
    )
    assert Boosting(n_trees, rate, depth) in ModelSettings().learner.settings
    assert 0.72 < held_out_auc(scores) < 0.95 and cv_auc == pytest.approx(
        held_out_auc(scores), abs=0.05
    )


def test_full_workflow_counts_reconcile(spark, data_dir, standard):
    (result,) = standard(training.full_workflow)[0].itertuples(index=False)
    labels = to_pandas(read_loans(spark, data_dir)).groupby("dataset").default_flag
    assert result[:3] == (
        labels.count()["train"],
        labels.count()["test"],
        labels.sum()["test"],
    )
    assert result.tp + result.fp + result.tn + result.fn == result.n_test
    assert 0.72 < result.roc_auc < 0.95 and result.avg_precision > labels.mean()["test"]


def test_voting_averages_four_distinct_members(standard):
    scores, _ = standard(training.train_voting_ensemble)
    np.testing.assert_allclose(
        scores.default_probability, scores[ENSEMBLE_SCORE_COLUMNS].mean(axis=1)
    )
    assert len({held_out_auc(scores, member) for member in ENSEMBLE_SCORE_COLUMNS}) == 4
    assert (
        min(
            held_out_auc(scores, column)
            for column in [*ENSEMBLE_SCORE_COLUMNS, "default_probability"]
        )
        > 0.72
    )


def test_stacking_log_odds_are_linear_in_member_scores(standard):
    scores, _ = standard(training.train_stacking_ensemble)
    p = scores.default_probability
    _, residual, *_ = np.linalg.lstsq(
        scores[ENSEMBLE_SCORE_COLUMNS].assign(one=1.0), np.log(p / (1 - p))
    )
    assert residual[0] < 1e-18 and held_out_auc(scores) > 0.72


def test_model_bundle_scores_raw_current_loans(spark, data_dir):
    scores = to_pandas(training.bundled_model_scoring(spark, data_dir))
    assert (
        len(scores) == read_loans(spark, data_dir, "current").count()
        and held_out_auc(scores) > 0.65
    )
    assert (
        scores.risk_score == np.rint(300 + (1 - scores.default_probability) * 550)
    ).all()


def test_reloaded_ensemble_scores_edge_cases_identically_without_labels(
    spark, awkward_dir, tmp_path
):
    train = read_loans(spark, awkward_dir, "train")
    loans = read_loans(spark, awkward_dir)
    preprocessor = PREPARATION.fit(train, ROLES)
    model = fit_model(
        preprocessor.transform(train),
        preprocessor,
        ROLES,
        replace(FAST_SETTINGS, type="stacking_ensemble"),
    )
    assert not {"loan_id", "default_flag", "origination_date_year"} & set(
        model.features
    )
    model.save(spark, str(tmp_path))
    expected = model.transform(loans)
    actual = ModelBundle.load(spark, str(tmp_path)).transform(
        loans.drop("default_flag")
    )
    assert_same_rows(actual.toArrow(), expected.drop("default_flag").toArrow())
    assert_same_rows(expected.select(loans.columns).toArrow(), loans.toArrow())
    assert to_pandas(expected).default_probability.between(0, 1).all()


@pytest.mark.parametrize(
    "preparation",
    [
        Preparation("mean", "remove", "woe", "standard"),
        Preparation("median", "cap", "label", "robust"),
        Preparation("median", "none", "onehot", "none", date(2020, 1, 1)),
    ],
    ids=lambda preprocessor: preprocessor.encoding_method,
)
def test_non_default_preprocessors_round_trip(spark, tmp_path, preparation):
    train = make_synthetic_loans(spark, 400)
    test = make_synthetic_loans(spark, 400, seed=1).replace("z", "unseen", "kind")
    fitted = preparation.fit(train, SYNTHETIC_ROLES)
    model = fit_model(
        fitted.transform(train),
        fitted,
        SYNTHETIC_ROLES,
        ModelSettings("logistic_regression"),
    )
    model.save(spark, str(tmp_path))
    loaded = ModelBundle.load(spark, str(tmp_path))
    assert loaded.preparation == fitted and loaded.features == fitted.configured_inputs
    assert_same_rows(loaded.transform(test).toArrow(), model.transform(test).toArrow())
    assert held_out_auc(to_pandas(loaded.transform(test))) > 0.75


def test_standard_scaling_is_fitted_after_outlier_removal(spark):
    loans = make_synthetic_loans(spark, 400)
    preprocessor = Preparation(outlier_treatment="remove", scaling_method="standard")
    fitted = preprocessor.fit(loans, SYNTHETIC_ROLES)
    inliers = to_pandas(
        fitted.transform(loans.where(preprocessor.training_rows(fitted.bounds)))
    )
    assert 370 < len(inliers) < 390 and (
        inliers.a.mean(),
        inliers.a.std(ddof=0),
    ) == pytest.approx((0, 1))


def test_missing_columns_are_imputed_with_warning(spark, caplog):
    loans = make_synthetic_loans(spark, 50)
    fitted = Preparation().fit(loans, SYNTHETIC_ROLES)
    with caplog.at_level(logging.WARNING):
        processed = to_pandas(fitted.transform(loans.drop("a", "kind")))
    assert (
        processed.a.nunique() == 1
        and (processed.kind == "Unknown").all()
        and "a, kind" in caplog.text
    )
