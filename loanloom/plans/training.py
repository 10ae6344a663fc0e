"""Queries that train and tune loan default models. Each model is saved and reloaded before scoring."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import run_concurrently, create_local_df
from loanloom.functions.sql import literal
from loanloom.jobs.analysis import analyze
from loanloom.jobs.config import ModelSettings
from loanloom.jobs.processing import ProcessedLoans, process
from loanloom.jobs.scoring import assess
from loanloom.jobs.training import calibrate, fit_model, make_examples, train
from loanloom.jobs.workflow import run_workflow
from loanloom.models import explanations, scorecard, tuning
from loanloom.models.base import Learner
from loanloom.models.bundle import ModelBundle
from loanloom.models.forest import RandomForest
from loanloom.models.inputs import FeatureList, get_feature_columns
from loanloom.models.logistic import Logistic
from loanloom.models.preparation import FittedPreprocessor
from loanloom.operators.reshape import union_tables
from loanloom.operators.scoring import RISK_SCORE
from loanloom.plans.common import (
    PREPARATION,
    ROLES,
    resolve_output_dir,
    read_loans,
    build_default_config,
)
from loanloom.roles import ColumnRoles
from loanloom.sources.schemas import TABLES
from loanloom.sources.storage import publish_table
from loanloom.sources.tables import read_table

DEFAULT_SETTINGS = ModelSettings()
UNTUNED_BOOSTING = ModelSettings(tune_boosting=False)
BALANCED_LOGISTIC = ModelSettings("logistic_regression", configured_inputs_only=True)
# No class weights, so scores can be used as default probabilities without calibration.
UNWEIGHTED_LOGISTIC = ModelSettings(
    "logistic_regression", logistic_regression=Logistic()
)

LOGISTIC_GRID = {"c_value": (0.001, 0.01, 0.1, 1.0, 10.0), "balanced": (False, True)}
FOREST_SEARCH_SPACE = {
    "n_trees": (20, 50, 100),
    "max_depth": (4, 6, 8, 10),
    "min_leaf_rows": (1, 4, 16),
}

_FIRST_AXIS = ("features[0]", "grid_numbers[0]", "grid_values[0]")
_TRIAL_COLUMNS = "fold_aucs array<double>, mean_auc double, is_best boolean"


def _prepare_training_data(
    spark: SparkSession, data_dir: str, roles: ColumnRoles = ROLES
) -> tuple[DataFrame, FittedPreprocessor]:
    loans = read_loans(spark, data_dir, "train")
    preprocessor = PREPARATION.fit(loans, roles)
    return preprocessor.transform(loans), preprocessor


def _build_training_examples(
    spark: SparkSession, data_dir: str
) -> tuple[FittedPreprocessor, FeatureList, DataFrame]:
    processed, preprocessor = _prepare_training_data(spark, data_dir)
    return preprocessor, *make_examples(
        processed,
        ROLES,
        get_feature_columns(processed, ROLES),
        preprocessor.slots,
        DEFAULT_SETTINGS,
    )


def _train_and_save_model(
    spark: SparkSession,
    data_dir: str,
    path: str,
    settings: ModelSettings,
    roles: ColumnRoles = ROLES,
) -> str:
    fit_model(*_prepare_training_data(spark, data_dir, roles), roles, settings).save(
        spark, path
    )
    return path


def _train_and_load_model(
    spark: SparkSession, data_dir: str, output: str | None, settings: ModelSettings
) -> ModelBundle:
    return ModelBundle.load(
        spark,
        _train_and_save_model(
            spark, data_dir, f"{resolve_output_dir(spark, output)}/model", settings
        ),
    )


def _score_dataset(
    model: ModelBundle, spark: SparkSession, data_dir: str, dataset: str = "test"
) -> DataFrame:
    loans = read_loans(spark, data_dir, dataset)
    scored = model.transform(loans)
    return scored.select(
        "loan_id", "default_flag", *scored.columns[len(loans.columns) :]
    )


def train_default_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the processing and training jobs for tuned boosted trees; return test scores and the best hyperparameters."""
    config = replace(build_default_config(spark, data_dir, output), model=settings)
    process(spark, config)
    train(spark, config)
    model = ModelBundle.load(spark, config.paths.model)
    tuning_schema = {
        "n_trees": "int",
        "learning_rate": "double",
        "max_depth": "int",
        "cv_auc": "double",
    }
    tuning_exprs = [
        f"{data_type}({literal(model.details.get(name))}) AS {name}"
        for name, data_type in tuning_schema.items()
    ]
    return _score_dataset(model, spark, data_dir).selectExpr("*", *tuning_exprs)


def full_workflow(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Process, train and evaluate in one run; return the dataset row counts and test metrics."""
    config = replace(build_default_config(spark, data_dir, output), model=settings)
    metrics = run_workflow(spark, config)
    n_train = ROLES.labelled(
        ProcessedLoans.load(spark, config.paths.processed).read("train")
    ).count()
    count_exprs = [
        f"{n_train}L AS n_train",
        "n_loans AS n_test",
        "tp + fn AS n_test_defaults",
    ]
    return metrics.selectExpr(*count_exprs, "* EXCEPT (n_loans)")


def train_logistic_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a class-balanced, regularised logistic regression on the configured features and score the test set."""
    return _score_dataset(
        _train_and_load_model(spark, data_dir, output, BALANCED_LOGISTIC),
        spark,
        data_dir,
    )


def train_random_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a random forest and score the test set. The top features are logged and saved with the model."""
    return _score_dataset(
        _train_and_load_model(spark, data_dir, output, ModelSettings("random_forest")),
        spark,
        data_dir,
    )


def train_column_sampled_boosting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train shallow boosted trees with per-tree row and column subsampling and score the test set."""
    return _score_dataset(
        _train_and_load_model(
            spark, data_dir, output, ModelSettings("sampled_boosting")
        ),
        spark,
        data_dir,
    )


def train_voting_ensemble(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a soft-voting ensemble; return the four base models' test scores and their mean."""
    return _score_dataset(
        _train_and_load_model(
            spark, data_dir, output, replace(settings, type="voting_ensemble")
        ),
        spark,
        data_dir,
    )


def train_stacking_ensemble(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return test scores from four base models and a logistic meta-learner trained on their out-of-fold predictions."""
    return _score_dataset(
        _train_and_load_model(
            spark, data_dir, output, replace(settings, type="stacking_ensemble")
        ),
        spark,
        data_dir,
    )


def bundled_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a preprocessor and logistic model as one bundle, then use it to score the raw current loans."""
    model = _train_and_load_model(spark, data_dir, output, UNWEIGHTED_LOGISTIC)
    return _score_dataset(model, spark, data_dir, "current").selectExpr("*", RISK_SCORE)


def tree_model_attributions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute Shapley values per test loan and feature for the untuned boosted trees, with feature ranks."""
    model = _train_and_load_model(spark, data_dir, output, UNTUNED_BOOSTING)
    return explanations.tree_attributions(
        model, read_loans(spark, data_dir, "test"), ROLES.key
    )


def occlusion_attributions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = UNWEIGHTED_LOGISTIC,
) -> DataFrame:
    """Compute model-agnostic occlusion attributions per test loan and feature, with feature ranks."""
    model = _train_and_load_model(spark, data_dir, output, settings)
    return explanations.occlusion_attributions(
        model, read_loans(spark, data_dir, "test"), ROLES.key
    )


def assess_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees on the features available in applications; return each decision and its top five factors."""
    output_dir = resolve_output_dir(spark, output)
    applications = read_table(spark, data_dir, "applications")
    roles = replace(
        ROLES,
        categorical=tuple(
            name for name in ROLES.categorical if name in applications.columns
        ),
    )
    settings = replace(UNTUNED_BOOSTING, configured_inputs_only=True)
    return assess(
        _train_and_save_model(spark, data_dir, f"{output_dir}/model", settings, roles),
        applications,
        output_dir,
    )


def train_calibrated_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    method: str = "isotonic",
) -> DataFrame:
    """Train and save the balanced logistic model with its calibrator; return all loans' raw and calibrated scores."""
    output_dir = resolve_output_dir(spark, output)
    model_path = _train_and_save_model(
        spark, data_dir, f"{output_dir}/model", BALANCED_LOGISTIC
    )
    model = calibrate(
        model_path,
        read_loans(spark, data_dir, "train"),
        ROLES,
        f"{output_dir}/calibrated_model",
        method,
    )
    scored = model.transform(read_loans(spark, data_dir))
    return scored.selectExpr(
        "loan_id",
        "dataset",
        "default_flag",
        "raw_probability",
        "default_probability",
        RISK_SCORE,
    )


def analyze_trained_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute permutation importance, partial dependence and mean what-if impact for logistic and boosted models."""
    output_dir = resolve_output_dir(spark, output)
    loans = read_loans(spark, data_dir, "test")

    def train_and_analyze(model_name: str, settings: ModelSettings) -> DataFrame:
        model_path = _train_and_save_model(
            spark, data_dir, f"{output_dir}/{model_name}/model", settings
        )
        importance, dependence, what_if = analyze(
            model_path, loans, ROLES, f"{output_dir}/{model_name}"
        )
        metric_drops = importance.selectExpr("feature", "posexplode(drops)")
        impacts = what_if.groupBy("scenario").avg("impact").toDF("scenario", "impact")
        combined = (
            metric_drops.selectExpr(
                "'importance'", "feature", "pos + 1", "double(NULL)", "col"
            )
            .union(
                dependence.selectExpr("'dependence'", *_FIRST_AXIS, "avg_probability")
            )
            .union(impacts.selectExpr("'what_if'", "scenario", "1", "NULL", "impact"))
        )
        results = combined.toDF(
            "analysis", "subject", "point_number", "grid_value", "result"
        )
        return results.selectExpr(f"{literal(model_name)} AS model_name", "*")

    model_configs = {"logistic": BALANCED_LOGISTIC, "boosting": UNTUNED_BOOSTING}
    return union_tables(
        run_concurrently(
            spark,
            *(partial(train_and_analyze, *config) for config in model_configs.items()),
        )
    )


def _search_hyperparameters(
    spark: SparkSession, data_dir: str, output: str | None, settings: list[Learner]
) -> list[tuple]:
    """Return (learner, fold AUCs, mean AUC, is_best) for each candidate and save the refitted best model."""
    preprocessor, feature_list, examples = _build_training_examples(spark, data_dir)
    trials, best_trial, classifier = tuning.search(examples, settings)
    details = {"setting": repr(best_trial.learner), "cv_auc": best_trial.mean_score}
    ModelBundle(preprocessor, feature_list, classifier, details).save(
        spark, f"{resolve_output_dir(spark, output)}/model"
    )
    return [(*trial, trial.mean_score, trial is best_trial) for trial in trials]


def grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Grid-search logistic regularisation and class weights; return cross-validated ROC AUC and save the best model."""
    trials = _search_hyperparameters(
        spark, data_dir, output, tuning.build_param_grid(Logistic(), **LOGISTIC_GRID)
    )
    rows = [
        (learner.c_value, learner.balanced, *results) for learner, *results in trials
    ]
    return create_local_df(
        spark, rows, f"c_value double, balanced boolean, {_TRIAL_COLUMNS}"
    )


def random_search(
    spark: SparkSession, data_dir: str, output: str | None = None, draws: int = 20
) -> DataFrame:
    """Run a random search over forest hyperparameters; return cross-validated ROC AUC and save the best model."""
    trials = _search_hyperparameters(
        spark,
        data_dir,
        output,
        tuning.sample_param_grid(RandomForest(), FOREST_SEARCH_SPACE, draws),
    )
    rows = [
        (
            draw_number,
            learner.n_trees,
            learner.max_depth,
            learner.min_leaf_rows,
            *results,
        )
        for draw_number, (learner, *results) in enumerate(trials, start=1)
    ]
    return create_local_df(
        spark,
        rows,
        f"draw_number int, n_trees int, max_depth int, min_leaf_rows int, {_TRIAL_COLUMNS}",
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's training and cross-validation ROC AUC at five training set sizes."""
    *_, examples = _build_training_examples(spark, data_dir)
    return tuning.learning_curve(examples, DEFAULT_SETTINGS.logistic_regression)


def build_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a points scorecard on the training loans and publish it with the ``scorecard_points`` schema."""
    scorecard_df = scorecard.build_scorecard(
        read_loans(spark, data_dir, "train"), ROLES
    )
    publish_table(
        scorecard_df.selectExpr(*TABLES["scorecard_points"]),
        f"{resolve_output_dir(spark, output)}/scorecard_points",
    )
    return scorecard_df.drop("bin_id")
