"""Model training and calibration jobs."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import run_concurrently
from loanloom.functions.risk import predicted_default
from loanloom.jobs.config import JobConfig, ModelSettings
from loanloom.jobs.processing import ProcessedLoans
from loanloom.models.base import Classifier
from loanloom.models.bundle import ModelBundle
from loanloom.models.calibration import CalibratedClassifier
from loanloom.models.forest import ForestClassifier
from loanloom.models.inputs import (
    FeatureList,
    fit_feature_list,
    get_feature_columns,
    build_training_examples,
)
from loanloom.models.mllib import MLlibClassifier
from loanloom.models.preparation import FittedPreprocessor
from loanloom.models.tuning import BestOf
from loanloom.operators.sampling import class_sizes
from loanloom.roles import ColumnRoles

log = logging.getLogger(__name__)

N_TOP_FEATURES = 10


def train(spark: SparkSession, config: JobConfig) -> ModelBundle:
    """Train the configured model on the processed table and save it with its preprocessor and feature list."""
    processed = ProcessedLoans.load(spark, config.paths.processed)
    model = fit_model(
        processed.read("train"), processed.preparation, config.columns, config.model
    )
    model.save(spark, config.paths.model)
    log.info(
        "Saved the model and its %d features to %s",
        len(model.features),
        config.paths.model,
    )
    return model


def calibrate(
    model_path: str,
    loans_df: DataFrame,
    roles: ColumnRoles,
    output_path: str,
    method: str = "isotonic",
) -> ModelBundle:
    """Calibrate a saved model of any type on raw labelled loans and save the result as a single bundle.

    Returns the reloaded bundle. If ``output_path`` equals ``model_path``, it replaces the model being served.
    """
    spark = loans_df.sparkSession
    model = ModelBundle.load(spark, model_path)
    assembled_df = model.assemble(
        roles.labelled(loans_df).selectExpr("*", f"{roles.label} AS _label")
    )
    examples_df = assembled_df.selectExpr("_loan._label AS label", "features")
    classifier = CalibratedClassifier.fit(model.classifier, examples_df, method)
    details = model.details | {"calibration": method}
    ModelBundle(model.preparation, model.feature_list, classifier, details).save(
        spark, output_path
    )
    log.info("Saved the model with its %s calibration to %s", method, output_path)
    return ModelBundle.load(spark, output_path)


def make_examples(
    processed_df: DataFrame,
    roles: ColumnRoles,
    feature_columns: Sequence[str],
    slots: Mapping[str, int],
    settings: ModelSettings,
) -> tuple[FeatureList, DataFrame]:
    """Fit the feature list and convert the labelled loans to training examples with fold assignments."""
    feature_list, class_counts = run_concurrently(
        processed_df.sparkSession,
        lambda: fit_feature_list(processed_df, feature_columns),
        lambda: class_sizes(processed_df, roles),
    )
    log.info("Learning from %s, with %d features", class_counts, len(feature_columns))
    feature_list = {
        name: 0.0 if name in slots else mean for name, mean in feature_list.items()
    }
    examples_df = build_training_examples(
        processed_df,
        roles,
        feature_list,
        sum(class_counts),
        settings.folds,
        settings.seed,
        slots,
    )
    return feature_list, examples_df


def fit_model(
    processed_df: DataFrame,
    preprocessor: FittedPreprocessor,
    roles: ColumnRoles,
    settings: ModelSettings,
) -> ModelBundle:
    """Fit a model on processed training loans. If it is tuned, ``details`` includes the best hyperparameters."""
    feature_columns = (
        preprocessor.configured_inputs
        if settings.configured_inputs_only
        else get_feature_columns(processed_df, roles)
    )
    feature_list, examples_df = make_examples(
        processed_df, roles, feature_columns, preprocessor.slots, settings
    )
    learner = settings.learner
    details = {"type": settings.type}
    if isinstance(learner, BestOf):
        _, best_trial, classifier = learner.search(examples_df)
        details |= asdict(best_trial.learner) | {
            "cv_" + learner.metric.removeprefix("roc_"): best_trial.mean_score
        }
    else:
        classifier = learner.fit(examples_df)
    details |= _describe_fit(
        classifier, examples_df, feature_columns, settings.threshold
    )
    log.info("Trained %s", details)
    return ModelBundle(preprocessor, feature_list, classifier, details)


def _describe_fit(
    classifier: Classifier,
    examples_df: DataFrame,
    feature_columns: Sequence[str],
    threshold: float,
) -> dict[str, Any]:
    is_correct = (
        f"double({predicted_default('default_probability', threshold)} = label)"
    )
    summary = {
        "training_accuracy": classifier.score(examples_df)
        .selectExpr(f"avg({is_correct})")
        .first()[0]
    }
    if isinstance(classifier, ForestClassifier | MLlibClassifier):
        ranked_features = sorted(
            zip(feature_columns, classifier.importances()), key=lambda pair: -pair[1]
        )
        summary["main_features"] = dict(ranked_features[:N_TOP_FEATURES])
    return summary
