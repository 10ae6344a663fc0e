"""Adapters for using MLlib estimators as learners in hyperparameter searches and ensembles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.execution import run_concurrently
from loanloom.functions.sql import quote_identifiers
from loanloom.models.base import Classifier, Fit, Learner

_COLUMNS = {
    "featuresCol": "_vector",
    "labelCol": "label",
    "predictionCol": "_prediction",
    "rawPredictionCol": "_raw_prediction",
    "probabilityCol": "_probability",
}


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("_vector", array_to_vector(F.col("features")))


@dataclass(frozen=True)
class MLlibClassifier(Classifier):
    """Wraps a fitted MLlib classifier, or a regressor trained on the 0/1 label."""

    model: Model

    def score(self, df: DataFrame, column: str = "default_probability") -> DataFrame:
        scored_df = self.model.transform(_with_vector(df))
        is_classifier = "_probability" in scored_df.columns
        probability = (
            vector_to_array(F.col("_probability"))[1]
            if is_classifier
            else F.col("_prediction")
        )
        return scored_df.select(
            *quote_identifiers(name for name in df.columns if name != column),
            probability.alias(column),
        )

    def importances(self) -> list[float]:
        """Return a tree model's normalized impurity-based feature importances."""
        return self.model.featureImportances.toArray().tolist()

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        PipelineModel([self.model]).write().session(spark).save(f"{folder}/mllib")
        return {}

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: dict[str, Any]
    ) -> MLlibClassifier:
        return cls(
            PipelineModel.read().session(spark).load(f"{folder}/mllib").stages[0]
        )


@dataclass(frozen=True)
class MLlibEstimator(Learner):
    """Wraps any probabilistic MLlib classifier, such as ``GBTClassifier``. Fits run as concurrent Spark jobs."""

    estimator: Estimator

    @classmethod
    def fit_together(
        cls, examples: DataFrame, fits: Sequence[Fit]
    ) -> list[MLlibClassifier]:
        vector_df = _with_vector(examples)

        def fit_estimator(estimator: Estimator, row_filter: str) -> MLlibClassifier:
            params = {
                estimator.getParam(name): value
                for name, value in _COLUMNS.items()
                if estimator.hasParam(name)
            }
            return MLlibClassifier(estimator.fit(vector_df.filter(row_filter), params))

        return run_concurrently(
            examples.sparkSession,
            *(
                partial(fit_estimator, learner.estimator, row_filter)
                for learner, row_filter in fits
            ),
        )
