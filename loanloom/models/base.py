"""Base classes and shared helpers for learners and classifiers.

Examples are DataFrames with a binary ``label`` (0 or 1) and ``features``, an array of finite doubles. A learner holds
a set of hyperparameters; fitting it to examples produces a classifier.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from pkgutil import resolve_name
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.arrays import to_matrix
from loanloom.functions.sql import array_of
from loanloom.operators.reshape import union_tables

Predictor = Callable[[np.ndarray], np.ndarray]

# A perturbation: feature indices and their replacement values, with shape (feature, variant, row).
Change = tuple[Sequence[int], np.ndarray]
Rescorer = Callable[[np.ndarray, Sequence[Change]], list[np.ndarray]]

# Metadata key on ``features``: how many dummies each feature encodes sparsely, or 0. A sparse feature stores the active
# dummy's slot (1-based; 0 for none). Linear models learn one weight per slot, and trees split on the slot number.
SLOT_COUNTS = "slot_counts"

_EXAMPLE_COLUMNS = ("row_key", "fold", "label")

# Classifiers that can be saved. Referenced by import path rather than imported, since some wrap other classifiers.
_CLASSIFIER_REGISTRY = {
    "logistic": "loanloom.models.logistic:LogisticClassifier",
    "boosted_trees": "loanloom.models.boosting:BoostedClassifier",
    "forest": "loanloom.models.forest:ForestClassifier",
    "mllib": "loanloom.models.mllib:MLlibClassifier",
    "ensemble": "loanloom.models.ensembles:EnsembleClassifier",
    "calibrated": "loanloom.models.calibration:CalibratedClassifier",
}


class Classifier(ABC):
    """A fitted model that scores the ``features`` column."""

    @abstractmethod
    def score(self, df: DataFrame, column: str = "default_probability") -> DataFrame:
        """Add the predicted probability of default as ``column``."""

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        """Serialise the model to a JSON object, writing any parts too large to inline under ``folder``."""

    @classmethod
    @abstractmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: dict[str, Any]
    ) -> Classifier:
        """Load a model from the output of ``save``."""

    def predictor(self) -> Predictor | None:
        """Return a function that maps a feature matrix to probabilities, or ``None`` if unsupported."""
        return None

    def rescorer(self) -> Rescorer | None:
        """Like ``predictor``, but the function returns a (variant, row) probability matrix for each perturbation."""
        predict = self.predictor()

        def score_variants(
            features: np.ndarray, feature_indices: Sequence[int], values: np.ndarray
        ) -> np.ndarray:
            perturbed = features.copy()
            scores = np.empty(values.shape[1:])
            for variant in range(len(scores)):
                perturbed[:, feature_indices] = values[:, variant].T
                scores[variant] = predict(perturbed)
            return scores

        return predict and (
            lambda features, changes: [
                score_variants(features, *change) for change in changes
            ]
        )


class Learner(ABC):
    """A set of hyperparameters. Fits are requested in batches so that they can share passes over the data."""

    # How many hyperparameter sets to cross-validate per batch, and whether adding a fit needs no extra passes.
    SETTINGS_AT_ONCE: ClassVar[int] = 4
    SHARES_PASSES: ClassVar[bool] = False

    @classmethod
    @abstractmethod
    def fit_together(cls, examples: DataFrame, fits: Sequence[Fit]) -> list[Classifier]:
        """Fit one classifier per ``Fit``. All learners must be instances of this class."""

    def fit(self, examples: DataFrame) -> Classifier:
        """Fit this learner to all examples."""
        return self.fit_together(examples, [Fit(self)])[0]

    def can_carry(self, other: Learner) -> bool:
        """Return whether ``other`` can be fitted in the same passes over the data as this learner."""
        return self.SHARES_PASSES and type(other) is type(self)

    def fit_with(
        self, examples: DataFrame, others: Sequence[Learner]
    ) -> list[Classifier]:
        """Fit this learner and ``others`` that can share its passes to all examples. Its own classifier comes first."""
        return self.fit_together(
            examples, [Fit(learner) for learner in (self, *others)]
        )


class Fit(NamedTuple):
    """A learner and the SQL predicate that selects its training examples."""

    learner: Learner
    rows: str = "true"


def save_classifier(
    spark: SparkSession, folder: str, classifier: Classifier
) -> dict[str, Any]:
    """Serialise any registered classifier to a JSON object tagged with its kind."""
    kind = next(
        name
        for name, path in _CLASSIFIER_REGISTRY.items()
        if isinstance(classifier, resolve_name(path))
    )
    return {"kind": kind, "parameters": classifier.save(spark, folder)}


def load_classifier(
    spark: SparkSession, folder: str, saved: dict[str, Any]
) -> Classifier:
    """Load a classifier from the output of ``save_classifier``."""
    return resolve_name(_CLASSIFIER_REGISTRY[saved["kind"]]).load(
        spark, folder, saved["parameters"]
    )


def score_with_predictor(predict: Predictor, df: DataFrame, column: str) -> DataFrame:
    """Apply a predictor to ``features`` in Arrow batches and add the probabilities as ``column``."""

    @F.arrow_udf("double")
    def predict_udf(features: pa.Array) -> pa.Array:
        return pa.array(predict(to_matrix(features)))

    return df.withColumn(column, predict_udf("features"))


def score_with_classifiers(
    examples: DataFrame, classifiers: Sequence[Classifier], predicates: Sequence[str]
) -> DataFrame:
    """Apply each classifier to the examples matching its SQL predicate, in a single pass where possible.

    Returns ``row_key``, ``fold``, ``label``, the classifier's index as ``fit``, and ``default_probability``.
    """
    predictors = [classifier.predictor() for classifier in classifiers]
    if None in predictors:
        return union_tables(
            classifier.score(examples.filter(predicate)).selectExpr(
                *_EXAMPLE_COLUMNS, f"{fit_index} AS fit", "default_probability"
            )
            for fit_index, (classifier, predicate) in enumerate(
                zip(classifiers, predicates)
            )
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = to_matrix(batch["features"])
            masks = to_matrix(batch["picks"])
            for fit_index, (predict, mask) in enumerate(zip(predictors, masks.T)):
                scored = batch.select(_EXAMPLE_COLUMNS).filter(mask)
                scored = scored.append_column(
                    "fit", pa.array(np.full(scored.num_rows, fit_index, np.int32))
                )
                yield scored.append_column(
                    "default_probability", pa.array(predict(features[mask]))
                )

    flagged_df = examples.selectExpr(
        *_EXAMPLE_COLUMNS, "features", f"{array_of(predicates)} AS picks"
    )
    return flagged_df.mapInArrow(
        score_batches,
        "row_key bigint, fold int, label int, fit int, default_probability double",
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))
