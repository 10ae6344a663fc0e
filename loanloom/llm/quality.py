"""Quality classifier trained on trusted documents and the unlabelled remainder of the corpus.

Training scans the texts once and stores a small feature vector per document. Each later pass aggregates all feature
vectors into a small matrix, so no sampling is needed. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.arrays import to_list_array
from loanloom.execution import checkpoint_with_stats
from loanloom.llm.folding import checkpoint_for_iteration
from loanloom.llm.linear import sigmoid, with_intercept
from loanloom.llm.positive_unlabelled import estimate_prior, minimize_nnpu_risk
from loanloom.llm.style import SIGNALS, style_signals
from loanloom.llm.text_blocks import map_text_blocks
from loanloom.operators.joins import join_stored_lookup

QUALITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Linear quality model. ``prior`` is the fraction of good documents in the corpus.

    ``weights`` holds the intercept followed by one weight per style signal. It is empty if there were no trusted
    training documents, in which case every text with at least one token scores 1.
    """

    prior: float
    weights: tuple[float, ...]

    def score(self) -> Column:
        """Score each document from 0 to 1, where higher is better. Null, empty and blank texts score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            signals = style_signals(texts)
            scores = (
                sigmoid(with_intercept(signals) @ self.weights) if self.weights else 1.0
            )
            return pa.array(
                np.where(signals[:, SIGNALS.index("empty")] > 0, 0.0, scores)
            )

        return map_text_blocks(score_batch, "double")


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a quality classifier on ``docs``, using the documents whose ``doc_id`` is in ``trusted_ids`` as positives.

    ``prior``, the fraction of good documents, is estimated if omitted. The ridge ``penalty`` is divided by the number
    of trusted documents to avoid overfitting a small trusted set. Duplicate, null and unknown trusted ids are
    ignored. Duplicate documents are each counted.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            style_signals(texts).ravel(), np.full(len(texts), len(SIGNALS))
        )

    features = docs.select(
        "doc_id", map_text_blocks(extract_features, "array<float>").alias("features")
    )
    trusted_flags = (
        trusted_ids.filter("doc_id IS NOT NULL")
        .select("doc_id", F.lit(True).alias("trusted"))
        .distinct()
    )
    joined = join_stored_lookup(
        features, checkpoint_with_stats(trusted_flags), ["doc_id"], "left"
    )
    examples = checkpoint_for_iteration(
        joined.selectExpr("features", "trusted IS NOT NULL AS trusted")
    )
    n_trusted = examples.filter("trusted").count()
    if not n_trusted:
        return QualityModel(1.0, ())
    estimated_prior, initial_weights = estimate_prior(examples, len(SIGNALS))
    prior = estimated_prior if prior is None else prior
    return QualityModel(
        prior,
        tuple(
            minimize_nnpu_risk(
                examples, prior, initial_weights, penalty / n_trusted
            ).tolist()
        ),
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score at least ``threshold``, unchanged."""
    return docs.filter(model.score() >= threshold)
