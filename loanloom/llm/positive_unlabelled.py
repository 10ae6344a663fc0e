"""Train a linear classifier with positive-unlabelled (PU) learning, which needs no negative labels.

The training data has the columns ``features`` and ``trusted``. All rows form the unlabelled mixture, and trusted rows
also serve as the positive sample. The risk estimator follows Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017). The class prior uses best-bin estimation from Garg et al., "Mixture Proportion
Estimation and PU Learning: A Modern Approach" (2021).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.arrays import to_matrix
from loanloom.llm.folding import aggregate_batches
from loanloom.llm.linear import (
    DescentStep,
    minimize_with_backtracking,
    fit_logistic,
    sigmoid,
    with_intercept,
)

# Histogram bin edges for the ranking model's margins.
MARGIN_EDGES = np.linspace(-30, 10, 4_001)

# Failure probability of the confidence bound used to select the best bin.
BOUND_DELTA = 0.1


def _feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return to_matrix(batch["features"])


def _trusted_mask(batch: pa.RecordBatch) -> np.ndarray:
    return batch["trusted"].to_numpy(zero_copy_only=False)


def estimate_prior(examples: DataFrame, n_features: int) -> tuple[float, np.ndarray]:
    """Return the estimated positive class prior and the weights of an initial decision boundary.

    A logistic model ranks examples by similarity to the trusted ones. Above a high enough threshold nearly all are
    positive, so the prior is the fraction of all examples above it divided by the fraction of trusted examples above
    it. The threshold is chosen to minimise an upper confidence bound on that ratio.
    """
    labelled = examples.selectExpr("features", "1D AS n", "double(trusted) AS positive")
    ranking_weights = fit_logistic(labelled, _feature_matrix, n_features, penalty=1.0)

    def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        bins = MARGIN_EDGES[1:].searchsorted(
            with_intercept(_feature_matrix(batch)) @ ranking_weights
        )
        np.add.at(acc[0], bins, 1)
        np.add.at(acc[1], bins[_trusted_mask(batch)], 1)

    histograms = aggregate_batches(examples, add_batch, (2, len(MARGIN_EDGES)))
    tail_counts = histograms[:, ::-1].cumsum(axis=1)[:, ::-1]
    error_bound = np.sqrt(np.log(4 / BOUND_DELTA) / (2 * tail_counts[:, 0])).sum()
    mixture_tail, trusted_tail = (tail_counts / tail_counts[:, :1])[
        :, tail_counts[1] > 0
    ]
    best_bin = np.argmin((mixture_tail + error_bound) / trusted_tail)
    return (
        min(1.0, float(mixture_tail[best_bin] / trusted_tail[best_bin])),
        np.r_[ranking_weights[0] - MARGIN_EDGES[best_bin], ranking_weights[1:]],
    )


def minimize_nnpu_risk(
    examples: DataFrame, prior: float, initial_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and weights that minimise the non-negative PU risk with sigmoid loss and a ridge penalty.

    For score s, the positive risk is ``prior * mean(1 - s over trusted)``. The negative risk is
    ``mean(s over all) - prior * mean(s over trusted)``, which is unbiased but falls below zero when the model
    overfits, so it is clamped at zero. Each step scales the negative risk's gradient by 1 if that risk stays positive,
    by 0 if it stays negative, and otherwise by the factor that brings it to zero.
    """
    n_weights = len(initial_weights)

    def evaluate(weights: np.ndarray) -> DescentStep:
        def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            design_matrix = with_intercept(_feature_matrix(batch))
            for sums, x in zip(
                acc, (design_matrix, design_matrix[_trusted_mask(batch)])
            ):
                scores = sigmoid(x @ weights)
                sums[0, :2] += len(x), scores.sum()
                sums[1:] += (x.T * scores * (1 - scores)) @ x

        mixture_means, trusted_means = (
            sums / sums[0, 0]
            for sums in aggregate_batches(
                examples, add_batch, (2, n_weights + 1, n_weights)
            )
        )
        positive_risk = (
            prior * (1 - trusted_means[0, 1]) + penalty * weights @ weights / 2
        )
        negative_risk = mixture_means[0, 1] - prior * trusted_means[0, 1]
        # The intercept feature is 1, so the first row of each weighted Gram matrix is the gradient of the mean score.
        positive_grad = penalty * weights - prior * trusted_means[1]
        negative_grad = mixture_means[1] - prior * trusted_means[1]
        preconditioner = np.linalg.inv(
            mixture_means[1:] + prior * trusted_means[1:] + penalty * np.eye(n_weights)
        )
        grad_norm_sq = negative_grad @ preconditioner @ negative_grad
        grad_scale = (
            np.clip(
                (negative_risk - negative_grad @ preconditioner @ positive_grad)
                / grad_norm_sq,
                0,
                1,
            )
            if grad_norm_sq
            else 0
        )
        step = -preconditioner @ (positive_grad + grad_scale * negative_grad)
        expected_decrease = (
            max(0, negative_risk)
            - max(0, negative_risk + negative_grad @ step)
            - positive_grad @ step
        )
        return DescentStep(
            positive_risk + max(0, negative_risk), step, expected_decrease
        )

    return minimize_with_backtracking(evaluate, initial_weights)
