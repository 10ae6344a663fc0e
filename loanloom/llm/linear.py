"""Linear models with up to a few hundred features, fitted by second-order optimisation with one data pass per step."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.llm.folding import aggregate_batches

MAX_PASSES = 40

# Convergence tolerance: stop when the predicted decrease from a full step is at most this fraction of the objective.
TOLERANCE = 1e-3


class DescentStep(NamedTuple):
    """The objective at given weights, the proposed update (``change``) and its predicted decrease (``promise``)."""

    objective: float
    change: np.ndarray
    promise: float


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return (1 + np.tanh(margins / 2)) / 2


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Prepend an intercept column of ones to the feature matrix."""
    return np.column_stack([np.ones(len(features)), features])


def minimize_with_backtracking(
    evaluate: Callable[[np.ndarray], DescentStep], weights: np.ndarray
) -> np.ndarray:
    """Minimise the objective using backtracking line search. Each evaluation is one pass over the examples."""
    current, step_size = evaluate(weights), 1.0
    for _ in range(MAX_PASSES - 1):
        if current.promise <= TOLERANCE * current.objective:
            break
        candidate_weights = weights + step_size * current.change
        candidate = evaluate(candidate_weights)
        if candidate.objective < current.objective:
            weights = candidate_weights
            current = candidate
            step_size = min(1.0, 2 * step_size)
        else:
            step_size /= 3
    return weights


def fit_logistic(
    examples: DataFrame,
    extract_features: Callable[[pa.RecordBatch], np.ndarray],
    n_features: int,
    penalty: float,
) -> np.ndarray:
    """Fit an L2-regularised logistic regression and return the intercept followed by the feature weights.

    The objective is cross-entropy plus ``penalty`` times half the squared L2 norm of the weights, intercept included.
    Each row represents ``n`` examples, of which ``positive`` are positive; fractional values act as soft labels.
    """
    n_params = n_features + 1

    def compute_newton_step(weights: np.ndarray) -> DescentStep:
        def accumulate_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            x = with_intercept(extract_features(batch))
            n = np.asarray(batch["n"])
            n_positive = np.asarray(batch["positive"])
            margins = x @ weights
            p = sigmoid(margins)
            acc[0, 0] += n @ np.logaddexp(0, margins) - n_positive @ margins
            acc[1] += (n * p - n_positive) @ x
            x *= np.sqrt(n * p * (1 - p))[:, None]
            acc[2:] += x.T @ x

        totals = aggregate_batches(examples, accumulate_batch, (n_params + 2, n_params))
        gradient = totals[1] + penalty * weights
        direction = -np.linalg.solve(totals[2:] + penalty * np.eye(n_params), gradient)
        return DescentStep(
            totals[0, 0] + penalty * weights @ weights / 2,
            direction,
            -gradient @ direction / 2,
        )

    return minimize_with_backtracking(compute_newton_step, np.zeros(n_params))
