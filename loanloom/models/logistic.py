"""Logistic regression using Newton's method.

The solver reaches the exact optimum in under ten passes regardless of feature scaling, and all folds and
configurations in a hyperparameter search share those passes. Unlike MLlib's implementation, it also supports
intercept regularization and label smoothing.

Sparse dummies may number in the millions, so only the diagonal of their Hessian is computed. L-BFGS approximates
the rest from previous steps and reaches the same optimum with some extra passes.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import risk
from loanloom.functions.sql import sum_exprs, literal, with_columns
from loanloom.models.base import (
    SLOT_COUNTS,
    Classifier,
    Fit,
    Learner,
    Predictor,
    score_with_predictor,
    sigmoid,
)
from loanloom.models.blocks import Block, CachedBlocks

log = logging.getLogger(__name__)

MAX_PASSES = 100
TOLERANCE = 1e-11
MAX_SUMS_PER_PASS = 4_000_000
HISTORY_SIZE = 10


@dataclass(frozen=True)
class LogisticClassifier(Classifier):
    """A fitted logistic regression model.

    ``slot_weights`` pairs the index of each sparse feature with its per-slot weights, starting at slot 0.
    """

    intercept: float
    coefficients: list[float]
    slot_weights: list[tuple[int, list[float]]] = field(default_factory=list)

    def score(self, df: DataFrame, column: str = "default_probability") -> DataFrame:
        if self.slot_weights:
            return score_with_predictor(self.predictor(), df, column)
        feature_exprs = [
            f"features[{index}]" for index in range(len(self.coefficients))
        ]
        return with_columns(df, {column: self.probability(feature_exprs)})

    def probability(self, feature_exprs: Sequence[str]) -> str:
        """Return SQL for the predicted probability, given one expression per feature."""
        terms = [
            f"{literal(weight)} * {x}"
            for weight, x in zip(self.coefficients, feature_exprs, strict=True)
        ]
        return risk.sigmoid(sum_exprs([literal(self.intercept), *terms]))

    def predictor(self) -> Predictor:
        intercept = self.intercept
        coefficients = np.array(self.coefficients)
        slot_weights = [
            (index, np.array(weights)) for index, weights in self.slot_weights
        ]

        def predict(features: np.ndarray) -> np.ndarray:
            sparse_term = sum(
                weights[features[:, index].astype(np.intp)]
                for index, weights in slot_weights
            )
            return sigmoid(
                intercept + np.einsum("ij,j->i", features, coefficients) + sparse_term
            )

        return predict

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: dict[str, Any]
    ) -> LogisticClassifier:
        return cls(**saved)


@dataclass(frozen=True)
class Logistic(Learner):
    """L2-regularized logistic regression.

    Minimizes half the sum of squared coefficients plus ``c_value`` times the total log loss.
    ``balanced`` gives both classes the same total weight. ``smooth_labels`` uses Platt's targets, which keep the
    coefficients finite in an unregularized fit (infinite ``c_value``).
    """

    SETTINGS_AT_ONCE = 16
    SHARES_PASSES = True

    c_value: float = 1.0
    balanced: bool = False
    penalize_intercept: bool = False
    smooth_labels: bool = False

    def __post_init__(self) -> None:
        if not self.c_value > 0:
            raise ValueError("c_value must be positive")

    @classmethod
    def fit_together(
        cls, examples: DataFrame, fits: Sequence[Fit]
    ) -> list[LogisticClassifier]:
        first_row = examples.selectExpr("size(features) + 1").first()
        if first_row is None:
            raise ValueError("there are no examples to learn from")
        width = first_row[0]
        subsets = list(dict.fromkeys(fit.rows for fit in fits))
        n_slots = np.array(
            examples.schema["features"].metadata.get(SLOT_COUNTS, [0] * (width - 1)),
            np.intp,
        )
        with CachedBlocks(
            examples,
            ["label", "features"],
            subsets,
            partial(_to_design_matrix, n_slots),
        ) as blocks:
            sizes = blocks.class_sizes()
            states = [
                _NewtonState(
                    fit.learner, subsets.index(fit.rows), sizes, width, n_slots
                )
                for fit in fits
            ]
            for batch in batched(
                states, max(1, MAX_SUMS_PER_PASS // (width**2 + 2 * n_slots.sum()))
            ):
                _run_until_converged(blocks, batch, width)
        return [state.classifier() for state in states]


class _NewtonState:
    """Optimizer state for one fit. Backtracks by halving the step whenever the objective increases.

    Each parameter vector holds the intercept, the coefficients, and then all slot weights.
    """

    def __init__(
        self,
        learner: Logistic,
        subset: int,
        sizes: np.ndarray,
        width: int,
        n_slots: np.ndarray,
    ) -> None:
        n_good, n_bad = sizes[subset]
        self.subset = subset
        self.width = width
        self.n_slots = n_slots
        self.weights = (
            (n_good + n_bad) / (2 * np.maximum(sizes[subset], 1))
            if learner.balanced
            else np.ones(2)
        )
        self.targets = np.array(
            [1 / (n_good + 2), (n_bad + 1) / (n_bad + 2)]
            if learner.smooth_labels
            else [0.0, 1.0]
        )
        self.penalty = (
            np.r_[learner.penalize_intercept, np.ones(width - 1 + n_slots.sum())]
            / learner.c_value
        )
        self.accepted = self.trial = self.gradient = np.zeros(len(self.penalty))
        self.history = deque(maxlen=HISTORY_SIZE if n_slots.any() else 0)
        self.objective = np.inf
        self.converged = False

    def advance(self, sums: np.ndarray) -> None:
        loss, gradient, diagonal, hessian = _unpack_sums(sums, self.width)
        objective = loss[0] + self.penalty @ self.trial**2 / 2
        if not objective <= self.objective * (1 + TOLERANCE):
            self.trial = (self.accepted + self.trial) / 2
            return
        gradient = gradient + self.penalty * self.trial
        param_delta = self.trial - self.accepted
        grad_delta = gradient - self.gradient
        if param_delta @ grad_delta > 0:
            self.history.append((param_delta, grad_delta))
        step = self._step(
            gradient,
            diagonal + self.penalty,
            hessian + np.diag(self.penalty[: self.width]),
        )
        self.accepted, self.trial, self.objective, self.gradient = (
            self.trial,
            self.trial - step,
            objective,
            gradient,
        )
        self.converged = gradient @ step <= TOLERANCE * (1 + objective)

    def _step(
        self, gradient: np.ndarray, diagonal: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Compute the step with the L-BFGS two-loop recursion, initialized with the known part of the Hessian.

        With no history, this reduces to a Newton step.
        """
        alphas = []
        for param_delta, grad_delta in reversed(self.history):
            alphas.append(param_delta @ gradient / (param_delta @ grad_delta))
            gradient = gradient - alphas[-1] * grad_delta
        scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        dense_step = np.linalg.lstsq(
            hessian / np.outer(scale, scale),
            gradient[: self.width] / scale,
            rcond=1e-13,
        )[0]
        step = np.r_[
            dense_step / scale,
            (gradient / np.where(diagonal > 0, diagonal, 1))[self.width :],
        ]
        for (param_delta, grad_delta), alpha in zip(self.history, reversed(alphas)):
            step += param_delta * (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            )
        return step

    def classifier(self) -> LogisticClassifier:
        dense, *sparse = np.split(
            self.trial, self.width + np.cumsum(self.n_slots) - self.n_slots
        )
        slot_weights = [
            (index, [0.0, *weights.tolist()])
            for index, weights in enumerate(sparse)
            if len(weights)
        ]
        return LogisticClassifier(float(dense[0]), dense[1:].tolist(), slot_weights)


def _run_until_converged(
    blocks: CachedBlocks, states: Sequence[_NewtonState], width: int
) -> None:
    for _ in range(MAX_PASSES):
        trials = [
            (state.trial, state.subset, state.weights, state.targets)
            for state in states
        ]
        for state, sums in zip(
            states, blocks.total(partial(_compute_derivatives, trials, width))
        ):
            state.advance(sums)
        states = [state for state in states if not state.converged]
        if not states:
            return
    log.warning(
        "%d logistic fits have not converged after %d passes", len(states), MAX_PASSES
    )


def _to_design_matrix(n_slots: np.ndarray, block: Block) -> Block:
    """Prepend an intercept column and convert sparse features to (row index, parameter index) coordinates."""
    features = block["features"]
    row_idx, col_idx = np.nonzero(features * (n_slots > 0))
    param_idx = (
        features.shape[1]
        + (np.cumsum(n_slots) - n_slots)[col_idx]
        + features[row_idx, col_idx].astype(np.intp)
    )
    design_matrix = np.insert(features * (n_slots == 0), 0, 1.0, axis=1)
    return block | {
        "features": design_matrix,
        "slot_rows": row_idx,
        "slot_places": param_idx,
    }


def _unpack_sums(sums: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Return views into a trial's sums: log loss, gradient, Hessian diagonal for the slots, and dense Hessian."""
    return (
        sums[:1],
        *np.split(sums[1 : -(width**2)], 2),
        sums[-(width**2) :].reshape(width, width),
    )


def _compute_derivatives(
    trials: Sequence[tuple], width: int, blocks: Iterable[Block]
) -> np.ndarray:
    result = np.zeros((len(trials), 1 + 2 * len(trials[0][0]) + width**2))
    for block in blocks:
        x, label, row_idx, param_idx = (
            block[name] for name in ("features", "label", "slot_rows", "slot_places")
        )
        for sums, (params, subset, class_weights, class_targets) in zip(result, trials):
            loss, gradient, diagonal, hessian = _unpack_sums(sums, width)
            mask = block["picks"][:, subset]
            weight = class_weights[label] * mask
            target = class_targets[label]
            log_odds = x @ params[:width] + np.bincount(
                row_idx, params[param_idx], len(x)
            )
            p = sigmoid(log_odds)
            residual = weight * (p - target)
            curvature = weight * p * (1 - p)
            weighted_x = x[mask] * np.sqrt(curvature[mask])[:, None]
            loss += weight[mask] @ (np.logaddexp(0, log_odds) - target * log_odds)[mask]
            gradient[:width] += residual @ x
            hessian += weighted_x.T @ weighted_x
            np.add.at(gradient, param_idx, residual[row_idx])
            np.add.at(diagonal, param_idx, curvature[row_idx])
    return result
