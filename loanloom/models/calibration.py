"""Calibrate scores to observed default rates. A calibrator is either a small lookup table or part of a classifier."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.execution import checkpoint, collect_bounded, create_local_df, materialize
from loanloom.functions.risk import is_probability, sigmoid
from loanloom.functions.sql import (
    to_column_exprs,
    ident,
    quote_identifiers,
    literal,
    over,
    with_columns,
)
from loanloom.models.base import Classifier, Fit, load_classifier, save_classifier
from loanloom.models.logistic import Logistic
from loanloom.operators.joins import join_lookup
from loanloom.operators.ordering import bucket_by_value
from loanloom.sources.schemas import to_ddl

METHODS = ("isotonic", "sigmoid")

SCORES_PER_TASK = 250_000
TASKS_PER_MERGE = 1_000
LOOKUP_CELLS = 1_024

PLATT_LEARNER = Logistic(c_value=math.inf, smooth_labels=True)
MAX_CURVES = 10_000
CURVE_BATCH_SIZE = 64


def count_by_score(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``n_loans`` and ``n_defaults`` per group and distinct score, and checkpoint the result."""
    count_exprs = to_column_exprs(
        "count(*) AS n_loans", "count_if(default_flag = 1) AS n_defaults"
    )
    return checkpoint(
        scores.groupBy(*quote_identifiers(keys), "default_probability").agg(
            *count_exprs
        )
    )


def fit_isotonic(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit isotonic regression to ``count_by_score`` output, as steps from score ``low`` to ``high`` with a ``rate``.

    Adjacent violators can be pooled in any order, so each score range is pooled in its own task and the few remaining
    steps are merged over progressively wider ranges. The result is the exact non-decreasing least-squares fit.
    """
    bucketed_df = bucket_by_value(
        counts.withColumnRenamed("default_probability", "low"), keys, "low"
    )
    steps = bucketed_df.selectExpr(
        *quote_identifiers(keys),
        "rows_before",
        "low",
        "low AS high",
        "n_loans",
        "n_defaults",
    )
    n_scores = counts.count()
    range_size = SCORES_PER_TASK
    while True:
        ranges_df = steps.selectExpr(
            "*", f"rows_before DIV {range_size} AS score_range"
        )
        steps = (
            ranges_df.groupBy(*quote_identifiers(keys), "score_range")
            .applyInArrow(_pool_adjacent_violators, ranges_df.schema)
            .drop("score_range")
        )
        if range_size >= n_scores:
            return materialize(
                steps.selectExpr(
                    *quote_identifiers(keys),
                    "low",
                    "high",
                    "n_defaults / n_loans AS rate",
                )
            )
        range_size *= TASKS_PER_MERGE


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge adjacent steps until their default rates are strictly increasing."""
    steps = steps.sort_by("low")
    cum_loans, cum_defaults = (
        np.append(0, steps[name].to_numpy().cumsum())
        for name in ("n_loans", "n_defaults")
    )
    bounds = np.arange(len(cum_loans))
    while not (
        is_increasing := np.diff(
            np.diff(cum_defaults[bounds]) / np.diff(cum_loans[bounds])
        )
        > 0
    ).all():
        bounds = bounds[np.concatenate([[True], is_increasing, [True]])]
    pooled = {
        "high": steps["high"].take(bounds[1:] - 1),
        "n_loans": np.diff(cum_loans[bounds]),
        "n_defaults": np.diff(cum_defaults[bounds]),
    }
    first_rows = steps.take(bounds[:-1])
    return pa.table(
        {name: pooled.get(name, first_rows[name]) for name in steps.column_names}
    )


def apply_isotonic(
    scores: DataFrame, steps: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_probability``: constant within a step and outside the fitted range, linear between steps.

    The result is null for groups with no steps and for scores outside [0, 1]. Each step is exploded into the
    fixed-width bins it overlaps, which turns the range lookup into an equi-join.
    """
    window = over(keys, "low")
    segments_df = steps.selectExpr(
        *quote_identifiers(keys),
        f"""struct(
            if(row_number() {window} = 1, 0D, low) AS start, high, lead(low, 1, 2D) {window} AS stop,
            rate, coalesce(lead(rate) {window}, rate) AS next_rate
        ) AS _piece""",
    )
    bins_expr = f"sequence(floor(_piece.start * {LOOKUP_CELLS}), floor(least(_piece.stop, 1D) * {LOOKUP_CELLS}))"
    p = "default_probability"
    binned_df = scores.selectExpr(
        "*", f"if({is_probability(p)}, floor({p} * {LOOKUP_CELLS}), NULL) AS _cell"
    )
    joined_df = join_lookup(
        binned_df,
        materialize(segments_df.selectExpr("*", f"explode({bins_expr}) AS _cell")),
        [*keys, "_cell"],
        "left",
    )
    fraction_expr = f"greatest({p} - _piece.high, 0D) / (_piece.stop - _piece.high)"
    calibrated_expr = f"_piece.rate + {fraction_expr} * (_piece.next_rate - _piece.rate) AS calibrated_probability"
    matched_df = joined_df.filter(
        f"_piece IS NULL OR ({p} >= _piece.start AND {p} < _piece.stop)"
    )
    return matched_df.selectExpr("* EXCEPT (_cell, _piece)", calibrated_expr)


def fit_sigmoid(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit Platt scaling per group, returning the ``slope`` and ``intercept`` of a logistic regression on the score."""
    groups = collect_bounded(
        scores.select(*quote_identifiers(keys)).distinct(),
        MAX_CURVES,
        "groups to calibrate",
    )
    examples = scores.selectExpr(
        *quote_identifiers(keys),
        "default_flag AS label",
        "array(default_probability) AS features",
    )
    rows = []
    for batch in batched(groups, CURVE_BATCH_SIZE):
        filters = [
            [f"{ident(key)} <=> {literal(value)}" for key, value in zip(keys, group)]
            for group in batch
        ]
        curves = Logistic.fit_together(
            examples,
            [
                Fit(PLATT_LEARNER, " AND ".join(predicates) or "true")
                for predicates in filters
            ],
        )
        rows += [
            (*group, curve.coefficients[0], curve.intercept)
            for group, curve in zip(batch, curves)
        ]
    column_types = dict(scores.select(*quote_identifiers(keys)).dtypes) | {
        "slope": "double",
        "intercept": "double",
    }
    return create_local_df(scores.sparkSession, rows, to_ddl(column_types))


def apply_sigmoid(
    scores: DataFrame, curves: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_probability``, which is null for groups with no fitted curve."""
    calibrated_expr = f"{sigmoid('slope * default_probability + intercept')} AS calibrated_probability"
    return join_lookup(scores, materialize(curves), keys, "left").selectExpr(
        "* EXCEPT (slope, intercept)", calibrated_expr
    )


@dataclass(frozen=True)
class CalibratedClassifier(Classifier):
    """Wraps a base classifier with a calibrator. Scoring also adds the uncalibrated score as ``raw_probability``.

    ``curve`` holds the knots' scores and rates for isotonic calibration, or the slope and intercept for sigmoid.
    """

    base: Classifier
    method: str
    curve: list

    @classmethod
    def fit(
        cls, base: Classifier, examples: DataFrame, method: str = "isotonic"
    ) -> CalibratedClassifier:
        """Calibrate a classifier on examples without refitting it. Any existing calibration is replaced."""
        if method not in METHODS:
            raise ValueError(
                f"unknown calibration method {method!r}: use one of {', '.join(METHODS)}"
            )
        if examples.isEmpty():
            raise ValueError("there are no labelled loans to calibrate on")
        base = base.base if isinstance(base, cls) else base
        scores = base.score(examples).selectExpr(
            "label AS default_flag", "default_probability"
        )
        if method == "sigmoid":
            return cls(base, method, list(fit_sigmoid(checkpoint(scores), []).first()))
        # Safe to collect: strictly increasing rates are distinct fractions, so n loans give at most ~n^(2/3) steps.
        steps = fit_isotonic(count_by_score(scores, []), []).collect()
        knots = sorted(
            {(score, step.rate) for step in steps for score in (step.low, step.high)}
        )
        return cls(base, method, [list(column) for column in zip(*knots)])

    def score(self, df: DataFrame, column: str = "default_probability") -> DataFrame:
        scored_df = self.base.score(df, "raw_probability")
        if self.method == "sigmoid":
            slope, intercept = map(literal, self.curve)
            return with_columns(
                scored_df, {column: sigmoid(f"{slope} * raw_probability + {intercept}")}
            )
        knots, rates = map(np.array, self.curve)

        @F.arrow_udf("double")
        def interpolate(raw_scores: pa.Array) -> pa.Array:
            return pa.array(np.interp(np.asarray(raw_scores), knots, rates).clip(0, 1))

        return scored_df.withColumn(column, interpolate("raw_probability"))

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {
            "base": save_classifier(spark, folder, self.base),
            "method": self.method,
            "curve": self.curve,
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: dict[str, Any]
    ) -> CalibratedClassifier:
        return cls(
            load_classifier(spark, folder, saved["base"]),
            saved["method"],
            saved["curve"],
        )
