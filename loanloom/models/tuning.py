"""Hyperparameter search and learning curves, using stratified cross-validation and exact metrics."""

from __future__ import annotations

import logging
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched, groupby, product
from statistics import fmean, pstdev
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from loanloom.execution import create_local_df
from loanloom.functions.sql import literal
from loanloom.functions.statistics import CONFUSION_METRICS
from loanloom.models.base import Classifier, Fit, Learner, score_with_classifiers
from loanloom.operators.curves import classification_metrics, cumulative_counts_by_score

log = logging.getLogger(__name__)

FOLDS = 5
SEARCH_METRICS = ("roc_auc", "avg_precision", *CONFUSION_METRICS)
TRAIN_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)


class Trial(NamedTuple):
    """A candidate's score on each held-out fold; None if the metric needs both classes and the fold has only one."""

    learner: Learner
    fold_scores: list[float | None]

    @property
    def mean_score(self) -> float | None:
        """The mean over the folds that have a score."""
        return _mean_and_std(self.fold_scores)[0]


class SearchResult(NamedTuple):
    """All trials, the best trial (the first on ties), and its learner refitted on all examples."""

    trials: list[Trial]
    best: Trial
    classifier: Classifier


def build_param_grid(base: Learner, **param_values: Sequence[Any]) -> list[Learner]:
    """Return a copy of ``base`` for every combination of parameter values. The last parameter varies fastest."""
    return [
        replace(base, **dict(zip(param_values, values)))
        for values in product(*param_values.values())
    ]


def sample_param_grid(
    base: Learner,
    search_space: Mapping[str, Sequence[Any]],
    n_candidates: int = 20,
    seed: int = 42,
) -> list[Learner]:
    """Sample up to ``n_candidates`` learners from the parameter grid without replacement."""
    candidates = build_param_grid(base, **search_space)
    return random.Random(seed).sample(candidates, min(n_candidates, len(candidates)))


def build_fold_fits(learner: Learner, folds: int) -> list[Fit]:
    """Return one ``Fit`` per fold, each training the learner on the remaining folds."""
    return [Fit(learner, f"fold <> {fold}") for fold in range(folds)]


def score_out_of_fold(
    examples: DataFrame, classifiers: Sequence[Classifier], folds: int
) -> DataFrame:
    """Score each classifier's held-out fold. Classifiers follow the order of one or more ``build_fold_fits`` lists."""
    return score_with_classifiers(
        examples,
        classifiers,
        [f"fold = {fit_index % folds}" for fit_index in range(len(classifiers))],
    )


def search(
    examples: DataFrame,
    candidates: Sequence[Learner],
    folds: int = FOLDS,
    metric: str = "roc_auc",
) -> SearchResult:
    """Cross-validate every candidate on the same folds and refit the best by ``metric``, one of ``SEARCH_METRICS``.

    When fits share data passes, all candidates are refitted in those passes, which is cheaper than a separate refit.
    """
    return _search(examples, candidates, folds, metric)[0]


def _search(
    examples: DataFrame,
    candidates: Sequence[Learner],
    folds: int,
    metric: str,
    extra_learners: Sequence[Learner] = (),
) -> tuple[SearchResult, list[Classifier]]:
    """Run ``search`` and fit ``extra_learners`` on all examples in the same passes. Each must match a candidate's type."""
    trials, refitted = [], {}
    for learner_cls, group in groupby(candidates, type):
        for batch in batched(group, learner_cls.SETTINGS_AT_ONCE):
            fits = [fit for learner in batch for fit in build_fold_fits(learner, folds)]
            refit_learners = [learner for learner in batch if learner_cls.SHARES_PASSES]
            refit_learners += [
                learner
                for learner in extra_learners
                if type(learner) is learner_cls and learner not in refitted
            ]
            classifiers = learner_cls.fit_together(
                examples, [*fits, *map(Fit, refit_learners)]
            )
            refitted.update(zip(refit_learners, classifiers[len(fits) :]))
            metric_rows = _evaluate_fits(
                score_out_of_fold(examples, classifiers[: len(fits)], folds)
            )
            scores = {row.fit: row[metric] for row in metric_rows}
            trials += map(
                Trial,
                batch,
                map(list, batched(map(scores.get, range(len(fits))), folds)),
            )
    best = max(
        trials,
        key=lambda trial: -math.inf if trial.mean_score is None else trial.mean_score,
    )
    log.info(
        "Best of %d settings: %s, with a mean %s of %s",
        len(trials),
        best.learner,
        metric,
        best.mean_score,
    )
    result = SearchResult(
        trials, best, refitted.get(best.learner) or best.learner.fit(examples)
    )
    return result, [refitted[learner] for learner in extra_learners]


@dataclass(frozen=True)
class BestOf(Learner):
    """A learner that selects the best candidate in ``settings`` by cross-validation."""

    settings: tuple[Learner, ...]
    folds: int = FOLDS
    metric: str = "roc_auc"

    def search(self, examples: DataFrame) -> SearchResult:
        """Run the search on all examples."""
        return search(examples, self.settings, self.folds, self.metric)

    def can_carry(self, other: Learner) -> bool:
        return other.SHARES_PASSES and type(other) in map(type, self.settings)

    def fit_with(
        self, examples: DataFrame, extra_learners: Sequence[Learner]
    ) -> list[Classifier]:
        result, extra_classifiers = _search(
            examples, self.settings, self.folds, self.metric, extra_learners
        )
        return [result.classifier, *extra_classifiers]

    @classmethod
    def fit_together(cls, examples: DataFrame, fits: Sequence[Fit]) -> list[Classifier]:
        return [
            learner.search(examples.filter(row_filter)).classifier
            for learner, row_filter in fits
        ]


def learning_curve(
    examples: DataFrame,
    learner: Learner,
    fractions: Sequence[float] = TRAIN_FRACTIONS,
    folds: int = FOLDS,
) -> DataFrame:
    """Compute training and held-out ROC AUC per fold for each training fraction.

    Training subsets are stratified by class and nested: each is contained in all larger ones.
    """
    splits = [
        (fold, f"position < rint({literal(float(fraction))} * rows_total)")
        for fraction in fractions
        for fold in range(folds)
    ]
    classifiers = learner.fit_together(
        examples,
        [
            Fit(learner, f"fold <> {fold} AND {subset_filter}")
            for fold, subset_filter in splits
        ],
    )
    scores = score_with_classifiers(
        examples,
        classifiers,
        [f"fold = {fold} OR {subset_filter}" for fold, subset_filter in splits],
    )
    metric_rows = _evaluate_fits(
        scores.selectExpr("*", f"fold = fit % {folds} AS held_out"), "held_out"
    )
    aucs = {(row.fit, row.held_out): row.roc_auc for row in metric_rows}
    rows = []
    for step, (fraction, fit_indices) in enumerate(
        zip(fractions, batched(range(len(splits)), folds)), start=1
    ):
        n_train = (
            sum(
                row.n_loans
                for row in metric_rows
                if row.fit in fit_indices and not row.held_out
            )
            / folds
        )
        train_aucs, cv_aucs = (
            [aucs.get((fit_index, is_held_out)) for fit_index in fit_indices]
            for is_held_out in (False, True)
        )
        rows.append(
            (
                step,
                fraction,
                n_train,
                train_aucs,
                cv_aucs,
                *_mean_and_std(train_aucs),
                *_mean_and_std(cv_aucs),
            )
        )
    return create_local_df(
        examples.sparkSession,
        rows,
        "size_step int, train_fraction double, n_train double, train_aucs array<double>, cv_aucs array<double>, "
        "train_mean double, train_std double, cv_mean double, cv_std double",
    )


def _evaluate_fits(scores: DataFrame, *extra_keys: str) -> list:
    """Collect row counts and classification metrics, grouped by fit and any ``extra_keys``."""
    keys = ["fit", *extra_keys]
    cumulative_counts = cumulative_counts_by_score(
        scores.withColumnRenamed("label", "default_flag"), keys
    )
    return classification_metrics(cumulative_counts, keys).collect()


def _mean_and_std(scores: Sequence[float | None]) -> tuple[float | None, float | None]:
    valid_scores = [score for score in scores if score is not None]
    return (fmean(valid_scores), pstdev(valid_scores)) if valid_scores else (None, None)
