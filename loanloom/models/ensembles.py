"""Model ensembles: soft voting, stacking, and blending weights learned from validation scores."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import (
    checkpoint,
    run_concurrently,
    collect_bounded,
    create_local_df,
)
from loanloom.functions.sql import (
    sum_exprs,
    array_of,
    to_column_exprs,
    ident,
    literal,
    with_columns,
)
from loanloom.models.base import (
    Classifier,
    Fit,
    Learner,
    load_classifier,
    save_classifier,
)
from loanloom.models.logistic import Logistic, LogisticClassifier
from loanloom.models.tuning import FOLDS, build_fold_fits, score_out_of_fold
from loanloom.operators.reshape import union_tables

MAX_MEMBERS = 1_000


@dataclass(frozen=True)
class EnsembleClassifier(Classifier):
    """Combines member probabilities by averaging or logistic regression. Scoring also adds each as ``p_<name>``."""

    members: Mapping[str, Classifier]
    combiner: LogisticClassifier | None = None

    def score(self, df: DataFrame, column: str = "default_probability") -> DataFrame:
        for name, member in self.members.items():
            df = member.score(df, f"p_{name}")
        inputs = [ident(f"p_{name}") for name in self.members]
        combined_expr = (
            self.combiner.probability(inputs)
            if self.combiner
            else f"{sum_exprs(inputs)} / {len(inputs)}"
        )
        return with_columns(df, {column: combined_expr})

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        members = {
            name: save_classifier(spark, f"{folder}/{name}", member)
            for name, member in self.members.items()
        }
        return {
            "members": members,
            "combiner": self.combiner and self.combiner.save(spark, folder),
        }

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, saved: dict[str, Any]
    ) -> EnsembleClassifier:
        members = {
            name: load_classifier(spark, f"{folder}/{name}", state)
            for name, state in saved["members"].items()
        }
        return cls(
            members,
            saved["combiner"]
            and LogisticClassifier.load(spark, folder, saved["combiner"]),
        )


@dataclass(frozen=True, eq=False)
class Voting(Learner):
    """Fits the named members concurrently, sharing data passes where possible, and averages their probabilities."""

    members: Mapping[str, Learner]

    @classmethod
    def fit_together(
        cls, examples: DataFrame, fits: Sequence[Fit]
    ) -> list[EnsembleClassifier]:
        return [
            learner.fit(examples.filter(row_filter)) for learner, row_filter in fits
        ]

    def fit(self, examples: DataFrame) -> EnsembleClassifier:
        groups: dict[str, list[str]] = {}
        for name, member in self.members.items():
            compatible_leaders = [
                leader for leader in groups if self.members[leader].can_carry(member)
            ]
            if compatible_leaders:
                groups[compatible_leaders[0]].append(name)
            else:
                groups[name] = []

        def fit_group(
            leader: str, others: list[str]
        ) -> Iterator[tuple[str, Classifier]]:
            learners = [self.members[name] for name in others]
            return zip(
                [leader, *others], self.members[leader].fit_with(examples, learners)
            )

        results = run_concurrently(
            examples.sparkSession,
            *(partial(fit_group, *group) for group in groups.items()),
        )
        fitted = dict(chain(*results))
        return EnsembleClassifier({name: fitted[name] for name in self.members})


@dataclass(frozen=True, eq=False)
class Stacking(Voting):
    """Fits the members, then a logistic regression meta-learner on their out-of-fold probabilities."""

    combiner: Logistic = Logistic()
    folds: int = FOLDS

    def fit(self, examples: DataFrame) -> EnsembleClassifier:
        fold_fits = [
            fit
            for learner in self.members.values()
            for fit in build_fold_fits(learner, self.folds)
        ]
        fitted = iter(
            _fit_by_learner_type(
                examples, [*fold_fits, *map(Fit, self.members.values())]
            )
        )
        oof_scores = [
            score_out_of_fold(
                examples, list(islice(fitted, self.folds)), self.folds
            ).selectExpr("*", f"{literal(name)} AS model_name", "label AS default_flag")
            for name in self.members
        ]
        combiner = self.combiner.fit(
            _build_meta_features(
                union_tables(oof_scores), "row_key", list(self.members)
            )
        )
        return EnsembleClassifier(dict(zip(self.members, fitted)), combiner)


def _fit_by_learner_type(examples: DataFrame, fits: Sequence[Fit]) -> list[Classifier]:
    """Fit one classifier per spec. Learners of the same type share data passes; different types run concurrently."""
    fits_by_type = defaultdict(list)
    for fit in fits:
        fits_by_type[type(fit.learner)].append(fit)
    jobs = (
        partial(learner_type.fit_together, examples, specs)
        for learner_type, specs in fits_by_type.items()
    )
    fitted = dict(
        zip(fits_by_type, map(iter, run_concurrently(examples.sparkSession, *jobs)))
    )
    return [next(fitted[type(fit.learner)]) for fit in fits]


def _build_meta_features(
    scores: DataFrame, row_key: str, models: Sequence[str]
) -> DataFrame:
    """Pivot the models' probabilities into labelled feature arrays, keeping only rows scored by every model."""
    features = array_of(
        f"max(if(model_name = {literal(model)}, default_probability, NULL))"
        for model in models
    )
    pivoted_df = scores.groupBy(ident(row_key)).agg(
        *to_column_exprs("max(default_flag) AS label", f"{features} AS features")
    )
    return checkpoint(
        pivoted_df.filter("forall(features, p -> p IS NOT NULL)").select(
            "label", "features"
        )
    )


def ensemble_weights(scores: DataFrame, row_key: str = "loan_id") -> DataFrame:
    """Fit a logistic regression on all models' scores and return each model's coefficient and sum-normalized weight.

    Weights may be negative. The fit requires both classes; otherwise the coefficients and weights are null.
    """
    models = sorted(
        row[0]
        for row in collect_bounded(
            scores.select("model_name").distinct(), MAX_MEMBERS, "models to weigh"
        )
    )
    examples = _build_meta_features(scores, row_key, models)
    n_loans, n_defaults = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    coefficients = (
        Logistic().fit(examples).coefficients
        if 0 < n_defaults < n_loans
        else [None] * len(models)
    )
    total = sum(filter(None, coefficients))
    rows = [
        (model, n_loans, coef, coef / total if total else None)
        for model, coef in zip(models, coefficients)
    ]
    return create_local_df(
        scores.sparkSession,
        rows,
        "model_name string, n_loans bigint, coefficient double, weight double",
    )
