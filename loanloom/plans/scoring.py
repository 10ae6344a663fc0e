"""Queries that score loans and applications with stored models, and explain the scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.analysis import STRESS_SCENARIOS
from loanloom.jobs.scoring import decide_requests, score_loans
from loanloom.models import explanations, scorecard
from loanloom.models.scenarios import partial_dependence, what_if
from loanloom.operators.scoring import ROUNDED_PROBABILITY, RISK_SCORE, tier_summary
from loanloom.plans.common import (
    ROLES,
    resolve_output_dir,
    read_loans,
    load_stored_model,
)
from loanloom.sources.requests import validate_applications
from loanloom.sources.tables import read_table


def score_portfolio(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each loan's default probability, prediction, risk score and tier."""
    model = load_stored_model(spark, data_dir, "portfolio")
    return score_loans(
        model,
        read_loans(spark, data_dir),
        f"{resolve_output_dir(spark, output)}/portfolio_scores",
    )


def portfolio_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loan volume, exposure, and predicted and observed defaults by dataset and risk tier."""
    scored_df = load_stored_model(spark, data_dir, "portfolio").transform(
        read_loans(spark, data_dir)
    )
    return tier_summary(scored_df, ROLES, ["dataset"])


def apply_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each loan with the stored scorecard and count its features with no matching bin."""
    scored_df = scorecard.apply_scorecard(
        read_loans(spark, data_dir), read_table(spark, data_dir, "scorecard_points")
    )
    return scored_df.select("loan_id", "score", "n_unmatched")


def decide_batch_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return decisions for valid batch requests; quarantine invalid ones with their validation errors."""
    model = load_stored_model(spark, data_dir, "application")
    return decide_requests(
        model,
        read_table(spark, data_dir, "batch_requests"),
        resolve_output_dir(spark, output),
    )


def explain_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five features contributing to each valid application's score."""
    validated_df = validate_applications(read_table(spark, data_dir, "applications"))
    valid_df = (
        validated_df.filter("size(faulty_fields) = 0")
        .drop("faulty_fields", "received_at")
        .distinct()
    )
    factors_df = explanations.top_factors(
        load_stored_model(spark, data_dir, "application"), valid_df
    )
    output_columns = [
        "application_id",
        "factor_rank",
        "customer_id",
        "feature",
        "contribution",
        "importance",
    ]
    return factors_df.selectExpr(*output_columns, ROUNDED_PROBABILITY, RISK_SCORE)


def global_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the portfolio model's features by mean absolute contribution across all loans."""
    return explanations.global_importance(
        load_stored_model(spark, data_dir, "portfolio"), read_loans(spark, data_dir)
    )


def shuffled_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio model's permutation importance as the drop in test accuracy over ten repeats."""
    model = load_stored_model(spark, data_dir, "portfolio")
    return explanations.permutation_importance(
        model, read_loans(spark, data_dir, "test"), ROLES, model.features
    )


def what_if_scenarios(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[str, Mapping[str, Any]] = STRESS_SCENARIOS,
) -> DataFrame:
    """Compute the change in every loan's default probability under each scenario."""
    return what_if(
        load_stored_model(spark, data_dir, "portfolio"),
        read_loans(spark, data_dir),
        ROLES.key,
        scenarios,
    )


def _compute_partial_dependence(
    spark: SparkSession, data_dir: str, plots: Sequence[Sequence[str]]
) -> DataFrame:
    return partial_dependence(
        load_stored_model(spark, data_dir, "portfolio"),
        read_loans(spark, data_dir, "test"),
        plots,
    )


def partial_dependence_curves(
    spark: SparkSession, data_dir: str, features: Sequence[str] = ROLES.numerical
) -> DataFrame:
    """Compute the test loans' mean default probability over a grid of values for each numeric feature."""
    return _compute_partial_dependence(
        spark, data_dir, [[feature] for feature in features]
    ).selectExpr(
        "features[0] AS feature",
        "grid_numbers[0] AS grid_number",
        "grid_values[0] AS grid_value",
        "avg_probability",
    )


def partial_dependence_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test loans' mean default probability over a grid of credit score and debt-to-income ratio."""
    return _compute_partial_dependence(
        spark, data_dir, [["credit_score", "debt_to_income_ratio"]]
    ).selectExpr(
        "grid_numbers[0] AS score_number",
        "grid_numbers[1] AS ratio_number",
        "grid_values[0] AS credit_score",
        "grid_values[1] AS debt_to_income_ratio",
        "avg_probability",
    )
