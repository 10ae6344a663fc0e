"""Turning scored rows, which have a ``default_probability``, into scores, tiers and decisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql import to_column_exprs, quote_identifiers
from loanloom.functions.values import finite
from loanloom.roles import ColumnRoles

_PROBABILITY_COLUMN = "default_probability"

# Applicant-facing outputs. The probability is rounded to four decimals; all other fields use the unrounded value.
ROUNDED_PROBABILITY = f"round({_PROBABILITY_COLUMN}, 4) AS {_PROBABILITY_COLUMN}"
RISK_SCORE = f"{risk.risk_score(_PROBABILITY_COLUMN)} AS risk_score"
DECISION_EXPRS = (
    f"{risk.decision_tier(_PROBABILITY_COLUMN)} AS risk_tier",
    f"{risk.recommendation(_PROBABILITY_COLUMN)} AS approval_recommendation",
)


def portfolio_scores(
    scored_df: DataFrame, keep: Sequence[str], threshold: float = risk.DEFAULT_THRESHOLD
) -> DataFrame:
    """Select the ``keep`` columns, probability, binary prediction, risk score and tier for booked loans."""
    prediction_expr = f"{risk.predicted_default(_PROBABILITY_COLUMN, threshold)} AS default_prediction"
    return scored_df.selectExpr(
        *quote_identifiers(keep),
        _PROBABILITY_COLUMN,
        prediction_expr,
        RISK_SCORE,
        f"{risk.portfolio_tier(_PROBABILITY_COLUMN)} AS risk_tier",
    )


def select_decisions(scored_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the ``keep`` columns, probability, risk score, tier and recommendation for applications."""
    return scored_df.selectExpr(
        *quote_identifiers(keep), ROUNDED_PROBABILITY, RISK_SCORE, *DECISION_EXPRS
    )


def tier_summary(
    scored_df: DataFrame, roles: ColumnRoles, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate loan count, exposure, and predicted and observed risk by group and decision tier."""
    agg_exprs = to_column_exprs(
        "count(*) AS n_loans",
        f"coalesce(sum({finite('loan_amount')}), 0D) AS total_amount",
        f"avg({_PROBABILITY_COLUMN}) AS avg_probability",
        "avg(risk_score) AS avg_risk_score",
        f"avg({roles.label}) AS default_rate",
    )
    decisions = scored_df.selectExpr("*", RISK_SCORE, *DECISION_EXPRS)
    return decisions.groupBy(
        *quote_identifiers(keys), "risk_tier", "approval_recommendation"
    ).agg(*agg_exprs)
