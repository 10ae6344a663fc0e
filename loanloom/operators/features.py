"""Row-level derived loan features. Each feature is added only if its source columns are present."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import combinations, combinations_with_replacement
from string import Formatter

from pyspark.sql import DataFrame

from loanloom.functions.sql import ident, literal, with_columns
from loanloom.functions.values import as_date, finite

DATE_PARTS = ("year", "month", "quarter")
DAYS_PER_MONTH = 30

# SQL templates with column names in braces. Income is floored at 1, and credit scores range from 300 to 850.
INTERACTIONS = {
    "payment_income_ratio": "{scheduled_payment_amount} / if({income} < 1, 1, {income})",
    "loan_to_income": "{loan_amount} / if({income} < 1, 1, {income})",
    "dti_utilization": "{debt_to_income_ratio} * {utilization_ratio}",
    "credit_dti_interaction": "({credit_score} - 300) / 550 * (1 - {debt_to_income_ratio})",
}

# Credit policy thresholds, as SQL conditions with column names in braces.
RISK_FLAGS = {
    "high_dti_flag": "{debt_to_income_ratio} > 0.43D",
    "low_credit_flag": "{credit_score} < 620",
    "serious_delinquency_flag": "{max_days_late} > 60",
    "multiple_missed_payments_flag": "{num_missed_payments} > 2",
    "underpayment_flag": "{avg_payment_ratio} < 0.9D",
}


def _render_applicable_formulas(
    df: DataFrame, formulas: Mapping[str, str], wrap_column: Callable[[str], str]
) -> dict[str, str]:
    """Render the formulas as SQL, skipping any whose source columns are not all in ``df``."""
    exprs = {column: wrap_column(ident(column)) for column in df.columns}
    return {
        name: formula.format_map(exprs)
        for name, formula in formulas.items()
        if _parse_formula_columns(formula) <= exprs.keys()
    }


def _parse_formula_columns(formula: str) -> set[str]:
    return {column for _, column, _, _ in Formatter().parse(formula) if column}


def get_source_columns(name: str, date_column: str | None) -> set[str | None]:
    """Return the source columns of a derived feature. Any other column is its own source."""
    if name == "loan_age_months":
        return {date_column}
    formulas = (
        INTERACTIONS | RISK_FLAGS | {"high_risk_flag": " OR ".join(RISK_FLAGS.values())}
    )
    return _parse_formula_columns(formulas[name]) if name in formulas else {name}


def date_part_columns(date_column: str) -> list[str]:
    """Return the year, month and quarter column names for a date column."""
    return [f"{date_column}_{part}" for part in DATE_PARTS]


def add_time_features(df: DataFrame, date_column: str, as_of: date) -> DataFrame:
    """Add a date's year, month and quarter, and ``loan_age_months`` at ``as_of``. Unparseable dates yield nulls."""
    parts = {
        name: f"{part}(_day)"
        for name, part in zip(date_part_columns(date_column), DATE_PARTS)
    }
    age = {"loan_age_months": f"datediff({literal(as_of)}, _day) / {DAYS_PER_MONTH}"}
    return with_columns(
        df.selectExpr("*", f"{as_date(df.schema[date_column])} AS _day"), parts | age
    ).drop("_day")


def add_interactions(df: DataFrame) -> DataFrame:
    """Add the ratios and products of ``INTERACTIONS``; they are null where an input is missing."""
    return with_columns(df, _render_applicable_formulas(df, INTERACTIONS, finite))


def add_risk_flags(df: DataFrame, computed_columns: Sequence[str] = ()) -> DataFrame:
    """Add the 0/1 ``RISK_FLAGS`` (0 where an input is missing) and ``high_risk_flag``, which is 1 if any is set.

    ``computed_columns`` are first rounded to nine decimals so that floating-point summation order cannot flip a flag.
    The target column is never treated as a flag, regardless of its name.
    """
    to_round = {ident(column) for column in computed_columns}
    conditions = _render_applicable_formulas(
        df,
        RISK_FLAGS,
        lambda x: f"round({finite(x)}, 9)" if x in to_round else finite(x),
    )
    if conditions:
        conditions["high_risk_flag"] = " OR ".join(conditions.values())
    return with_columns(
        df, {name: f"if({condition}, 1, 0)" for name, condition in conditions.items()}
    )


def add_polynomial_features(
    df: DataFrame,
    columns: Sequence[str],
    degree: int = 2,
    interactions_only: bool = True,
) -> DataFrame:
    """Add products of two to ``degree`` columns, named ``a_x_b``. Includes powers unless ``interactions_only``."""
    if degree < 1:
        raise ValueError("degree must be at least 1")
    combine = combinations if interactions_only else combinations_with_replacement
    terms = [
        factors for size in range(2, degree + 1) for factors in combine(columns, size)
    ]
    cleaned = with_columns(df, {column: finite(ident(column)) for column in columns})
    return with_columns(
        cleaned,
        {"_x_".join(factors): " * ".join(map(ident, factors)) for factors in terms},
    )
