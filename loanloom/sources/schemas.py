"""Schemas for the lender's tables, as mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from loanloom.functions.sql import ident

LOAN_FEATURES = {
    "income": "double",
    "debt_to_income_ratio": "double",
    "loan_amount": "double",
    "interest_rate": "double",
    "credit_score": "double",
    "employment_status": "string",
    "housing_status": "string",
    "product_type": "string",
    "purpose": "string",
}

BUREAU_FIELDS = {
    "num_inquiries_12m": "int",
    "num_delinquencies_24m": "int",
    "oldest_credit_line_age": "int",
    "total_credit_lines": "int",
}

# Required application fields. The credit bureau fields are optional.
REQUIRED_APPLICATION_FIELDS = {
    "customer_id": "string",
    "loan_amount": "double",
    "interest_rate": "double",
    "term": "int",
    "income": "double",
    "debt_to_income_ratio": "double",
    "employment_status": "string",
    "housing_status": "string",
    "credit_score": "int",
    "purpose": "string",
}
APPLICATION_FIELDS = REQUIRED_APPLICATION_FIELDS | BUREAU_FIELDS

TABLES: dict[str, dict[str, str]] = {
    "loans": {
        "loan_id": "string",
        "customer_id": "string",
        "dataset": "string",
        "origination_date": "string",
        **LOAN_FEATURES,
        "default_flag": "int",
        "num_payments": "int",
        "avg_payment_ratio": "double",
        "max_days_late": "int",
        "pct_late_payments": "double",
        "scheduled_payment_amount": "double",
        "utilization_ratio": "double",
    },
    "payments": {
        "payment_id": "bigint",
        "loan_id": "string",
        "due_date": "date",
        "payment_amount": "double",
        "scheduled_payment_amount": "double",
        "days_late": "int",
    },
    "bureau_pulls": {
        "pull_id": "bigint",
        "customer_id": "string",
        "pulled_on": "date",
        "credit_score": "int",
        **BUREAU_FIELDS,
    },
    "applications": {
        "application_id": "bigint",
        "received_at": "timestamp_ltz",
        **APPLICATION_FIELDS,
    },
    "batch_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ltz",
        "body": "string",
    },
    "validation_scores": {
        "loan_id": "string",
        "model_name": "string",
        "default_probability": "double",
        "default_flag": "int",
    },
    "prediction_log": {
        "prediction_id": "bigint",
        "scored_at": "timestamp_ltz",
        "logged_at": "timestamp_ltz",
        "model_name": "string",
        "loan_id": "string",
        "customer_id": "string",
        "default_probability": "double",
    },
    "drift_reports": {
        "report_id": "bigint",
        "portfolio_id": "bigint",
        "file_name": "string",
        "body": "string",
    },
    "csv_files": {"file_name": "string", "body": "string"},
    "macro_months": {
        "month_end": "date",
        "gdp_growth": "double",
        "unemployment_rate": "double",
        "fed_funds_rate": "double",
        "hpi_yoy_change": "double",
    },
    "model_terms": {
        "term_id": "bigint",
        "model_name": "string",
        "feature": "string",
        "category": "string",
        "weight": "double",
        "center": "double",
    },
    "scorecard_points": {
        "bin_id": "bigint",
        "feature": "string",
        "kind": "string",
        "lower_bound": "double",
        "upper_bound": "double",
        "category": "string",
        "points": "int",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(
        f"{ident(name)} {data_type}" for name, data_type in columns.items()
    )
