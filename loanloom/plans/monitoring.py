"""Drift monitoring queries for features, scores and stored reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.risk import equal_width_tier
from loanloom.functions.values import utc_date
from loanloom.jobs import drift as drift_job
from loanloom.jobs.monitoring import monitor
from loanloom.operators import drift, monitoring
from loanloom.operators.curves import filter_valid_scores
from loanloom.operators.profiling import baseline_statistics
from loanloom.plans.common import (
    BY_MODEL,
    REPORTING_DATE,
    ROLES,
    loan_source,
    resolve_output_dir,
    read_loans,
    build_default_config,
    load_stored_model,
)
from loanloom.sources.reports import parse_reports
from loanloom.sources.tables import read_table

# The default monitoring window is the 30 days up to the reporting date.
START = REPORTING_DATE - timedelta(30)
END = REPORTING_DATE


def detect_drift(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the drift job for the portfolio model on the current loans, and return its retraining decision."""
    config = build_default_config(spark, data_dir, output)
    model = load_stored_model(spark, data_dir, "portfolio")
    return drift_job.detect_drift(
        spark, config, loan_source(data_dir, "current"), model
    )


def drift_baseline_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline statistics for drift detection, per dataset and feature."""
    return baseline_statistics(read_loans(spark, data_dir), ROLES, ["dataset"])


def _read_train_and_current(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_loans(spark, data_dir, "train"), read_loans(spark, data_dir, "current")


def numeric_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric feature for drift between the training and current loans."""
    return drift.numeric_drift(
        *_read_train_and_current(spark, data_dir), ROLES.numerical
    )


def categorical_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each categorical feature for drift between the training and current loans."""
    return drift.categorical_drift(
        *_read_train_and_current(spark, data_dir), ROLES.categorical
    )


def _read_logged_scores(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    scores_df = filter_valid_scores(read_table(spark, data_dir, "prediction_log"))
    return monitoring.deduplicate_predictions(
        scores_df, "model_name", "default_probability", *more
    )


def prediction_psi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's population stability index (PSI) by bin, comparing logged and validation scores."""
    expected_df = filter_valid_scores(read_table(spark, data_dir, "validation_scores"))
    return drift.population_stability(
        expected_df, _read_logged_scores(spark, data_dir), BY_MODEL
    )


def prediction_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logged score statistics and the risk tier distribution per model and month."""
    month_expr = f"trunc({utc_date('scored_at')}, 'month') AS month_start"
    return drift.score_statistics(
        _read_logged_scores(spark, data_dir, month_expr), [*BY_MODEL, "month_start"]
    )


def equal_width_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each logged prediction to one of five equal-width risk tiers, or 0 if its probability is invalid."""
    tier_expr = f"{equal_width_tier('default_probability')} AS risk_tier"
    return monitoring.deduplicate_predictions(
        read_table(spark, data_dir, "prediction_log"), "model_name", tier_expr
    )


def live_performance_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live model's weekly performance metrics on loans with known outcomes."""
    return monitoring.weekly_performance(
        read_table(spark, data_dir, "prediction_log"), read_loans(spark, data_dir)
    )


def recent_predictions(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Return the latest 20 logged predictions in the date range."""
    return monitoring.recent_predictions(
        read_table(spark, data_dir, "prediction_log"), start, end
    )


def monitor_dashboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = START,
    end: date = END,
) -> DataFrame:
    """Run the monitoring job, and return each portfolio's stability, performance and default-rate status."""
    return monitor(
        read_table(spark, data_dir, "drift_reports"),
        start,
        end,
        resolve_output_dir(spark, output),
    )


def _read_drift_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_reports(read_table(spark, data_dir, "drift_reports"))


def recent_drift_reports(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Return summary metrics for each portfolio's latest 20 drift reports in the date range."""
    return monitoring.recent_reports(
        monitoring.filter_reports_by_date(
            _read_drift_reports(spark, data_dir), start, end
        )
    )


def retraining_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining decision and its reasons for each stored drift report."""
    return monitoring.retraining_decisions(_read_drift_reports(spark, data_dir))


def monitor_time_series(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Build time series of PSI, performance metrics and risk tier shares from reports in the date range."""
    return monitoring.time_series(
        monitoring.filter_reports_by_date(
            _read_drift_reports(spark, data_dir), start, end
        )
    )


def feature_drift_status(
    spark: SparkSession, data_dir: str, start: date = START, end: date = END
) -> DataFrame:
    """Return per-feature drift test results from reports in the date range."""
    return monitoring.feature_status(
        monitoring.filter_reports_by_date(
            _read_drift_reports(spark, data_dir), start, end
        )
    )
