"""Model monitoring tables built from parsed drift reports and the prediction log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.execution import checkpoint
from loanloom.functions.risk import TIER_NAMES, TIER_SHARE_COLUMNS
from loanloom.functions.sql import (
    case_when,
    to_column_exprs,
    literal,
    over,
    with_columns,
)
from loanloom.functions.values import utc_date, utc_minute, within_days
from loanloom.operators.curves import (
    classification_metrics,
    cumulative_counts_by_score,
    filter_valid_scores,
)
from loanloom.operators.drift import (
    HIGH_PSI,
    LOWEST_GOOD_AUC,
    MEDIUM_PSI,
    retraining_tests,
)
from loanloom.operators.joins import join_lookup
from loanloom.sources.reports import PERFORMANCE_METRICS, SUMMARY_FLAGS

RECENT_ROWS = 20
MIN_RATE_CHANGE = 0.0001

# Status labels, in order: above each threshold, at or below the last threshold, and null.
PSI_LIMITS = (HIGH_PSI, MEDIUM_PSI)
PSI_STATUSES = (
    "High drift detected - retraining recommended",
    "Medium drift - monitor closely",
    "Low drift - model stable",
    "No data available",
)
AUC_LIMITS = (0.8, 0.7, 0.6)
AUC_STATUSES = (
    "Excellent performance",
    "Good performance",
    "Fair performance - consider improvements",
    "Poor performance - retraining needed",
    "No performance data available",
)

DRIFTED_FEATURE_COUNT = "size(filter(feature_tests, test -> test.drift_detected))"

HEADLINE_COLUMNS = (
    "prediction_psi",
    *SUMMARY_FLAGS,
    *(f"performance_{metric}" for metric in PERFORMANCE_METRICS),
    "pred_mean",
)

_REPORT_KEYS = ("report_id", "portfolio_id", "report_time")


def filter_reports_by_date(reports: DataFrame, start: date, end: date) -> DataFrame:
    """Filter reports to a UTC date range, including the midnight that ends the range."""
    return reports.filter(within_days("report_time", start, end))


def retraining_decisions(
    reports: DataFrame, psi_threshold: float = HIGH_PSI
) -> DataFrame:
    """Return whether the model needs retraining, and why, for each readable report."""
    conditions = retraining_tests(
        "prediction_psi",
        f"{DRIFTED_FEATURE_COUNT} > 0",
        "performance_auc",
        psi_threshold,
    )
    columns = [f"{condition} AS {name}" for name, condition in conditions.items()]
    return reports.filter("readable").selectExpr("report_id", "portfolio_id", *columns)


def time_series(reports: DataFrame) -> DataFrame:
    """Unpivot PSI, performance and tier shares to one row per report, ``chart`` and ``series``, dropping nulls."""
    series = [
        ("psi", "PSI", "prediction_psi"),
        *(
            ("performance", metric.upper(), f"performance_{metric}")
            for metric in PERFORMANCE_METRICS
        ),
        *(
            ("risk_tiers", f"{name} Risk", f"pred_{share}")
            for name, share in zip(TIER_NAMES, TIER_SHARE_COLUMNS)
        ),
    ]
    stack_args = ", ".join(
        f"{literal(chart)}, {literal(name)}, {column}" for chart, name, column in series
    )
    stacked = reports.selectExpr(
        *_REPORT_KEYS,
        f"stack({len(series)}, {stack_args}) AS (chart, series, series_value)",
    )
    return stacked.filter("series_value IS NOT NULL")


def feature_status(reports: DataFrame) -> DataFrame:
    """Explode the stored drift test results to one row per report and feature."""
    return reports.selectExpr(*_REPORT_KEYS, "inline_outer(feature_tests)").filter(
        "feature IS NOT NULL"
    )


def recent_reports(reports: DataFrame, limit: int = RECENT_ROWS) -> DataFrame:
    """Return the key metrics of each portfolio's latest reports. Spark applies ``limit`` before the shuffle."""
    rank = f"row_number() {over(['portfolio_id'], 'report_time DESC, report_id DESC')} AS recency_rank"
    minute = f"{utc_minute('report_time')} AS report_minute"
    ranked = reports.selectExpr(
        "portfolio_id", rank, "report_id", minute, *HEADLINE_COLUMNS
    )
    return ranked.filter(f"recency_rank <= {limit}")


def _status_sql(value: str, thresholds: Sequence[float], labels: Sequence[str]) -> str:
    conditions = [
        *(f"{value} > {literal(threshold)}" for threshold in thresholds),
        f"{value} IS NOT NULL",
    ]
    return case_when(zip(conditions, map(literal, labels)), literal(labels[-1]))


def portfolio_status(reports: DataFrame) -> DataFrame:
    """Summarize each portfolio's stability, performance and predicted default rate from its latest report."""

    def value_at_rank(rank: int, column: str) -> str:
        return f"max(if(recency_rank = {rank}, {column}, NULL))"

    metrics = to_column_exprs(
        f"{value_at_rank(1, 'report_id')} AS report_id",
        f"{value_at_rank(1, 'prediction_psi')} AS psi",
        f"{value_at_rank(1, 'performance_auc')} AS auc",
        f"{value_at_rank(1, 'pred_mean')} AS default_rate",
        f"{value_at_rank(2, 'pred_mean')} AS previous",
    )
    latest = recent_reports(reports, 2).groupBy("portfolio_id").agg(*metrics)
    report_counts = reports.groupBy("portfolio_id").agg(
        *to_column_exprs("count(*) AS n_reports")
    )
    change = "(default_rate - previous)"
    return report_counts.join(latest, "portfolio_id").selectExpr(
        "portfolio_id",
        "n_reports",
        "report_id",
        "psi",
        f"{_status_sql('psi', PSI_LIMITS, PSI_STATUSES)} AS psi_status",
        "auc",
        f"{_status_sql('auc', AUC_LIMITS, AUC_STATUSES)} AS auc_status",
        "default_rate",
        f"if(abs({change}) < {literal(MIN_RATE_CHANGE)}, 0D, try_divide(100 * {change}, previous)) AS change_pct",
    )


def format_for_display(status: DataFrame) -> DataFrame:
    """Format ``portfolio_status`` output with rounded metrics, a trend arrow and title-case column names."""
    trend_sql = (
        "format_string('%s %.1f%%', if(change_pct > 0, '↑', '↓'), abs(change_pct))"
    )
    formats = {
        "psi": "round(psi, 3)",
        "auc": "round(auc, 3)",
        "default_rate": "format_number(100 * default_rate, 2) || '%'",
        "change_pct": case_when(
            [("change_pct = 0", "'No change'"), ("change_pct <> 0", trend_sql)],
            "'No previous data'",
        ),
    }
    formatted = (
        with_columns(status, formats)
        .withColumnRenamed("change_pct", "change")
        .drop("report_id")
    )
    return formatted.toDF(
        *(name.replace("_", " ").title() for name in formatted.columns)
    )


def deduplicate_predictions(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``prediction_id`` and the given expressions, then deduplicate. Rows sharing an id are assumed equal."""
    return log_df.selectExpr("prediction_id", *columns).distinct()


def recent_predictions(
    log_df: DataFrame, start: date, end: date, limit: int = RECENT_ROWS
) -> DataFrame:
    """Return the latest deduplicated predictions in a date range, with timestamps formatted as strings.

    The results must fall in the latest ``limit`` distinct seconds, so only those rows are shuffled for deduplication.
    """
    in_range = log_df.filter(within_days("scored_at", start, end))
    seconds = (
        in_range.selectExpr("unix_seconds(scored_at) AS second")
        .distinct()
        .orderBy(F.desc("second"))
        .take(limit)
    )
    is_recent = (
        f"scored_at >= timestamp_seconds({seconds[-1].second}L)" if seconds else "false"
    )
    detail_columns = ["model_name", "loan_id", "customer_id", "default_probability"]
    candidates = deduplicate_predictions(
        in_range.filter(is_recent), "scored_at", *detail_columns
    )
    latest = candidates.orderBy(F.desc("scored_at"), F.desc("prediction_id")).limit(
        limit
    )
    rank = "row_number() OVER (ORDER BY scored_at DESC, prediction_id DESC) AS recency_rank"
    return latest.selectExpr(
        "prediction_id",
        rank,
        f"{utc_minute('scored_at')} AS scored_minute",
        *detail_columns,
    )


def weekly_performance(log_df: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute each live model's performance per UTC week, using predictions whose loan has a known outcome."""
    keys = ["model_name", "week_start"]
    week = f"trunc({utc_date('scored_at')}, 'week') AS week_start"
    valid_df = filter_valid_scores(log_df).filter("loan_id IS NOT NULL")
    predictions = checkpoint(
        deduplicate_predictions(
            valid_df, "model_name", week, "loan_id", "default_probability"
        )
    )
    outcomes = loans.filter("default_flag IN (0, 1)").select("loan_id", "default_flag")
    return classification_metrics(
        cumulative_counts_by_score(
            join_lookup(predictions, outcomes, ["loan_id"]), keys
        ),
        keys,
    ).selectExpr(
        *keys,
        "n_loans AS n_predictions",
        "tp + fn AS n_defaults",
        "roc_auc AS auc",
        "precision",
        "recall",
        "f1",
        f"coalesce(roc_auc < {literal(LOWEST_GOOD_AUC)}, false) AS degraded",
    )
