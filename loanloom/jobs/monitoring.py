"""Portfolio monitoring job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from loanloom.execution import run_concurrently
from loanloom.jobs.ingestion import load_reports
from loanloom.operators.monitoring import (
    portfolio_status,
    recent_reports,
    filter_reports_by_date,
)
from loanloom.sources.storage import publish_table


def monitor(
    report_files: DataFrame, start: date, end: date, output_dir: str
) -> DataFrame:
    """Publish each portfolio's ``status`` and ``recent_reports`` for a date range, and return the status.

    Unreadable files are listed in ``skipped_files``. A range with no reports produces empty tables.
    """
    reports = filter_reports_by_date(load_reports(report_files, output_dir), start, end)
    status_df, _ = run_concurrently(
        report_files.sparkSession,
        lambda: publish_table(portfolio_status(reports), f"{output_dir}/status"),
        lambda: publish_table(recent_reports(reports), f"{output_dir}/recent_reports"),
    )
    return status_df
