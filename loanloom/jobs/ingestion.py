"""File ingestion jobs. Unreadable records and files are quarantined alongside the output and reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import checkpoint, run_concurrently
from loanloom.jobs.reporting import set_aside
from loanloom.sources.csv_text import (
    parse_loan_files,
    parse_loan_folder,
    parse_prediction_files,
)
from loanloom.sources.reports import parse_reports
from loanloom.sources.storage import publish_table


def ingest_loans(files: DataFrame, output_dir: str) -> DataFrame:
    """Parse loan files, write valid records to ``loans`` and invalid ones to ``quarantine``, and return all records."""
    return _publish_loans(checkpoint(parse_loan_files(files)), output_dir)


def ingest_loan_folder(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Ingest a directory of loan files of any size, with the same outputs as ``ingest_loans``."""
    return _publish_loans(checkpoint(parse_loan_folder(spark, input_dir)), output_dir)


def _publish_loans(records: DataFrame, output_dir: str) -> DataFrame:
    valid_df = records.filter("status = 'ok'").drop("status", "raw_line")
    invalid_df = records.filter("status <> 'ok'").select(
        "file_name", "line_number", "status", "raw_line"
    )
    run_concurrently(
        records.sparkSession,
        lambda: publish_table(valid_df, f"{output_dir}/loans"),
        lambda: set_aside(invalid_df, f"{output_dir}/quarantine", "loan records"),
    )
    return records.drop("raw_line")


def load_predictions(files: DataFrame, output_dir: str) -> DataFrame:
    """Load records from prediction CSV files. Unreadable files are listed in ``skipped_files``."""
    predictions, skipped_files = parse_prediction_files(files)
    set_aside(
        skipped_files, f"{output_dir}/skipped_files", "unreadable prediction files"
    )
    return predictions


def load_reports(files: DataFrame, output_dir: str) -> DataFrame:
    """Load drift reports into a flattened history table. Unreadable files are listed in ``skipped_files``."""
    reports = checkpoint(parse_reports(files).drop("feature_tests"))
    skipped_files = reports.filter("NOT readable").select(
        "report_id", "portfolio_id", "file_name"
    )
    set_aside(skipped_files, f"{output_dir}/skipped_files", "unreadable drift reports")
    return reports.filter("readable").drop("file_name", "readable")
