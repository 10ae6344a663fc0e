"""Queries that ingest source files and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.ingestion import ingest_loans, load_predictions, load_reports
from loanloom.plans.common import resolve_output_dir
from loanloom.sources.requests import validate_requests, explode_request_errors
from loanloom.sources.tables import read_table


def ingest_loan_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid loans as a typed table, quarantine invalid ones, and return every record with its status."""
    return ingest_loans(
        read_table(spark, data_dir, "csv_files"), resolve_output_dir(spark, output)
    )


def load_prediction_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load prediction files with differing schemas into one typed table and record any skipped files."""
    return load_predictions(
        read_table(spark, data_dir, "csv_files"), resolve_output_dir(spark, output)
    )


def load_drift_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flatten the stored drift reports into one history table and record any skipped files."""
    return load_reports(
        read_table(spark, data_dir, "drift_reports"), resolve_output_dir(spark, output)
    )


def validate_batch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors in the batch scoring requests: malformed bodies, missing fields and wrong types."""
    return explode_request_errors(
        validate_requests(read_table(spark, data_dir, "batch_requests"))
    )
