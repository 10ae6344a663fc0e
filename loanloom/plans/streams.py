"""Queries that run a streaming job on the available input and return its output table.

Rerunning a query with the same ``output`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans.common import resolve_output_dir, load_stored_model
from loanloom.sources.tables import read_table, stream_table
from loanloom.streaming.applications import DECIDED_FILTER, decide_applications
from loanloom.streaming.predictions import (
    start_clean_log_stream,
    start_daily_psi_stream,
    start_daily_statistics_stream,
)
from loanloom.streaming.reports import start_retraining_status_stream


def stream_application_decisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one decision per valid application, even with late or duplicate records."""
    model = load_stored_model(spark, data_dir, "application")
    applications = stream_table(spark, data_dir, "applications")
    decisions = decide_applications(
        model, applications, resolve_output_dir(spark, output)
    ).finish()
    return decisions.filter(DECIDED_FILTER).drop("outcome", "faulty_fields")


def stream_prediction_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the deduplicated prediction log."""
    return start_clean_log_stream(
        stream_table(spark, data_dir, "prediction_log"),
        resolve_output_dir(spark, output),
    ).finish()


def stream_prediction_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily score statistics and risk tier shares per model."""
    return start_daily_statistics_stream(
        stream_table(spark, data_dir, "prediction_log"),
        resolve_output_dir(spark, output),
    ).finish()


def stream_daily_psi(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each model's daily PSI against its validation scores, with retraining alerts."""
    prediction_log = stream_table(spark, data_dir, "prediction_log")
    baseline_scores = read_table(spark, data_dir, "validation_scores")
    return start_daily_psi_stream(
        prediction_log, baseline_scores, resolve_output_dir(spark, output)
    ).finish()


def stream_retraining_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each portfolio's retraining status based on its latest drift report."""
    return start_retraining_status_stream(
        stream_table(spark, data_dir, "drift_reports"),
        resolve_output_dir(spark, output),
    ).finish()
