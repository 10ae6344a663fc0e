"""Streaming job that updates each portfolio's retraining status from incoming drift reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import checkpoint
from loanloom.functions.sql import to_column_exprs
from loanloom.operators.drift import HIGH_PSI, retraining_tests
from loanloom.operators.monitoring import DRIFTED_FEATURE_COUNT
from loanloom.sources.reports import parse_reports
from loanloom.streaming.keyed import MergeOnReadTable
from loanloom.streaming.sinks import StreamingTable, for_each_batch


def start_retraining_status_stream(
    report_files: DataFrame,
    output: str,
    every: str | None = None,
    psi_threshold: float = HIGH_PSI,
) -> StreamingTable:
    """Upsert each portfolio's status from its latest report by timestamp, regardless of arrival order.

    Each file is parsed once, and the table is the only state. See ``read_skipped_files`` for files without a usable
    report.
    """
    metrics = f"prediction_psi AS psi, performance_auc AS auc, {DRIFTED_FEATURE_COUNT} AS n_drifted_features"
    reports_df = parse_reports(report_files).selectExpr(
        "portfolio_id",
        "file_name",
        "readable",
        f"struct(report_time, report_id, {metrics}) AS report",
    )
    table = MergeOnReadTable(
        f"{output}/table", ["portfolio_id"], newest="report_time DESC, report_id DESC"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        skipped_df = batch_df.filter("report.report_time IS NULL").selectExpr(
            "report.report_id",
            "portfolio_id",
            "file_name",
            "if(readable, 'no_timestamp', 'unreadable') AS reason",
        )
        table.upsert(_get_latest_status(batch_df, psi_threshold), batch_id)
        _skipped_files_table(output).upsert(skipped_df, batch_id)

    schema = _get_latest_status(reports_df, psi_threshold).schema
    return for_each_batch(
        reports_df,
        write_batch,
        lambda: table.read(reports_df.sparkSession, schema),
        output,
        every,
    )


def read_skipped_files(spark: SparkSession, output: str) -> DataFrame:
    """Return the report files that were unreadable or had no timestamp, with the ``reason`` each was skipped."""
    return _skipped_files_table(output).read(spark)


def _skipped_files_table(output: str) -> MergeOnReadTable:
    return MergeOnReadTable(f"{output}/skipped_files", ["report_id"])


def _get_latest_status(reports_df: DataFrame, psi_threshold: float) -> DataFrame:
    retrain_expr = retraining_tests(
        "psi", "n_drifted_features > 0", "auc", psi_threshold
    )["retraining_needed"]
    return (
        reports_df.filter("report.report_time IS NOT NULL")
        .groupBy("portfolio_id")
        .agg(*to_column_exprs("max(report) AS latest"))
        .select("portfolio_id", "latest.*")
        .selectExpr(
            "portfolio_id",
            "report_id",
            "* EXCEPT (portfolio_id, report_id)",
            f"{retrain_expr} AS retraining_needed",
        )
    )
