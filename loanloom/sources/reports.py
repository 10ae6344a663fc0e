"""Schemas, readers and writers for JSON drift reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import ensure_parallelism
from loanloom.functions.json_values import (
    cast_json_document,
    json_boolean,
    json_integer,
    json_number,
    json_text,
    parse_document,
)
from loanloom.functions.risk import TIER_SHARE_COLUMNS
from loanloom.functions.sql import computed_once
from loanloom.functions.values import iso_timestamp
from loanloom.sources.schemas import to_ddl
from loanloom.sources.storage import write_json
from loanloom.sources.tables import read_text_files

# Field names in a report's nested objects.
PERFORMANCE_METRICS = ("auc", "precision", "recall", "f1")
PREDICTION_STATS = (
    "mean",
    "std",
    "min",
    "max",
    "median",
    "p10",
    "p90",
    *TIER_SHARE_COLUMNS,
)
NUMERIC_TESTS = ("mean_ref", "mean_current", "std_diff", "ks_statistic", "ks_pvalue")
CATEGORICAL_TESTS = ("chi2_statistic", "chi2_pvalue", "js_divergence")
SUMMARY_FLAGS = ("prediction_drift_detected", "any_feature_drift_detected")


def _variant_struct_type(field_names: Iterable[str], **nested_types: str) -> str:
    return f"struct<{to_ddl(dict.fromkeys(field_names, 'variant') | nested_types)}>"


# Leaf fields are read as variants and cast individually, so an invalid value does not affect other fields.
REPORT_SCHEMA = _variant_struct_type(
    ["timestamp", "n_current", "prediction_psi", *SUMMARY_FLAGS],
    current_prediction_stats=_variant_struct_type(PREDICTION_STATS),
    performance_metrics=_variant_struct_type(PERFORMANCE_METRICS),
)
# Feature drift makes up most of a report, so it is read separately and jobs that do not use it avoid the cost.
FEATURE_DRIFT_SCHEMA = f"map<string, {_variant_struct_type([*NUMERIC_TESTS, *CATEGORICAL_TESTS, 'drift_detected'])}>"


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse and flatten report files from a batch or streaming DataFrame.

    ``readable`` indicates whether the body is a single complete JSON object. Fields that are missing or have the
    wrong type are null, and ``feature_tests`` lists the entries of ``feature_drift``.
    """
    test_fields = ", ".join(
        f"{json_number(f'entry.value.{name}')} AS {name}"
        for name in NUMERIC_TESTS + CATEGORICAL_TESTS
    )
    entry_struct = f"struct(entry.key AS feature, {test_fields}, {json_boolean('entry.value.drift_detected')} AS drift_detected)"
    performance_exprs = [
        f"{json_number(f'report.performance_metrics.{m}')} AS performance_{m}"
        for m in PERFORMANCE_METRICS
    ]
    prediction_exprs = [
        f"{json_number(f'report.current_prediction_stats.{s}')} AS pred_{s}"
        for s in PREDICTION_STATS
    ]
    feature_drift = cast_json_document("parsed", FEATURE_DRIFT_SCHEMA, ".feature_drift")
    parsed = parse_document(ensure_parallelism(files), "body", "parsed")
    return computed_once(
        parsed, "report", cast_json_document("parsed", REPORT_SCHEMA)
    ).selectExpr(
        "report_id",
        "portfolio_id",
        "file_name",
        "report IS NOT NULL AS readable",
        f"{iso_timestamp(json_text('report.timestamp'))} AS report_time",
        f"{json_integer('report.n_current')} AS n_current",
        f"{json_number('report.prediction_psi')} AS prediction_psi",
        *(f"{json_boolean(f'report.{flag}')} AS {flag}" for flag in SUMMARY_FLAGS),
        *performance_exprs,
        *prediction_exprs,
        f"coalesce(transform(map_entries({feature_drift}), entry -> {entry_struct}), array()) AS feature_tests",
    )


def write_report(spark: SparkSession, report_dir: str, report: dict[str, Any]) -> str:
    """Write a report to a JSON file named after its timestamp and return the file path."""
    path = f"{report_dir}/drift_report_{datetime.fromisoformat(report['timestamp']):%Y%m%d_%H%M%S_%f}.json"
    write_json(spark, path, report)
    return path


def read_report_folder(
    spark: SparkSession, report_dir: str, portfolio_id: int = 1
) -> DataFrame:
    """Read one portfolio's report directory into a DataFrame with the ``drift_reports`` schema."""
    return read_text_files(spark, report_dir, "drift_report_*.json").selectExpr(
        "xxhash64(file_name) AS report_id",
        f"bigint({portfolio_id}) AS portfolio_id",
        "file_name",
        "body",
    )
