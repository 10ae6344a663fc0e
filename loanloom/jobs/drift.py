"""Drift detection job: compare current loans with the training data, write a report and decide on retraining."""

from __future__ import annotations

import logging
from datetime import UTC, datetime
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import checkpoint, run_concurrently, create_local_df
from loanloom.jobs.config import JobConfig
from loanloom.models.bundle import ModelBundle
from loanloom.operators import curves, drift
from loanloom.roles import ColumnRoles
from loanloom.sources.reports import PERFORMANCE_METRICS, PREDICTION_STATS, write_report
from loanloom.sources.tables import LoanSource

log = logging.getLogger(__name__)

_DATASETS = ("baseline", "current")
_SUMMARY = (
    "n_reference bigint, n_current bigint, prediction_psi double, prediction_drift_detected boolean, "
    "drifted_features array<string>, auc double"
)


def detect_drift(
    spark: SparkSession,
    config: JobConfig,
    current: LoanSource,
    model: Transformer | None = None,
) -> DataFrame:
    """Write a drift report for the current loans and return a one-row summary with the retraining decision.

    The raw baseline and current loans are scored with the same model, which defaults to the saved one.
    """
    model = model or ModelBundle.load(spark, config.paths.model)
    baseline_df, current_df = run_concurrently(
        spark, lambda: config.train.read(spark), lambda: current.read(spark)
    )
    report = build_report(model, baseline_df, current_df, config.columns)
    log.info(
        "Stored the drift report as %s",
        write_report(spark, config.paths.drift_reports, report),
    )

    drifted_features = sorted(
        feature
        for feature, result in report["feature_drift"].items()
        if result["drift_detected"]
    )
    psi = report["prediction_psi"]
    auc = report["performance_metrics"].get("auc")
    row = (
        report["n_reference"],
        report["n_current"],
        psi,
        report["prediction_drift_detected"],
        drifted_features,
        auc,
    )
    checks = drift.retraining_tests(
        "prediction_psi", "size(drifted_features) > 0", "auc", config.retraining_psi
    )
    summary = create_local_df(spark, [row], _SUMMARY).selectExpr(
        "*", f"{checks['retraining_needed']} AS retraining_needed"
    )
    if summary.first().retraining_needed:
        log.warning(
            "Retraining is needed: PSI %s, AUC %s, drifted features %s",
            psi,
            auc,
            drifted_features,
        )
    return summary


def build_report(
    model: Transformer,
    baseline_df: DataFrame,
    current_df: DataFrame,
    roles: ColumnRoles,
) -> dict[str, Any]:
    """Build the drift report as a JSON-serialisable dict, computing its independent sections concurrently."""
    roles = roles.within(baseline_df).within(current_df)
    label = roles.label if roles.target in current_df.columns else "int(NULL)"
    baseline_scores = model.transform(baseline_df).selectExpr(
        "'baseline' AS side", "default_probability", "int(NULL) AS default_flag"
    )
    scores = checkpoint(
        baseline_scores.union(
            model.transform(current_df).selectExpr(
                "'current'", "default_probability", label
            )
        )
    )
    expected, actual = (
        curves.filter_valid_scores(scores).filter(f"side = '{dataset}'")
        for dataset in _DATASETS
    )

    psi_row, stats, performance, numeric_drift, categorical_drift = run_concurrently(
        baseline_df.sparkSession,
        lambda: drift.population_stability(expected, actual, []).select("psi").first(),
        lambda: _prediction_stats_by_dataset(curves.filter_valid_scores(scores)),
        lambda: _compute_performance_metrics(actual),
        lambda: drift.numeric_drift(baseline_df, current_df, roles.numerical).collect(),
        lambda: drift.categorical_drift(baseline_df, current_df, roles.categorical)
        .withColumnRenamed("js_distance", "js_divergence")
        .collect(),
    )
    psi = psi_row.psi if psi_row else None
    feature_drift = {
        result.pop("feature"): result
        for result in (row.asDict() for row in numeric_drift + categorical_drift)
    }
    (n_reference, baseline_stats), (n_current, current_stats) = (
        stats.get(dataset, (0, {})) for dataset in _DATASETS
    )
    return {
        "timestamp": datetime.now(UTC).replace(tzinfo=None).isoformat(),
        "n_reference": n_reference,
        "n_current": n_current,
        "prediction_psi": psi,
        "prediction_drift_detected": psi is not None and psi > drift.HIGH_PSI,
        "feature_drift": feature_drift,
        "any_feature_drift_detected": any(
            result["drift_detected"] for result in feature_drift.values()
        ),
        "reference_prediction_stats": baseline_stats,
        "current_prediction_stats": current_stats,
        "performance_metrics": performance,
    }


def _prediction_stats_by_dataset(
    scores: DataFrame,
) -> dict[str, tuple[int, dict[str, float]]]:
    column_renames = {
        "p_mean": "mean",
        "p_std": "std",
        "p_min": "min",
        "p_max": "max",
        "p50": "median",
    }
    rows = (
        drift.score_statistics(scores, ["side"])
        .withColumnsRenamed(column_renames)
        .collect()
    )
    return {
        row.side: (row.n_predictions, {name: row[name] for name in PREDICTION_STATS})
        for row in rows
    }


def _compute_performance_metrics(scores: DataFrame) -> dict[str, float | None]:
    """Compute classification metrics, or return an empty dict if no labels are available yet."""
    metrics = curves.classification_metrics(
        curves.cumulative_counts_by_score(curves.filter_labelled_scores(scores), []), []
    )
    row = metrics.withColumnRenamed("roc_auc", "auc").first()
    return {name: row[name] for name in PERFORMANCE_METRICS} if row.n_loans else {}
