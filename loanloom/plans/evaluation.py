"""Queries for model evaluation, calibration and threshold tuning, mostly based on validation scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.statistics import CONFUSION_METRICS
from loanloom.jobs.evaluation import SCORE_BINS, evaluate_model
from loanloom.models import calibration, ensembles
from loanloom.operators import curves, thresholds
from loanloom.operators.fairness import fairness_table
from loanloom.operators.histograms import histogram
from loanloom.plans.common import (
    BY_MODEL,
    PROTECTED_ATTRIBUTES,
    ROLES,
    resolve_output_dir,
    read_loans,
    read_validation_scores,
    load_stored_model,
)
from loanloom.sources.storage import publish_table

# Profit per confusion matrix outcome. A positive is a predicted default, so the loan is declined.
DECISION_VALUES = {"tp": 0, "fp": -200, "tn": 1000, "fn": -5000}

_THRESHOLD_PERCENT = "int(rint(threshold * 100)) AS threshold_percent"


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    protected: Sequence[str] = PROTECTED_ATTRIBUTES,
) -> DataFrame:
    """Run the evaluation job for the stored portfolio model on the test loans, and return its metrics."""
    model = load_stored_model(spark, data_dir, "portfolio")
    loans_df = read_loans(spark, data_dir, "test")
    output_dir = f"{resolve_output_dir(spark, output)}/evaluation"
    return evaluate_model(
        model, loans_df, ROLES, output_dir, protected_attributes=protected
    )


def _load_cumulative_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.cumulative_counts_by_score(
        read_validation_scores(spark, data_dir), BY_MODEL
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, threshold metrics, ROC AUC and average precision for each model."""
    return curves.classification_metrics(
        _load_cumulative_counts(spark, data_dir), BY_MODEL
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each model."""
    return curves.roc_curve(_load_cumulative_counts(spark, data_dir), BY_MODEL)


def approx_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 101-point ROC curve and AUC per model in a single pass, for score sets too large to plot."""
    return curves.approximate_roc_curve(
        read_validation_scores(spark, data_dir), BY_MODEL
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve for each model."""
    return curves.precision_recall_curve(
        _load_cumulative_counts(spark, data_dir), BY_MODEL
    )


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative default and non-default shares and their point of maximum separation (KS)."""
    return curves.ks_curve(_load_cumulative_counts(spark, data_dir), BY_MODEL)


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cumulative share of defaults captured, with loans ranked by descending risk."""
    return curves.cumulative_gains(read_validation_scores(spark, data_dir), BY_MODEL)


def lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's default rate and lift per decile, from highest to lowest risk."""
    deciles_df = curves.lift_table(read_validation_scores(spark, data_dir), BY_MODEL)
    return deciles_df.withColumnRenamed("bin_number", "decile")


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed default rates in ten score bins."""
    return curves.calibration_table(read_validation_scores(spark, data_dir), BY_MODEL)


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's score distribution, separately for defaults and non-defaults."""
    scores_df = read_validation_scores(spark, data_dir)
    return histogram(
        scores_df, [*BY_MODEL, "default_flag"], "default_probability", SCORE_BINS
    ).drop("density")


def fairness_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute default rate, approval rate, mean score and AUC per model and protected group, and write them as CSV."""
    attributes_df = read_loans(spark, data_dir).select("loan_id", *PROTECTED_ATTRIBUTES)
    report_df = fairness_table(
        read_validation_scores(spark, data_dir).join(attributes_df, "loan_id"),
        BY_MODEL,
        PROTECTED_ATTRIBUTES,
    )
    publish_table(report_df, f"{resolve_output_dir(spark, output)}/fairness", "csv")
    return report_df


def threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 at fifty thresholds and flag the best threshold per metric."""
    metrics = {name: CONFUSION_METRICS[name] for name in ("precision", "recall", "f1")}
    metrics_df = thresholds.search_thresholds(
        read_validation_scores(spark, data_dir), BY_MODEL, metrics
    )
    return metrics_df.selectExpr(
        *BY_MODEL,
        _THRESHOLD_PERCENT,
        *metrics,
        "best_f1",
        "best_precision",
        "best_recall",
    )


def profit_threshold_search(
    spark: SparkSession, data_dir: str, values: Mapping[str, float] = DECISION_VALUES
) -> DataFrame:
    """Compute each model's profit at fifty thresholds and flag the most profitable threshold."""
    metrics = {"profit": thresholds.profit_metric(**values)}
    profit_df = thresholds.search_thresholds(
        read_validation_scores(spark, data_dir), BY_MODEL, metrics
    )
    return profit_df.selectExpr(
        *BY_MODEL,
        _THRESHOLD_PERCENT,
        "tp",
        "fp",
        "tn",
        "fn",
        "profit",
        "best_profit AS is_best",
    )


def risk_tier_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the risk tier cutpoints that best separate each model's defaults."""
    return thresholds.tier_cutpoints(read_validation_scores(spark, data_dir), BY_MODEL)


def calibrate_isotonic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate each model's scores with isotonic regression and save the calibrator."""
    counts_df = calibration.count_by_score(
        read_validation_scores(spark, data_dir), BY_MODEL
    )
    calibrator_df = calibration.fit_isotonic(counts_df, BY_MODEL)
    publish_table(
        calibrator_df, f"{resolve_output_dir(spark, output)}/isotonic_calibrator"
    )
    return calibration.apply_isotonic(
        counts_df.drop("n_defaults"), calibrator_df, BY_MODEL
    )


def calibrate_sigmoid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Calibrate each model's scores with a fitted sigmoid and save the calibrator."""
    scores_df = read_validation_scores(spark, data_dir)
    calibrator_df = calibration.fit_sigmoid(scores_df, BY_MODEL)
    publish_table(
        calibrator_df, f"{resolve_output_dir(spark, output)}/sigmoid_calibrator"
    )
    return calibration.apply_sigmoid(
        scores_df.select(*BY_MODEL, "loan_id", "default_probability"),
        calibrator_df,
        BY_MODEL,
    )


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ensemble weight."""
    return ensembles.ensemble_weights(read_validation_scores(spark, data_dir))
