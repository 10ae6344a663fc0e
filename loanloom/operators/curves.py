"""Exact ranking metrics and evaluation curves for scored loans.

Score DataFrames have ``default_probability``, a 0/1 ``default_flag`` and any grouping columns, such as the model
name. Most results derive from ``cumulative_counts_by_score``, which can be computed once and reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.execution import checkpoint, materialize
from loanloom.functions.bins import count_edges_below
from loanloom.functions.risk import DEFAULT_THRESHOLD, is_probability
from loanloom.functions.sql import (
    to_column_exprs,
    ident,
    quote_identifiers,
    literal,
    over,
)
from loanloom.functions.statistics import CONFUSION_METRICS, quantile_sketch
from loanloom.operators.joins import join_lookup
from loanloom.operators.ordering import rank_rows, running_totals

OUTCOME_COUNTS = {
    "bad": "count_if(default_flag = 1)",
    "good": "count_if(default_flag = 0)",
}

_PRECISION = "(bad_through / (bad_through + good_through))"

# Aggregates over cumulative counts by score. Each non-default counts the higher-scored defaults plus half of the ties.
ROC_AUC = (
    "try_divide(sum(good * (bad_through - bad / 2)), double(sum(bad)) * sum(good))"
)
AVERAGE_PRECISION = (
    f"if(sum(good) > 0, try_divide(sum(bad * {_PRECISION}), sum(bad)), NULL)"
)

SKETCH_POINTS = 2_000
SKETCH_ACCURACY = 5_000


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows whose score is a valid probability."""
    return scores.filter(is_probability("default_probability"))


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows with a valid probability and a 0/1 label. The rest of this module expects only such rows."""
    return filter_valid_scores(scores).filter("default_flag IN (0, 1)")


def cumulative_counts_by_score(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute running ``bad`` and ``good`` counts per group and distinct score (``threshold``), in descending order."""
    renamed_df = scores.withColumnRenamed("default_probability", "threshold")
    return running_totals(
        renamed_df, keys, "threshold", OUTCOME_COUNTS, descending=True
    )


def classification_metrics(
    cumulative_counts: DataFrame,
    keys: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute per-group confusion counts and derived metrics at ``threshold``, plus ROC AUC and average precision."""
    predicted_positive = f"threshold >= {literal(threshold)}"
    agg_exprs = to_column_exprs(
        f"sum(if({predicted_positive}, bad, 0)) AS tp",
        f"sum(if({predicted_positive}, good, 0)) AS fp",
        f"sum(if({predicted_positive}, 0, good)) AS tn",
        f"sum(if({predicted_positive}, 0, bad)) AS fn",
        f"{ROC_AUC} AS roc_auc",
        f"{AVERAGE_PRECISION} AS avg_precision",
    )
    confusion_columns = ["tp", "fp", "tn", "fn"]
    metric_exprs = [
        f"{formula} AS {name}" for name, formula in CONFUSION_METRICS.items()
    ]
    aggregated_df = (
        cumulative_counts.groupBy(*quote_identifiers(keys))
        .agg(*agg_exprs)
        .fillna(0, confusion_columns)
    )
    return aggregated_df.selectExpr(
        *quote_identifiers(keys),
        "tp + fp + tn + fn AS n_loans",
        *confusion_columns,
        *metric_exprs,
        "roc_auc",
        "avg_precision",
    )


def confusion_matrix(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the confusion counts from ``classification_metrics`` into four rows per group."""
    stack_expr = "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (default_flag, default_prediction, n_loans)"
    return metrics.selectExpr(*quote_identifiers(keys), stack_expr)


def _build_curve(
    cumulative_counts: DataFrame, keys: Sequence[str], **axes: tuple[str, str]
) -> DataFrame:
    """Build numbered curve points, starting with a point 0 that has a null threshold.

    Each axis is a pair of SQL expressions: its value at point 0 and its value at each threshold.
    """
    points_df = cumulative_counts.selectExpr(
        "*", "explode(if(step = 1, array(0L, step), array(step))) AS point_number"
    )
    columns = {"threshold": ("NULL", "threshold"), **axes}
    output_exprs = [
        f"if(point_number = 0, {origin}, {value}) AS {name}"
        for name, (origin, value) in columns.items()
    ]
    return points_df.selectExpr(*quote_identifiers(keys), "point_number", *output_exprs)


def roc_curve(cumulative_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute false and true positive rates at every threshold, for groups with both classes."""
    valid_df = cumulative_counts.filter("bad_total > 0 AND good_total > 0")
    return _build_curve(
        valid_df,
        keys,
        fpr=("0D", "good_through / good_total"),
        tpr=("0D", "bad_through / bad_total"),
    )


def precision_recall_curve(
    cumulative_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute precision and recall at every threshold, for groups with at least one default."""
    valid_df = cumulative_counts.filter("bad_total > 0")
    return _build_curve(
        valid_df,
        keys,
        precision=("1D", _PRECISION),
        recall=("0D", "bad_through / bad_total"),
    )


def ks_curve(cumulative_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each class's cumulative share and the KS statistic, and flag the highest threshold that attains it."""
    valid_df = checkpoint(
        cumulative_counts.filter("bad_total > 0 AND good_total > 0").drop(
            "step", "bad", "good"
        )
    )
    exact_gap = "abs(CAST(bad_through AS decimal(18)) * good_total - CAST(good_through AS decimal(18)) * bad_total)"
    gap = "abs(bad_through / bad_total - good_through / good_total)"
    max_gap_df = valid_df.groupBy(*quote_identifiers(keys)).agg(
        *to_column_exprs(f"max(struct({exact_gap}, threshold, {gap} AS gap)) AS peak")
    )
    ks_df = materialize(
        max_gap_df.selectExpr(
            *quote_identifiers(keys),
            "peak.gap AS ks_statistic",
            "peak.threshold AS ks_threshold",
        )
    )
    return join_lookup(valid_df, ks_df, keys).selectExpr(
        *quote_identifiers(keys),
        "threshold",
        "(bad_through + good_through) / (bad_total + good_total) AS population_share",
        "bad_through / bad_total AS default_share",
        "good_through / good_total AS non_default_share",
        "ks_statistic",
        "threshold = ks_threshold AS is_ks_point",
    )


def _rank_by_risk(scores: DataFrame, keys: Sequence[str], row_key: str) -> DataFrame:
    projected_df = scores.selectExpr(
        *quote_identifiers([*keys, row_key]),
        "default_probability",
        "default_flag AS bad",
    )
    return rank_rows(
        projected_df,
        keys,
        [F.desc("default_probability"), F.asc(ident(row_key))],
        ["bad"],
    )


def cumulative_gains(
    scores: DataFrame, keys: Sequence[str], row_key: str = "loan_id"
) -> DataFrame:
    """Rank rows by descending risk and compute the cumulative share of rows and defaults at each rank."""
    return _rank_by_risk(scores, keys, row_key).selectExpr(
        *quote_identifiers([*keys, row_key]),
        "rows_through AS risk_rank",
        "rows_through / rows_total AS sample_share",
        "try_divide(bad_through, bad_total) AS gain",
    )


def lift_table(
    scores: DataFrame, keys: Sequence[str], row_key: str = "loan_id", bins: int = 10
) -> DataFrame:
    """Compute default rate and lift per equal-frequency bin, by descending risk. Remainder rows go to the first bins."""
    bin_size = f"(rows_total DIV {bins})"
    remainder = f"(rows_total % {bins})"
    row_index = "(rows_through - 1)"
    bin_index = f"if({row_index} < {remainder} * ({bin_size} + 1), {row_index} DIV ({bin_size} + 1), ({row_index} - {remainder}) DIV {bin_size})"
    agg_exprs = to_column_exprs(
        "count(*) AS n_loans",
        "sum(bad) AS n_defaults",
        "avg(bad) AS default_rate",
        "try_divide(avg(bad), max(bad_total / rows_total)) AS lift",
    )
    binned_df = _rank_by_risk(scores, keys, row_key).selectExpr(
        "*", f"int({bin_index} + 1) AS bin_number"
    )
    return binned_df.groupBy(*quote_identifiers(keys), "bin_number").agg(*agg_exprs)


def calibration_table(
    scores: DataFrame, keys: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute mean score and observed default rate per non-empty, equal-width bin. Bins are right-inclusive."""
    bin_index = count_edges_below(
        "default_probability", [i / bins for i in range(1, bins)], inclusive=False
    )
    agg_exprs = to_column_exprs(
        "count(*) AS n_loans",
        "avg(default_probability) AS mean_probability",
        "avg(default_flag) AS observed_rate",
    )
    return (
        scores.selectExpr("*", f"1 + {bin_index} AS bin_number")
        .groupBy(*quote_identifiers(keys), "bin_number")
        .agg(*agg_exprs)
    )


def approximate_roc_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ROC AUC and the true positive rate at each 1% step in false positive rate, both to about 0.001.

    A single pass sketches each class with evenly spaced quantiles. The curve is then computed exactly on those points.
    """
    sketch_expr = quantile_sketch("default_probability", SKETCH_POINTS, SKETCH_ACCURACY)
    group_keys = quote_identifiers(keys)
    descending_window = over(keys, "threshold DESC")
    sketches_df = scores.groupBy(*group_keys, "default_flag").agg(
        *to_column_exprs(f"{sketch_expr} AS points")
    )
    points_df = sketches_df.selectExpr(
        *group_keys,
        "default_flag",
        "explode(array_append(points, double('inf'))) AS threshold",
    )
    count_exprs = [
        f"if(threshold > 1, 0, {count}) AS {name}"
        for name, count in OUTCOME_COUNTS.items()
    ]
    first_percent = f"int(ceil(100 * good_through / {SKETCH_POINTS}))"
    return (
        points_df.groupBy(*group_keys, "threshold")
        .agg(*to_column_exprs(*count_exprs))
        .selectExpr(
            "*",
            f"sum(bad) {descending_window} AS bad_through",
            f"sum(good) {descending_window} AS good_through",
        )
        .selectExpr(
            *group_keys,
            f"{first_percent} AS first_percent",
            f"lead({first_percent}, 1, 101) {descending_window} - 1 AS last_percent",
            f"bad_through / {SKETCH_POINTS} AS tpr",
            f"sum(good * (bad_through - bad / 2)) {over(keys)} / {SKETCH_POINTS**2} AS roc_auc",
            f"sum(bad + good) {over(keys)} = {2 * SKETCH_POINTS} AS has_both_classes",
        )
        .filter("has_both_classes AND first_percent <= last_percent")
        .selectExpr(
            *group_keys,
            "explode(sequence(first_percent, last_percent)) AS fpr_percent",
            "tpr",
            "roc_auc",
        )
    )
