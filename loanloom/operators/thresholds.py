"""Selection of decision thresholds and tier boundaries from labelled scores."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.execution import checkpoint, materialize
from loanloom.functions.bins import count_edges_below
from loanloom.functions.sql import (
    array_of,
    to_column_exprs,
    ident,
    quote_identifiers,
    literal,
    over,
)
from loanloom.operators.curves import OUTCOME_COUNTS
from loanloom.operators.joins import join_lookup
from loanloom.operators.ordering import running_totals

CANDIDATE_THRESHOLDS = tuple(percent / 100 for percent in range(1, 100, 2))

# A SQL expression over ``tp``, ``fp``, ``tn`` and ``fn``, or a callable that takes them as keyword arguments.
Metric = str | Callable[..., float | None]


def confusion_by_threshold(
    scores: DataFrame, keys: Sequence[str], thresholds: Iterable[float]
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tn`` and ``fn`` per group and ``threshold`` by binning the scores in a single pass."""
    thresholds = sorted({float(threshold) for threshold in thresholds})
    bin_index = count_edges_below("default_probability", thresholds, inclusive=True)

    def build_count_sql(outcome: str, comparison: str) -> str:
        return f"aggregate(bands, 0L, (n, band) -> n + if(band.reached {comparison} position, band.{outcome}, 0))"

    confusion_exprs = {
        "tp": build_count_sql("bad", ">"),
        "fp": build_count_sql("good", ">"),
        "tn": build_count_sql("good", "<="),
        "fn": build_count_sql("bad", "<="),
    }
    return (
        scores.selectExpr("*", f"{bin_index} AS reached")
        .groupBy(*quote_identifiers(keys), "reached")
        .agg(
            *to_column_exprs(
                *(f"{count} AS {name}" for name, count in OUTCOME_COUNTS.items())
            )
        )
        .groupBy(*quote_identifiers(keys))
        .agg(*to_column_exprs("collect_list(struct(reached, bad, good)) AS bands"))
        .selectExpr(
            "*",
            f"posexplode({array_of(map(literal, thresholds))}) AS (position, threshold)",
        )
        .selectExpr(
            *quote_identifiers(keys),
            "threshold",
            *(f"{count} AS {name}" for name, count in confusion_exprs.items()),
        )
    )


def search_thresholds(
    scores: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, Metric],
    thresholds: Iterable[float] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Evaluate the named metrics on the confusion matrix of each threshold.

    For each metric X, ``best_X`` flags the threshold that maximizes it within a group. Ties go to the lowest threshold.
    """
    metrics_df = confusion_by_threshold(scores, keys, thresholds).withColumns(
        {name: _metric_to_column(metric) for name, metric in metrics.items()}
    )
    is_best_exprs = [
        f"row_number() {over(keys, f'{ident(name)} DESC, threshold')} = 1 AS {ident(f'best_{name}')}"
        for name in metrics
    ]
    return metrics_df.selectExpr("*", *is_best_exprs)


def _metric_to_column(metric: Metric) -> Column:
    if isinstance(metric, str):
        return F.expr(metric)

    @F.arrow_udf("double")
    def evaluate_metric(confusion_counts: pa.Array) -> pa.Array:
        return pa.array(
            [metric(**counts) for counts in confusion_counts.to_pylist()], pa.float64()
        )

    return evaluate_metric(F.struct("tp", "fp", "tn", "fn"))


def profit_metric(tp: float = 0, fp: float = 0, tn: float = 0, fn: float = 0) -> str:
    """Build a SQL metric that sums the confusion matrix counts, each weighted by its payoff."""
    return f"{literal(tp)} * tp + {literal(fp)} * fp + {literal(tn)} * tn + {literal(fn)} * fn"


def tier_cutpoints(
    scores: DataFrame, keys: Sequence[str], max_depth: int = 4
) -> DataFrame:
    """Derive up to ``2 ** max_depth`` score tiers per group by fitting an exact Gini decision tree on the score.

    Running totals give the impurity of every candidate split directly, so each tree level takes one aggregation. A
    node is represented by the running totals at its start and end.
    """
    cumulative_counts = running_totals(
        scores,
        keys,
        "default_probability",
        {"n": "count(*)", "bad": OUTCOME_COUNTS["bad"]},
    )
    split_candidates = checkpoint(
        cumulative_counts.select(
            *quote_identifiers(keys),
            "default_probability",
            "n_through",
            "bad_through",
            "n_total",
        )
    )
    root_exprs = [
        "0L AS n_start",
        "0L AS bad_start",
        "n_through AS n_end",
        "bad_through AS bad_end",
    ]
    nodes = materialize(
        split_candidates.filter("n_through = n_total").selectExpr(
            *quote_identifiers(keys), *root_exprs
        )
    )

    def aggregate_by_node(*agg_exprs: str) -> DataFrame:
        node_candidates = join_lookup(split_candidates, nodes, keys).filter(
            "n_through > n_start AND n_through <= n_end"
        )
        return node_candidates.groupBy(*quote_identifiers(nodes.columns)).agg(
            *to_column_exprs(*agg_exprs)
        )

    for _ in range(max_depth):
        nodes = materialize(
            _split_nodes(aggregate_by_node(f"{_best_split_sql()} AS cut"), keys)
        )
    tiers = aggregate_by_node(
        "min(default_probability) AS lowest", "max(default_probability) AS highest"
    )
    tier_window = over(keys, "n_start")
    return tiers.selectExpr(
        *quote_identifiers(keys),
        f"row_number() {tier_window} AS tier_number",
        f"coalesce((lag(highest) {tier_window} + lowest) / 2, 0D) AS lower_bound",
        f"coalesce((highest + lead(lowest) {tier_window}) / 2, 1D) AS upper_bound",
        "n_end - n_start AS n_loans",
        "bad_end - bad_start AS n_defaults",
    )


def _best_split_sql() -> str:
    """Build a SQL aggregate for the running totals at a node's lowest-impurity split.

    It evaluates to null unless the node contains both classes and at least two distinct scores.
    """
    n_left = "double(n_through - n_start)"
    bad_left = "(bad_through - bad_start)"
    n_right = "double(n_end - n_through)"
    bad_right = "(bad_end - bad_through)"
    # Use a single fraction so that equal impurities evaluate to identical doubles and tie exactly.
    impurity = f"({bad_left} * ({n_left} - {bad_left}) * {n_right} + {bad_right} * ({n_right} - {bad_right}) * {n_left}) / ({n_left} * {n_right})"
    is_valid_split = (
        "n_through < n_end AND bad_end - bad_start BETWEEN 1 AND n_end - n_start - 1"
    )
    return f"min(if({is_valid_split}, struct({impurity} AS impurity, n_through AS n, bad_through AS bad), NULL))"


def _split_nodes(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each node into two children at its ``cut``. Nodes with a null ``cut`` are left unchanged."""
    split_point = "coalesce(cut.n, n_end), coalesce(cut.bad, bad_end)"
    children_expr = f"stack(2, n_start, bad_start, {split_point}, {split_point}, n_end, bad_end) AS (n_start, bad_start, n_end, bad_end)"
    return nodes.selectExpr(*quote_identifiers(keys), children_expr).filter(
        "n_start < n_end"
    )
