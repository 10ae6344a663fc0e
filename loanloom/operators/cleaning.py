"""Missing value imputation and outlier handling.

Fitting is separate from transforming, so statistics learned from the training loans can be applied to other data.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.execution import materialize
from loanloom.functions.sql import (
    sum_exprs,
    array_of,
    to_column_exprs,
    ident,
    quote_identifiers,
    literal,
    with_columns,
)
from loanloom.functions.values import as_number, clip, finite
from loanloom.operators.joins import join_lookup
from loanloom.operators.quantiles import (
    as_fraction,
    column_quantiles,
    order_statistics,
    quantiles,
)
from loanloom.operators.reshape import unpivot_numeric

log = logging.getLogger(__name__)

UNKNOWN_CATEGORY = "Unknown"
OUTLIER_QUANTILES = (0.01, 0.99)

FillValues = Mapping[str, float | None]
Bounds = Mapping[str, Sequence[float]]


def fit_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: str = "median"
) -> dict[str, float | None]:
    """Return the median or mean of each column's finite values, or None for a column that has none."""
    if strategy == "median":
        fill_values = {
            column: median
            for column, (median,) in column_quantiles(df, columns, [0.5]).items()
        }
    elif strategy == "mean":
        long_df = df.selectExpr(
            f"posexplode({array_of(as_number(df.schema[column]) for column in columns)})"
        )
        fill_values = {
            columns[index]: mean
            for index, mean in long_df.groupBy("pos")
            .agg(*to_column_exprs("avg(col)"))
            .collect()
        }
    else:
        raise ValueError(
            f"unknown impute strategy {strategy!r}: use 'median' or 'mean'"
        )
    return {column: fill_values.get(column) for column in columns}


def fill_unknown_sql(column: str) -> str:
    """Return SQL that casts a categorical column to string and replaces nulls with 'Unknown'."""
    return f"coalesce(string({ident(column)}), {literal(UNKNOWN_CATEGORY)})"


def fill_missing(
    df: DataFrame,
    fill_values: FillValues,
    categorical: Iterable[str] = (),
    count_as: str = "",
) -> DataFrame:
    """Replace null and non-finite numbers with their fill values, and null categories with 'Unknown'.

    ``count_as`` names an optional output column that counts the imputed values in each row.
    """
    source_exprs = {column: finite(ident(column)) for column in fill_values} | {
        column: ident(column) for column in categorical
    }
    output_exprs = {
        column: (
            f"coalesce({expr}, {literal(fill_values[column])})"
            if column in fill_values
            else fill_unknown_sql(column)
        )
        for column, expr in source_exprs.items()
    }
    if count_as:
        output_exprs[count_as] = sum_exprs(
            (
                f"int({source_exprs[c]} IS NULL AND {output_exprs[c]} IS NOT NULL)"
                for c in source_exprs
            ),
            zero="0",
        )
    return with_columns(df, output_exprs)


def fit_bounds(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float] = OUTLIER_QUANTILES
) -> Bounds:
    """Return the lower and upper quantile of each column that has finite values."""
    return column_quantiles(df, columns, levels)


def fit_medians_and_bounds(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float] = OUTLIER_QUANTILES
) -> tuple[FillValues, Bounds]:
    """Compute each column's median and its bounds after median imputation, using one order statistics query.

    Imputation inserts copies of the median in the middle of the sorted values. An imputed column's value at any rank is
    therefore the original value at that rank, the original value at the same offset from the top, or the median.
    """
    max_rank = df.count() - 1
    positions = [max_rank * as_fraction(level) for level in levels]
    imputed_ranks = [
        rank
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    ]
    ranks_from_bottom = [f"{rank}L" for rank in imputed_ranks]
    ranks_from_top = [f"rows_total - 1 - {max_rank - rank}L" for rank in imputed_ranks]
    rank_exprs = [
        "(rows_total - 1) DIV 2",
        "rows_total DIV 2",
        *ranks_from_bottom,
        *ranks_from_top,
    ]
    medians, bounds = dict.fromkeys(columns), {}
    for column, _, order_stats in order_statistics(
        unpivot_numeric(df, columns), ["feature"], "value", rank_exprs
    ).collect():
        median_low, median_high, *bound_stats = order_stats
        median = medians[column] = median_low + (median_high - median_low) / 2
        candidates = [median if value is None else value for value in bound_stats]
        values = [
            low if low < median else max(median, high)
            for low, high in zip(candidates, candidates[len(imputed_ranks) :])
        ]
        neighbours = zip(positions, values[::2], values[1::2])
        bounds[column] = [
            low + float(position % 1) * (high - low)
            for position, low, high in neighbours
        ]
    return medians, bounds


def cap_outliers(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Clip each column's values to its bounds."""
    return with_columns(
        df,
        {
            c: clip(finite(ident(c)), *map(literal, limits))
            for c, limits in bounds.items()
        },
    )


def within_bounds_sql(bounds: Bounds) -> str:
    """Return a SQL predicate that checks that every column in ``bounds`` is within its inclusive range."""
    predicates = [
        f"{ident(column)} BETWEEN {literal(low)} AND {literal(high)}"
        for column, (low, high) in bounds.items()
    ]
    return " AND ".join(predicates) or "true"


def remove_outliers(
    df: DataFrame, columns: Sequence[str], levels: Sequence[float] = OUTLIER_QUANTILES
) -> DataFrame:
    """Fit bounds on ``df`` and drop rows with an out-of-bounds or missing value in any of ``columns``."""
    bounds = fit_bounds(df, columns, levels)
    inlier_filter = (
        within_bounds_sql(bounds) if set(bounds) == set(columns) else "false"
    )
    n_rows, n_inliers = df.selectExpr("count(*)", f"count_if({inlier_filter})").first()
    log.info("Removed %d of %d rows as outliers", n_rows - n_inliers, n_rows)
    return df.filter(inlier_filter)


def count_outliers(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    levels: Sequence[float] = OUTLIER_QUANTILES,
) -> DataFrame:
    """Compute bounds per group and feature, and count the values that are missing or strictly outside them."""
    long_df = unpivot_numeric(df, columns, quote_identifiers(keys))
    group_keys = [*keys, "feature"]
    bounds_df = quantiles(long_df, group_keys, "value", levels).selectExpr(
        *quote_identifiers(group_keys),
        "quantiles[0] AS lower_bound",
        "quantiles[1] AS upper_bound",
    )
    agg_exprs = to_column_exprs(
        "count(value) AS n_values",
        "count_if(value IS NULL) AS n_missing",
        "max(lower_bound) AS lower_bound",
        "max(upper_bound) AS upper_bound",
        "count_if(value < lower_bound) AS n_low",
        "count_if(value > upper_bound) AS n_high",
    )
    return (
        join_lookup(long_df, materialize(bounds_df), group_keys, "left")
        .groupBy(*quote_identifiers(group_keys))
        .agg(*agg_exprs)
    )
