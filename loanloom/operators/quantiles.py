"""Exact and approximate quantiles.

Spark's exact ``percentile`` collects all of a group's values in one task. This module does that only after checking
that the input is small. Otherwise a histogram locates the narrow buckets that contain the requested ranks, and only
those buckets are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from loanloom.functions.sql import (
    array_of,
    to_column_exprs,
    ident,
    quote_identifiers,
    literal,
    over,
)
from loanloom.operators.ordering import needs_bucketing, bucket_by_histogram
from loanloom.operators.reshape import unpivot_numeric

QuantileLevel = float | Fraction


def evenly_spaced_levels(n_bins: int) -> list[Fraction]:
    """Return the quantile levels 0, 1/n_bins, ..., 1."""
    return [Fraction(step, n_bins) for step in range(n_bins + 1)]


def as_fraction(level: QuantileLevel) -> Fraction:
    """Convert a level in [0, 1] to a fraction, removing floating-point error (e.g. 0.1 becomes 1/10)."""
    if not 0 <= level <= 1:
        raise ValueError(f"{level} is not within [0, 1]")
    return Fraction(level).limit_denominator(100_000)


def quantile_rank_sql(level: QuantileLevel) -> str:
    """Build SQL over ``rows_total`` for the zero-based rank at or just below a quantile's position."""
    fraction = as_fraction(level)
    return f"((rows_total - 1) * {fraction.numerator} DIV {fraction.denominator})"


def order_statistics(
    df: DataFrame, keys: Sequence[str], value_column: str, ranks: Sequence[str]
) -> DataFrame:
    """Return each group's non-null count (``rows_total``) and its values at the given sort ranks (``picks``).

    Ranks are zero-based SQL expressions over ``rows_total``; an out-of-range rank yields null. Values must be finite
    or null, and all-null groups are omitted. The input is scanned at least twice, so checkpoint it if it is expensive
    to compute.
    """
    values = df.selectExpr(
        *quote_identifiers(keys), f"{ident(value_column)} AS _value"
    ).filter("_value IS NOT NULL")
    if not needs_bucketing(values):
        agg_exprs = to_column_exprs(
            "count(*) AS rows_total", "sort_array(collect_list(_value)) AS _sorted"
        )
        groups = (
            values.groupBy(*quote_identifiers(keys))
            .agg(*agg_exprs)
            .filter("rows_total > 0")
        )
        return groups.selectExpr(
            "* EXCEPT (_sorted)",
            f"transform({array_of(ranks)}, r -> get(_sorted, r)) AS picks",
        )
    bucketed = bucket_by_histogram(values, keys, "_value", ranks=ranks)
    cumulative_count = (
        f"rows_before + sum(count(*)) {over([*keys, 'rows_before'], '_value')} AS _end"
    )
    value_counts = bucketed.groupBy(
        *quote_identifiers(keys), "rows_total", "rows_before", "_value"
    ).agg(*to_column_exprs("count(*) AS _size", cumulative_count))
    values_at_ranks = array_of(
        f"max(if({rank} >= _end - _size AND {rank} < _end, _value, NULL))"
        for rank in ranks
    )
    return value_counts.groupBy(*quote_identifiers(keys), "rows_total").agg(
        *to_column_exprs(f"{values_at_ranks} AS picks")
    )


def quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    levels: Sequence[QuantileLevel],
) -> DataFrame:
    """Compute a ``quantiles`` array per group with non-null values, interpolating linearly at (n - 1) * level."""
    ranks, quantile_exprs = [], []
    for level in map(as_fraction, levels):
        lower = f"picks[{len(ranks)}]"
        upper = f"picks[{len(ranks) + 1}]"
        remainder = f"((rows_total - 1) * {level.numerator} % {level.denominator})"
        quantile_exprs.append(
            f"if({remainder} = 0, {lower}, {lower} + {remainder} / {level.denominator} * ({upper} - {lower}))"
        )
        ranks += [quantile_rank_sql(level), f"{quantile_rank_sql(level)} + 1"]
    return order_statistics(df, keys, value_column, ranks).selectExpr(
        *quote_identifiers(keys), f"{array_of(quantile_exprs)} AS quantiles"
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[QuantileLevel]
) -> dict[str, list[float]]:
    """Collect the exact quantiles of each column that has finite values."""
    return dict(
        quantiles(unpivot_numeric(df, columns), ["feature"], "value", levels).collect()
    )


def collect_low_cardinality_values(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, list[float]]:
    """Collect the sorted distinct finite values of each column whose cardinality is below ``limit``.

    An approximate distinct count first excludes high-cardinality columns, so their values are never collected.
    """
    grouped = unpivot_numeric(df, columns).groupBy("feature")
    approx_counts = dict(
        grouped.agg(*to_column_exprs("approx_count_distinct(value, 0.1)")).collect()
    )
    candidates: dict[str, list[float]] = {
        column: []
        for column in columns
        if approx_counts.get(column, 0) < 2 * limit + 20
    }
    if candidates:
        candidates.update(
            unpivot_numeric(df, candidates)
            .groupBy("feature")
            .agg(*to_column_exprs("collect_set(value + 0D)"))
            .collect()
        )
    return {
        column: sorted(distinct)
        for column, distinct in candidates.items()
        if len(distinct) < limit
    }


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate quantiles with a single-pass mergeable sketch, returning one row per group, feature and percentile."""
    levels = array_of(literal(percentile / 100) for percentile in percentiles)
    estimates_expr = (
        f"percentile_approx(value, {levels}, {round(1 / rank_error)}) AS estimates"
    )
    group_keys = [*quote_identifiers(keys), "feature"]
    return (
        unpivot_numeric(df, columns, quote_identifiers(keys))
        .groupBy(*group_keys)
        .agg(*to_column_exprs("count(value) AS n_values", estimates_expr))
        .selectExpr(
            "*",
            f"posexplode({array_of(map(literal, percentiles))}) AS (position, quantile_percent)",
        )
        .selectExpr(
            *group_keys,
            "quantile_percent",
            "n_values",
            "estimates[position] AS estimate",
        )
    )
