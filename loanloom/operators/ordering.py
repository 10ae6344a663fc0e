"""Exact ranks and running totals within groups of any size.

A window over a whole group sorts it in a single task. To avoid that, each group is split into consecutive buckets of
bounded size, each offset by the totals of the preceding buckets. Windows then run per bucket, in parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.execution import checkpoint, has_at_most_rows, materialize
from loanloom.functions.sql import (
    array_of,
    to_column_exprs,
    ident,
    quote_identifiers,
    over,
)
from loanloom.operators.joins import join_lookup

# Maximum rows in a bucket with multiple distinct values, and the table size up to which bucketing isn't worth a scan.
ROWS_PER_SLICE = 2_000_000
UNSLICED_ROWS = 300_000

CELLS_PER_DOUBLING = 16
FEWEST_PARTS, MOST_PARTS = 64, 4_096

# Larger than the magnitude of any double's exponent, so adding it keeps logarithms positive.
_EXPONENT_BIAS = 1_100


def _build_aggregates(sum_columns: Sequence[str]) -> dict[str, str]:
    return {"rows": "count(*)"} | {name: f"sum({name})" for name in sum_columns}


def needs_bucketing(rows: DataFrame) -> bool:
    """Return whether the table would be too large to sort quickly if all its rows were in one group."""
    return not has_at_most_rows(rows, UNSLICED_ROWS)


def bucket_by_value(
    rows: DataFrame,
    keys: Sequence[str],
    value_sql: str,
    sum_columns: Sequence[str] = (),
    ranks: Sequence[str] = (),
) -> DataFrame:
    """Split each group into ordered buckets by a finite numeric expression. Equal values share a bucket.

    Adds ``rows_before`` (the group's row count in earlier buckets, which also identifies the bucket) and
    ``rows_total``, plus ``X_before`` and ``X_total`` for each integer column X in ``sum_columns``. If ``ranks`` are
    given, as 0-based SQL expressions over ``rows_total``, buckets containing none of them may be pruned.
    """
    if needs_bucketing(rows):
        return bucket_by_histogram(rows, keys, value_sql, sum_columns, ranks)
    return _as_single_bucket(rows, keys, _build_aggregates(sum_columns))


def bucket_by_histogram(
    rows: DataFrame,
    keys: Sequence[str],
    value_sql: str,
    sum_columns: Sequence[str] = (),
    ranks: Sequence[str] = (),
) -> DataFrame:
    """Implement ``bucket_by_value`` for large tables.

    Buckets start as the cells of a logarithmic histogram, and oversized ones are split until they are small enough
    or contain a single distinct value. Each iteration scans the rows and shuffles only counts.
    """
    aggregates = _build_aggregates(sum_columns)
    columns = quote_identifiers(rows.columns)
    offsets = [
        f"{name}_{suffix}" for name in aggregates for suffix in ("before", "total")
    ]
    contains_rank = (
        f"exists({array_of(ranks)}, r -> r >= rows_before AND r < rows_before + slice_rows)"
        if ranks
        else "true"
    )
    magnitude = (
        f"floor((log2(abs({value_sql})) + {_EXPONENT_BIAS}) * {CELLS_PER_DOUBLING})"
    )
    needs_split = f"slice_rows > {ROWS_PER_SLICE} AND _low < _high"
    n_splits = f"least(greatest(4 * slice_rows DIV {ROWS_PER_SLICE}, {FEWEST_PARTS}), {MOST_PARTS})"

    binned_df = rows.selectExpr(
        *columns,
        *(f"0L AS {offset}" for offset in offsets),
        "0L AS _parent",
        f"coalesce(bigint(signum({value_sql})) * {magnitude}, 0) AS _cell",
    )
    while True:
        bucket_stats = materialize(
            _compute_cell_stats(binned_df, keys, value_sql, aggregates, offsets).filter(
                contains_rank
            )
        )
        bucketed_df = join_lookup(
            binned_df.drop(*offsets), bucket_stats, [*keys, "_parent", "_cell"]
        )
        if bucket_stats.filter(needs_split).isEmpty():
            return bucketed_df.selectExpr(*columns, *offsets)
        cell_sql = f"if({needs_split}, width_bucket({value_sql}, _low, _high, {n_splits}), 0) AS _cell"
        binned_df = bucketed_df.selectExpr(
            *columns, *offsets, "rows_before AS _parent", cell_sql
        )


def _as_single_bucket(
    rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Treat each group as a single bucket. Intended for tables already known to be small."""
    totals = [
        f"{aggregate} {over(keys)} AS {name}_total"
        for name, aggregate in aggregates.items()
    ]
    return rows.selectExpr(
        "*", *(f"0L AS {name}_before" for name in aggregates), *totals
    )


def _compute_cell_stats(
    binned_df: DataFrame,
    keys: Sequence[str],
    value_sql: str,
    aggregates: Mapping[str, str],
    offsets: Sequence[str],
) -> DataFrame:
    """Compute each cell's size, value range and offsets. Offsets continue from those of its parent bucket."""
    parent_keys = [*keys, "_parent"]
    subtotals = [
        f"{aggregate} AS slice_{name}" for name, aggregate in aggregates.items()
    ]
    cells = binned_df.groupBy(*quote_identifiers(parent_keys), "_cell", *offsets).agg(
        *to_column_exprs(
            f"min({value_sql}) AS _low", f"max({value_sql}) AS _high", *subtotals
        )
    )
    columns = [*quote_identifiers(parent_keys), "_cell", "_low", "_high", "slice_rows"]
    for name in aggregates:
        subtotal = f"slice_{name}"
        columns.append(
            f"{name}_before + sum({subtotal}) {over(parent_keys, '_cell')} - {subtotal} AS {name}_before"
        )
        columns.append(
            f"if(rows_total = 0, sum({subtotal}) {over(parent_keys)}, {name}_total) AS {name}_total"
        )
    return cells.selectExpr(*columns)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    counts: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """Compute running totals ordered by a finite numeric column, with one row per group and distinct value.

    Each named integer aggregate X in ``counts`` produces X (at this value), ``X_through`` (inclusive running total)
    and ``X_total`` (group total). ``step`` is the value's 1-based rank. The input is scanned once.
    """
    aggregates = to_column_exprs(
        *(f"{aggregate} AS {name}" for name, aggregate in counts.items())
    )
    value_counts = checkpoint(
        rows.groupBy(*quote_identifiers([*keys, value_col])).agg(*aggregates)
    )
    sort_key = f"-{ident(value_col)}" if descending else ident(value_col)
    window = over([*keys, "rows_before"], f"{sort_key} ROWS UNBOUNDED PRECEDING")
    columns = [
        *quote_identifiers([*keys, value_col]),
        f"rows_before + row_number() {window} AS step",
    ]
    for name in counts:
        columns += [
            name,
            f"{name}_before + sum({name}) {window} AS {name}_through",
            f"{name}_total",
        ]
    return bucket_by_value(value_counts, keys, sort_key, list(counts)).selectExpr(
        *columns
    )


def rank_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    sum_columns: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows within each group. ``order_by`` may use columns of any type but must not have ties.

    Adds ``rows_through`` (the 1-based rank) and ``rows_total``, plus ``X_through`` and ``X_total`` for each
    column X in ``sum_columns``.
    """
    aggregates = _build_aggregates(sum_columns)
    if needs_bucketing(rows):
        bucketed_df = _bucket_by_range(rows, keys, order_by, aggregates)
    else:
        bucketed_df = _as_single_bucket(rows, keys, aggregates).selectExpr(
            "*", "0 AS _slice"
        )
    window = (
        Window.partitionBy(*quote_identifiers(keys), "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_columns = {
        f"{name}_through": F.expr(aggregate).over(window) + F.expr(f"{name}_before")
        for name, aggregate in aggregates.items()
    }
    return bucketed_df.withColumns(cumulative_columns).drop(
        "_slice", *(f"{name}_before" for name in aggregates)
    )


def _bucket_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Use range partitions as buckets, one per task. They are checkpointed because Spark samples their bounds."""
    partitioned_df = rows.repartitionByRange(*quote_identifiers(keys), *order_by)
    bucketed_df = checkpoint(
        partitioned_df.selectExpr("*", "spark_partition_id() AS _slice")
    )
    offsets = []
    for name, aggregate in aggregates.items():
        offsets.append(
            f"sum({aggregate}) {over(keys, '_slice')} - {aggregate} AS {name}_before"
        )
        offsets.append(f"sum({aggregate}) {over(keys)} AS {name}_total")
    bucket_stats = materialize(
        bucketed_df.groupBy(*quote_identifiers(keys), "_slice").agg(
            *to_column_exprs(*offsets)
        )
    )
    return join_lookup(bucketed_df, bucket_stats, [*keys, "_slice"]).repartitionById(
        max(1, bucketed_df.rdd.getNumPartitions()), "_slice"
    )
