"""Pearson, Spearman and Kendall correlation between features, using pairwise complete observations."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations, permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.execution import (
    MAX_PINNED_ROWS,
    checkpoint,
    create_local_df,
    materialize,
    ensure_parallelism,
)
from loanloom.functions.sql import array_of, to_column_exprs, ident
from loanloom.functions.statistics import correlation, quantile_sketch
from loanloom.functions.values import finite
from loanloom.operators.joins import join_lookup
from loanloom.operators.ordering import running_totals
from loanloom.roles import ColumnRoles

KENDALL_BINS = 500

_BOTH_NOT_NULL = "x IS NOT NULL AND y IS NOT NULL"


def _explode_pairs_sql(columns: Sequence[str], fields_template: str) -> str:
    """Return SQL that explodes a row into one per ``pair`` ID. ``{a}`` and ``{b}`` in the template are column indices."""
    if len(columns) < 2:
        raise ValueError("a correlation needs two numeric features")
    pairs = enumerate(combinations(range(len(columns)), 2))
    return f"inline({array_of(f'struct({pair} AS pair, {fields_template.format(a=a, b=b)})' for pair, (a, b) in pairs)})"


def _join_all_pairs(columns: Sequence[str], results: DataFrame) -> DataFrame:
    """Replace pair IDs in the results with feature names, including the pairs that have no observations."""
    pair_rows = [
        (pair, *features) for pair, features in enumerate(combinations(columns, 2))
    ]
    pairs_df = create_local_df(
        results.sparkSession, pair_rows, "pair int, feature_a string, feature_b string"
    )
    return (
        pairs_df.join(F.broadcast(results), "pair", "left")
        .drop("pair")
        .fillna(0, ["n_loans"])
    )


def _collapse_by_row_key(wide: DataFrame, positions: range) -> DataFrame:
    """Expand ``numbers`` into ``value_<i>`` columns and deduplicate by ``row_key``, keeping each column's maximum."""
    if wide.groupBy("row_key").count().where("count > 1").count() == 0:
        return wide.selectExpr(*(f"numbers[{a}] AS value_{a}" for a in positions))
    max_exprs = to_column_exprs(*(f"max(numbers[{a}]) AS value_{a}" for a in positions))
    return checkpoint(wide.groupBy("row_key").agg(*max_exprs).drop("row_key"))


def _build_ranked_pairs(
    values: DataFrame, ranks: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``x``, ``y``, ``x_rank`` and ``y_rank`` for each row and feature ``pair`` where both values are non-null.

    Low-cardinality features, such as scores and rates, share two broadcast tables of bounded size. Each
    high-cardinality feature costs one shuffle of the rows, before they are exploded into pairs.
    """
    positions = range(len(columns))
    cardinality_threshold = MAX_PINNED_ROWS // max(math.comb(len(columns), 2), 1)
    high_cardinality_positions = sorted(
        a
        for a, n_values in ranks.groupBy("position").count().collect()
        if n_values > cardinality_threshold
    )
    ranked_df = values
    for a in high_cardinality_positions:
        rank_exprs = (f"rank_{b} AS rank_{a}_{b}" for b in positions if b != a)
        feature_ranks = ranks.where(f"position = {a}").selectExpr(
            f"value AS value_{a}", *rank_exprs
        )
        ranked_df = join_lookup(
            ranked_df, feature_ranks, [f"value_{a}"], "left", same_keys=values
        )

    null_rank_exprs = (
        f"bigint(NULL) AS rank_{a}_{b}"
        for a, b in permutations(positions, 2)
        if a not in high_cardinality_positions
    )
    pair_template = (
        "value_{a} AS x, value_{b} AS y, rank_{a}_{b} AS x_rank, rank_{b}_{a} AS y_rank"
    )
    pairs_df = (
        ranked_df.selectExpr("*", *null_rank_exprs)
        .selectExpr(_explode_pairs_sql(columns, pair_template))
        .where(_BOTH_NOT_NULL)
    )
    low_cardinality_ranks = ranks.where(
        ~F.col("position").isin(high_cardinality_positions)
    )
    for axis, axis_template in (
        ("x", "{a} AS feature, rank_{b} AS rank"),
        ("y", "{b} AS feature, rank_{a} AS rank"),
    ):
        pair_ranks = low_cardinality_ranks.selectExpr(
            "position", f"value AS {axis}", _explode_pairs_sql(columns, axis_template)
        ).where("position = feature")
        joined_df = join_lookup(
            pairs_df,
            materialize(pair_ranks.select("pair", axis, "rank")),
            ["pair", axis],
            "left",
        )
        pairs_df = joined_df.withColumn(
            f"{axis}_rank", F.coalesce(f"{axis}_rank", "rank")
        ).drop("rank")
    return pairs_df


def pearson_and_spearman(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute exact Pearson and Spearman correlations for every pair of numeric features.

    A value's rank depends on the other feature in the pair, whose missing values exclude rows. Each feature is still
    sorted only once, with one running count per paired feature.
    """
    columns = sorted(roles.numerical)
    positions = range(len(columns))
    array_expr = array_of(finite(ident(column)) for column in columns)
    wide_df = df.selectExpr(
        f"{ident(roles.key)} AS row_key", f"{array_expr} AS numbers"
    )
    long_df = wide_df.selectExpr("*", "posexplode(numbers) AS (position, value)").where(
        "value IS NOT NULL"
    )

    cumulative_counts = running_totals(
        long_df,
        ["position"],
        "value",
        {f"n{i}": f"count(numbers[{i}])" for i in positions},
    )
    # Doubling the average rank keeps it an integer without changing the correlation.
    doubled_rank_exprs = (f"2 * n{i}_through - n{i} + 1 AS rank_{i}" for i in positions)
    ranks = checkpoint(
        cumulative_counts.selectExpr("position", "value", *doubled_rank_exprs)
    )

    pairs_df = _build_ranked_pairs(
        _collapse_by_row_key(wide_df, positions), ranks, columns
    )
    agg_exprs = to_column_exprs(
        "count(*) AS n_loans",
        f"{correlation('x', 'y')} AS pearson",
        f"{correlation('x_rank', 'y_rank')} AS spearman",
    )
    return _join_all_pairs(columns, pairs_df.groupBy("pair").agg(*agg_exprs))


def kendall_tau(
    df: DataFrame, roles: ColumnRoles, bins: int = KENDALL_BINS
) -> DataFrame:
    """Approximate Kendall's tau-b for every pair of numeric features, using a grid of quantile bins.

    All rows are used, but distinct values in the same bin count as ties, so the error is at most a small multiple of
    ``1 / bins``. Each quantile value gets its own bin, so a very frequent value never shares one.
    """
    columns = sorted(roles.numerical)
    wide_df = ensure_parallelism(
        df.selectExpr(
            *(
                f"{finite(ident(column))} AS value_{a}"
                for a, column in enumerate(columns)
            )
        )
    )
    pairs_df = wide_df.selectExpr(
        _explode_pairs_sql(columns, "value_{a} AS x, value_{b} AS y")
    ).where(_BOTH_NOT_NULL)
    sketch_exprs = to_column_exprs(
        *(f"{quantile_sketch(axis, bins, 4 * bins)} AS {axis}" for axis in "xy")
    )
    sketch_rows = pairs_df.groupBy("pair").agg(*sketch_exprs).toArrow().to_pylist()
    edges = {
        row["pair"]: {axis: np.unique(row[axis]) for axis in "xy"}
        for row in sketch_rows
    }

    def assign_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bin_indices = {axis: np.zeros(len(batch), np.int32) for axis in "xy"}
            for pair, row_indices in batch.groupby("pair").indices.items():
                for axis, quantiles in edges[pair].items():
                    values = batch[axis].to_numpy()[row_indices]
                    bin_indices[axis][row_indices] = quantiles.searchsorted(
                        values, "left"
                    ) + quantiles.searchsorted(values, "right")
            yield batch.assign(**bin_indices)

    cell_counts = (
        pairs_df.mapInPandas(assign_bins, "pair int, x int, y int")
        .groupBy("pair", "x", "y")
        .count()
    )
    return _join_all_pairs(
        columns,
        cell_counts.groupBy("pair").applyInPandas(
            _tau_from_cell_counts, "pair int, n_loans bigint, tau double"
        ),
    )


def _tau_from_cell_counts(pair: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Compute tau-b from one feature pair's contingency table, which has at most about (2 * bins) ** 2 cells."""
    x, y = (np.unique(cells[axis], return_inverse=True)[1] for axis in "xy")
    counts = np.zeros((x.max() + 1, y.max() + 1))
    counts[x, y] = cells["count"]
    lower_x_counts = counts.cumsum(axis=0) - counts
    cumulative_counts = lower_x_counts.cumsum(axis=1)
    concordant = cumulative_counts - lower_x_counts
    discordant = cumulative_counts[:, -1:] - cumulative_counts
    n = counts.sum()
    untied_x, untied_y = (
        (marginal * (n - marginal)).sum() / 2
        for marginal in (counts.sum(axis=1), counts.sum(axis=0))
    )
    denominator = math.sqrt(untied_x * untied_y)
    tau = (
        float(np.clip((counts * (concordant - discordant)).sum() / denominator, -1, 1))
        if denominator
        else None
    )
    return pd.DataFrame([(*pair, int(n), tau)])
