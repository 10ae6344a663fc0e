"""Build points-based scorecards from weight of evidence (WoE) and apply stored scorecards to loans."""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from loanloom.execution import checkpoint, collect_bounded, create_local_df, materialize
from loanloom.functions.bins import count_edges_below
from loanloom.functions.sql import (
    sum_exprs,
    array_of,
    case_when,
    to_column_exprs,
    ident,
    literal,
    with_columns,
)
from loanloom.functions.values import finite, is_missing
from loanloom.models.logistic import Logistic
from loanloom.operators.encoding import CLASS_COUNTS, with_class_shares
from loanloom.operators.joins import join_lookup
from loanloom.operators.ordering import rank_rows
from loanloom.operators.quantiles import (
    evenly_spaced_levels,
    order_statistics,
    quantile_rank_sql,
)
from loanloom.operators.reshape import (
    unpivot_numeric,
    unpivot_expressions,
    union_tables,
)
from loanloom.roles import ColumnRoles

# Only numeric ranges are capped: they are chosen by the scorecard's author, whereas categories come from the data.
MAX_RANGES = 10_000
BASE = "base"

# Score scaling: the reference score, its odds of default, and the points added each time those odds halve (PDO).
ANCHOR_POINTS = 600
ANCHOR_ODDS = 1 / 60
POINTS_PER_HALVING = 20

WOE_LEARNER = Logistic(c_value=0.1, balanced=True)


class Bin(NamedTuple):
    """The bin definition of a scorecard row. Ranges are ``[lower_bound, upper_bound)``, and None means unbounded."""

    kind: str
    lower_bound: float | None
    upper_bound: float | None

    def holds(self, value: float | None) -> bool:
        """Return whether ``value`` falls in this bin. None represents a missing value."""
        if self.kind == "range" and value is not None:
            meets_lower_bound = self.lower_bound is None or self.lower_bound <= value
            return meets_lower_bound and (
                self.upper_bound is None or value < self.upper_bound
            )
        return self.kind == "missing" and value is None


def _range_points_sql(
    field: StructField | None, bin_points: Sequence[tuple[Bin, int]]
) -> str:
    """Return SQL for the total points of the range and missing bins matching a column's value, or null if none match.

    All values between adjacent bounds score the same, so totals are precomputed per interval and looked up.
    """

    def total_points_sql(value: float | None) -> str:
        matched_points = [
            points for bin_spec, points in bin_points if bin_spec.holds(value)
        ]
        return literal(sum(matched_points) if matched_points else None)

    if field is None:
        return "NULL"
    range_sql = "NULL"
    if isinstance(field.dataType, NumericType):
        bounds = {
            bound
            for bin_spec, _ in bin_points
            for bound in (bin_spec.lower_bound, bin_spec.upper_bound)
        }
        edges = sorted(filter(math.isfinite, bounds - {None}))
        index_sql = count_edges_below(ident(field.name), edges, inclusive=True)
        range_sql = f"get({array_of(map(total_points_sql, [-sys.float_info.max, *edges]))}, {index_sql})"
    return f"if({is_missing(field)}, {total_points_sql(None)}, {range_sql})"


def _join_points(
    df: DataFrame, points_df: DataFrame, key_exprs: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Left-join each feature to a lookup table of (feature, value, points or WoE).

    Return the joined DataFrame and a mapping from each feature to its added column.
    """
    lookup_df = materialize(points_df.toDF("_feature", "_value", "_worth"))
    output_columns = {}
    for index, (feature, key_expr) in enumerate(key_exprs.items()):
        output_columns[feature] = f"_worth_{index}"
        keyed_df = df.selectExpr(
            "*", f"{literal(feature)} AS _feature", f"{key_expr} AS _value"
        )
        joined_df = join_lookup(keyed_df, lookup_df, ["_feature", "_value"], "left")
        df = joined_df.selectExpr(
            "* EXCEPT (_feature, _value, _worth)",
            f"_worth AS {output_columns[feature]}",
        )
    return df, output_columns


def apply_scorecard(loans: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add ``score`` (total points of all matching scorecard rows) and ``n_unmatched`` (count of unmatched features).

    Ranges are compiled into a projection. Categories use a lookup join, which shuffles only at very high cardinality.
    """
    base_points = 0
    bins_by_feature = defaultdict(list)
    bin_points_df = scorecard.groupBy("feature", *Bin._fields).sum("points")
    for feature, *bin_fields, points in collect_bounded(
        bin_points_df, MAX_RANGES, "scorecard ranges"
    ):
        if Bin(*bin_fields).kind == BASE:
            base_points += points
        else:
            bins_by_feature[feature].append((Bin(*bin_fields), points))
    key_exprs = {
        name: ident(name)
        for name, dtype in loans.dtypes
        if dtype == "string" and name in bins_by_feature
    }
    category_points_df = (
        scorecard.filter("kind = 'category' AND category IS NOT NULL")
        .groupBy("feature", "category")
        .sum("points")
    )
    joined_df, points_columns = _join_points(loans, category_points_df, key_exprs)
    fields = {field.name: field for field in loans.schema}
    points_exprs = {
        f"_points_{i}": f"coalesce({points_columns.get(feature, 'NULL')}, {_range_points_sql(fields.get(feature), bins)})"
        for i, (feature, bins) in enumerate(bins_by_feature.items())
    }
    total_exprs = {
        "score": sum_exprs(
            [f"{base_points}L", *(f"coalesce({column}, 0L)" for column in points_exprs)]
        ),
        "n_unmatched": sum_exprs(
            (f"int({column} IS NULL)" for column in points_exprs), "0"
        ),
    }
    return with_columns(with_columns(joined_df, points_exprs), total_exprs).drop(
        *points_exprs, *points_columns.values()
    )


def build_scorecard(
    train: DataFrame, roles: ColumnRoles, bins: int = 8, learner: Logistic = WOE_LEARNER
) -> DataFrame:
    """Build a scorecard for ``apply_scorecard``, including each bin's counts, WoE and coefficient.

    Numeric features are binned by quantile, each category gets its own bin, and missing values get a separate bin.
    Points are derived from a logistic regression on the WoE values, ln(bad share / good share). The bins stay in a
    DataFrame throughout, so there is no limit on the number of categories.
    """
    labelled_df = roles.labelled(train)
    cuts = _compute_quantile_edges(labelled_df, roles.numerical, bins)
    bin_exprs = {
        column: _bin_index_sql(ident(column), edges) for column, edges in cuts.items()
    }
    bin_exprs |= {column: f"string({ident(column)})" for column in roles.categorical}
    grouped = unpivot_expressions(
        labelled_df, bin_exprs, "string", [f"{roles.label} AS label"]
    ).groupBy("feature", "value")
    woe_df = with_class_shares(grouped.agg(*to_column_exprs(*CLASS_COUNTS))).selectExpr(
        "feature", "value", "n_good", "n_bad", "ln(bad_share / good_share) AS woe"
    )
    ranked_df = checkpoint(
        rank_rows(woe_df, ["feature"], [F.col("value").asc_nulls_last()])
    )
    encoded_df, woe_columns = _join_points(
        labelled_df, ranked_df.select("feature", "value", "woe"), bin_exprs
    )
    model = learner.fit(
        encoded_df.selectExpr(
            f"{roles.label} AS label", f"{array_of(woe_columns.values())} AS features"
        )
    )

    def case_by_feature(exprs: Mapping[str, str]) -> str:
        return case_when(
            (f"feature = {literal(feature)}", expr) for feature, expr in exprs.items()
        )

    def bound_sql(offset: int) -> str:
        exprs = {
            name: f"get({array_of(map(literal, [None, *cuts[name]]))}, int(value) + {offset})"
            for name in cuts
        }
        return f"double({case_by_feature(exprs)})"

    factor = POINTS_PER_HALVING / math.log(2)
    coefficient_sql = f"double({case_by_feature(dict(zip(bin_exprs, map(literal, model.coefficients))))})"
    kind_sql = case_by_feature(
        {name: "'range'" if name in cuts else "'category'" for name in bin_exprs}
    )
    bins_df = ranked_df.selectExpr(
        f"rows_through * {len(bin_exprs)} + {case_by_feature({name: str(i) for i, name in enumerate(bin_exprs)})} AS bin_id",
        "feature",
        "int(rows_through) AS bin_number",
        f"if(value IS NULL, 'missing', {kind_sql}) AS kind",
        f"{bound_sql(0)} AS lower_bound",
        f"{bound_sql(1)} AS upper_bound",
        f"if({kind_sql} = 'category', value, NULL) AS category",
        "n_good",
        "n_bad",
        "woe",
        f"{coefficient_sql} AS coefficient",
        f"int(rint({literal(-factor)} * {coefficient_sql} * woe)) AS points",
    )
    base_points = round(
        ANCHOR_POINTS + factor * (math.log(ANCHOR_ODDS) - model.intercept)
    )
    base_schema = "bin_id bigint, feature string, bin_number int, kind string, coefficient double, points int"
    base_df = create_local_df(
        train.sparkSession,
        [(0, BASE, 1, BASE, model.intercept, base_points)],
        base_schema,
    )
    return union_tables([bins_df, base_df])


def _bin_index_sql(expr: str, edges: Sequence[float]) -> str:
    """Return SQL for a value's bin index, zero-padded so the strings sort numerically, or null for a missing value."""
    return f"if({finite(expr)} IS NULL, NULL, lpad({count_edges_below(expr, edges, inclusive=True)}, 5, '0'))"


def _compute_quantile_edges(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Compute quantile bin edges for each column.

    Edges are observed values above the minimum, so no bin is empty. If no quantile qualifies, the maximum is used.
    """
    ranks = [quantile_rank_sql(level) for level in evenly_spaced_levels(bins)]
    cuts = {column: [] for column in columns}
    quantile_rows = order_statistics(
        unpivot_numeric(df, columns), ["feature"], "value", ranks
    ).collect()
    for column, _, (minimum, *inner_quantiles, maximum) in quantile_rows:
        cuts[column] = sorted(set(inner_quantiles) - {minimum} or {maximum} - {minimum})
    return cuts
