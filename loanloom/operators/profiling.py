"""Profiling of loan data and of each feature's relationship with default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.execution import checkpoint, materialize
from loanloom.functions.bins import count_edges_below
from loanloom.functions.sql import (
    sum_exprs,
    array_of,
    case_when,
    to_column_exprs,
    quote_identifiers,
    literal,
)
from loanloom.functions.statistics import (
    chi_square_tail,
    correlation,
    percent,
    sample_std,
)
from loanloom.functions.values import is_missing
from loanloom.operators.encoding import CLASS_COUNTS, with_class_shares
from loanloom.operators.joins import join_lookup
from loanloom.operators.ordering import rank_rows
from loanloom.operators.quantiles import (
    column_quantiles,
    evenly_spaced_levels,
    collect_low_cardinality_values,
    quantiles,
)
from loanloom.operators.reshape import (
    unpivot_categorical,
    unpivot_numeric,
    join_on_feature,
    union_tables,
    with_feature_totals,
)
from loanloom.roles import ColumnRoles


def overview(df: DataFrame, roles: ColumnRoles, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, class balance, percentage of missing cells and column counts for each group."""
    default_count = f"count_if({roles.label} = 1)"
    non_default_count = f"count_if({roles.label} = 0)"
    missing_cells = (
        f"sum({sum_exprs(f'int({is_missing(field)})' for field in df.schema)})"
    )
    agg_exprs = to_column_exprs(
        "count(*) AS total_records",
        f"{default_count} AS n_default",
        f"{non_default_count} AS n_non_default",
        f"{percent(default_count, 'count(*)')} AS default_pct",
        f"{percent(non_default_count, 'count(*)')} AS non_default_pct",
        f"{percent(default_count, f'{default_count} + {non_default_count}')} AS default_rate",
        f"{percent(missing_cells, f'count(*) * {len(df.columns)}')} AS missing_rate",
        f"{len(df.columns)} AS num_features",
        f"{len(roles.numerical)} AS num_numerical",
        f"{len(roles.categorical)} AS num_categorical",
    )
    return df.groupBy(*quote_identifiers(keys)).agg(*agg_exprs)


def missing_values(df: DataFrame) -> DataFrame:
    """Return the columns that have null or non-finite values, ranked by missing count."""
    missing_counts = array_of(
        f"struct(-count_if({is_missing(f)}) AS minus, {literal(f.name)} AS name)"
        for f in df.schema
    )
    return (
        df.selectExpr(
            "count(*) AS n_rows", f"sort_array({missing_counts}) AS worst_first"
        )
        .selectExpr("n_rows", "posexplode(worst_first) AS (position, entry)")
        .filter("entry.minus < 0")
        .selectExpr(
            "entry.name AS column_name",
            "-entry.minus AS n_missing",
            f"{percent('-entry.minus', 'n_rows')} AS missing_pct",
            "position + 1 AS missing_rank",
        )
    )


def numeric_summary(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute each numeric feature's count, moments, exact quartiles, missing percentage and target correlation."""
    long_df = unpivot_numeric(df, roles.numerical, [f"{roles.label} AS label"])
    agg_exprs = to_column_exprs(
        "count(value) AS n_values",
        "avg(value) AS mean_value",
        f"{sample_std('value')} AS std_value",
        "min(value) AS min_value",
        "max(value) AS max_value",
        f"{percent('count_if(value IS NULL)', 'count(*)')} AS missing_rate",
        f"{correlation('value', 'label')} AS target_correlation",
    )
    quartiles = quantiles(long_df, ["feature"], "value", [0.25, 0.5, 0.75])
    return join_on_feature(
        roles.numerical, long_df.groupBy("feature").agg(*agg_exprs), quartiles
    ).selectExpr(
        "feature",
        "coalesce(n_values, 0) AS n_values",
        "mean_value",
        "std_value",
        "min_value",
        "quantiles[0] AS q25",
        "quantiles[1] AS q50",
        "quantiles[2] AS q75",
        "max_value",
        "missing_rate",
        "target_correlation",
    )


def information_value(
    df: DataFrame, roles: ColumnRoles, max_bins: int = 10
) -> DataFrame:
    """Compute the weight of evidence (WoE) per right-closed quantile bin and the information value per feature.

    WoE is ln(good share / bad share). A feature with fewer than ``max_bins`` distinct values uses its distinct count
    as the number of quantile bins.
    """
    distinct_values = collect_low_cardinality_values(df, roles.numerical, max_bins)
    bins_by_column = {
        column: len(distinct_values[column]) if column in distinct_values else max_bins
        for column in roles.numerical
    }
    edges = {}
    for n_bins in set(bins_by_column.values()) - {0, 1}:
        quantiles_by_column = column_quantiles(
            df,
            [column for column in bins_by_column if bins_by_column[column] == n_bins],
            evenly_spaced_levels(n_bins),
        )
        edges |= {
            column: sorted(set(values))
            for column, values in quantiles_by_column.items()
        }

    edges_by_condition = {
        f"feature = {literal(column)}": values for column, values in edges.items()
    }
    bin_index = case_when(
        (condition, count_edges_below("value", values[1:-1], inclusive=False))
        for condition, values in edges_by_condition.items()
    )
    edges_expr = case_when(
        (
            (condition, array_of(map(literal, values)))
            for condition, values in edges_by_condition.items()
        ),
        "array(0D)",
    )
    long_df = unpivot_numeric(
        roles.labelled(df), edges, [f"{roles.label} AS label"]
    ).filter("value IS NOT NULL")
    binned = long_df.selectExpr("*", f"1 + {bin_index} AS bin_number")
    counts = binned.groupBy("feature", "bin_number").agg(
        *to_column_exprs(*CLASS_COUNTS)
    )
    shares = with_class_shares(counts).filter("all_good > 0 AND all_bad > 0")
    return shares.selectExpr(
        "feature",
        "bin_number",
        f"element_at({edges_expr}, bin_number) AS lower_bound",
        f"element_at({edges_expr}, bin_number + 1) AS upper_bound",
        "n_good",
        "n_bad",
        "ln(good_share / bad_share) AS woe",
        "sum((good_share - bad_share) * ln(good_share / bad_share)) OVER (PARTITION BY feature) AS information_value",
    )


def _category_counts(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    long_df = unpivot_categorical(df, roles.categorical, [f"{roles.label} AS label"])
    return long_df.groupBy("feature", "value").agg(
        *to_column_exprs("count(*) AS n_loans", *CLASS_COUNTS)
    )


def categorical_summary(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute each categorical feature's cardinality, mode and association with default (chi-square, Cramér's V).

    Yates' correction is applied to 2x2 contingency tables, and V is bias-corrected (Bergsma, 2013).
    """
    in_contingency_table = "(value IS NOT NULL AND n_good + n_bad > 0)"
    counts = with_feature_totals(
        checkpoint(_category_counts(df, roles)),
        f"sum(if({in_contingency_table}, n_good, 0)) AS all_good",
        f"sum(if({in_contingency_table}, n_bad, 0)) AS all_bad",
        f"count_if({in_contingency_table}) AS r",
    )
    # With two classes, both cells of a category deviate from their expected counts by the same amount.
    category_share = "((n_good + n_bad) / (all_good + all_bad))"
    deviation = (
        f"greatest(abs(n_bad - {category_share} * all_bad) - if(r = 2, 0.5D, 0D), 0D)"
    )
    chi2_term = f"pow({deviation}, 2) / {category_share} * (1 / all_good + 1 / all_bad)"
    matches_expected = (
        "CAST(n_bad AS decimal(18)) * all_good = CAST(n_good AS decimal(18)) * all_bad"
    )
    agg_exprs = to_column_exprs(
        "count(value) AS unique_values",
        f"{percent('sum(if(value IS NULL, n_loans, 0))', 'sum(n_loans)')} AS missing_rate",
        "min_by(value, struct(-n_loans, value)) FILTER (WHERE value IS NOT NULL) AS most_common",
        f"{percent(*(f'{agg_func}(n_loans) FILTER (WHERE value IS NOT NULL)' for agg_func in ('max', 'sum')))} AS most_common_pct",
        f"sum(if({matches_expected}, 0D, {chi2_term})) FILTER (WHERE {in_contingency_table}) AS chi2_statistic",
        "double(max(r - 1)) AS degrees",
        "double(max(all_good + all_bad)) AS n",
    )
    # The statistic is positive only if both classes occur, so the class dimension has one degree of freedom.
    corrected_phi2 = "greatest(chi2_statistic / n - degrees / (n - 1), 0D)"
    corrected_min_dim = "least(degrees - degrees * degrees / (n - 1), 1 - 1 / (n - 1))"
    return join_on_feature(
        roles.categorical, counts.groupBy("feature").agg(*agg_exprs)
    ).selectExpr(
        "feature",
        "coalesce(unique_values, 0) AS unique_values",
        "* EXCEPT (feature, unique_values, degrees, n)",
        f"round({chi_square_tail('chi2_statistic', 'degrees')}, 6) AS p_value",
        f"if(chi2_statistic > 0, sqrt(try_divide({corrected_phi2}, {corrected_min_dim})), NULL) AS cramers_v",
    )


def default_rates_by_category(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute class percentages per category, ranked within each feature by descending default rate."""
    counts = (
        _category_counts(df, roles)
        .filter("value IS NOT NULL")
        .selectExpr("*", "n_good + n_bad AS n_labelled")
    )
    precise_rate = F.expr(
        "try_divide(CAST(n_bad AS decimal(38, 24)), CAST(n_labelled AS decimal(14)))"
    )
    return rank_rows(
        checkpoint(counts), ["feature"], [precise_rate.desc(), F.asc("value")]
    ).selectExpr(
        "feature",
        "value AS category",
        "n_loans",
        "n_labelled",
        f"{percent('n_bad', 'n_labelled')} AS default_pct",
        f"{percent('n_good', 'n_labelled')} AS non_default_pct",
        "int(rows_through) AS rate_rank",
    )


def baseline_statistics(
    df: DataFrame, roles: ColumnRoles, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the drift detection baseline as rows of ``statistic``, ``category`` and ``stat_value``."""
    group_keys = [*keys, "feature"]

    def unpivot_statistics(
        stats_df: DataFrame, category_expr: str = "''", **stat_exprs: str
    ) -> DataFrame:
        stack_args = ", ".join(
            f"{literal(name)}, {category_expr}, double({sql})"
            for name, sql in stat_exprs.items()
        )
        return stats_df.selectExpr(
            *quote_identifiers(group_keys),
            f"stack({len(stat_exprs)}, {stack_args}) AS (statistic, category, stat_value)",
        )

    numeric_values = unpivot_numeric(df, roles.numerical, quote_identifiers(keys))
    numeric_aggs = {
        "mean": "avg(value)",
        "std": sample_std("value"),
        "min": "min(value)",
        "max": "max(value)",
        "missing_rate": "avg(double(value IS NULL))",
    }
    numeric_stats = numeric_values.groupBy(*quote_identifiers(group_keys)).agg(
        *to_column_exprs(*(f"{sql} AS {name}" for name, sql in numeric_aggs.items()))
    )
    numeric_stats = join_lookup(
        numeric_stats,
        materialize(quantiles(numeric_values, group_keys, "value", [0.1, 0.5, 0.9])),
        group_keys,
        "left",
    )
    deciles = {"p10": "quantiles[0]", "median": "quantiles[1]", "p90": "quantiles[2]"}

    counts = checkpoint(
        unpivot_categorical(df, roles.categorical, quote_identifiers(keys))
        .groupBy(*quote_identifiers(group_keys), "value")
        .count()
    )
    categorical_aggs = to_column_exprs(
        "count(value) AS n_categories",
        "sum(count) AS n_rows",
        "sum(if(value IS NULL, 0, count)) AS n_known",
        "min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL) AS mode",
    )
    categorical_stats = materialize(
        counts.groupBy(*quote_identifiers(group_keys)).agg(*categorical_aggs)
    )
    shares = join_lookup(
        counts.filter("value IS NOT NULL"), categorical_stats, group_keys
    )
    return union_tables(
        [
            unpivot_statistics(
                numeric_stats, **{name: name for name in numeric_aggs}, **deciles
            ),
            unpivot_statistics(
                categorical_stats,
                n_categories="n_categories",
                missing_rate="(n_rows - n_known) / n_rows",
            ),
            unpivot_statistics(shares, "value", share="count / n_known"),
            unpivot_statistics(
                shares.filter("value = mode"), "value", most_common="count / n_known"
            ),
        ]
    )
