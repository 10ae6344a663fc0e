"""Loan statistics by origination period. Window functions run over periods, so the date range bounds their size."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import (
    array_of,
    case_when,
    to_column_exprs,
    literal,
    over,
    with_columns,
)
from loanloom.functions.statistics import percent, sample_std
from loanloom.functions.values import as_date
from loanloom.operators.reshape import unpivot_categorical, unpivot_numeric
from loanloom.roles import ColumnRoles


class Frequency(NamedTuple):
    """A period length in days or months, anchored at Monday, 2001-01-01."""

    days: int = 0
    months: int = 0

    def period(self, date_expr: str) -> str:
        """Return SQL for the index of the period containing a date."""
        if self.days:
            return f"int(floor(datediff({date_expr}, DATE '2001-01-01') / {self.days}))"
        return f"int(floor(((year({date_expr}) - 2001) * 12 + month({date_expr}) - 1) / {self.months}))"

    def first_day(self, period: str) -> str:
        """Return SQL for the first day of the period with the given index."""
        add_function = "date_add" if self.days else "add_months"
        return f"{add_function}(DATE '2001-01-01', ({period}) * {self.days or self.months})"

    def last_day(self, period: str) -> str:
        """Return SQL for the last day of the period with the given index."""
        return f"date_sub({self.first_day(f'{period} + 1')}, 1)"


FREQUENCIES = {
    "D": Frequency(days=1),
    "W": Frequency(days=7),
    "M": Frequency(months=1),
    "Q": Frequency(months=3),
    "Y": Frequency(months=12),
}


def _with_period(df: DataFrame, roles: ColumnRoles, frequency: str) -> DataFrame:
    """Add a ``period`` index column, which is null where the date cannot be parsed."""
    dated_df = df.selectExpr("*", f"{as_date(df.schema[roles.date])} AS _day")
    return dated_df.selectExpr(
        "*", f"{FREQUENCIES[frequency].period('_day')} AS period"
    )


def _fill_gaps(
    periods_df: DataFrame, series_key: str, measures: Sequence[str]
) -> DataFrame:
    """Add rows for the missing periods in each series, with ``volume`` 0 and null measures."""
    gap_end_expr = (
        f"coalesce(lead(period) {over([series_key], 'period')} - 1, period) AS until"
    )
    filled_df = periods_df.selectExpr(
        "* EXCEPT (period)", "period AS found", gap_end_expr
    ).selectExpr("*", "explode(sequence(found, until)) AS period")
    defaults = {"volume": "0"} | dict.fromkeys(measures, "NULL")
    return with_columns(
        filled_df,
        {
            name: f"if(period = found, {name}, {value})"
            for name, value in defaults.items()
        },
    )


def default_rate_over_time(
    df: DataFrame, roles: ColumnRoles, frequencies: Sequence[str] = "M"
) -> DataFrame:
    """Compute labelled loan counts and default percentages per period, rolling up a daily aggregate per frequency."""
    selected = {literal(name): FREQUENCIES[name] for name in frequencies}
    periods = array_of(
        f"struct({name} AS frequency, {freq.period('day')} AS period)"
        for name, freq in selected.items()
    )
    rates_df = (
        df.selectExpr(
            f"{as_date(df.schema[roles.date])} AS day", f"{roles.label} AS label"
        )
        .groupBy("day")
        .agg(*to_column_exprs("count(label) AS n_labelled", "sum(label) AS n_bad"))
        .selectExpr("*", f"inline({periods})")
        .filter("period IS NOT NULL")
        .groupBy("frequency", "period")
        .agg(
            *to_column_exprs(
                "sum(n_labelled) AS volume",
                f"{percent('sum(n_bad)', 'sum(n_labelled)')} AS default_pct",
            )
        )
    )
    period_end = case_when(
        (f"frequency = {name}", freq.last_day("period"))
        for name, freq in selected.items()
    )
    filled_df = _fill_gaps(rates_df, "frequency", ["default_pct"])
    return filled_df.selectExpr(
        "frequency", f"{period_end} AS period_end", "volume", "default_pct"
    )


def numeric_trend(df: DataFrame, roles: ColumnRoles, frequency: str = "M") -> DataFrame:
    """Compute each numeric feature's mean per period, with a band of one standard deviation on either side."""
    long_df = unpivot_numeric(
        _with_period(df, roles, frequency), roles.numerical, ["period"]
    )
    agg_exprs = to_column_exprs(
        "count(value) AS volume",
        "avg(value) AS mean_value",
        f"{sample_std('value')} AS std_value",
    )
    periods_df = (
        long_df.groupBy("feature", "period")
        .agg(*agg_exprs)
        .filter("period IS NOT NULL")
    )
    return _fill_gaps(periods_df, "feature", ["mean_value", "std_value"]).selectExpr(
        "feature",
        f"{FREQUENCIES[frequency].last_day('period')} AS period_end",
        "volume",
        "mean_value",
        "std_value",
        "mean_value - std_value AS band_low",
        "mean_value + std_value AS band_high",
    )


def category_mix(df: DataFrame, roles: ColumnRoles, frequency: str = "M") -> DataFrame:
    """Compute category shares for every period in which a feature has non-null values; absent categories get 0."""
    long_df = unpivot_categorical(
        _with_period(df, roles, frequency), roles.categorical, ["period"]
    )
    counts_df = (
        long_df.filter("value IS NOT NULL AND period IS NOT NULL")
        .groupBy("feature", "period", "value")
        .count()
    )
    count_map_expr = "map_from_entries(collect_list(struct(period, count)))"
    period_totals_df = counts_df.groupBy("feature", "period").agg(
        *to_column_exprs("sum(count) AS count")
    )
    totals_lookup_df = period_totals_df.groupBy("feature").agg(
        *to_column_exprs(f"{count_map_expr} AS sizes")
    )
    return (
        counts_df.groupBy("feature", "value")
        .agg(*to_column_exprs(f"{count_map_expr} AS counts"))
        .join(F.broadcast(totals_lookup_df), "feature")
        .selectExpr("feature", "value", "counts", "explode(sizes) AS (period, size)")
        .selectExpr("*", "coalesce(counts[period], 0) AS n_loans")
        .selectExpr(
            "feature",
            f"{FREQUENCIES[frequency].first_day('period')} AS period_start",
            "value AS category",
            "n_loans",
            f"{percent('n_loans', 'size')} AS share_pct",
        )
    )
