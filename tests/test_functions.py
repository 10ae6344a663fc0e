"""Edge-case tests for SQL expression helpers."""

import math
from datetime import UTC, date, datetime

import numpy as np
import pytest

from loanloom.execution import create_local_df
from loanloom.functions import bins, risk, statistics, values
from loanloom.functions.sql import sum_exprs, array_of, ident, literal
from tests.awkward import EDGE_STRINGS
from tests.support import evaluate_sql_expr

TIER_EDGES = [0.0, 0.05, 0.1, 0.2, 0.3, 1.0, None]


def test_literals_round_trip_through_sql_parser(spark):
    numbers = [0.1, -1e-300, 5e-324, 1.7976931348623157e308, math.inf, -math.inf]
    row = (
        spark.range(1)
        .selectExpr(
            array_of(map(literal, EDGE_STRINGS)), array_of(map(literal, numbers))
        )
        .first()
    )
    assert list(row) == [EDGE_STRINGS, numbers]


def test_ident_quotes_column_names_with_special_characters(spark):
    assert (
        spark.range(1).toDF("a`b.c d").selectExpr(f"{ident('a`b.c d')} + 1").first()[0]
        == 1
    )


def test_long_sum_does_not_overflow_stack(spark):
    assert evaluate_sql_expr(spark, sum_exprs(["x"] * 3000), [2.0], "double") == [
        6000.0
    ]


def test_strict_date_parses_only_valid_iso_dates(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
        "29/02/2024",
        None,
    ]
    assert (
        evaluate_sql_expr(spark, values.strict_date("x"), inputs, "string")
        == [date(2024, 2, 29)] + [None] * 7
    )


def test_timestamps_parse_as_utc_during_session_timezone_dst_gap(spark):
    timestamp_expr = values.utc_timestamp("x")
    inputs = ["2025-03-09 02:30:59.9", "2025-03-09T00:00:00", "2025-03-09"]
    minutes = evaluate_sql_expr(
        spark, values.utc_minute(timestamp_expr), inputs, "string"
    )
    assert minutes == ["2025-03-09 02:30", "2025-03-09 00:00", None]
    assert evaluate_sql_expr(
        spark, values.utc_date(timestamp_expr), inputs, "string"
    ) == [date(2025, 3, 9)] * 2 + [None]


def test_iso_timestamp_accepts_optional_utc_offset(spark):
    inputs = [
        "2025-06-01T02:00:00+02:00",
        "2025-06-01T00:00:00Z",
        "2025-06-01T00:00:00",
    ]
    seconds = evaluate_sql_expr(
        spark, f"unix_seconds({values.iso_timestamp('x')})", inputs, "string"
    )
    assert seconds == [datetime(2025, 6, 1, tzinfo=UTC).timestamp()] * 3


def test_portfolio_tiers_are_right_closed(spark):
    tiers = evaluate_sql_expr(spark, risk.portfolio_tier("x"), TIER_EDGES, "double")
    assert tiers == [None, "Very Low", "Low", "Moderate", "High", "Very High", None]


def test_decision_tiers_are_left_closed(spark):
    tiers = evaluate_sql_expr(spark, risk.decision_tier("x"), TIER_EDGES, "double")
    assert tiers == [
        "Very Low Risk",
        "Low Risk",
        "Moderate Risk",
        "High Risk",
        "Very High Risk",
        "Very High Risk",
        None,
    ]
    recommendations = evaluate_sql_expr(
        spark, risk.recommendation("x"), TIER_EDGES, "double"
    )
    assert recommendations == [
        "Approve",
        "Approve",
        "Conditionally Approve",
        "Review",
        "Decline",
        "Decline",
        None,
    ]


def test_risk_scores_are_rounded_half_to_even(spark):
    assert evaluate_sql_expr(
        spark, risk.risk_score("x"), [0.0, 0.25, 0.75, 1.0], "double"
    ) == [850, 712, 438, 300]


@pytest.mark.parametrize("left_closed", [True, False])
@pytest.mark.parametrize(("low", "high"), [(0.1, 0.7), (-3.3, 1e9), (0.3, 0.1 + 0.2)])
def test_equal_width_bin_assignment_matches_bin_edges(spark, low, high, left_closed):
    edges = np.array([low + (i * (high - low)) / 30 for i in range(30)] + [high])
    points = np.concatenate(
        [edges, np.nextafter(edges, np.inf), np.nextafter(edges, -np.inf)]
    ).clip(low, high)
    sql = bins.equal_width_bin("x", literal(low), literal(high), 30, left_closed)
    expected = 1 + np.searchsorted(
        edges[1:-1], points, side="right" if left_closed else "left"
    )
    assert evaluate_sql_expr(spark, sql, points.tolist(), "double") == expected.tolist()


def test_chi_square_tail_matches_closed_form(spark):
    def closed_form(statistic, dof):
        half = statistic / 2
        powers = np.arange(dof / 2 - 1, -0.25, -1)
        terms = sum(
            math.exp(power * math.log(half) - half - math.lgamma(power + 1))
            for power in powers
        )
        return terms + math.erfc(math.sqrt(half)) * (dof % 2)

    cases = [
        (dof * factor, dof)
        for dof in (1, 2, 7, 40, 5001)
        for factor in (0.01, 0.98, 1.05, 3.0, 90.0)
    ]
    tails = (
        create_local_df(spark, cases, "x double, k int")
        .selectExpr(statistics.chi_square_tail("x", "k"))
        .collect()
    )
    assert [row[0] for row in tails] == pytest.approx(
        [closed_form(*case) for case in cases], abs=1e-9
    )


def test_kolmogorov_tail_matches_published_critical_values(spark):
    tails = evaluate_sql_expr(
        spark,
        statistics.kolmogorov_tail("x"),
        [0.0, 0.21, 1.22385, 1.35810, 1.62762, 9.0],
        "double",
    )
    assert tails == pytest.approx([1, 1, 0.10, 0.05, 0.01, 0], abs=1e-5)


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1001, 1, 7).selectExpr("0.1D + 0.2D + id * 0 AS x", "id AS y")
    agg_exprs = (
        statistics.sample_std("x"),
        statistics.population_std("x"),
        statistics.correlation("x", "y"),
    )
    assert tuple(df.selectExpr(*agg_exprs).first()) == (0.0, 0.0, None)
