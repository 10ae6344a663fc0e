"""Tests for queries on small fixture tables against hand-calculated results."""

import math
from datetime import date

import numpy as np
import pytest

from loanloom.operators import thresholds
from loanloom.plans import evaluation, monitoring, profiling
from loanloom.plans.common import read_loans
from tests.support import to_pandas, make_scores_df, table


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = {
    "loans": make_records(
        "loan_id dataset customer_id origination_date income credit_score purpose default_flag",
        ("A", "train", "c1", "2024-01-10", 10.0, 600.0, "car", 1),
        ("B", "train", "c2", "2024-01-31", 30.0, 700.0, "car", 1),
        ("C", "train", None, "2024-03-16", 50.0, math.nan, "car", 0),
        ("D", "train", "c4", "2024-02-30", 70.0, 700.0, "home", 0),
    ),
    "payments": make_records(
        "payment_id loan_id payment_amount scheduled_payment_amount days_late",
        (1, "A", 50.0, 100.0, 61),
        (1, "A", 50.0, 100.0, 61),
        (2, "A", 100.0, 100.0, None),
        (3, "A", 150.0, 0.0, 30),
        (4, "B", 90.0, 100.0, -2),
        (5, "unknown", 1.0, 1.0, 1),
    ),
    "bureau_pulls": make_records(
        "pull_id customer_id pulled_on credit_score total_credit_lines",
        (1, "c1", date(2024, 5, 1), 700, 3),
        (2, "c1", date(2024, 5, 1), 999, None),
        (3, "c1", date(2024, 4, 1), 500, 7),
        (4, "c2", date(2024, 1, 1), None, 2),
    ),
    "macro_months": make_records(
        "month_end gdp_growth", (date(2024, 2, 29), 0.012), (date(2024, 3, 31), 0.024)
    ),
    "validation_scores": make_records(
        "model_name loan_id default_probability default_flag",
        ("m", "A", 0.8, 1),
        ("m", "B", 0.5, 0),
        ("m", "C", 0.5, 1),
        ("m", "D", 0.1, 0),
        ("m", "E", -1.0, 1),
        ("two", "A", 0.0, None),
        ("two", "B", 0.5, None),
    ),
    "prediction_log": make_records(
        "prediction_id model_name default_probability",
        (1, "two", 0.01),
        (1, "two", 0.01),
        (2, "two", 0.9),
    ),
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a query on the fixture tables and collects the filtered, projected, sorted rows."""
    data_dir = tmp_path_factory.mktemp("by_hand")
    for name, rows in TABLES.items():
        table(spark, name, *rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )

    def run_query(query, columns, where="true"):
        df = (
            query(spark, str(data_dir))
            .where(where)
            .select(columns.split())
            .sort(columns.split())
        )
        return [pytest.approx(tuple(row)) for row in df.collect()]

    return run_query


def test_ks_curve(result):
    columns = "threshold population_share default_share non_default_share ks_statistic is_ks_point"
    expected = [
        (0.1, 1, 1, 1, 0.5, False),
        (0.5, 0.75, 1, 0.5, 0.5, False),
        (0.8, 0.25, 0.5, 0, 0.5, True),
    ]
    assert result(evaluation.ks_curve, columns) == expected


def test_gains_and_lift(result):
    gains = [("A", 1, 0.25, 0.5), ("B", 2, 0.5, 0.5), ("C", 3, 0.75, 1), ("D", 4, 1, 1)]
    assert (
        result(evaluation.cumulative_gains, "loan_id risk_rank sample_share gain")
        == gains
    )
    assert result(evaluation.lift_deciles, "decile n_loans lift") == [
        (1, 1, 2),
        (2, 1, 0),
        (3, 1, 2),
        (4, 1, 0),
    ]


def test_information_value(result):
    woe = math.log(0.5 / 0.001)
    iv = 4 * 0.499 * math.log(0.5 / 0.001)
    expected = [
        (10, 25, -woe, iv),
        (25, 40, -woe, iv),
        (40, 55, woe, iv),
        (55, 70, woe, iv),
    ]
    columns = "lower_bound upper_bound woe information_value"
    assert (
        result(profiling.information_value, columns, "feature = 'income'") == expected
    )


def test_population_stability(result):
    first = 0.5 * math.log(2)
    last = 0.4999 * math.log(5_000)
    expected = [
        (1, 1, 1, first, first + last, "High"),
        (10, 1, 0, last, first + last, "High"),
    ]
    columns = "bin_number n_expected n_actual contribution psi shift_level"
    assert (
        result(monitoring.prediction_psi_bins, columns, "contribution <> 0") == expected
    )


def test_threshold_search_accepts_callable_metric(spark):
    scores = make_scores_df(spark, m=([0.1, 0.4, 0.6, 0.9], [0, 1, 0, 1]))
    metrics = {"jaccard": lambda tp, fp, tn, fn: tp / (tp + fp + fn)}
    actual = thresholds.search_thresholds(scores, [], metrics, [0.05, 0.3, 0.7]).sort(
        "threshold"
    )
    assert actual.select("jaccard", "best_jaccard").collect() == [
        (1 / 2, False),
        (2 / 3, True),
        (1 / 2, False),
    ]


def test_time_series_aggregations(result):
    january = date(2024, 1, 31)
    february = date(2024, 2, 29)
    march = date(2024, 3, 31)
    rates = result(
        profiling.default_rate_over_time,
        "period_end volume default_pct",
        "frequency = 'M'",
    )
    assert rates == [(january, 2, 100), (february, 0, None), (march, 1, 0)]
    trend = result(
        profiling.numeric_trend_over_time,
        "period_end mean_value band_high",
        "feature = 'income'",
    )
    assert trend == [
        (january, 20, 20 + math.sqrt(200)),
        (february, None, None),
        (march, 50, None),
    ]
    mix = result(
        profiling.category_mix_over_time, "period_start category n_loans share_pct"
    )
    assert mix == [(date(2024, 1, 1), "car", 2, 100), (date(2024, 3, 1), "car", 1, 100)]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    loans = to_pandas(read_loans(spark, data_dir))
    estimates = profiling.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 3 * 5 * 7
    for dataset, feature, percent, n, estimate in estimates:
        values = loans[feature][
            (loans.dataset == dataset) & np.isfinite(loans[feature])
        ]
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        error = 0.001 * n + 1
        assert (
            n == len(values)
            and min_rank <= max_rank
            and min_rank - error <= n * percent / 100 <= max_rank + error
        )
