"""Tests for distributed ranks, running totals and quantiles against NumPy, with tiny limits to force bucket splits."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanloom.execution import create_local_df
from loanloom.operators import cleaning, ordering, quantiles
from tests.support import to_pandas


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(1)
    groups = {
        "wide": np.concatenate(
            [
                rng.normal(size=60) * 10.0 ** rng.integers(-200, 200, 60),
                [0.0, -0.0, 5e-324],
            ]
        ),
        "narrow": 0.5 + rng.integers(0, 150, 200) * 1e-15,
        "heaped": np.concatenate([np.full(300, 7.0), rng.normal(7, 0.01, 100)]),
        "single": np.array([-2.5]),
        None: np.array([1.0, 2.0]),
    }
    pdf = pd.DataFrame(
        [(name, x) for name, xs in groups.items() for x in xs], columns=["name", "x"]
    )
    return pdf.assign(id=range(len(pdf)), flag=rng.integers(0, 2, len(pdf)))


@pytest.fixture
def rows(spark, values):
    return create_local_df(
        spark, values.values.tolist(), "name string, x double, id bigint, flag int"
    )


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_buckets_fit_row_limit_or_have_one_distinct_value(rows, tiny_limits):
    bucketed = to_pandas(ordering.bucket_by_value(rows, ["name"], "x"))
    assert len(bucketed) == rows.count()
    for _, group in bucketed.groupby("name", dropna=False):
        buckets = group.groupby("rows_before").x.agg(["size", "min", "max"])
        assert (
            (buckets["size"] <= ordering.ROWS_PER_SLICE)
            | (buckets["min"] == buckets["max"])
        ).all()
        assert buckets.index.tolist() == [
            (group.x < low).sum() for low in buckets["min"]
        ]
        assert (group.rows_total == len(group)).all()


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals(rows, values, tiny_limits, descending):
    totals = to_pandas(
        ordering.running_totals(rows, ["name"], "x", {"hits": "sum(flag)"}, descending)
    ).fillna("")
    for name, group in values.fillna("").groupby("name"):
        expected = group.groupby("x").flag.sum().sort_index(ascending=not descending)
        actual = totals[totals.name == name].sort_values("step")
        assert actual.step.tolist() == list(range(1, len(expected) + 1))
        assert actual.x.tolist() == expected.index.tolist()
        assert actual.hits_through.tolist() == expected.cumsum().tolist()
        assert (actual.hits_total == expected.sum()).all()


def test_rank_rows_breaks_ties_among_heavily_repeated_values(
    rows, values, tiny_limits, uncoalesced
):
    ranked = to_pandas(
        ordering.rank_rows(rows, ["name"], [F.desc("x"), F.asc("id")], ["flag"])
    ).sort_values("id")
    by_group = values.sort_values(["x", "id"], ascending=[False, True]).groupby(
        "name", dropna=False
    )
    assert (
        ranked.rows_through.tolist() == (by_group.cumcount() + 1).sort_index().tolist()
    )
    assert ranked.flag_through.tolist() == by_group.flag.cumsum().sort_index().tolist()


@pytest.mark.parametrize("unsliced_rows", [0, 1000])
def test_quantiles_are_exact(rows, values, tiny_limits, monkeypatch, unsliced_rows):
    monkeypatch.setattr(ordering, "UNSLICED_ROWS", unsliced_rows)
    levels = [0, 0.01, 1 / 3, 0.5, 0.9, 1]
    actual = dict(quantiles.quantiles(rows, ["name"], "x", levels).collect())
    assert len(actual) == 5
    for name, group in values.fillna("").groupby("name"):
        assert actual[name or None] == pytest.approx(
            np.quantile(group.x, levels).tolist(), rel=1e-13, abs=0
        )


def test_quantile_at_integer_position_is_not_interpolated(spark):
    df = spark.range(101).selectExpr("id * 0.1D AS x")
    assert quantiles.column_quantiles(df, ["x"], [0.07, 0.29]) == {
        "x": [7 * 0.1, 29 * 0.1]
    }


@pytest.mark.parametrize("levels", [(0.01, 0.99), (0.3, 0.55)])
def test_bounds_match_quantiles_after_median_imputation(spark, levels):
    rng = np.random.default_rng(2)
    data = rng.normal(size=(200, 5))
    for column, n_missing in enumerate([0, 41, 197, 199, 200]):
        data[:n_missing, column] = np.nan
    df = create_local_df(
        spark, data.tolist(), "a double, b double, c double, d double, e double"
    )
    medians, bounds = cleaning.fit_medians_and_bounds(df, list("abcde"), levels)
    assert medians["e"] is None and "e" not in bounds
    for name, column in zip("abcd", data.T):
        assert medians[name] == pytest.approx(np.nanmedian(column))
        assert bounds[name] == pytest.approx(
            np.quantile(np.nan_to_num(column, nan=medians[name]), levels).tolist()
        )


def test_low_cardinality_detection_is_exact_at_threshold(spark):
    df = spark.range(5000).selectExpr(
        "id % 99 AS a", "id % 100 AS b", "id AS c", "double('nan') AS d"
    )
    assert quantiles.collect_low_cardinality_values(df, list("abcd"), 100) == {
        "a": list(range(99)),
        "d": [],
    }


def test_approximate_quantiles_stay_within_rank_error_bound(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id % 2 AS part", "pmod(hash(id), 9000) AS x", "double(NULL) AS y"
    )
    pdf = to_pandas(df)
    estimates = quantiles.approximate_quantiles(
        df, ["part"], ["x", "y"], [1, 50, 99]
    ).collect()
    assert len(estimates) == 12
    for part, feature, percentile, n, estimate in estimates:
        if feature == "y":
            assert (n, estimate) == (0, None)
        else:
            x = pdf.x[pdf.part == part]
            target_rank = n * percentile / 100
            tolerance = 0.001 * n + 1
            assert n == len(x) and (x == estimate).any()
            assert (
                (x < estimate).sum() + 1 - tolerance
                <= target_rank
                <= (x <= estimate).sum() + tolerance
            )
