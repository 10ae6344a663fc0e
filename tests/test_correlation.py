"""Tests for Pearson and Spearman correlation against pandas, using broadcast, shuffled and mixed rank lookups."""

from dataclasses import replace

import numpy as np
import pytest

from loanloom.execution import create_local_df
from loanloom.operators import correlation
from tests.support import SYNTHETIC_ROLES, to_pandas

LOANS_SCHEMA = "loan_id string, a double, b double, c double"


@pytest.mark.parametrize("broadcast_rows", [0, 30, 3_000])
def test_ranks_use_pairwise_complete_rows(
    spark, monkeypatch, tiny_limits, broadcast_rows
):
    monkeypatch.setattr(correlation, "MAX_PINNED_ROWS", broadcast_rows, raising=False)
    monkeypatch.setattr("loanloom.execution.MAX_PINNED_ROWS", broadcast_rows)
    rng = np.random.default_rng(0)
    features = (rng.normal(size=(400, 3)) + rng.normal(size=(400, 1))).round(2)
    features[:, 0] = features[:, 0].round().clip(-3, 3)
    features[::3, 1], features[::4, 2] = 0.5, np.nan
    for special_value in (np.nan, np.inf, -np.inf, -0.0, 0.0):
        features[rng.random(features.shape) < 0.03] = special_value
    loans = create_local_df(
        spark,
        [(f"L{index}", *row) for index, row in enumerate(features.tolist())],
        LOANS_SCHEMA,
    )

    loans_pdf = to_pandas(loans).replace([np.inf, -np.inf], np.nan)
    actual = correlation.pearson_and_spearman(loans, SYNTHETIC_ROLES).collect()
    assert len(actual) == 3
    for row in actual:
        pair = loans_pdf[[row.feature_a, row.feature_b]].dropna()
        assert row[2:] == pytest.approx(
            (len(pair), pair.corr().iloc[0, 1], pair.rank().corr().iloc[0, 1]), rel=1e-9
        )


@pytest.mark.parametrize("key", ["L3", None])
def test_duplicate_key_rows_are_all_ranked_but_counted_once(spark, key):
    rows = [
        ("L1", 1.0, 2.0, 7.0),
        ("L2", 2.0, 1.0, 7.0),
        (key, 3.0, 9.0, None),
        (key, 8.0, 4.0, 7.0),
    ]
    loans = create_local_df(spark, [*rows, ("L4", None, None, None)], LOANS_SCHEMA)
    actual = {
        row[:2]: row[2:]
        for row in correlation.pearson_and_spearman(loans, SYNTHETIC_ROLES).collect()
    }
    pearson = np.corrcoef([1, 2, 8], [2, 1, 9])[0, 1]
    spearman = np.corrcoef([1, 2, 4], [2, 1, 4])[0, 1]
    assert actual["a", "b"] == pytest.approx((3, pearson, spearman))
    assert actual["a", "c"] == actual["b", "c"] == (3, None, None)


def test_single_feature_raises_value_error(spark):
    loans = create_local_df(spark, [("L1", 1.0, 2.0, 3.0)], LOANS_SCHEMA)
    with pytest.raises(ValueError, match="two numeric features"):
        correlation.pearson_and_spearman(
            loans, replace(SYNTHETIC_ROLES, numerical=("a",))
        )
