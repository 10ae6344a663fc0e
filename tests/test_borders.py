"""Tests for feature binning on large inputs: candidate split thresholds and cached block size."""

import pickle

import numpy as np

from loanloom.models import boosting
from loanloom.operators import ordering
from tests.support import make_examples_df


def test_candidate_cuts_on_large_input_are_exact_without_order_statistics(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    extremes = [-1.7e308, -1, -5e-324, -0.0, 0.0, 5e-324, 1, 1 + 2e-16, 1.7e308]
    x = np.column_stack(
        [
            rng.normal(size=700),
            rng.choice(extremes, 700),
            rng.random(700) < 0.01,
            [-3] * 700,
        ]
    )
    examples = make_examples_df(spark, x, np.zeros(700, int)).repartition(9, "fold")
    expected = [cuts.tolist() for cuts in boosting.candidate_cuts(examples, 32)]
    monkeypatch.setattr(ordering, "UNSLICED_ROWS", 0)
    monkeypatch.setattr("loanloom.models.blocks.ROWS_PER_MERGED_BLOCK", 64)
    monkeypatch.setattr(boosting, "order_statistics", None)
    assert [cuts.tolist() for cuts in boosting.candidate_cuts(examples, 32)] == expected
    assert expected[0] == np.sort(x[:, 0])[699 * np.arange(32) // 32].tolist()


def test_cached_row_uses_under_half_a_byte_per_binary_feature():
    x = np.random.default_rng(0).integers(2, size=(2000, 40))
    cuts = [np.zeros(1)] * 40
    block = boosting._to_bins(
        cuts, boosting._feature_groups(cuts), 1, {"features": x, "picks": x[:, :1] > 0}
    )
    assert len(pickle.dumps(block)) < x.size / 2
