"""Tests for accumulating gradient and Hessian histograms over feature groups."""

import numpy as np

from loanloom.models import boosting


def test_grouped_histograms_match_per_feature_sums_with_fewer_additions():
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.random((500, 4)), rng.random((500, 10)) < 0.5])
    cuts = [np.linspace(0, 0.97, 32)] * 4 + [np.zeros(1)] * 10
    groups = boosting._feature_groups(cuts)
    cells = boosting._to_bins(
        cuts, groups, 1, {"features": x, "picks": np.ones((500, 1), bool)}
    )["cells"]
    nodes = rng.integers(3, size=500)
    derivatives = rng.integers(-9, 9, 500) + 1j * rng.integers(9, size=500)
    masks = [
        np.searchsorted(edges, values) == i + 1
        for edges, values in zip(cuts, x.T)
        for i in range(len(edges))
    ]
    expected = [
        [derivatives[mask & (nodes == node)].sum() for mask in [*masks, True]]
        for node in range(3)
    ]
    histograms = np.zeros_like(expected)
    boosting._accumulate_histograms(
        histograms, groups, cells, np.arange(500), nodes, derivatives
    )
    np.testing.assert_array_equal(histograms, expected)
    assert cells.shape == (3, 500)
