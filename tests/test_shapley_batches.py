"""Tests for batched SHAP value computation."""

import numpy as np
import pytest

from loanloom.models import trees


@pytest.mark.parametrize("depth", [1, 4, 6, 7])
def test_batched_shap_deduplicates_decision_patterns_and_matches_per_row_results(depth):
    rng = np.random.default_rng(depth)
    split_shape = (2, 2**depth - 1)
    model = trees.Trees(
        rng.integers(3, size=split_shape),
        3 * rng.random(split_shape),
        *rng.random((2, 2, 2**depth))
    )
    x = rng.integers(4, size=(300, 3)).astype(float)
    explain = trees.build_shap_explainer(model, 3)
    np.testing.assert_allclose(
        explain(x), np.vstack([explain(row[None]) for row in x]), atol=1e-14
    )
    expected_sums = trees.sum_leaf_values(
        x.T, *model[:3]
    ) - trees.compute_expected_value(model)
    np.testing.assert_allclose(explain(x).sum(axis=1), expected_sums, atol=1e-12)
    patterns, _ = trees._deduplicate_decision_patterns(
        x.T[model.feature[0]] > model.threshold[0, :, None]
    )
    assert patterns.shape[1] <= (4**3 if depth < 7 else len(x)) and explain(
        x[:0]
    ).shape == (0, 3)
