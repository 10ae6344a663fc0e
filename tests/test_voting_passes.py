"""Test the computation shared between a voting ensemble and its hyperparameter search."""

import numpy as np
import pytest

from loanloom.models import boosting
from loanloom.models.boosting import Boosting
from loanloom.models.ensembles import Voting
from loanloom.models.trees import find_leaves
from loanloom.models.tuning import BestOf
from tests.support import make_examples_df
from tests.test_boosting import make_synthetic_examples


def test_fixed_boosting_member_shares_search_passes_but_is_not_a_candidate(
    spark, monkeypatch
):
    x, y = make_synthetic_examples(300, 1)
    examples = make_examples_df(spark, x, y)
    fit_counts = []
    original_grow = boosting._grow
    members = {
        "tuned": BestOf((Boosting(1, 0.1, 1), Boosting(2, 0.2, 1)), 3),
        "fixed": Boosting(3, 0.3, 3),
    }
    standalone_predictions = {
        name: learner.fit(examples).predictor()(x) for name, learner in members.items()
    }
    monkeypatch.setattr(boosting, "PASSES_PER_UPDATE", 2)
    monkeypatch.setattr(
        boosting,
        "_grow",
        lambda *args: fit_counts.append(len(args[2])) or original_grow(*args),
    )
    ensemble = Voting(members).fit(examples)
    assert fit_counts == [2 * (3 + 1) + 1] and list(ensemble.members) == list(members)
    for name, expected in standalone_predictions.items():
        np.testing.assert_array_equal(ensemble.members[name].predictor()(x), expected)


@pytest.mark.parametrize("depth", [0, 1, 5, boosting.MAX_DEPTH])
def test_split_bitmaps_match_tree_traversal_on_raw_values(depth):
    rng = np.random.default_rng(depth)
    sizes = [32, 1, 255, 3, 1, 32, 17]
    x = rng.random((501, len(sizes)))
    bin_edges = [np.sort(rng.random(size)) for size in sizes]
    groups = boosting._feature_groups(bin_edges)
    splits = rng.integers(-1, sum(sizes), (20, 2**depth - 1))
    cells = boosting._to_bins(
        bin_edges, groups, 1, {"features": x, "picks": np.ones((501, 1), bool)}
    )["cells"]
    feature = np.append(np.repeat(range(len(sizes)), sizes), 0)
    threshold = np.concatenate([*bin_edges, [np.inf]])
    actual = boosting._SplitBitmaps(groups, cells, [splits]).leaves(splits)
    np.testing.assert_array_equal(
        actual, find_leaves(x.T, feature[splits], threshold[splits])
    )
