"""Tests for training passes shared by the base models of a stacked ensemble."""

import numpy as np

from loanloom.models import bagging, boosting
from loanloom.models.boosting import Boosting
from loanloom.models.ensembles import Stacking
from loanloom.models.logistic import Logistic
from tests.support import make_examples_df
from tests.test_boosting import make_synthetic_examples


def test_boosted_base_models_train_jointly_and_match_individual_fits(
    spark, monkeypatch
):
    x, y = make_synthetic_examples(300, 1)
    train_df = make_examples_df(spark, x, y)
    fits_per_call = []
    original_grow = boosting._grow
    learners = {
        "deep": Boosting(2, 0.3, 3),
        "linear": Logistic(),
        "sampled": Boosting(3, 0.1, 2, column_share=0.6),
    }
    monkeypatch.setattr(
        boosting,
        "_grow",
        lambda *args: fits_per_call.append(len(args[2])) or original_grow(*args),
    )
    ensemble = Stacking(learners, folds=3).fit(train_df)
    assert fits_per_call == [2 * (3 + 1)] and list(ensemble.members) == list(learners)
    for name, learner in learners.items():
        np.testing.assert_allclose(
            ensemble.members[name].predictor()(x),
            learner.fit(train_df).predictor()(x),
            1e-12,
        )


def test_batched_histograms_match_merged_per_block_histograms():
    rng = np.random.default_rng(0)
    candidates = bagging.SplitCandidates.of(9)
    features = candidates.drawn(np.arange(5, dtype=np.uint64))
    samples = []
    for n in (400, 0, 7):
        block = {
            "bins": rng.integers(bagging.BINS, size=(9, n)),
            "label": rng.integers(2, size=n),
        }
        samples.append(
            (block, rng.integers(1, 200, n), np.arange(n), rng.integers(5, size=n))
        )
    cells, counts = bagging._build_histograms(candidates, features, samples)
    merged = bagging._merge_histograms(
        [
            bagging._build_histograms(candidates, features, [sample])
            for sample in samples
        ]
    )
    np.testing.assert_array_equal(np.vstack([cells, counts]), np.vstack(merged))
    assert counts.sum() == len(features) * sum(
        weight.sum() for _, weight, _, _ in samples
    )
