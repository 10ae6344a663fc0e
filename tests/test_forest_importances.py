"""Tests for feature importances of deep forests, whose subtrees are grown on executors."""

import pytest

from loanloom.models import bagging
from loanloom.models.forest import RandomForest
from tests.support import make_examples_df
from tests.test_boosting import make_synthetic_examples


def test_importances_match_full_forest_while_collecting_only_top_levels(
    spark, monkeypatch
):
    examples = make_examples_df(spark, *make_synthetic_examples(1500, 5))
    forest = RandomForest(3, 14)
    model = forest.fit(examples)
    partial_trees = []
    original = bagging.final_gains
    monkeypatch.setattr(
        bagging,
        "final_gains",
        lambda *args: partial_trees.extend(args[2]) or original(*args),
    )
    assert forest.importances(examples) == pytest.approx(model.importances(), abs=1e-12)
    assert (
        0
        < sum(len(tree.nodes) for tree in partial_trees)
        < sum(len(tree.left) for tree in model.trees) / 5
    )
