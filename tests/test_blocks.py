"""Tests for the partitioning of cached training blocks used by iterative estimators."""

from pyspark import SparkContext

from loanloom.models.blocks import CachedBlocks
from loanloom.models.boosting import Boosting
from tests.support import make_examples_df
from tests.test_boosting import make_synthetic_examples


def test_boosting_pass_runs_one_task_per_core(spark, monkeypatch):
    examples = make_examples_df(spark, *make_synthetic_examples(300, 1)).repartition(12)
    task_counts = []
    original_total = CachedBlocks.total

    def spy_total(self, aggregate_fn):
        task_counts.append(original_total(self, lambda blocks: 1))
        return original_total(self, aggregate_fn)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr(CachedBlocks, "total", spy_total)
    Boosting(n_trees=1, max_depth=2).fit(examples)
    assert task_counts == [3, 3, 3]
