"""Tests for aggregating arrays across tasks."""

import numpy as np
import pytest

from loanloom.llm import folding
from tests.support import spy_on

SHAPE = (2, 11)


def count_remainders(total, batch):
    ids = np.asarray(batch["id"])
    np.add.at(total, (ids % 2, ids % 11), 1)


@pytest.mark.parametrize(("max_slices", "tasks_by_shuffle"), [(256, [6]), (2, [6, 2])])
def test_aggregation_shuffles_once_unless_max_slices_is_exceeded(
    spark, monkeypatch, max_slices, tasks_by_shuffle
):
    monkeypatch.setattr(folding, "GATHERED_BYTES", 1)
    monkeypatch.setattr(folding, "MAX_SLICES", max_slices, raising=False)
    df = spark.range(0, 100, 1, 12)
    repartition_calls = spy_on(monkeypatch, type(df), "repartitionById")
    expected = np.zeros(SHAPE)
    count_remainders(expected, {"id": range(100)})
    assert (
        folding.aggregate_batches(df, count_remainders, SHAPE).tolist()
        == expected.tolist()
    )
    assert [n_tasks for _, n_tasks, _ in repartition_calls] == tasks_by_shuffle


@pytest.mark.parametrize("kept", [[], [0, 1, 99]])
def test_bitwise_or_aggregation_handles_empty_partitions_and_slices(
    spark, monkeypatch, kept
):
    monkeypatch.setattr(folding, "GATHERED_BYTES", 1)

    def set_bits(total, batch):
        for value in batch["id"].to_pylist():
            total[0] |= 1 << value % 8

    df = spark.range(0, 100, 1, 7)
    actual = folding.aggregate_batches(
        df.filter(df.id.isin(kept)), set_bits, (2,), np.uint8, np.bitwise_or
    )
    assert actual.tolist() == [sum(1 << value % 8 for value in kept), 0]
