"""Test source mixing targets against a pure-Python reference, and the training order against its schedule."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanloom.execution import create_local_df
from loanloom.llm import queries
from loanloom.llm.mixing import assign_positions, build_training_order
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    split_words,
    read_parquet_rows,
)

SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + rank % 3 for rank, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source
            for source in allocations
            if allocations[source] > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * source_sizes[source]
            del weights[source]


def test_sources_reach_their_capped_targets(spark, folder_with):
    corpus_dir = folder_with(*(["word " * 900, "", "a b", None] * 150))
    sizes_by_source = defaultdict(dict)
    for row in read_parquet_rows(corpus_dir):
        sizes_by_source[row["source"]][row["doc_id"]] = len(split_words(row["text"]))
    totals = {source: sum(sizes.values()) for source, sizes in sizes_by_source.items()}
    targets = reference_targets(totals)
    actual = collect_by_doc_id(queries.source_mix(spark, corpus_dir))
    assert (
        1
        < sum(targets[source] == 3 * totals[source] for source in totals)
        < len(totals)
    )
    for source, sizes in sizes_by_source.items():
        assert (
            abs(sum(actual[doc_id].taken for doc_id in sizes) - targets[source])
            <= max(sizes.values()) / 2
        )
        for doc_id, size in sizes.items():
            assert actual[doc_id][1:4] == (
                size,
                totals[source],
                pytest.approx(targets[source]),
            )
            assert actual[doc_id].taken in (0, size, 2 * size, 3 * size)


def test_training_order_follows_schedule(spark, tiny_limits):
    rng = random.Random(0)
    weights = {
        "web": [8.0, 1.0, 0.0, 0.0],
        "code": [0.0, 0.0, 1.0, 6.0],
        None: [2.0, 3.0, 1.0, 2.0],
    }
    rows = [
        (index, rng.choice([*weights, "web", "unlisted"]), rng.randint(1, 20))
        for index in range(5_000)
    ]
    docs = create_local_df(spark, rows, "doc_id long, source string, n_tokens int")
    positioned_df = assign_positions(
        docs,
        create_local_df(spark, weights.items(), SCHEDULE_SCHEMA),
        F.col("n_tokens"),
    )
    ordered_rows = build_training_order(positioned_df).collect()

    positions, sizes = np.array([(row.position, row.size) for row in ordered_rows]).T
    assert np.all(np.diff(positions) >= 0) and 0 < positions[0] and positions[-1] <= 1
    assert {row.source for row in ordered_rows} == set(weights) and max(
        row.epoch for row in ordered_rows
    ) == 2
    total_tokens = sum(size for *_, size in rows)
    progress_grid = np.linspace(0, 1, 300_001)
    for source, knots in weights.items():
        shares = np.interp(
            progress_grid,
            np.linspace(0, 1, 4),
            knots / np.sum(list(weights.values()), axis=0),
        )
        expected_tokens = (
            np.interp(positions, progress_grid, shares.cumsum() / len(progress_grid))
            * total_tokens
        )
        actual_tokens = np.cumsum(
            sizes * [row.source == source for row in ordered_rows]
        )
        assert np.abs(actual_tokens - expected_tokens).max() <= 10.5


def test_training_order_depends_on_seed_but_not_partitioning(spark):
    rows = [
        (index % 40 or None, f"text {index}", "ab"[index % 2]) for index in range(120)
    ] * 2
    schedule_df = create_local_df(
        spark,
        [("a", [1.0]), ("b", [1.5]), ("b", [1.5]), ("c", None), ("d", [-1.0])],
        SCHEDULE_SCHEMA,
    )

    def collect_order(docs, seed=0):
        positioned_df = assign_positions(docs, schedule_df, seed=seed)
        return (
            build_training_order(positioned_df)
            .select("text", "position", "target")
            .collect()
        )

    baseline = collect_order(make_documents_df(spark, rows))
    assert {row.target for row in baseline} == {120, 360}
    assert (
        baseline
        == collect_order(make_documents_df(spark, rows[::-1]).repartition(5))
        != collect_order(make_documents_df(spark, rows), seed=1)
    )


def test_duplicate_rows_and_null_ids_are_evenly_distributed(spark, monkeypatch):
    monkeypatch.setattr("loanloom.llm.mixing.MAX_TIED_ROWS", 50)
    rows = [(7, "repeated row", "a")] * 300
    rows += [
        (doc_id, f"{kind} {index}", "a")
        for index in range(300)
        for doc_id, kind in ((None, "unnamed"), (index, "own"))
    ]
    schedule_df = create_local_df(spark, [("a", [1.0])], SCHEDULE_SCHEMA)

    def collect_order(docs):
        return (
            build_training_order(assign_positions(docs, schedule_df))
            .select("doc_id", "text", "position")
            .collect()
        )

    ordered_rows = collect_order(make_documents_df(spark, rows))
    assert sorted(row.text for row in ordered_rows) == sorted(
        text for _, text, _ in rows
    )
    assert [row.position for row in ordered_rows] == pytest.approx(
        (np.arange(900) + 0.5) / 900
    )
    for kind in ("repeated", "unnamed", "own"):
        counts_per_third = np.reshape(
            [row.text.startswith(kind) for row in ordered_rows], (3, -1)
        ).sum(axis=1)
        assert counts_per_third == pytest.approx([100] * 3, abs=25)
    assert ordered_rows == collect_order(
        make_documents_df(spark, rows[::-1]).repartition(5)
    )
