"""Test the quality classifier's held-out accuracy, class prior estimation and risk minimisation."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.execution import create_local_df
from loanloom.llm import folding, queries
from loanloom.llm.positive_unlabelled import estimate_prior, minimize_nnpu_risk
from loanloom.llm.quality import fit_quality_model
from loanloom.llm.style import SIGNALS, style_signals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)


def test_held_out_predictions_match_labels(spark, data_dir):
    scores = collect_by_doc_id(queries.quality_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scores.values()
    )
    held_out = [
        row
        for row in read_parquet_rows(data_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scores[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            > 0.94
        )


def test_training_ignores_held_out_and_negative_labels(spark, folder_with):
    corpus_dir = folder_with()
    before = collect_by_doc_id(queries.quality_scores(spark, corpus_dir))
    labels = read_parquet_rows(corpus_dir, "labels")
    for row in labels:
        row["quality"] = (
            1 - row["quality"]
            if before[row["doc_id"]].held_out
            else row["quality"] or None
        )
    pq.write_table(pa.Table.from_pylist(labels), f"{corpus_dir}/labels.parquet")
    after = collect_by_doc_id(queries.quality_scores(spark, corpus_dir))
    assert [after[doc_id].score for doc_id in before] == pytest.approx(
        [row.score for row in before.values()]
    )
    assert [before[10_000 + index].score for index in range(3)] == [0, 0, 0]


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_prior_and_classes_from_gaussian_mixture(spark, prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(6_000) < prior
    features = rng.normal(size=(6_000, 2)) + np.outer(is_positive, [5, 0])
    is_trusted = is_positive & (rng.random(6_000) < 0.3)
    rows = zip(features.tolist(), is_trusted.tolist())
    examples_df = create_local_df(
        spark, rows, "features array<double>, trusted boolean"
    ).coalesce(2)

    estimated_prior, initial_weights = estimate_prior(examples_df, 2)
    weights = minimize_nnpu_risk(examples_df, estimated_prior, initial_weights, 1e-4)

    def compute_nnpu_risk(w):
        scores = 1 / (1 + np.exp(-w[0] - features @ w[1:]))
        negative_risk = scores.mean() - estimated_prior * scores[is_trusted].mean()
        return (
            estimated_prior * (1 - scores[is_trusted].mean())
            + max(0, negative_risk)
            + 1e-4 * w @ w / 2
        )

    assert estimated_prior == pytest.approx(prior, abs=0.02)
    assert np.mean((weights[0] + features @ weights[1:] > 0) == is_positive) > 0.98
    assert compute_nnpu_risk(weights) <= 1.01 * min(
        compute_nnpu_risk(weights + rng.normal(size=3) * 0.2) for _ in range(300)
    )


def test_without_trusted_documents_only_blank_texts_are_rejected(spark):
    docs = make_documents_df(spark, [None, " ", "$$$", generate_text(0, 80)])
    model = fit_quality_model(docs, docs.limit(0))
    assert [row[0] for row in docs.select(model.score()).collect()] == [0, 0, 1, 1]


def test_splitting_null_and_duplicate_ids_across_tasks_does_not_change_model(
    spark, request
):
    rows = [(index, generate_text(index, 80), "web") for index in range(60)]
    docs = make_documents_df(
        spark, rows + [rows[0], (None, "$$$ BUY BUY NOW !!! " * 20, "web")] * 100
    )
    baseline_model = fit_quality_model(docs, docs.filter("doc_id < 40"))
    request.getfixturevalue("tiny_limits")
    split_model = fit_quality_model(docs, docs.filter("doc_id < 40 OR doc_id IS NULL"))
    assert (split_model.prior, *split_model.weights) == pytest.approx(
        (baseline_model.prior, *baseline_model.weights), abs=1e-6
    )


def test_style_signals_match_hand_computed_values():
    signals = dict(
        zip(
            SIGNALS,
            style_signals(pa.array(["BUY BUY now!\nBUY BUY now!\n$5 | cheap"]))[0],
        )
    )
    expected = {
        "tokens_in_capitals": 0.4,
        "tokens_with_symbols": 0.2,
        "stuttered_tokens": 0.2,
        "repeated_pairs": 0.2,
    }
    expected |= {
        "tokens_with_emphasis": 0.2,
        "repeated_lines": 0.25,
        "unfinished_lines": 0.25,
        "empty": 0,
    }
    assert {name: signals[name] for name in expected} == pytest.approx(expected)


def test_style_signals_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "ha ha",
        "ha ha",
        generate_text(1, 50),
    ]
    assert np.array_equal(
        style_signals(pa.array(texts)),
        [style_signals(pa.array([text]))[0] for text in texts],
    )


def test_tree_aggregation_counts_every_row(spark, monkeypatch):
    monkeypatch.setattr(folding, "GATHERED_BYTES", 1)

    def add_batch(acc, batch):
        acc += len(batch), np.asarray(batch["id"]).sum()

    assert folding.aggregate_batches(
        spark.range(0, 100, 1, 7), add_batch, (2,)
    ).tolist() == [100, 4950]
