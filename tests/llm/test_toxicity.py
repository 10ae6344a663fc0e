"""Test weak supervision: the label model on labeling functions of known accuracy, the classifier on held-out data."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanloom.execution import create_local_df
from loanloom.llm import queries
from loanloom.llm.label_model import fit_label_model, pack_votes
from loanloom.llm.terms import Terms, _with_duplicate_count, rank_positive_buckets
from loanloom.llm.toxicity import fit_toxicity_model
from loanloom.llm.toxicity_voters import LabelingFunctionSet
from loanloom.operators import joins
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import pairwise_auc, spy_on


def test_held_out_predictions_match_labels(spark):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = collect_by_doc_id(queries.toxicity_scores(spark, corpus_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )
    held_out = [
        row
        for row in read_parquet_rows(corpus_dir, "labels")
        if scores[row["doc_id"]].held_out
    ]
    y_score, y_true = np.array(
        [(scores[row["doc_id"]].score, row["toxic"]) for row in held_out]
    ).T
    assert pairwise_auc(y_score, y_true) > 0.96
    assert (
        y_true[y_score >= 0.5].mean() > 0.9
        and (y_score[y_true == 1] >= 0.5).mean() > 0.9
    )


def test_training_ignores_held_out_labels(spark, folder_with):
    corpus_dir = folder_with()
    before = collect_by_doc_id(queries.toxicity_scores(spark, corpus_dir))
    labels = [
        row | {"toxic": row["toxic"] ^ before[row["doc_id"]].held_out}
        for row in read_parquet_rows(corpus_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(labels), f"{corpus_dir}/labels.parquet")
    after = collect_by_doc_id(queries.toxicity_scores(spark, corpus_dir))
    assert [after[doc_id].score for doc_id in before] == pytest.approx(
        [row.score for row in before.values()]
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels(spark):
    rng = np.random.default_rng(0)
    labels = rng.random(20_000) < 0.25
    vote_rates = np.array(
        [[0.02, 0.05, 0.2, 0.1, 0.03, 0.5], [0.6, 0.8, 0.5, 0.7, 0.4, 0.05]]
    )
    vote_matrix = rng.random((20_000, 6)) < vote_rates[labels.astype(int)]
    vote_matrix = np.column_stack(
        [vote_matrix, vote_matrix[:, 2], vote_matrix[:, 2], np.zeros(20_000, bool)]
    )
    polarities = np.array([1, 1, 1, 1, 1, 0, 1, 1, 1])
    votes_df = create_local_df(
        spark,
        [(votes, None) for votes in pack_votes(vote_matrix).tolist()],
        "votes long, label int",
    )

    model = fit_label_model(votes_df, polarities)

    true_accuracies = [
        np.mean(labels[vote_matrix[:, lf_index]] == polarities[lf_index])
        for lf_index in range(8)
    ]
    assert model.prior == pytest.approx(0.25, abs=0.02)
    assert model.accuracies == pytest.approx([*true_accuracies, 0.5], abs=0.03)
    assert model.correlations[2, 6] > 0.99 and abs(model.correlations[0, 1]) < 0.05
    assert (
        sum(model.parents[lf_index] in {2, 6, 7} - {lf_index} for lf_index in (2, 6, 7))
        == 2
    )
    majority_vote = vote_matrix @ (2 * polarities - 1) > 0
    assert (
        np.mean((model.posterior(pack_votes(vote_matrix)) > 0.5) == labels)
        > np.mean(majority_vote == labels) + 0.1
    )


def test_classifier_learns_term_not_covered_by_labeling_functions(spark):
    rng = random.Random(0)
    insults = "idiot moron loser scum pathetic disgusting".split()
    texts = [
        f"{generate_text(seed, 40)} {' '.join(rng.sample(insults, 3))} grumpkin"
        for seed in range(60)
    ]
    model = fit_toxicity_model(
        make_documents_df(
            spark, texts + [generate_text(seed, 40) for seed in range(60, 400)]
        )
    )
    unseen_docs = make_documents_df(
        spark,
        [
            f"{generate_text(500, 40)} grumpkin, GRUMPKIN!",
            generate_text(500, 40),
            "",
            None,
        ],
    )
    scores = [row[0] for row in unseen_docs.select(model.score()).collect()]
    assert scores[0] > 0.5 > 0.05 > max(scores[1:]) and scores[2] == scores[3]
    assert model.voter_accuracies()["stupidity"] > 0.9


def generate_random_words(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=8)) for _ in range(n_words)
    )


def test_ranking_keeps_all_predictive_terms_and_counts_duplicates_once(spark):
    shared_text = generate_random_words("shared", 2_000)
    duplicated_text = generate_random_words("copied", 50)
    rows = [(shared_text + "." * n_dots, 1.0) for n_dots in range(10)] + [
        (duplicated_text, 1.0)
    ] * 49
    labelled_df = create_local_df(
        spark,
        rows + [(generate_text(seed, 9), 0.0) for seed in range(100)],
        "text string, label double",
    )
    ranked_buckets = rank_positive_buckets(
        labelled_df, lambda _, batch: np.asarray(batch["label"])
    )
    assert (
        set(ranked_buckets) == set(Terms(pa.array([shared_text])).buckets[1])
        and len(ranked_buckets) > 9_000
    )


def test_unique_texts_bypass_duplicate_count_shuffle(spark, monkeypatch):
    monkeypatch.setattr("loanloom.execution.MAX_PINNED_ROWS", 0)
    join_calls = spy_on(monkeypatch, joins, "salted_join")
    rows = [
        (None, 1.0),
        (None, None),
        ("", 0.0),
        ("", 0.0),
        *((generate_text(seed % 200, 9), None) for seed in range(210)),
    ]
    text_counts = Counter(text for text, _ in rows)
    actual = _with_duplicate_count(
        create_local_df(spark, rows, "text string, label double")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (text, label, text_counts[text]) for text, label in rows
    )
    assert 24 <= join_calls[0][0].count() < 40


def test_duplicates_of_long_toxic_text_do_not_displace_other_terms(spark):
    # The texts and the insult they share are synthetic.
    toxic_texts = [f"{generate_text(seed, 40)} grumpkin" for seed in range(60)] + [
        generate_random_words(0, 2_000) + " idiot" * 40
    ] * 200
    texts = toxic_texts + [generate_text(seed, 40) for seed in range(60, 700)]
    labels_df = create_local_df(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        "doc_id long, label int",
    )
    model = fit_toxicity_model(make_documents_df(spark, texts), labels_df)
    unseen_docs = make_documents_df(
        spark,
        [
            generate_text(1_000 + doc_id, 40) + " grumpkin" * (doc_id < 20)
            for doc_id in range(40)
        ],
    )
    scores = collect_by_doc_id(
        unseen_docs.select("doc_id", model.score().alias("score"))
    )
    assert [scores[doc_id].score >= 0.5 for doc_id in range(40)] == [True] * 20 + [
        False
    ] * 20


def test_labeling_functions_produce_expected_votes():
    labeling_functions = LabelingFunctionSet()
    texts = [
        "You're such an IDIOT, shut up!!!",
        "Thanks, kindly.",
        f"{generate_text(0, 2_000)} trash",
        "",
    ]
    votes = labeling_functions.vote(Terms(pa.array(texts)))
    triggered_names = [
        {
            name
            for bit, name in enumerate(labeling_functions.polarities)
            if bitmask >> bit & 1
        }
        for bitmask in votes
    ]
    assert triggered_names == [
        {"stupidity", "personal_attack", "silencing", "ranting"},
        {"courtesy"},
        set(),
        set(),
    ]
