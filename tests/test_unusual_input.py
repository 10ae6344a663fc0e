"""Test the built-in queries on unusual but valid synthetic input: free text, missing columns and non-strict JSON."""

import json
import logging
from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest

from loanloom.jobs.config import ModelSettings
from loanloom.jobs.training import fit_model
from loanloom.models import scorecard, selection
from loanloom.models.bundle import ModelBundle
from loanloom.models.forest import RandomForest
from loanloom.models.preparation import Preparation
from loanloom.plans import (
    ingestion,
    monitoring,
    preparation,
    scoring,
    streams,
    training,
)
from loanloom.plans.common import ROLES, read_loans
from loanloom.roles import ColumnRoles
from loanloom.sources.schemas import APPLICATION_FIELDS
from loanloom.sources.storage import read_published
from tests.support import SYNTHETIC_ROLES, to_pandas, make_synthetic_loans, table

N_PURPOSES = 12_000


@pytest.fixture(scope="module")
def free_text_dir(spark, small_dir, tmp_path_factory):
    """Write the regular loans plus many extra training loans, each with a unique purpose, and return the directory."""
    output_dir = tmp_path_factory.mktemp("free_text")
    loans = read_loans(spark, small_dir)
    copies = ROLES.labelled(loans).where("dataset = 'train'").limit(200)
    copies = copies.selectExpr(
        "*", f"explode(sequence(1, {N_PURPOSES // 200})) AS copy"
    ).selectExpr(
        "* EXCEPT (loan_id, purpose, copy)",
        "loan_id || '-' || copy AS loan_id",
        "'wish ' || loan_id || '-' || copy AS purpose",
    )
    loans.unionByName(copies).write.parquet(f"{output_dir}/loans.parquet")
    return str(output_dir)


def test_preprocessing_preserves_high_cardinality_categories(spark, free_text_dir):
    dummies = (
        to_pandas(preparation.process_loan_data(spark, free_text_dir))
        .set_index("loan_id")
        .dummies
    )
    purposes = (
        to_pandas(read_loans(spark, free_text_dir, "train"))
        .set_index("loan_id")
        .purpose.fillna("Unknown")
    )
    purposes = purposes[purposes != purposes.min()]
    assert (
        purposes.nunique() > N_PURPOSES
        and (dummies[purposes.index].str[-1] == "purpose_" + purposes).all()
    )


@pytest.mark.parametrize("broadcast_rows", [200_000, 1_000])
def test_logistic_regression_fits_weight_per_category(
    spark, free_text_dir, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("loanloom.execution.MAX_PINNED_ROWS", broadcast_rows)
    training.train_logistic_regression(spark, free_text_dir, str(tmp_path))
    model = ModelBundle.load(spark, f"{tmp_path}/model")
    train = ROLES.labelled(read_loans(spark, free_text_dir, "train"))
    scored = to_pandas(model.preparation.transform(model.transform(train)))
    class_weight = len(scored) / (
        2 * scored.groupby("default_flag").loan_id.transform("size")
    )
    neg_gradient = (
        (0.1 * class_weight * (scored.default_flag - scored.default_probability))
        .groupby(scored.purpose_slot)
        .sum()
    )
    ((_, weights),) = model.classifier.slot_weights
    assert len(weights) > N_PURPOSES
    np.testing.assert_allclose(
        pd.Series(weights)[neg_gradient.index].drop(0), neg_gradient.drop(0), atol=1e-6
    )


def test_scorecard_has_bin_per_category(spark, free_text_dir, tmp_path):
    bins = to_pandas(
        training.build_scorecard(spark, free_text_dir, str(tmp_path))
    ).query("feature == 'purpose'")
    train = ROLES.labelled(read_loans(spark, free_text_dir, "train"))
    assert set(bins.category.dropna()) == set(to_pandas(train).purpose.dropna())
    scored = scorecard.apply_scorecard(
        train, read_published(spark, f"{tmp_path}/scorecard_points")
    )
    assert to_pandas(scored).n_unmatched.tolist() == [0] * int(
        (bins.n_good + bins.n_bad).sum()
    )


def test_sparse_and_dense_one_hot_encodings_give_same_scores(spark):
    roles = ColumnRoles(numerical=("a", "b"), categorical=("kind", "town", "job"))
    loans = make_synthetic_loans(spark, 600).selectExpr(
        "*", "string(int(a * 9)) AS town", "string(int(a * b * 6)) AS job"
    )
    scores = []
    for dummy_columns in (250, 4):
        fitted = Preparation(dummy_columns=dummy_columns).fit(loans, roles)
        model = fit_model(
            fitted.transform(loans), fitted, roles, ModelSettings("logistic_regression")
        )
        scores.append(
            to_pandas(model.transform(loans).sort("loan_id")).default_probability
        )
    assert len(model.classifier.slot_weights) == 2
    np.testing.assert_allclose(*scores, atol=1e-5)


def test_forest_selection_ranks_every_free_text_category(spark):
    loans = make_synthetic_loans(spark, 600).selectExpr(
        "* EXCEPT (kind)", "if(c > 0.3, kind, loan_id) AS kind"
    )
    ranking = to_pandas(
        selection.rank_by_forest(loans, SYNTHETIC_ROLES, 1_000, RandomForest(5, 4))
    )
    assert len(ranking) == 3 + to_pandas(
        loans
    ).kind.nunique() and ranking.importance.sum() == pytest.approx(1)


def test_forest_selection_finds_rare_predictive_category(spark):
    numeric_exprs = (f"0D AS {name}" for name in "abc")
    loans = spark.range(3_000).selectExpr(
        "string(id) AS loan_id",
        "int(id % 300 = 77) AS default_flag",
        "string(id % 300) AS kind",
        *numeric_exprs,
    )
    ranking = to_pandas(
        selection.rank_by_forest(loans, SYNTHETIC_ROLES, 2, RandomForest(20, 8))
    ).sort_values("feature_rank")
    best, second = ranking.itertuples()
    assert best.feature == "kind_77" and best.importance > 5 * second.importance


def test_imputation_skips_missing_column(spark, small_dir, tmp_path, caplog):
    complete_loans = read_loans(spark, small_dir).dropna(
        subset=[*ROLES.numerical, *ROLES.categorical]
    )
    complete_loans.drop("purpose").write.parquet(f"{tmp_path}/loans.parquet")
    with caplog.at_level(logging.WARNING):
        imputed = to_pandas(preparation.impute_missing_values(spark, str(tmp_path)))
    assert (
        "lacks: purpose" in caplog.text
        and "purpose" not in imputed
        and not imputed.n_filled.any()
    )


def test_request_with_duplicate_json_keys_is_accepted(spark, small_dir, tmp_path):
    fields = {
        name: "x" if data_type == "string" else 1
        for name, data_type in APPLICATION_FIELDS.items()
    }
    body = (
        '[{"note": 1, "note": 2, "customer_id": "first", '
        + json.dumps(fields)[1:]
        + "]"
    )
    table(spark, "batch_requests", {"request_id": 1, "body": body}).write.parquet(
        f"{tmp_path}/batch_requests.parquet"
    )
    (tmp_path / "model_terms.parquet").symlink_to(f"{small_dir}/model_terms.parquet")
    assert ingestion.validate_batch_requests(
        spark.newSession(), str(tmp_path)
    ).isEmpty()
    assert [
        row.customer_id
        for row in scoring.decide_batch_requests(spark, str(tmp_path)).collect()
    ] == ["x"]


def test_reports_with_duplicate_json_keys_or_minute_precision_timestamps_are_accepted(
    spark, tmp_path
):
    bodies = [
        '{"timestamp": "2025-06-20T10:00:00", "note": 1, "note": 2, "prediction_psi": 0.3}',
        '{"timestamp": "2025-06-20T10:00", "prediction_psi": 0.3}',
        '{"timestamp": "2025-06-20T12:00+02:00", "prediction_psi": 0.3}',
    ]
    rows = [
        {"report_id": i, "portfolio_id": i, "file_name": str(i), "body": body}
        for i, body in enumerate(bodies)
    ]
    table(spark, "drift_reports", *rows).write.parquet(
        f"{tmp_path}/drift_reports.parquet"
    )
    report_times = to_pandas(
        ingestion.load_drift_reports(spark, str(tmp_path))
    ).report_time
    assert report_times.tolist() == [datetime(2025, 6, 20, 10, tzinfo=UTC)] * 3
    assert monitoring.monitor_dashboard(spark, str(tmp_path)).count() == 3
    for query in (monitoring.retraining_decisions, streams.stream_retraining_status):
        assert (
            to_pandas(query(spark, str(tmp_path))).retraining_needed.tolist()
            == [True] * 3
        )
