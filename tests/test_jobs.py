"""End-to-end tests for batch job outputs, reporting and error handling."""

import json
import logging
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from loanloom.execution import create_local_df
from loanloom.jobs.config import JobConfig, ModelSettings
from loanloom.jobs.drift import detect_drift
from loanloom.operators.monitoring import format_for_display
from loanloom.plans import evaluation, monitoring, scoring
from loanloom.plans.common import (
    PREPARATION,
    ROLES,
    read_loans,
    build_default_config,
    load_stored_model,
)
from loanloom.sources.reports import parse_reports, read_report_folder
from loanloom.sources.storage import get_latest_version_path, read_published
from loanloom.sources.tables import LoanSource, read_table
from tests.support import to_pandas

EXAMPLE_CONFIG_PATH = str(Path(__file__).parent.parent / "config.example.toml")
MINIMAL_CONFIG = {"train": {"path": "a"}, "test": {"path": "b"}, "output": "c"}
LOGISTIC_SETTINGS = ModelSettings("logistic_regression")


@pytest.fixture(autouse=True)
def capture_reports(caplog):
    caplog.set_level(logging.INFO, "loanloom")


@pytest.fixture
def config(spark, small_dir, tmp_path):
    return replace(
        build_default_config(spark, small_dir, str(tmp_path)), model=LOGISTIC_SETTINGS
    )


def test_example_config_matches_defaults():
    config = JobConfig.from_file(EXAMPLE_CONFIG_PATH)
    assert (config.model, config.columns, config.preparation) == (
        ModelSettings(),
        ROLES,
        PREPARATION,
    )


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"model": {"type": "crystal_ball"}}, "unknown model type"),
        (
            {"model": {"random_forest": {"trees": 3}}},
            "unknown settings for RandomForest: trees",
        ),
        ({"model": {"gradient_boosting": {"max_depth": 30}}}, "depth"),
        ({"preparation": {"impute_strategy": "guess"}}, "unknown impute_strategy"),
    ],
)
def test_config_rejects_invalid_settings(settings, message):
    with pytest.raises(ValueError, match=message):
        JobConfig.from_mapping(MINIMAL_CONFIG | settings)


def test_evaluation_writes_metrics_and_all_tables(spark, small_dir, tmp_path, caplog):
    metrics = evaluation.evaluate_saved_model(spark, small_dir, str(tmp_path)).first()
    version_path = get_latest_version_path(spark, f"{tmp_path}/evaluation")
    saved_metrics = json.loads(Path(version_path, "metrics.json").read_text())
    assert len(saved_metrics) == 6 and saved_metrics.items() <= metrics.asDict().items()
    for name in ("confusion_matrix", "calibration", "score_distribution"):
        assert (
            to_pandas(spark.read.parquet(f"{version_path}/{name}")).n_loans.sum()
            == metrics.n_loans
        )
    for name in ("roc_curve", "precision_recall_curve"):
        assert (
            spark.read.parquet(f"{version_path}/{name}").count() == metrics.n_loans + 1
        )
    fairness = to_pandas(spark.read.csv(f"{version_path}/fairness", header=True))
    assert set(fairness.attribute) == {"employment_status", "housing_status"}
    assert (
        "as 0: num_missed_payments" in caplog.text
        and "does not read: loan_id" in caplog.text
    )


def test_drift_reports_accumulate_and_can_be_read_back(
    spark, config, small_dir, tmp_path, caplog
):
    model = load_stored_model(spark, small_dir, "portfolio")
    (baseline,) = detect_drift(spark, config, config.train, model).collect()
    assert (
        baseline.prediction_psi,
        baseline.drifted_features,
        baseline.retraining_needed,
    ) == (0, [], False)
    assert "Retraining is needed" not in caplog.text

    shifted_df = read_loans(spark, small_dir).selectExpr(
        "* EXCEPT (default_flag, credit_score)", "credit_score - 150 AS credit_score"
    )
    shifted_df.write.parquet(f"{tmp_path}/current")
    (drifted,) = detect_drift(
        spark, config, LoanSource(f"{tmp_path}/current"), model
    ).collect()
    assert (drifted.drifted_features, drifted.auc, drifted.retraining_needed) == (
        ["credit_score"],
        None,
        True,
    )
    assert "Retraining is needed" in caplog.text

    files_df = read_report_folder(spark, config.paths.drift_reports)
    first, second = parse_reports(files_df).orderBy("report_time").collect()
    assert (first.performance_auc, second.prediction_psi) == (
        baseline.auc,
        drifted.prediction_psi,
    )
    assert None not in first and len(second.feature_tests) == 9
    assert (
        json.loads(max(files_df.collect(), key=lambda row: row.file_name).body)[
            "performance_metrics"
        ]
        == {}
    )


def test_monitoring_publishes_recent_reports_and_handles_empty_date_range(
    spark, data_dir, tmp_path
):
    status = to_pandas(
        monitoring.monitor_dashboard(
            spark, data_dir, str(tmp_path), start=date(2025, 1, 1)
        )
    )
    recent = to_pandas(read_published(spark, f"{tmp_path}/recent_reports"))
    assert status.n_reports.max() > 20
    assert recent.portfolio_id.value_counts().to_dict() == dict(
        zip(status.portfolio_id, status.n_reports.clip(upper=20))
    )
    assert set(recent[recent.recency_rank == 1].report_id) == set(status.report_id)
    past_date = date(2001, 1, 1)
    assert (
        monitoring.monitor_dashboard(
            spark, data_dir, str(tmp_path), past_date, past_date
        ).collect()
        == []
    )
    assert (
        monitoring.recent_predictions(spark, data_dir, past_date, past_date).collect()
        == []
    )


def test_format_for_display_rounds_values_and_adds_trend_arrows(spark):
    rows = [(1, 0.12345, None, 0.1849, change) for change in (3.24, -50.0, 0.0, None)]
    status_df = create_local_df(
        spark,
        rows,
        "report_id int, psi double, auc double, default_rate double, change_pct double",
    )
    formatted = format_for_display(status_df).collect()
    assert formatted[0].asDict() == {
        "Psi": 0.123,
        "Auc": None,
        "Default Rate": "18.49%",
        "Change": "↑ 3.2%",
    }
    assert [row.Change for row in formatted[1:]] == [
        "↓ 50.0%",
        "No change",
        "No previous data",
    ]


def test_every_non_empty_request_is_decided_or_rejected(spark, awkward_dir, tmp_path):
    decided_ids = set(
        to_pandas(
            scoring.decide_batch_requests(spark, awkward_dir, str(tmp_path))
        ).request_id
    )
    rejected = to_pandas(read_published(spark, f"{tmp_path}/rejected"))
    requests = to_pandas(read_table(spark, awkward_dir, "batch_requests"))
    assert rejected.faults.map(len).min() > 0 and decided_ids.isdisjoint(
        rejected.request_id
    )
    assert decided_ids | set(rejected.request_id) == set(
        requests[requests.body != "[]"].request_id
    )
