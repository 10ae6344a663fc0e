"""Streaming results must match batch results across restarts, late and duplicate rows, and micro-batch replays."""

import os
import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loanloom.models.bundle import ModelBundle
from loanloom.operators.scoring import select_decisions
from loanloom.plans import common_sql, streams, streams_sql, training
from loanloom.sources.schemas import TABLES
from loanloom.sources.tables import read_table, stream_table
from loanloom.streaming import keyed, predictions, reports
from loanloom.streaming.applications import (
    DECIDED_FILTER,
    INVALID_FILTER,
    decide_applications,
)
from tests.support import assert_same_rows, to_pandas, run_sql


def simulate_file_arrivals(source_dir, input_dir, table_name):
    """Symlink the other tables into `input_dir`, then copy in the files of `table_name`, yielding after each."""
    input_dir.mkdir()
    for other_table in set(TABLES) - {table_name}:
        os.symlink(
            f"{source_dir}/{other_table}.parquet", input_dir / f"{other_table}.parquet"
        )
    (input_dir / f"{table_name}.parquet").mkdir()
    for file in sorted(os.listdir(f"{source_dir}/{table_name}.parquet")):
        shutil.copy(
            f"{source_dir}/{table_name}.parquet/{file}",
            input_dir / f"{table_name}.parquet",
        )
        yield str(input_dir)


def run_incrementally(spark, query, table_name, source_dir, tmp_path):
    for input_dir in simulate_file_arrivals(source_dir, tmp_path / "data", table_name):
        query(spark, input_dir, f"{tmp_path}/out")
    return query(spark, input_dir, f"{tmp_path}/out")


def test_decisions_are_deduplicated_and_invalid_applications_quarantined(
    spark, awkward_dir, tmp_path
):
    result = run_incrementally(
        spark,
        streams.stream_application_decisions,
        "applications",
        awkward_dir,
        tmp_path,
    )
    assert_same_rows(
        result.toArrow(), run_sql(awkward_dir, streams_sql.APPLICATION_DECISIONS)
    )
    invalid = to_pandas(
        spark.read.parquet(f"{tmp_path}/out/table").where(INVALID_FILTER)
    )
    received = run_sql(
        awkward_dir, "SELECT DISTINCT application_id, income FROM applications"
    ).to_pandas()
    assert (
        len(invalid) + result.count() == len(received)
        and invalid.approval_recommendation.isna().all()
    )
    invalid_income = invalid[
        invalid.faulty_fields.map(lambda fields: "income" in fields)
    ]
    assert set(invalid_income.application_id) == set(
        received[~np.isfinite(received.income)].application_id
    )


def test_streaming_decisions_match_batch_scoring(spark, small_dir, tmp_path):
    training.bundled_model_scoring(spark, small_dir, str(tmp_path))
    model = ModelBundle.load(spark, f"{tmp_path}/model")
    stream = decide_applications(
        model, stream_table(spark, small_dir, "applications"), f"{tmp_path}/out"
    )
    decisions = stream.finish().where(DECIDED_FILTER)
    applications = read_table(spark, small_dir, "applications").distinct()
    dated_applications = applications.join(
        decisions.select("application_id", "origination_date"), "application_id"
    )
    expected = select_decisions(model.transform(dated_applications), ["application_id"])
    assert decisions.select("risk_score").distinct().count() > 50
    assert_same_rows(decisions.select(expected.columns).toArrow(), expected.toArrow())


def test_missing_model_raises_before_writing_output(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/applications.parquet", tmp_path)
    pq.write_table(
        pq.read_table(f"{small_dir}/model_terms.parquet").slice(0, 0),
        tmp_path / "model_terms.parquet",
    )
    with pytest.raises(LookupError):
        streams.stream_application_decisions(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_prediction_log_is_deduplicated(spark, awkward_dir, tmp_path):
    result = run_incrementally(
        spark, streams.stream_prediction_log, "prediction_log", awkward_dir, tmp_path
    )
    assert_same_rows(
        result.toArrow(), run_sql(awkward_dir, streams_sql.CLEAN_PREDICTION_LOG)
    )


def test_late_rows_within_watermark_are_not_dropped(spark, awkward_dir, tmp_path):
    def run_with_watermark(spark, input_dir, output_dir):
        log = stream_table(spark, input_dir, "prediction_log")
        return predictions.start_clean_log_stream(
            log, output_dir, forget_after="90 days"
        ).finish()

    result = run_incrementally(
        spark, run_with_watermark, "prediction_log", awkward_dir, tmp_path
    )
    assert_same_rows(
        result.toArrow(), run_sql(awkward_dir, streams_sql.CLEAN_PREDICTION_LOG)
    )


def test_daily_statistics_count_late_rows(spark, awkward_dir, tmp_path):
    days = run_incrementally(
        spark, streams.stream_prediction_stats, "prediction_log", awkward_dir, tmp_path
    ).collect()
    logged_scores = run_sql(awkward_dir, f"FROM {common_sql.LOGGED_SCORES}").to_pandas()
    expected = logged_scores.groupby(["model_name", "score_date"]).p
    assert sorted(day[:2] for day in days) == sorted(expected.groups)
    for day in days:
        p = expected.get_group(day[:2]).to_numpy()
        bin_fractions = np.bincount(
            np.searchsorted([0.05, 0.1, 0.2, 0.3], p, "right"), minlength=5
        ) / len(p)
        assert day[2:7] + day[10:] == pytest.approx(
            (len(p), p.mean(), p.std(), p.min(), p.max(), *bin_fractions)
        )
        for quantile, estimate in zip((0.1, 0.5, 0.9), day[7:10]):
            assert (
                estimate in p
                and (p < estimate).sum()
                <= quantile * len(p)
                <= (p <= estimate).sum() + 1
            )


def test_daily_psi_and_alerts_update_incrementally(spark, awkward_dir, tmp_path):
    result = run_incrementally(
        spark, streams.stream_daily_psi, "prediction_log", awkward_dir, tmp_path
    )
    assert_same_rows(result.toArrow(), run_sql(awkward_dir, streams_sql.DAILY_PSI))
    alerts = predictions.read_alerts(spark, f"{tmp_path}/out")
    assert alerts.count() > 0
    assert_same_rows(alerts.toArrow(), result.where("retrain_alert").toArrow())


def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_upsert = keyed.MergeOnReadTable.upsert
    monkeypatch.setattr(keyed, "BATCHES_PER_GENERATION", 2)

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise OSError("made up for the test")

    for input_dir in simulate_file_arrivals(
        awkward_dir, tmp_path / "data", "prediction_log"
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(keyed.MergeOnReadTable, "upsert", upsert_then_fail)
            streams.stream_daily_psi(spark, input_dir, f"{tmp_path}/out")
        result = streams.stream_daily_psi(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(result.toArrow(), run_sql(awkward_dir, streams_sql.DAILY_PSI))


def test_stale_reports_do_not_overwrite_status_and_skipped_files_are_listed(
    spark, awkward_dir, tmp_path
):
    result = run_incrementally(
        spark, streams.stream_retraining_status, "drift_reports", awkward_dir, tmp_path
    )
    assert_same_rows(
        result.toArrow(), run_sql(awkward_dir, streams_sql.RETRAINING_STATUS)
    )
    valid_sql = (
        f"SELECT report_id FROM {common_sql.REPORTS} WHERE report_time IS NOT NULL"
    )
    skipped = reports.read_skipped_files(spark, f"{tmp_path}/out").select("report_id")
    assert_same_rows(
        skipped.toArrow(),
        run_sql(awkward_dir, f"SELECT report_id FROM drift_reports EXCEPT {valid_sql}"),
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, awkward_dir, tmp_path):
    stream = predictions.start_daily_statistics_stream(
        stream_table(spark, awkward_dir, "prediction_log", 1), str(tmp_path)
    )
    total = stream.finish().selectExpr("sum(n_predictions)").first()[0]
    assert len(stream.query.recentProgress) == 3
    assert total == run_sql(awkward_dir, f"FROM {common_sql.LOGGED_SCORES}").num_rows
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_upsert_writes_only_batch_keys_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "BATCHES_PER_GENERATION", 3)
    table = keyed.MergeOnReadTable(str(tmp_path), ["id"], retained="value <> 4")
    row_counts = []
    for batch in range(8):
        table.upsert(
            spark.range(batch, batch + 1 if batch else 100).selectExpr(
                "id", f"{batch} AS value"
            ),
            batch,
        )
        row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        )
    assert np.diff(row_counts).tolist() == [1, 1, 101, 1, 1, 100, 1]
    snapshot = table.read(spark)
    assert dict(snapshot.collect()) == {
        key: key if key < 8 else 0 for key in range(100) if key != 4
    }
    assert not any("g000000" in file for file in snapshot.inputFiles())


def test_each_report_is_read_once(spark, small_dir, tmp_path):
    stream = reports.start_retraining_status_stream(
        stream_table(spark, small_dir, "drift_reports"), str(tmp_path)
    )
    stream.finish()
    n_input_rows = sum(
        progress.numInputRows for progress in stream.query.recentProgress
    )
    assert n_input_rows == read_table(spark, small_dir, "drift_reports").count()
