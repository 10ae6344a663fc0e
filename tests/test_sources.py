"""Tests for publishing outputs and ingesting source files."""

import json
import logging
from datetime import date
from types import SimpleNamespace

import pytest

from loanloom.execution import create_local_df
from loanloom.jobs.ingestion import ingest_loans, load_predictions, load_reports
from loanloom.sources import storage
from loanloom.sources.csv_text import parse_loan_files, parse_loan_folder, split_fields
from loanloom.sources.requests import validate_requests
from loanloom.sources.tables import LoanSource, read_text_files
from tests.awkward import VALID_APPLICATION, EDGE_CSV_FILES
from tests.support import evaluate_sql_expr, table


def test_only_successful_rerun_replaces_published_table(spark, tmp_path):
    output = str(tmp_path / "numbers")
    with pytest.raises(FileNotFoundError):
        storage.read_published(spark, output)
    storage.publish_table(spark.range(3), output)
    storage.publish_table(spark.range(5), output)
    with pytest.raises(RuntimeError), storage.new_version(
        spark, output
    ) as version_path:
        spark.range(9).write.parquet(version_path)
        raise RuntimeError("stopped before publishing")
    assert storage.read_published(spark, output).count() == 5
    assert (
        storage.publish_table(spark.range(1), output).count()
        == storage.read_published(spark, output).count()
        == 1
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    df = create_local_df(
        spark,
        [("Employed ",), ('a "b", c',), ("two\nlines",), ("医療費",)],
        "text string",
    )
    assert sorted(storage.publish_table(df, str(tmp_path), "csv").collect()) == sorted(
        df.collect()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (storage.make_scratch_path(spark, "test") for _ in range(2))
    assert first != second and first.startswith(storage.ensure_checkpoint_dir(spark))


def test_csv_columns_are_cast_to_declared_types(spark, tmp_path):
    (tmp_path / "loans.csv").write_text(
        "loan_id,income,default_flag,origination_date,extra\n007,12,1.0,2024-01-01,3\n8,n/a,,,4\n"
    )
    rows = LoanSource(str(tmp_path), "csv").read(spark).orderBy("loan_id").collect()
    assert [tuple(row) for row in rows] == [
        ("007", 12.0, 1, "2024-01-01", 3),
        ("8", None, None, None, 4),
    ]


def test_split_fields_follows_csv_quoting_rules(spark):
    cases = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",""""': ["a,b", "", '"'],
        'six" pipe,"x"y': ['six" pipe', "xy"],
        '"' + 'long "" ' * 50_000 + '"': ['long " ' * 50_000],
        'a,"open': None,
        '"a""': None,
    }
    assert evaluate_sql_expr(spark, split_fields("x"), list(cases), "string") == list(
        cases.values()
    )


@pytest.fixture
def delivery(spark, tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    for name, body in EDGE_CSV_FILES.items():
        (input_dir / name).write_bytes(body.encode())
    return read_text_files(spark, str(input_dir))


def test_ingestion_writes_valid_loans_and_quarantines_invalid_rows(
    spark, delivery, tmp_path
):
    ingest_loans(delivery, str(tmp_path))
    loans_df = storage.read_published(spark, f"{tmp_path}/loans").orderBy(
        "file_name", "line_number"
    )
    assert [
        tuple(row)
        for row in loans_df.select(
            "loan_id", "purpose", "income", "origination_date"
        ).collect()
    ] == [
        ("L1", 'a "b", c', -1.5, None),
        ("L3", None, None, None),
        ("L1", None, None, date(2024, 2, 29)),
    ]
    quarantine_df = storage.read_published(spark, f"{tmp_path}/quarantine").filter(
        "file_name = 'loans_a.csv'"
    )
    assert sorted(row[1:] for row in quarantine_df.collect()) == [
        (4, "bad_shape", '"open,L2,1'),
        (6, "no_id", "x,,1"),
        (7, "bad_number", "x,L4,1e3"),
        (8, "bad_shape", "x,L5"),
        (9, "bad_shape", " "),
    ]


def test_skipped_prediction_files_are_reported(spark, delivery, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        predictions_df = load_predictions(delivery, str(tmp_path))
    assert {row.file_name for row in predictions_df.collect()} == {
        "predictions_a.csv",
        "predictions_d.csv",
    }
    skipped_df = storage.read_published(spark, f"{tmp_path}/skipped_files")
    assert {row.file_name for row in skipped_df.collect()} == {
        "predictions_b.csv",
        "predictions_c.csv",
    }
    assert "2 unreadable prediction files" in caplog.text


def test_malformed_reports_are_recorded_as_skipped(spark, tmp_path):
    # The malformed JSON bodies are synthetic test data.
    bodies = [
        '{"n_current": 3}',
        '{"n_current": 3',
        '{"n_current": 3}, "more": 1',
        None,
    ]
    rows = [
        {"report_id": index, "portfolio_id": 1, "file_name": "r.json", "body": b}
        for index, b in enumerate(bodies)
    ]
    assert [
        row.n_current
        for row in load_reports(
            table(spark, "drift_reports", *rows), str(tmp_path)
        ).collect()
    ] == [3]
    assert sorted(
        row.report_id
        for row in storage.read_published(spark, f"{tmp_path}/skipped_files").collect()
    ) == [1, 2, 3]


def test_request_validation_reports_all_errors(spark):
    body = json.dumps(
        [
            VALID_APPLICATION | {"term": "36.0"},
            VALID_APPLICATION | {"income": None, "term": 1.5, "purpose": 3},
        ]
    )
    (result,) = validate_requests(
        table(spark, "batch_requests", {"request_id": 1, "body": body})
    ).collect()
    assert sorted(result.faults) == [
        (1, "income", "missing"),
        (1, "purpose", "wrong_type"),
        (1, "term", "wrong_type"),
    ]
    assert result.applications[0].term == 36


def test_partitioned_read_matches_whole_file_read(spark, tmp_path):
    lines = [
        "income,loan_id",
        *(f"{n},L{n}" if n % 7 else ["", "x,y", '"open'][n % 3] for n in range(400)),
    ]
    (tmp_path / "loans_a.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "loans_b.csv").write_text("loan_id\nonly\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    partitioned_df = parse_loan_folder(session, str(tmp_path))
    whole_file_df = parse_loan_files(read_text_files(spark, str(tmp_path)))
    assert partitioned_df.rdd.getNumPartitions() > 5
    assert sorted(partitioned_df.collect()) == sorted(whole_file_df.collect())
