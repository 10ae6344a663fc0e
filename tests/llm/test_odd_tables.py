"""Test every operator and stage on nulls, duplicate rows and IDs, conflicting columns, long text and empty input."""

import os
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanloom.execution import create_local_df
from loanloom.llm import (
    decontamination,
    licenses,
    line_frequency,
    mixing,
    personal_data,
    quality,
    queries,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import run_concurrently

BENCHMARK_QUOTE = generate_text("quote", 30)
# The email address and token are synthetic.
MULTI_VIOLATION_TEXT = f"{generate_text(0, 80)} {BENCHMARK_QUOTE} mail a@b.invalid, token=p4Lk8Jh2Gf6D you idiot. All rights reserved."
ROWS = [
    (1, MULTI_VIOLATION_TEXT, "a"),
    (1, MULTI_VIOLATION_TEXT, "a"),
    (1, generate_text(1, 70), None),
    (None, MULTI_VIOLATION_TEXT + " More.", "b"),
    (None, None, None),
]
ROWS += [(3, "", "a"), (4, generate_text(2, 150_000), "b")]

CONFLICTING_COLUMNS = """
    key _key _fields document row size turn pile score label term kind start end value count lines item a.b Secrets
    personal_data detections positions n_words n_tokens contaminated fingerprint kept _salt _salts _lookup_key_0
""".split()


def find_benchmark_overlaps(docs):
    benchmark_df = create_local_df(
        docs.sparkSession, [(1, BENCHMARK_QUOTE)], "item_id long, text string"
    )
    return decontamination.find_overlaps(docs, benchmark_df)


OPERATORS = {
    "quality": lambda docs: docs.withColumn(
        "score", quality.fit_quality_model(docs, docs.where("doc_id = 1")).score()
    ),
    "decontamination": lambda docs: decontamination.flag_contaminated(
        docs, find_benchmark_overlaps(docs)
    ),
    "secrets": lambda docs: secret_scan.scan_secrets(docs, "source", "doc_id"),
    "licenses": licenses.scan_licenses,
    "toxicity": lambda docs: docs.withColumn(
        "score", toxicity.fit_toxicity_model(docs).score()
    ),
    "simhash": simhash.near_duplicate_groups,
    "line_frequency": lambda docs: line_frequency.evaluate_quality_rules(
        docs, "source"
    ),
    "mixing": lambda docs: mixing.assign_positions(
        docs, queries.build_source_curriculum(docs)
    ),
    "personal_data": personal_data.find_personal_data,
    "token_counts": lambda docs: token_counts.count_tokens(
        docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    ),
}


def sorted_row_hashes(table, columns):
    rows = table.select(columns).to_pylist()
    return sorted(
        hash(repr([round(x, 6) if isinstance(x, float) else x for x in row.values()]))
        for row in rows
    )


@pytest.fixture(scope="module")
def results(spark, small_dir):
    """Run each operator and stage on the base rows, the same rows with conflicting columns, and empty input."""
    docs = make_documents_df(spark, ROWS)
    transforms = OPERATORS | {
        name: partial(stage, spark, sf_dir=small_dir)
        for name, stage in corpus_pipeline.STAGES
    }
    input_dfs = (
        docs,
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))),
        docs.limit(0),
    )
    return run_concurrently(
        lambda name: [transforms[name](df).toArrow() for df in input_dfs], transforms
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_row_count_and_ignore_extra_columns(results, name):
    baseline, with_conflicts, empty = results[name].result()
    assert len(baseline) == len(ROWS)
    assert sorted_row_hashes(
        with_conflicts, baseline.column_names
    ) == sorted_row_hashes(baseline, baseline.column_names)
    assert empty.column_names == baseline.column_names and len(empty) == 0


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_pass_through_extra_columns(results, name):
    baseline, with_conflicts, empty = results[name].result()
    assert sorted_row_hashes(
        with_conflicts, baseline.column_names
    ) == sorted_row_hashes(baseline, baseline.column_names)
    stage_columns = {"size", "positions"} if name == "source_mixing" else set()
    assert {
        value
        for column in set(CONFLICTING_COLUMNS) - stage_columns
        for value in with_conflicts[column].to_pylist()
    } == {"mine"}
    assert empty.column_names == baseline.column_names and len(empty) == 0


@pytest.mark.parametrize("name", ["secrets", "mixing", "personal_data"])
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, name, monkeypatch):
    captured_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: captured_dfs.append(df) or original_checkpoint(df),
    )
    captured_dfs.append(OPERATORS[name](make_documents_df(spark, ROWS[:4])))
    for df in captured_dfs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan
            for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
        )
