"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from loanloom.execution import materialize
from loanloom.operators import correlation, synthetic
from loanloom.operators.ordering import rank_rows
from loanloom.plans import (
    evaluation,
    ingestion,
    monitoring,
    sampling,
    scoring,
    training,
)
from tests.support import SYNTHETIC_ROLES, make_synthetic_loans


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        scoring.apply_scorecard,
        scoring.what_if_scenarios,
        sampling.stratified_split,
        sampling.stratified_folds,
        sampling.random_undersample,
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert count_shuffles(plan) == 0 and not re.search(
        "Python|NestedLoop|Cartesian", plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    plan = plan_of(evaluation.calibration_table(spark, small_dir))
    assert (
        "ReadSchema: struct<model_name:string,default_probability:double,default_flag:int>"
        in plan
    )
    assert re.search(
        r"PushedFilters:.*LessThanOrEqual\(default_probability,1.0\).*In\(default_flag",
        plan,
    )
    assert "StringStartsWith(file_name,predictions_)" in plan_of(
        ingestion.load_prediction_files(spark, small_dir)
    )


@pytest.mark.parametrize("query", [monitoring.recent_drift_reports])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query(spark, small_dir)))


@pytest.mark.parametrize(
    "query", [monitoring.feature_drift_status, ingestion.validate_batch_requests]
)
def test_json_body_is_parsed_once(spark, small_dir, plan_of, query):
    assert plan_of(query(spark, small_dir)).count("parseJson") == 1


def test_rank_rows_plan_has_single_shuffle(spark, plan_of, tiny_limits):
    ranked_df = rank_rows(
        spark.range(100).selectExpr("id", "id % 2 AS part"), ["part"], [F.desc("id")]
    )
    assert count_shuffles(plan_of(ranked_df)) == 1


@pytest.fixture
def computed(spark, monkeypatch):
    """Record the physical plan of every DataFrame that is checkpointed or collected."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        return lambda df: plans.append(
            df._jdf.queryExecution().executedPlan().toString()
        ) or action(df)

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    return plans


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (monitoring.numeric_feature_drift, 2),
        (monitoring.categorical_feature_drift, 2),
        (monitoring.detect_drift, 6),
    ],
)
def test_drift_scans_each_dataset_once_per_test_type(
    spark, small_dir, computed, query, scans
):
    query(spark, small_dir).collect()
    assert (
        sum(
            len(re.findall(r"FileScan parquet .*EqualTo\(dataset", plan))
            for plan in computed
        )
        == scans
    )


def test_permutation_importance_shuffles_loans_once(spark, small_dir, plan_of):
    plan = plan_of(scoring.shuffled_feature_importance(spark, small_dir))
    assert (
        re.findall(r"hashpartitioning\((\w+)", plan)
        == ["circle", "_swapped", "feature"]
        and "Join" not in plan
    )


def test_logistic_occlusion_uses_projection_only(spark, small_dir, computed):
    training.occlusion_attributions(spark, small_dir)
    attribution_plan = next(plan for plan in computed if "AS _values" in plan)
    assert not re.search("Generate|Python|Aggregate", attribution_plan)


def test_materialize_measures_wide_rows_without_collecting_them(
    spark, computed, monkeypatch
):
    monkeypatch.setattr("loanloom.execution.MAX_PINNED_BYTES", 10_000)
    wide_df = materialize(
        spark.range(5).selectExpr(
            "array(struct(map('k', repeat('x', 3000 + int(id))))) AS wide"
        )
    )
    assert not wide_df.isLocal() and len(computed) == 1


def test_smote_uses_salted_joins_for_small_minority_class(spark, computed, tiny_limits):
    assert (
        len(
            synthetic.smote(
                make_synthetic_loans(spark, 400, default_share=0.01), SYNTHETIC_ROLES
            ).collect()
        )
        == 2 * 396
    )
    assert (
        sum(bool(re.search(r"Join .*point_id#.*_salt#", plan)) for plan in computed)
        == 2
    )


def test_correlation_shuffles_loans_only_for_high_cardinality_features(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(correlation, "MAX_PINNED_ROWS", 150, raising=False)
    loans_df = make_synthetic_loans(spark, 200).withColumns(
        {"a": F.round("a"), "c": F.round("c")}
    )
    plan = plan_of(correlation.pearson_and_spearman(loans_df, SYNTHETIC_ROLES))
    assert "hashpartitioning(row_key" not in plan
    assert set(re.findall(r"hashpartitioning\(\S*?(value_\d)", plan)) == {"value_1"}
