"""Tests for profiling and encoding of empty, mostly null and high-cardinality data."""

import pytest

from loanloom.operators import correlation, encoding, profiling
from loanloom.plans.common import ROLES
from tests.support import SYNTHETIC_ROLES, to_pandas, table


def test_all_null_feature_has_null_statistics(spark):
    loans_df = table(
        spark, "loans", {"loan_id": "L1", "dataset": "train", "purpose": "Other"}
    )
    rows = profiling.baseline_statistics(loans_df, ROLES, ["dataset"]).collect()

    def get_feature_stats(feature):
        return {row.statistic: row.stat_value for row in rows if row.feature == feature}

    null_stats = dict.fromkeys(["mean", "std", "min", "max", "median", "p10", "p90"])
    assert get_feature_stats("income") == null_stats | {"missing_rate": 1}
    assert get_feature_stats("product_type") == {"n_categories": 0, "missing_rate": 1}
    assert get_feature_stats("purpose") == {
        "n_categories": 1,
        "missing_rate": 0,
        "share": 1,
        "most_common": 1,
    }


def test_all_features_are_reported_for_empty_input(spark):
    empty_df = table(spark, "loans")
    assert {
        row[1:] for row in profiling.numeric_summary(empty_df, ROLES).collect()
    } == {(0, *[None] * 9)}
    assert {
        row[1:] for row in profiling.categorical_summary(empty_df, ROLES).collect()
    } == {(0, *[None] * 6)}
    assert [
        row[2:] for row in correlation.pearson_and_spearman(empty_df, ROLES).collect()
    ] == [(0, None, None)] * 10


@pytest.fixture
def free_text(spark):
    kind_expr = "CASE WHEN id < 200 THEN 'common' WHEN id < 300 THEN 'usual' ELSE 'note ' || id END AS kind"
    return spark.range(600).selectExpr(
        "id AS loan_id", kind_expr, "int(id % 2) AS default_flag"
    )


def test_encoding_supports_mappings_above_in_memory_limit(free_text, tiny_limits):
    encoded = to_pandas(
        encoding.apply_encoding(
            free_text,
            encoding.fit_label_encoding(free_text, ["kind"]),
            ["kind"],
            "_code",
            -1,
        )
    )
    assert (
        len(encoded) == 600
        and (encoded.kind_code == encoded.kind.rank(method="dense") - 1).all()
    )
    assert encoding.fit_woe_encoding(free_text, SYNTHETIC_ROLES).count() == 302


def test_frequent_categories_get_dummy_columns_and_rare_ones_get_indices(free_text):
    dummies, index_df = encoding.fit_dummies(
        free_text, ["kind"], drop_first=False, dummy_columns=10
    )
    rare = sorted(
        set(to_pandas(free_text).kind.fillna("Unknown")) - {"common", "usual"}
    )
    assert [dummy.name for dummy in dummies] == ["kind_common", "kind_usual"]
    assert {row.value: row.code for row in index_df.collect()} == {
        value: i for i, value in enumerate(rare, start=1)
    }
