"""Tests for size-checked broadcasts, salted joins and the nearest-date join."""

from datetime import date

import pytest

from loanloom import execution
from loanloom.execution import collect_bounded, create_local_df, materialize
from loanloom.operators import joins, reshape
from tests.support import assert_same_rows, table


def test_materialize_is_local_only_within_size_limits(spark, tiny_limits, monkeypatch):
    assert materialize(spark.range(30)).isLocal()
    oversized_df = materialize(spark.range(31))
    assert not oversized_df.isLocal() and oversized_df.count() == 31
    monkeypatch.setattr(execution, "MAX_PINNED_BYTES", 1000)
    assert not materialize(
        spark.range(2).selectExpr("repeat('x', 1000) AS text")
    ).isLocal()


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


@pytest.fixture
def skewed(spark):
    return spark.range(0, 3000, 1, 4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed, tiny_limits, how):
    lookup_df = spark.range(2000).selectExpr("id AS k", "id * 2 AS v")
    expected_df = skewed.join(lookup_df, "k", how).select("id", "k", "v")
    assert_same_rows(
        joins.join_lookup(skewed, lookup_df, ["k"], how).toArrow(),
        expected_df.toArrow(),
    )


def test_hot_and_null_keys_are_spread_across_partitions(spark, tiny_limits):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(0, 3000, 1, 4).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    joined_df = joins.join_lookup(
        skewed_df,
        session.range(2000).selectExpr("id AS k", "id * 2 AS v"),
        ["k"],
        "left",
    )
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 750


def test_nearest_date_join_prefers_earlier_date_on_ties(spark):
    series_df = create_local_df(
        spark,
        [(date(2024, 1, day), day) for day in (10, 14, 15, 20)],
        "at date, value int",
    )
    dates = [
        date(1900, 1, 1),
        *(date(2024, 1, day) for day in (12, 13, 14, 15, 17, 18)),
        date(2999, 1, 1),
        None,
    ]
    df = create_local_df(spark, enumerate(dates), "id int, day date")
    actual = joins.join_nearest_date(df, "day", series_df, "at").orderBy("id").collect()
    assert [row.value for row in actual] == [10, 10, 14, 14, 15, 15, 20, 20, None]
    assert [
        row.value
        for row in joins.join_nearest_date(
            df, "day", series_df.limit(0), "at"
        ).collect()
    ] == [None] * 9


def test_repeat_rows_handles_counts_above_chunk_size(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COPIES_PER_CHUNK", 4)
    df = create_local_df(
        spark, [("a", 9), ("b", 0), ("c", 4)], "name string, times bigint"
    )
    copies = sorted(
        (row.name, row.copy_number)
        for row in reshape.repeat_rows(df, "times").collect()
    )
    assert copies == [("a", number) for number in range(1, 10)] + [
        ("c", number) for number in range(1, 5)
    ]
