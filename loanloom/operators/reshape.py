"""DataFrame reshaping: unpivoting features, top-k selection and row replication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.execution import checkpoint, create_local_df
from loanloom.functions.sql import to_column_exprs, ident, quote_identifiers
from loanloom.functions.values import finite

COPIES_PER_CHUNK = 10_000


def unpivot_expressions(
    df: DataFrame, values: Mapping[str, str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named SQL expressions into ``feature`` and ``value`` columns, retaining the ``keep`` expressions.

    Long format lets per-feature work run as one grouped pass instead of one job per column.
    """
    if not values:
        return df.selectExpr(
            *keep, "'' AS feature", f"CAST(NULL AS {data_type}) AS value"
        ).limit(0)
    wide_df = df.selectExpr(
        *keep,
        *(
            f"CAST({sql} AS {data_type}) AS {ident(name)}"
            for name, sql in values.items()
        ),
    )
    return wide_df.unpivot(
        quote_identifiers(wide_df.columns[: len(keep)]),
        quote_identifiers(values),
        "feature",
        "value",
    )


def unpivot_numeric(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format, replacing non-finite values with null."""
    return unpivot_expressions(
        df, {column: finite(ident(column)) for column in columns}, "double", keep
    )


def unpivot_categorical(
    df: DataFrame, columns: Iterable[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to long format."""
    return unpivot_expressions(
        df, {column: ident(column) for column in columns}, "string", keep
    )


def join_on_feature(features: Iterable[str], *tables: DataFrame) -> DataFrame:
    """Left-join tables onto the feature list, returning one row per feature. Tables must be unique on ``feature``."""
    features_df = create_local_df(
        tables[0].sparkSession, [(feature,) for feature in features], "feature string"
    )
    return reduce(
        lambda left, right: left.join(F.broadcast(right), "feature", "left"),
        tables,
        features_df,
    )


def with_feature_totals(counts: DataFrame, *agg_exprs: str) -> DataFrame:
    """Add aggregates over each ``feature``, checkpointing ``counts`` so it is computed only once.

    The aggregates (one row per configured feature) are broadcast, because a window would shuffle all of a feature's
    rows into one partition.
    """
    counts = checkpoint(counts)
    return counts.join(
        F.broadcast(counts.groupBy("feature").agg(*to_column_exprs(*agg_exprs))),
        "feature",
    )


def top_features(scores: DataFrame, score: str, k: int) -> DataFrame:
    """Return the top k rows by the ``score`` expression with a ``feature_rank``, breaking ties by ``feature``."""
    top_k = scores.orderBy(F.expr(score).desc(), "feature").limit(k)
    rank_expr = f"row_number() OVER (ORDER BY {score} DESC, feature) AS feature_rank"
    return top_k.selectExpr("feature", rank_expr, "* EXCEPT (feature)")


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, adding a one-based ``copy_number``.

    Copies are generated in chunks spread across tasks, so a row's repeat count can be arbitrarily large.
    """
    chunks = df.filter(f"{count_column} > 0").selectExpr(
        "*", f"explode(sequence(1L, {count_column}, {COPIES_PER_CHUNK}L)) AS _first"
    )
    copy_number_expr = f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK - 1}, {count_column}))) AS copy_number"
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return chunks.repartition(n_partitions).selectExpr(
        "* EXCEPT (_first)", copy_number_expr
    )


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
