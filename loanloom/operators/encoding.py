"""One-hot, label and weight-of-evidence encoding of categorical columns. All three treat null as 'Unknown'.

Encodings are applied by joining a lookup table, so column cardinality is unbounded. This also holds for one-hot
encoding of free text: rare values get a slot index in a single sparse column instead of a column each.
"""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.execution import checkpoint, materialize
from loanloom.functions.sql import array_of, to_column_exprs, ident, literal
from loanloom.functions.statistics import WOE_EPSILON, share_or_default
from loanloom.operators.cleaning import fill_unknown_sql
from loanloom.operators.joins import join_lookup
from loanloom.operators.ordering import rank_rows
from loanloom.operators.reshape import unpivot_expressions, with_feature_totals
from loanloom.roles import ColumnRoles

MAX_DUMMY_COLUMNS = 250
SLOT_SUFFIX = "_slot"

CLASS_COUNTS = ("count_if(label = 0) AS n_good", "count_if(label = 1) AS n_bad")


class Dummy(NamedTuple):
    """A 0/1 indicator column called ``name`` that is 1 where ``column`` equals ``value``."""

    column: str
    value: str
    name: str

    @property
    def title(self) -> str:
        """The exact ``column_value`` label. ``name`` may differ from it to satisfy Spark's naming rules."""
        return f"{self.column}_{self.value}"


def unpivot_filled_categories(
    df: DataFrame, columns: Iterable[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to long format, replacing nulls with 'Unknown'."""
    return unpivot_expressions(
        df,
        {column: fill_unknown_sql(column) for column in columns},
        "string",
        passthrough,
    )


def name_dummies(
    categories: Iterable[Sequence[str]], existing_names: Iterable[str]
) -> list[Dummy]:
    """Build a dummy for each (column, value) pair, appending ``_`` to resolve case-insensitive name collisions."""
    used_names = {name.casefold() for name in existing_names}
    dummies = []
    for column, value in categories:
        name = f"{column}_{value}".replace("${", "$_{")
        while name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        dummies.append(Dummy(column, value, name))
    return dummies


def fit_dummies(
    df: DataFrame,
    columns: Sequence[str],
    drop_first: bool = True,
    dummy_columns: int = MAX_DUMMY_COLUMNS,
) -> tuple[list[Dummy], DataFrame | None]:
    """Fit a one-hot encoding with values in code point order, dropping each column's first value by default.

    If a column has more than ``dummy_columns`` distinct values, only those in at least ``1 / dummy_columns`` of the
    rows get a 0/1 column. The rest get a 1-based slot index by descending frequency. Returns the dummies and the
    slot mapping (``feature``, ``value``, ``code``), which is None if there are no rare values.
    """
    counts = unpivot_filled_categories(df, columns).groupBy("feature", "value").count()
    value_stats = with_feature_totals(
        counts, "count(*) AS n_values", "sum(count) AS n_rows", "min(value) AS first"
    )
    value_stats = value_stats.filter("value <> first") if drop_first else value_stats
    is_common = f"(n_values <= {dummy_columns} OR count * {dummy_columns} >= n_rows)"
    categories = (
        value_stats.selectExpr("feature", f"if({is_common}, value, NULL) AS value")
        .distinct()
        .collect()
    )
    common = sorted(
        (row for row in categories if row.value is not None),
        key=lambda row: (columns.index(row[0]), row[1]),
    )
    dummies = name_dummies(common, df.columns)
    if len(common) == len(categories):
        return dummies, None
    ranked = rank_rows(
        value_stats.filter(f"NOT {is_common}"),
        ["feature"],
        [F.desc("count"), F.col("value")],
    )
    return dummies, checkpoint(
        ranked.selectExpr("feature", "value", "rows_through AS code")
    )


def add_dummies(df: DataFrame, dummies: Iterable[Dummy]) -> DataFrame:
    """Add the dummy columns. A value without a dummy is encoded as all zeros."""
    return df.selectExpr(
        "*",
        *(
            f"int({fill_unknown_sql(d.column)} = {literal(d.value)}) AS {ident(d.name)}"
            for d in dummies
        ),
    )


def active_dummies_sql(
    dummies: Sequence[Dummy], columns: Iterable[str], slot_columns: Container[str] = ()
) -> str:
    """Build SQL that lists the titles of a row's active dummies, from both 0/1 columns and ``slot_columns``."""
    titles = []
    for column in columns:
        titles += [
            f"if({ident(d.name)} = 1, {literal(d.title)}, '')"
            for d in dummies
            if d.column == column
        ]
        if column + SLOT_SUFFIX in slot_columns:
            titles.append(
                f"if({ident(column + SLOT_SUFFIX)} > 0, {literal(column + '_')} || {fill_unknown_sql(column)}, '')"
            )
    return f"array_remove({array_of([*titles, literal('')])}, '')"


def fit_label_encoding(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a (``feature``, ``value``, ``code``) mapping that indexes each column's values from 0 by code point."""
    ranked = rank_rows(
        checkpoint(unpivot_filled_categories(df, columns).distinct()),
        ["feature"],
        [F.col("value")],
    )
    return ranked.selectExpr("feature", "value", "int(rows_through - 1) AS code")


def category_class_counts(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Compute ``n_good`` and ``n_bad`` for each categorical ``feature`` and ``value`` over the labelled rows."""
    long_df = unpivot_filled_categories(
        roles.labelled(df), roles.categorical, [f"{roles.label} AS label"]
    )
    return long_df.groupBy("feature", "value").agg(*to_column_exprs(*CLASS_COUNTS))


def with_class_shares(counts: DataFrame) -> DataFrame:
    """Add each bin's ``good_share`` and ``bad_share`` of its feature's ``n_good`` and ``n_bad``; neither is ever 0."""
    return with_feature_totals(
        counts, "sum(n_good) AS all_good", "sum(n_bad) AS all_bad"
    ).selectExpr(
        "*",
        f"{share_or_default('n_good', 'all_good', WOE_EPSILON)} AS good_share",
        f"{share_or_default('n_bad', 'all_bad', WOE_EPSILON)} AS bad_share",
    )


def fit_woe_encoding(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Return a (``feature``, ``value``, ``code``) mapping from each category to ln(bad share / good share)."""
    shares = with_class_shares(category_class_counts(df, roles))
    return shares.selectExpr("feature", "value", "ln(bad_share / good_share) AS code")


def apply_encoding(
    df: DataFrame,
    mapping_df: DataFrame,
    columns: Iterable[str],
    suffix: str,
    unseen: float | None = None,
) -> DataFrame:
    """Add each column's encoded value as ``<column><suffix>``. Values missing from the mapping get ``unseen``."""
    lookup = materialize(
        mapping_df.selectExpr("feature AS _feature", "value AS _value", "code AS _code")
    )
    for column in columns:
        keyed_df = df.selectExpr(
            "*",
            f"{literal(column)} AS _feature",
            f"{fill_unknown_sql(column)} AS _value",
        )
        df = join_lookup(keyed_df, lookup, ["_feature", "_value"], "left").selectExpr(
            "* EXCEPT (_feature, _value, _code)",
            f"coalesce(_code, {literal(unseen)}) AS {ident(column + suffix)}",
        )
    return df
