"""Train/test splits, cross-validation folds and class balancing with exact sample sizes.

Random values are derived by hashing a row's key with a seed, so results are deterministic regardless of row order,
cluster configuration or task retries.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.execution import materialize
from loanloom.functions.sql import (
    sum_exprs,
    array_of,
    to_column_exprs,
    ident,
    quote_identifiers,
    literal,
    over,
)
from loanloom.operators.joins import join_lookup
from loanloom.operators.ordering import bucket_by_value
from loanloom.operators.reshape import repeat_rows
from loanloom.roles import ColumnRoles

log = logging.getLogger(__name__)

SEED = 42


class ClassSizes(NamedTuple):
    """Counts of non-defaults and defaults, indexable by label."""

    good: int
    bad: int

    @property
    def minority(self) -> int:
        """The label of the minority class."""
        return int(self.bad <= self.good)

    @property
    def shortfall(self) -> int:
        """The number of additional minority rows needed to balance the classes; 0 if there is only one class."""
        return abs(self.good - self.bad) if min(self) else 0

    def __str__(self) -> str:
        return f"{sum(self)} loans, default rate {self.bad / max(sum(self), 1):.2%}"


def class_sizes(df: DataFrame, roles: ColumnRoles) -> ClassSizes:
    """Count the rows in each class."""
    return ClassSizes(
        *df.selectExpr(
            *(f"count_if({roles.label} = {label})" for label in (0, 1))
        ).first()
    )


def uniform_sql(key: str, salt: str, seed: int) -> str:
    """Build SQL for a pseudo-random number in [0, 1). Different salts give independent values."""
    return (
        f"(shiftrightunsigned(xxhash64({seed}, {literal(salt)}, {key}), 11) / {2**53}D)"
    )


def _rank_by_draw(
    df: DataFrame,
    keys: Sequence[str],
    row_key: str,
    random_expr: str,
    ranks: Sequence[str] = (),
) -> DataFrame:
    bucketed = bucket_by_value(
        df.selectExpr("*", f"{random_expr} AS _draw"), keys, "_draw", ranks=ranks
    )
    rank_in_bucket = (
        f"row_number() {over([*keys, 'rows_before'], f'_draw, {ident(row_key)}')}"
    )
    return bucketed.selectExpr(
        "* EXCEPT (rows_before)", f"rows_before + {rank_in_bucket} - 1 AS position"
    )


def assign_random_positions(
    df: DataFrame, keys: Sequence[str], row_key: str, seed: int = SEED
) -> DataFrame:
    """Add each row's random zero-based ``position`` within its group, and the group size as ``rows_total``."""
    return _rank_by_draw(
        df, keys, row_key, uniform_sql(ident(row_key), "position", seed)
    ).drop("_draw")


def _assign_stratified_splits(
    df: DataFrame, roles: ColumnRoles, split_starts: Sequence[str], salt: str, seed: int
) -> DataFrame:
    """Randomly order and split each class, adding the zero-based split index as ``_part``.

    ``split_starts`` holds SQL for the start position of every split after the first. Only these boundary rows are
    looked up. All other rows compare their random value with the boundaries, which avoids a shuffle.
    """
    labelled = roles.labelled(df)
    key = ident(roles.key)
    random_expr = uniform_sql(key, salt, seed)
    ranked = _rank_by_draw(
        labelled.select(key, ident(roles.target)),
        [roles.target],
        roles.key,
        random_expr,
        split_starts,
    )
    sort_key = f"struct({random_expr} AS draw, {key} AS key)"
    boundaries_expr = array_of(
        f"max(if(position = {start}, {sort_key}, NULL))" for start in split_starts
    )
    boundaries = materialize(
        ranked.groupBy(ident(roles.target)).agg(
            *to_column_exprs(f"{boundaries_expr} AS _openers")
        )
    )
    split_index = sum_exprs(
        f"if({sort_key} >= _openers[{index}], 1, 0)"
        for index in range(len(split_starts))
    )
    return join_lookup(labelled, boundaries, [roles.target], "left").selectExpr(
        "* EXCEPT (_openers)", f"{split_index} AS _part"
    )


def stratified_split(
    df: DataFrame, roles: ColumnRoles, test_share: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a ``split_name``: 'test' for ``test_share`` of each class, otherwise 'train'."""
    if not 0 <= test_share <= 1:
        raise ValueError("test_share must lie within [0, 1]")
    sizes = class_sizes(df, roles)
    test_sizes = ClassSizes(*(round(size * test_share) for size in sizes))
    log.info(
        "Train set: %s; test set: %s",
        ClassSizes(sizes.good - test_sizes.good, sizes.bad - test_sizes.bad),
        test_sizes,
    )
    splits = _assign_stratified_splits(
        df,
        roles,
        [f"if({roles.label} = 0, {test_sizes.good}L, {test_sizes.bad}L)"],
        "split",
        seed,
    )
    return splits.selectExpr(
        "* EXCEPT (_part)", "if(_part = 0, 'test', 'train') AS split_name"
    )


def stratified_folds(
    df: DataFrame, roles: ColumnRoles, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a one-based ``fold_number``. Within a class, fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError("there must be at least two folds")
    splits = _assign_stratified_splits(
        df,
        roles,
        [f"rows_total * {fold} DIV {folds}" for fold in range(1, folds)],
        "fold",
        seed,
    )
    return splits.selectExpr("* EXCEPT (_part)", "_part + 1 AS fold_number")


def undersample(df: DataFrame, roles: ColumnRoles, seed: int = SEED) -> DataFrame:
    """Return all minority rows and a random sample of exactly as many majority rows."""
    sizes = class_sizes(df, roles)
    log.info(
        "Undersampling from %s to %s",
        sizes,
        ClassSizes(min(sizes), min(sizes)) if sizes.shortfall else sizes,
    )
    if not sizes.shortfall:
        return roles.labelled(df)
    return (
        _assign_stratified_splits(df, roles, [f"{min(sizes)}L"], "undersample", seed)
        .filter("_part = 0")
        .drop("_part")
    )


def sample_positions(
    df: DataFrame, n_samples: int, population_size: int, seed: int
) -> DataFrame:
    """Sample ``n_samples`` values of ``position`` from [0, population_size) with replacement, indexed by ``draw``."""
    return df.sparkSession.range(n_samples).selectExpr(
        "id AS draw", f"pmod(xxhash64({seed}, id), {population_size}L) AS position"
    )


def oversample(df: DataFrame, roles: ColumnRoles, seed: int = SEED) -> DataFrame:
    """Balance the labelled rows by adding numbered copies of random minority rows. Originals have ``copy_number`` 0."""
    sizes = class_sizes(df, roles)
    log.info(
        "Oversampling from %s to %s",
        sizes,
        ClassSizes(max(sizes), max(sizes)) if sizes.shortfall else sizes,
    )
    originals = roles.labelled(df).selectExpr("*", "0 AS copy_number")
    if not sizes.shortfall:
        return originals
    minority = assign_random_positions(
        df.filter(f"{ident(roles.target)} = {sizes.minority}"),
        [roles.target],
        roles.key,
        seed,
    )
    copy_counts = (
        sample_positions(df, sizes.shortfall, min(sizes), seed)
        .groupBy("position")
        .agg(*to_column_exprs("count(*) AS _times"))
    )
    copies = repeat_rows(minority.join(copy_counts, "position"), "_times")
    return originals.union(
        copies.selectExpr(*quote_identifiers(df.columns), "int(copy_number)")
    )
