"""Build a model's ordered feature list and its training examples."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from loanloom.execution import checkpoint
from loanloom.functions.sql import array_of, ident, quote_identifiers, literal
from loanloom.functions.values import as_number
from loanloom.models.base import SLOT_COUNTS
from loanloom.operators.cleaning import fit_fill_values
from loanloom.operators.features import date_part_columns
from loanloom.operators.sampling import assign_random_positions
from loanloom.roles import ColumnRoles, filter_existing_columns

log = logging.getLogger(__name__)

# The partition count grows with the data up to TARGET_PARALLELISM, then only to stay within MOST_ROWS_PER_TASK.
FEWEST_ROWS_PER_TASK = 4_000
MOST_ROWS_PER_TASK = 500_000
TARGET_PARALLELISM = 64

# Maps feature names, in model order, to their fill values for missing data.
FeatureList = Mapping[str, float]


def get_feature_columns(df: DataFrame, roles: ColumnRoles) -> list[str]:
    """Return the numeric and boolean columns other than the key, target, date parts and excluded columns."""
    excluded = {
        roles.key,
        roles.target,
        *roles.excluded,
        *date_part_columns(roles.date),
    }
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, (NumericType, BooleanType)) and f.name not in excluded
    ]


def fit_feature_list(train: DataFrame, columns: Sequence[str]) -> FeatureList:
    """Map each column to its training mean, rounded to nine significant digits to remove summation-order noise."""
    return {
        column: float(f"{mean or 0:.9g}")
        for column, mean in fit_fill_values(train, columns, "mean").items()
    }


def feature_array_sql(df: DataFrame, feature_list: FeatureList) -> str:
    """Return SQL for the ``features`` array. Features absent from ``df`` are imputed like missing values."""
    exprs = {
        name: as_number(df.schema[name])
        for name in filter_existing_columns(df, feature_list)
    }
    return array_of(
        f"coalesce({exprs.get(name, 'NULL')}, {literal(fill)})"
        for name, fill in feature_list.items()
    )


def align_columns(
    df: DataFrame, features: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select ``passthrough`` followed by ``features``, filling absent features with 0. Log any schema differences."""
    missing = [name for name in features if name not in df.columns]
    dropped = [name for name in df.columns if name not in {*features, *passthrough}]
    if missing:
        log.warning(
            "Adding %d features that the input lacks, as 0: %s",
            len(missing),
            ", ".join(missing),
        )
    if dropped:
        log.info(
            "Dropping %d columns that the model does not read: %s",
            len(dropped),
            ", ".join(dropped),
        )
    feature_exprs = [
        f"0D AS {ident(name)}" if name in missing else ident(name) for name in features
    ]
    return df.selectExpr(
        *quote_identifiers(name for name in passthrough if name not in features),
        *feature_exprs,
    )


def build_training_examples(
    df: DataFrame,
    roles: ColumnRoles,
    feature_list: FeatureList,
    n_rows: int,
    n_folds: int,
    seed: int,
    slot_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build checkpointed training examples from the ``n_rows`` labelled rows.

    Each example has ``label``, ``features``, a hashed ``row_key``, a random ``position`` among the ``rows_total``
    rows of its class, and a zero-based stratified ``fold``. Partitioning and row order depend only on the keys, not
    on the cluster, so learners that sample by partition and row order are reproducible. ``slot_counts`` maps each
    sparse feature, which holds the index of a rare category's dummy, to its number of slots.
    """
    if not n_rows:
        raise ValueError("there are no labelled loans to learn from")
    n_partitions = max(
        min(TARGET_PARALLELISM, math.ceil(n_rows / FEWEST_ROWS_PER_TASK)),
        math.ceil(n_rows / MOST_ROWS_PER_TASK),
    )
    features_sql = feature_array_sql(df, feature_list)
    labelled_df = roles.labelled(df).selectExpr(
        f"{ident(roles.key)} AS key",
        f"{roles.label} AS label",
        f"{features_sql} AS features",
    )
    examples = assign_random_positions(labelled_df, ["label"], "key", seed).selectExpr(
        "xxhash64(key) AS row_key",
        f"int(position % {n_folds}) AS fold",
        "* EXCEPT (key)",
    )
    annotated_df = examples.withMetadata(
        "features",
        {SLOT_COUNTS: [(slot_counts or {}).get(name, 0) for name in feature_list]},
    )
    return checkpoint(
        annotated_df.repartition(n_partitions, "row_key").sortWithinPartitions(
            "row_key"
        )
    )
