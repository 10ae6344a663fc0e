"""Column roles (key, target and features) for loan tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from loanloom.functions.sql import ident

log = logging.getLogger(__name__)


def filter_existing_columns(df: DataFrame, columns: Iterable[str]) -> tuple[str, ...]:
    """Return the requested columns that exist in ``df``, logging a warning for any that are missing."""
    columns, available_columns = tuple(columns), set(df.columns)
    missing_columns = [column for column in columns if column not in available_columns]
    if missing_columns:
        log.warning(
            "Skipping columns that the input lacks: %s", ", ".join(missing_columns)
        )
    return tuple(column for column in columns if column in available_columns)


@dataclass(frozen=True)
class ColumnRoles:
    """The unique key, binary target and feature columns of a loan table.

    ``excluded`` lists columns never used as model inputs: other identifiers and sources of target leakage.
    """

    key: str = "loan_id"
    target: str = "default_flag"
    numerical: tuple[str, ...] = (
        "income",
        "debt_to_income_ratio",
        "loan_amount",
        "interest_rate",
        "credit_score",
    )
    categorical: tuple[str, ...] = (
        "employment_status",
        "housing_status",
        "product_type",
        "purpose",
    )
    date: str = "origination_date"
    excluded: tuple[str, ...] = ("customer_id", "default_probability")

    def within(self, df: DataFrame) -> ColumnRoles:
        """Return a copy restricted to the feature columns present in ``df``."""
        return replace(
            self,
            numerical=filter_existing_columns(df, self.numerical),
            categorical=filter_existing_columns(df, self.categorical),
        )

    @property
    def label(self) -> str:
        """SQL expression for the 0/1 label; null if the target is missing or invalid."""
        return f"CASE double({ident(self.target)}) WHEN 0 THEN 0 WHEN 1 THEN 1 END"

    def labelled(self, df: DataFrame) -> DataFrame:
        """Return the rows with a valid 0/1 label."""
        return df.filter(f"{ident(self.target)} IN (0, 1)")
