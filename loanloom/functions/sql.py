"""Safe building blocks for SQL expressions: quoting, literals and small combinators."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[\w .,:/%+-]*", re.ASCII)
_MAX_CHAINED_TERMS = 32


def ident(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name as a SQL identifier."""
    return [ident(name) for name in names]


def literal(value: str | float | date | None) -> str:
    """Convert a Python value to a SQL literal.

    Floats keep full precision. Strings with special characters are hex-encoded to bypass escaping and variable
    substitution.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if isinstance(value, int):
        return f"({value})"
    raise TypeError(f"no SQL constant for {type(value).__name__}")


def array_of(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def sum_exprs(terms: Iterable[str], zero: str = "0D") -> str:
    """Sum SQL expressions. Long sums are split in half recursively to keep the expression tree shallow."""
    terms = list(terms)
    if len(terms) > _MAX_CHAINED_TERMS:
        mid = len(terms) // 2
        terms = [sum_exprs(terms[:mid]), sum_exprs(terms[mid:])]
    return f"({' + '.join(terms)})" if terms else zero


def over(partition_keys: Sequence[str], order_by: str = "") -> str:
    """Build the OVER clause for a window function."""
    partition_clause = (
        f"PARTITION BY {', '.join(quote_identifiers(partition_keys))}"
        if partition_keys
        else ""
    )
    return (
        f"OVER ({partition_clause} ORDER BY {order_by})"
        if order_by
        else f"OVER ({partition_clause})"
    )


def to_column_exprs(*sql: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods that do not accept SQL strings."""
    return [F.expr(expr) for expr in sql]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection, given a mapping of name to SQL expression."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in columns.items()})
        if columns
        else df
    )


def computed_once(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add an expensive column through a generator, so it is not re-evaluated in every filter that references it."""
    return df.selectExpr("*", f"explode(array({sql})) AS {ident(name)}")
