"""Cleaning and strict parsing of scalar values, independent of the session time zone and ANSI mode."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql.types import DoubleType, FloatType, IntegralType, StructField

from loanloom.functions.sql import ident

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d:\d\d)"


def finite(x: str) -> str:
    """Cast a number to double, replacing NaN and infinities with null."""
    return f"if(abs(double({x})) < double('inf'), double({x}), NULL)"


def as_number(field: StructField) -> str:
    """Cast a column to a finite double or null. Integral types skip the check to keep wide projections small."""
    column = ident(field.name)
    return (
        f"double({column})"
        if isinstance(field.dataType, IntegralType)
        else finite(column)
    )


def is_missing(field: StructField) -> str:
    """Check whether a column is null or, for floating-point types, NaN or infinite."""
    column = ident(field.name)
    return f"({finite(column) if isinstance(field.dataType, (DoubleType, FloatType)) else column} IS NULL)"


def clip(x: str, low: str, high: str) -> str:
    """Clip a value to [low, high]. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        f"CASE WHEN {x} < {low} THEN {low} WHEN {x} > {high} THEN {high} ELSE {x} END"
    )


def plain_decimal(text: str) -> str:
    """Parse digits with an optional minus sign and fractional part as a double; null for any other format."""
    return rf"if({text} RLIKE r'^-?\d+(\.\d+)?\z', try_cast({text} AS double), NULL)"


def strict_date(text: str) -> str:
    """Parse a date in exactly yyyy-MM-dd format; null for invalid dates or any other format."""
    return rf"if({text} RLIKE r'^{_DATE}\z', try_cast({text} AS date), NULL)"


def utc_timestamp(text: str) -> str:
    """Parse a UTC timestamp formatted as yyyy-MM-dd, a space or T, and HH:mm:ss with optional fractional seconds."""
    return rf"if({text} RLIKE r'^{_DATE}[ T]{_TIME}\z', try_cast({text} || 'Z' AS timestamp), NULL)"


def iso_timestamp(text: str) -> str:
    """Parse like ``utc_timestamp``, but with optional seconds and an optional trailing Z or offset."""
    with_seconds = rf"regexp_replace({text}, r'^(.{{13}}:\d\d)(?!:)', '$1:00')"
    with_zone = rf"if({text} RLIKE r'{_ZONE}\z', {with_seconds}, {with_seconds} || 'Z')"
    return rf"if({with_seconds} RLIKE r'^{_DATE}[ T]{_TIME}{_ZONE}?\z', try_cast({with_zone} AS timestamp), NULL)"


def _to_utc_ntz(timestamp: str) -> str:
    return f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date({_to_utc_ntz(timestamp)})"


def utc_minute(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM-dd HH:mm in UTC."""
    return f"substring_index(string({_to_utc_ntz(timestamp)}), ':', 2)"


def as_date(field: StructField) -> str:
    """Convert a string, date or timestamp column to a date."""
    column = ident(field.name)
    exprs_by_type = {"string": strict_date(column), "timestamp": utc_date(column)}
    return exprs_by_type.get(field.dataType.typeName(), f"date({column})")


def within_days(timestamp: str, start: date, end: date) -> str:
    """Check whether a timestamp is between 00:00 UTC on ``start`` and 00:00 UTC the day after ``end``, inclusive."""
    return f"{timestamp} BETWEEN TIMESTAMP_LTZ '{start} 00:00:00Z' AND TIMESTAMP_LTZ '{end + timedelta(1)} 00:00:00Z'"
