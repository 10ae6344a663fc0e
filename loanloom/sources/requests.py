"""Validate scoring requests against the application schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.execution import ensure_parallelism
from loanloom.functions.json_values import (
    cast_json_document,
    json_absent,
    json_number,
    json_text,
    parse_document,
)
from loanloom.functions.sql import array_of, case_when, computed_once, literal
from loanloom.functions.values import is_missing, plain_decimal
from loanloom.sources.schemas import (
    APPLICATION_FIELDS,
    BUREAU_FIELDS,
    REQUIRED_APPLICATION_FIELDS,
    to_ddl,
)

_BODY_SCHEMA = f"array<struct<{to_ddl(dict.fromkeys(APPLICATION_FIELDS, 'variant'))}>>"


def validate_applications(applications: DataFrame) -> DataFrame:
    """Add ``faulty_fields``, listing null or non-finite required fields, and fill null optional fields with 0."""
    schema = applications.schema
    invalid_fields = array_of(
        f"if({is_missing(schema[name])}, {literal(name)}, '')"
        for name in REQUIRED_APPLICATION_FIELDS
    )
    return applications.fillna(0, list(BUREAU_FIELDS)).selectExpr(
        "*", f"array_remove({invalid_fields}, '') AS faulty_fields"
    )


def _field_value_expr(field_expr: str, data_type: str) -> str:
    """Build SQL to read a JSON field as its declared string or numeric type, else null. Numbers may be quoted."""
    text_expr = json_text(field_expr)
    return (
        text_expr
        if data_type == "string"
        else f"coalesce({json_number(field_expr)}, {plain_decimal(text_expr)})"
    )


def _error_struct_expr(item_index: str, field_name: str, error_code: str) -> str:
    return f"struct({item_index} AS item_index, {literal(field_name)} AS field_name, {error_code} AS problem)"


def _field_error_expr(name: str) -> str:
    """Build SQL for a field's error code in item ``n``, or null if valid. Integer fields accept values like 36.0."""
    value = f"applications[n].{name}"
    is_valid = (
        f"rint({value}) = {value}"
        if APPLICATION_FIELDS[name] == "int"
        else f"{value} IS NOT NULL"
    )
    checks = [
        (is_valid, "NULL"),
        (f"NOT {json_absent(f'item.{name}')}", "'wrong_type'"),
    ]
    return case_when(
        checks, "'missing'" if name in REQUIRED_APPLICATION_FIELDS else "NULL"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each batch request's JSON ``body`` into typed ``applications`` and validation errors (``faults``).

    Validation is row-wise and needs no shuffle. Deduplication is left to the caller because its results are much
    smaller than the request bodies.
    """
    typed_fields = ", ".join(
        f"{_field_value_expr(f'item.{name}', data_type)} AS {name}"
        for name, data_type in APPLICATION_FIELDS.items()
    )
    checks = array_of(
        _error_struct_expr("n", name, _field_error_expr(name))
        for name in APPLICATION_FIELDS
    )
    item_errors = f"flatten(transform(items, (item, n) -> filter({checks}, fault -> fault.problem IS NOT NULL)))"
    malformed_error = array_of([_error_struct_expr("-1", "body", "'malformed'")])
    errors = f"if(items IS NULL OR exists(items, item -> item IS NULL), {malformed_error}, {item_errors})"
    return (
        ensure_parallelism(requests.select("request_id", "body"))
        .transform(parse_document, "body", "parsed")
        .transform(computed_once, "items", cast_json_document("parsed", _BODY_SCHEMA))
        .transform(
            computed_once,
            "applications",
            f"transform(items, item -> struct({typed_fields}))",
        )
        .transform(computed_once, "faults", errors)
        .drop("parsed", "items")
    )


def explode_request_errors(validated_requests: DataFrame) -> DataFrame:
    """Return one deduplicated row per request and validation error."""
    return validated_requests.selectExpr("request_id", "inline(faults)").distinct()


def extract_valid_applications(validated_requests: DataFrame) -> DataFrame:
    """Explode valid requests into one row per application, filling missing optional fields with 0."""
    return (
        validated_requests.filter("size(faults) = 0")
        .selectExpr("request_id", "applications", "size(applications) AS batch_count")
        .selectExpr(
            "request_id",
            "batch_count",
            "posexplode(applications) AS (item_index, application)",
        )
        .select("request_id", "item_index", "batch_count", "application.*")
        .fillna(0, list(BUREAU_FIELDS))
    )
