"""Strict JSON parsing using Spark's variant type, which preserves the type of each value."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions.sql import computed_once

_END_SENTINEL = "end of document"


def parse_document(df: DataFrame, text: str, name: str) -> DataFrame:
    """Parse JSON text into a variant column called ``name``, to be read with ``cast_json_document``.

    Spark stops parsing after the first value, so a sentinel is appended to detect trailing content.
    JSON allows duplicate keys, with the last value taking precedence. Spark supports this only through a session
    config that is read at execution time, so it is enabled here and not restored.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return computed_once(
        df, name, f"""try_parse_json('[' || {text} || ',"{_END_SENTINEL}"]')"""
    )


def cast_json_document(parsed: str, data_type: str, path: str = "") -> str:
    """Cast a parsed document, or its field at a path such as ``.name``, to the given type.

    The result is null unless the text was exactly one complete JSON value matching that type.
    """
    sentinel = f"try_variant_get({parsed}, '$[1]', 'string')"
    trailing = f"try_variant_get({parsed}, '$[2]')"
    document = f"try_variant_get({parsed}, '$[0]{path}', '{data_type}')"
    return (
        f"if({sentinel} = '{_END_SENTINEL}' AND {trailing} IS NULL, {document}, NULL)"
    )


def json_absent(value: str) -> str:
    """Check whether a field is missing or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def json_text(value: str) -> str:
    """Extract a JSON string, returning null for any other type."""
    return (
        f"if(schema_of_variant({value}) = 'STRING', try_cast({value} AS string), NULL)"
    )


def json_boolean(value: str) -> str:
    """Extract a JSON boolean, returning null for any other type."""
    return f"if(schema_of_variant({value}) = 'BOOLEAN', try_cast({value} AS boolean), NULL)"


def json_number(value: str) -> str:
    """Extract a JSON number as a double, returning null for any other type."""
    return f"if(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({value} AS double))"


def json_integer(value: str) -> str:
    """Extract a JSON number with no fractional part as a bigint, returning null otherwise."""
    return f"if({json_number(value)} % 1 = 0, try_cast({value} AS bigint), NULL)"
