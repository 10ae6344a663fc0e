"""Parse raw CSV files into typed records, from either a directory or a DataFrame of ``file_name`` and ``body``.

Supports per-file headers and source line numbers, neither of which Spark's CSV reader offers.
Each file body is split into lines within its partition to avoid a shuffle.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import checkpoint, materialize, ensure_parallelism
from loanloom.functions.sql import (
    array_of,
    case_when,
    computed_once,
    to_column_exprs,
    literal,
    over,
)
from loanloom.functions.values import plain_decimal, strict_date, utc_timestamp
from loanloom.operators.joins import join_lookup
from loanloom.sources.schemas import LOAN_FEATURES

LOAN_FILE_COLUMNS = {
    "loan_id": "string",
    "customer_id": "string",
    "origination_date": "date",
    **LOAN_FEATURES,
    "default_flag": "label",
}

PREDICTION_FILE_COLUMNS = {
    "timestamp": "timestamp",
    "loan_id": "string",
    "customer_id": "string",
    "model_name": "string",
    "branch_code": "string",
    "default_probability": "double",
}

_TYPE_PARSERS = {
    "string": str,
    "double": plain_decimal,
    "date": strict_date,
    "timestamp": utc_timestamp,
    "label": lambda text: f"CASE {text} WHEN '0' THEN 0 WHEN '1' THEN 1 END",
}

# A field is quoted only if it starts with a quote. Possessive quantifiers keep matching linear in the line length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_QUOTED_FIELD_PATTERN = rf'^"({_QUOTED_CONTENT_PATTERN})"([^,]*+)'


def split_fields(line: str) -> str:
    """Build a SQL expression that splits a CSV line into fields, or yields null if a quote is unclosed."""
    quoted_content, suffix = (
        f"regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', {group})"
        for group in (1, 2)
    )
    unquoted = f"""if(startswith(field, '"'), replace({quoted_content}, '""', '"') || {suffix}, field)"""
    fields = f"transform(regexp_extract_all({line} || ',', r'({_FIELD_PATTERN}),'), field -> {unquoted})"
    return case_when(
        [
            (f"""NOT contains({line}, '"')""", f"split({line}, ',')"),
            (rf"{line} RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'", fields),
        ]
    )


def _extract_lines_and_header(files: DataFrame, prefix: str) -> DataFrame:
    matching_files = files.filter(
        f"startswith(file_name, {literal(prefix)}) AND endswith(file_name, '.csv')"
    )
    lines = computed_once(
        ensure_parallelism(matching_files),
        "lines",
        r"split(nullif(body, ''), r'\r?\n')",
    )
    return computed_once(lines, "header", split_fields("lines[0]"))


def _header_layout_exprs(columns: Collection[str]) -> tuple[str, str]:
    """Build SQL expressions for the ``header`` field count (``width``) and column indices (``positions``)."""
    positions = array_of(
        f"int(array_position(header, {literal(column)})) - 1" for column in columns
    )
    return "size(header) AS width", f"{positions} AS positions"


def _explode_lines(files: DataFrame, columns: Collection[str]) -> DataFrame:
    files_with_layout = files.selectExpr(
        "file_name", "lines", *_header_layout_exprs(columns)
    )
    return files_with_layout.selectExpr(
        "* EXCEPT (lines)", "posexplode(lines) AS (line_index, line)"
    )


def _read_folder_lines(
    spark: SparkSession, input_dir: str, pattern: str, columns: Collection[str]
) -> DataFrame:
    """Return indexed lines like ``_explode_lines``, reading block by block to support files of any size."""
    block_keys = ["file_name", "file_block_start"]
    raw_lines = spark.read.text(input_dir, lineSep="\n", pathGlobFilter=pattern).select(
        "_metadata.*", "value"
    )
    lines = checkpoint(
        raw_lines.selectExpr(
            *block_keys,
            "monotonically_increasing_id() AS id",
            r"regexp_replace(value, r'\r\z', '') AS line",
        )
    )
    block_stats = lines.groupBy(*block_keys).agg(
        *to_column_exprs("min(id) AS first_id", "count(*) AS n")
    )
    offsets = block_stats.selectExpr(
        *block_keys,
        f"sum(n) {over(['file_name'], 'file_block_start')} - n - first_id AS offset",
    )
    indexed_lines = join_lookup(lines, materialize(offsets), block_keys).selectExpr(
        "file_name", "id + offset AS line_index", "line"
    )
    headers = computed_once(
        indexed_lines.filter("line_index = 0"), "header", split_fields("line")
    )
    return join_lookup(
        indexed_lines,
        materialize(headers.selectExpr("file_name", *_header_layout_exprs(columns))),
        ["file_name"],
    )


def _parse_records(lines: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse each non-empty line after the header into string columns and an ``extra_fields`` count."""
    lines = lines.filter("line_index > 0 AND line <> ''")
    return computed_once(lines, "fields", split_fields("line")).selectExpr(
        "file_name",
        "line_index + 1 AS line_number",
        "line",
        "array_size(fields) - width AS extra_fields",
        *(
            f"nullif(get(fields, positions[{index}]), '') AS {column}"
            for index, column in enumerate(columns)
        ),
    )


def parse_loan_files(files: DataFrame) -> DataFrame:
    """Parse the ``loans_*.csv`` files and return every record with a validation ``status``.

    Valid records have status 'ok' and typed fields. Invalid records have their first error as the status and keep
    the ``raw_line`` instead of typed fields.
    """
    return _parse_loan_records(
        _explode_lines(_extract_lines_and_header(files, "loans_"), LOAN_FILE_COLUMNS)
    )


def parse_loan_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse a directory of loan files like ``parse_loan_files``. Individual files may exceed a task's memory."""
    return _parse_loan_records(
        _read_folder_lines(spark, input_dir, "loans_*.csv", LOAN_FILE_COLUMNS)
    )


def _parse_loan_records(lines: DataFrame) -> DataFrame:
    parse_exprs = {
        column: _TYPE_PARSERS[data_type](column)
        for column, data_type in LOAN_FILE_COLUMNS.items()
    }

    def build_parse_error_condition(data_type: str) -> str:
        columns = [
            column for column in parse_exprs if LOAN_FILE_COLUMNS[column] == data_type
        ]
        return " OR ".join(
            f"({column} IS NOT NULL AND {parse_exprs[column]} IS NULL)"
            for column in columns
        )

    error_cases = [
        ("NOT extra_fields <=> 0", "'bad_shape'"),
        ("loan_id IS NULL", "'no_id'"),
        (build_parse_error_condition("double"), "'bad_number'"),
        (build_parse_error_condition("date"), "'bad_date'"),
        (build_parse_error_condition("label"), "'bad_label'"),
    ]
    records = _parse_records(lines, parse_exprs).selectExpr(
        "*", f"{case_when(error_cases, literal('ok'))} AS status"
    )
    return records.selectExpr(
        "file_name",
        "line_number",
        "status",
        *(
            f"if(status = 'ok', {expr}, NULL) AS {column}"
            for column, expr in parse_exprs.items()
        ),
        "if(status = 'ok', NULL, line) AS raw_line",
    )


def parse_prediction_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the ``predictions_*.csv`` files; return the parsed records and the skipped files with a ``reason``.

    A file is skipped if it is empty or any record has an unclosed quote or too many fields. Missing trailing fields
    and unparseable timestamps or probabilities become null.
    """
    is_valid_line = (
        f"coalesce(array_size({split_fields('line')}) <= array_size(header), false)"
    )
    skip_reason = case_when(
        [
            ("lines IS NULL", "'empty'"),
            (f"NOT forall(lines, line -> {is_valid_line})", "'bad_shape'"),
        ]
    )
    validated_files = _extract_lines_and_header(files, "predictions_").selectExpr(
        "*", f"{skip_reason} AS reason"
    )
    lines = _explode_lines(
        validated_files.filter("reason IS NULL"), PREDICTION_FILE_COLUMNS
    )
    predictions = _parse_records(lines, PREDICTION_FILE_COLUMNS).selectExpr(
        "file_name",
        "line_number",
        *(
            f"{_TYPE_PARSERS[data_type](column)} AS {column}"
            for column, data_type in PREDICTION_FILE_COLUMNS.items()
        ),
    )
    skipped_files = validated_files.filter("reason IS NOT NULL").select(
        "file_name", "reason"
    )
    return predictions.withColumnRenamed("timestamp", "scored_at"), skipped_files
