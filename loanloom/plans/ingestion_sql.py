"""DuckDB reference SQL for the ingestion queries."""

from loanloom.plans.common_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    CATEGORICAL,
    NUMERICAL,
    OPTIONAL_NUMERIC_COLUMNS,
    REPORTS,
    expand_template,
    json_boolean,
    json_number,
    parse_decimal,
    parse_date,
)

_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_NAMED_FIELD_TEMPLATE = "nullif(fields[list_position(header, '@')], '') AS \"@\""


def _parse_csv_records(file_prefix: str) -> str:
    return f"""(
    WITH lines AS (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_number
        FROM (SELECT file_name, string_split_regex(body, '\\r?\\n') AS lines FROM csv_files)
        WHERE file_name GLOB '{file_prefix}_*.csv'),
    split AS (
        SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields FROM lines)
    SELECT r.*, h.fields AS header FROM split r JOIN split h USING (file_name)
    WHERE h.line_number = 1 AND r.line_number > 1 AND r.line <> '')"""


INGEST_LOAN_FILES = f"""
WITH named AS (
    SELECT *, {expand_template(_NAMED_FIELD_TEMPLATE, ["loan_id", "customer_id", "origination_date", *NUMERICAL, *CATEGORICAL, "default_flag"])}
    FROM {_parse_csv_records("loans")}),
judged AS (
    SELECT *, CASE WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_shape'
                   WHEN loan_id IS NULL THEN 'no_id'
                   WHEN {expand_template(f"@ IS NOT NULL AND {parse_decimal('@')} IS NULL", NUMERICAL, " OR ")} THEN 'bad_number'
                   WHEN origination_date IS NOT NULL AND {parse_date("origination_date")} IS NULL THEN 'bad_date'
                   WHEN default_flag NOT IN ('0', '1') THEN 'bad_label' ELSE 'ok' END AS status FROM named),
typed AS (
    SELECT file_name, line_number, loan_id, customer_id, {parse_date("origination_date")} AS origination_date,
           {expand_template(f"{parse_decimal('@')} AS @", NUMERICAL)}, {expand_template("@", CATEGORICAL)},
           try_cast(default_flag AS INTEGER) AS default_flag
    FROM judged WHERE status = 'ok')
SELECT * FROM (SELECT file_name, line_number, status FROM judged) LEFT JOIN typed USING (file_name, line_number)
"""

_PREDICTION_LOG_COLUMNS = (
    "timestamp loan_id customer_id model_name branch_code default_probability".split()
)

LOAD_PREDICTION_FILES = rf"""
WITH named AS (
    SELECT *, {expand_template(_NAMED_FIELD_TEMPLATE, _PREDICTION_LOG_COLUMNS)}
    FROM {_parse_csv_records("predictions")}
    QUALIFY bool_and(coalesce(len(fields) <= len(header), false)) OVER (PARTITION BY file_name))
SELECT file_name, line_number,
       CASE WHEN regexp_full_match("timestamp", '\d\d\d\d-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?')
            THEN try_cast("timestamp" AS TIMESTAMP) END AS scored_at,
       loan_id, customer_id, model_name, branch_code, {parse_decimal("default_probability")} AS default_probability
FROM named
"""

_METRICS = "auc precision recall f1".split()
_STATISTICS = "mean std min max median p10 p90 very_low_risk low_risk moderate_risk high_risk very_high_risk".split()

LOAD_DRIFT_REPORTS = f"""
SELECT report_id, portfolio_id, report_time, ({json_number("report", "n_current")})::BIGINT AS n_current,
       psi AS prediction_psi,
       {expand_template(f"{json_boolean('report', '@')} AS @", ["prediction_drift_detected", "any_feature_drift_detected"])},
       {expand_template(f"{json_number('report', 'performance_metrics.@')} AS performance_@", _METRICS)},
       {expand_template(f"{json_number('report', 'current_prediction_stats.@')} AS pred_@", _STATISTICS)}
FROM {REPORTS}
"""

REQUEST_ERRORS = f"""
bodies AS (
    SELECT request_id, json_extract(document, '$[*]') AS items,
           coalesce(json_type(document) = 'ARRAY' AND len([i FOR i IN items IF json_type(i) <> 'OBJECT']) = 0, false)
               AS well_formed
    FROM (SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS document FROM batch_requests)),
items AS (
    SELECT request_id, (generate_subscripts(items, 1) - 1)::INTEGER AS item_index, len(items)::INTEGER AS batch_count,
           unnest(items) AS item FROM bodies WHERE well_formed),
members AS (
    SELECT request_id, item_index, field_name, coalesce(json_type(item, '$.' || field_name), 'NULL') AS kind,
           json_extract_string(item, '$.' || field_name) AS text,
           CASE WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN try_cast(text AS DOUBLE)
                WHEN kind = 'VARCHAR' THEN {parse_decimal("text")} END AS number
    FROM items, unnest({list(APPLICATION_STRING_COLUMNS + APPLICATION_NUMERIC_COLUMNS + OPTIONAL_NUMERIC_COLUMNS)}) AS fields(field_name)),
faults AS (
    SELECT request_id, item_index, field_name,
           CASE WHEN kind = 'NULL' THEN CASE WHEN field_name NOT IN {OPTIONAL_NUMERIC_COLUMNS} THEN 'missing' END
                WHEN field_name IN {APPLICATION_STRING_COLUMNS} THEN CASE WHEN kind <> 'VARCHAR' THEN 'wrong_type' END
                WHEN number IS NULL THEN 'wrong_type'
                WHEN field_name IN {("term", "credit_score", *OPTIONAL_NUMERIC_COLUMNS)} AND number <> floor(number)
                    THEN 'wrong_type' END AS problem
    FROM members WHERE problem IS NOT NULL
    UNION ALL SELECT request_id, -1, 'body', 'malformed' FROM bodies WHERE NOT well_formed)
"""

VALIDATE_BATCH_REQUESTS = f"WITH {REQUEST_ERRORS} SELECT * FROM faults"
