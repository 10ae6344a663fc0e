"""DuckDB SQL fragments shared by the reference queries. They favour readability over performance."""

from __future__ import annotations

from collections.abc import Iterable

NUMERICAL = (
    "income",
    "debt_to_income_ratio",
    "loan_amount",
    "interest_rate",
    "credit_score",
)
CATEGORICAL = ("employment_status", "housing_status", "product_type", "purpose")
LOAN_NUMERIC_COLUMNS = (
    *NUMERICAL,
    "num_payments",
    "avg_payment_ratio",
    "max_days_late",
    "pct_late_payments",
    "scheduled_payment_amount",
    "utilization_ratio",
)

APPLICATION_STRING_COLUMNS = (
    "customer_id",
    "employment_status",
    "housing_status",
    "purpose",
)
APPLICATION_NUMERIC_COLUMNS = (
    "loan_amount",
    "interest_rate",
    "income",
    "debt_to_income_ratio",
    "term",
    "credit_score",
)
OPTIONAL_NUMERIC_COLUMNS = (
    "num_inquiries_12m",
    "num_delinquencies_24m",
    "oldest_credit_line_age",
    "total_credit_lines",
)

LABEL = "CASE WHEN default_flag IN (0, 1) THEN default_flag END"
RISK_SCORE = "round_even(300 + (1 - p) * 550, 0)::INTEGER"
DECISION = """
    CASE WHEN p < 0.05 THEN 'Very Low Risk' WHEN p < 0.1 THEN 'Low Risk' WHEN p < 0.2 THEN 'Moderate Risk'
         WHEN p < 0.3 THEN 'High Risk' ELSE 'Very High Risk' END AS risk_tier,
    CASE WHEN p < 0.1 THEN 'Approve' WHEN p < 0.2 THEN 'Conditionally Approve'
         WHEN p < 0.3 THEN 'Review' ELSE 'Decline' END AS approval_recommendation"""

# isfinite is required: DuckDB optimizes away range checks using Parquet min/max statistics, which exclude NaN.
_IS_PROBABILITY = (
    "isfinite(default_probability) AND default_probability BETWEEN 0 AND 1"
)

LOGGED_SCORES = f"""(
    SELECT DISTINCT prediction_id, model_name, loan_id, default_probability AS p,
           make_timestamp(epoch_us(scored_at))::DATE AS score_date
    FROM prediction_log WHERE {_IS_PROBABILITY})"""
EXPECTED_SCORES = f"""(
    SELECT model_name, loan_id, default_flag, default_probability AS p
    FROM validation_scores WHERE {_IS_PROBABILITY})"""


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def finite_or_null(expr: str) -> str:
    """Return SQL that casts a finite value to DOUBLE and yields null otherwise."""
    return f"CASE WHEN isfinite({expr}) THEN {expr}::DOUBLE END"


def parse_date(expr: str) -> str:
    """Return SQL that strictly parses a yyyy-MM-dd date, yielding null if it is invalid."""
    format_check = (
        rf"regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a plain decimal string as DOUBLE, yielding null if it is invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '-?\d+(\.\d+)?') THEN try_cast({expr} AS DOUBLE) END"


def unpivot_numeric(relation: str, columns: Iterable[str] = NUMERICAL) -> str:
    """Return SQL that unpivots numeric columns into ``feature`` and ``x``; non-finite values become null."""
    return (
        "("
        + expand_template(
            f"SELECT *, '@' AS feature, {finite_or_null('@')} AS x FROM {relation}",
            columns,
            " UNION ALL ",
        )
        + ")"
    )


def unpivot_categorical(relation: str, columns: Iterable[str] = CATEGORICAL) -> str:
    """Return SQL that unpivots categorical columns into ``feature`` and ``category``."""
    return (
        "("
        + expand_template(
            f"SELECT *, '@' AS feature, @ AS category FROM {relation}",
            columns,
            " UNION ALL ",
        )
        + ")"
    )


def quantile(values: str, numerator: int | str, denominator: int | str) -> str:
    """Return SQL for the interpolated quantile of a sorted list, using integer arithmetic for the index."""
    scaled_index = f"((len({values}) - 1) * {numerator})"
    lower = f"{values}[{scaled_index} // {denominator} + 1]"
    upper = f"{values}[{scaled_index} // {denominator} + 2]"
    return f"({lower} + ({scaled_index} % {denominator}) / {denominator} * (coalesce({upper}, {lower}) - {lower}))"


def sorted_values(expr: str) -> str:
    """Return a SQL aggregate that collects non-null values into a sorted list."""
    return f"list({expr} ORDER BY {expr}) FILTER ({expr} IS NOT NULL)"


def model_terms(relation: str, model_name: str) -> str:
    """Return SQL joining each row to a stored model's terms, with ``feature`` and log-odds contribution ``part``."""
    numeric_columns, string_columns = (
        (LOAN_NUMERIC_COLUMNS, CATEGORICAL)
        if model_name == "portfolio"
        else (
            APPLICATION_NUMERIC_COLUMNS + OPTIONAL_NUMERIC_COLUMNS,
            APPLICATION_STRING_COLUMNS,
        )
    )
    feature_value = f"""CASE t.feature WHEN 'intercept' THEN 1 {expand_template(f"WHEN '@' THEN {finite_or_null('@')}", numeric_columns, " ")}
            {expand_template("WHEN '@' THEN (@ = t.category)::INTEGER", string_columns, " ")} ELSE 0 END"""
    return f"""(SELECT r.*, t.term_id, t.feature, coalesce(t.weight * ({feature_value} - t.center), 0) AS part
                FROM {relation} r JOIN model_terms t ON t.model_name = '{model_name}')"""


def score_rows(
    relation: str,
    model_name: str,
    select_list: str = "* EXCLUDE (term_id, feature, part)",
) -> str:
    """Return SQL for the distinct rows with a stored model's predicted probability ``p``."""
    return f"(SELECT {select_list}, 1 / (1 + exp(-fsum(part))) AS p FROM {model_terms(relation, model_name)} GROUP BY ALL)"


VALID_APPLICATIONS = f"""(
    SELECT DISTINCT * REPLACE ({expand_template("coalesce(@, 0) AS @", OPTIONAL_NUMERIC_COLUMNS)}) FROM applications
    WHERE {expand_template("@ IS NOT NULL", APPLICATION_STRING_COLUMNS, " AND ")}
    AND {expand_template("isfinite(@)", APPLICATION_NUMERIC_COLUMNS, " AND ")})"""


def classification_metrics(scores: str, keys: str) -> str:
    """Return SQL for per-group confusion counts (threshold 0.5) and metrics from ``p`` and a 0/1 ``default_flag``."""
    return f"""(
    SELECT {keys}, count(*) AS n_loans,
           count(*) FILTER (p >= 0.5 AND y = 1) AS tp, count(*) FILTER (p >= 0.5 AND y = 0) AS fp,
           count(*) FILTER (p < 0.5 AND y = 0) AS tn, count(*) FILTER (p < 0.5 AND y = 1) AS fn,
           (tp + tn) / n_loans AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
           (sum(mean_rank * y) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
           CASE WHEN fp + tn > 0 THEN avg(precision_here) FILTER (y = 1) END AS avg_precision
    FROM (SELECT *, default_flag AS y,
                 rank() OVER (PARTITION BY {keys} ORDER BY p) + (count(*) OVER (PARTITION BY {keys}, p) - 1) / 2
                     AS mean_rank,
                 avg(default_flag) OVER (PARTITION BY {keys} ORDER BY p DESC) AS precision_here
          FROM {scores})
    GROUP BY {keys})"""


def histogram(relation: str, keys: str, n_bins: int) -> str:
    """Return SQL that counts non-null ``x`` values in left-closed, equal-width bins over each group's range."""
    return f"""(
    WITH ranges AS (
        SELECT {keys}, count(*) AS size, min(x) - (min(x) = max(x))::INTEGER / 2 AS low,
               max(x) + (min(x) = max(x))::INTEGER / 2 AS high, list(x) AS xs FROM {relation} GROUP BY ALL)
    SELECT {keys}, size, i::INTEGER AS bin_number, low + ((i - 1) * (high - low)) / {n_bins} AS lower_bound,
           CASE WHEN i = {n_bins} THEN high ELSE low + (i * (high - low)) / {n_bins} END AS upper_bound,
           len([x FOR x IN xs IF x >= lower_bound AND (x < upper_bound OR i = {n_bins})]) AS n_loans
    FROM ranges, generate_series(1, {n_bins}) AS bins(i))"""


def stability_bins(expected: str, actual: str, keys: str) -> str:
    """Return SQL for bins and PSI per ``keys`` group of actual scores, using each model's expected-score deciles."""
    in_bin = "p >= lower_bound AND (p < upper_bound OR (is_last AND p = upper_bound))"
    return f"""(
    WITH expected AS (SELECT model_name, {sorted_values("p")} AS ps FROM {expected} GROUP BY ALL),
    edges AS (SELECT *, list_sort(list_distinct([{quantile("ps", "i", 10)} FOR i IN range(11)])) AS edges
    FROM expected),
    bins AS (
        SELECT model_name, i::INTEGER AS bin_number, edges[i] AS lower_bound, edges[i + 1] AS upper_bound,
               i + 1 = len(edges) AS is_last, len([p FOR p IN ps IF {in_bin}]) AS n_expected
        FROM edges, generate_series(1, 10) AS bins(i) WHERE i < len(edges)),
    counts AS (
        SELECT {keys}, bin_number, lower_bound, upper_bound, n_expected, count(*) FILTER ({in_bin}) AS n_actual
        FROM {actual} JOIN bins USING (model_name) GROUP BY ALL),
    shares AS (
        SELECT *, (sum(n_actual) OVER whole)::BIGINT AS n_binned,
               CASE WHEN n_expected = 0 THEN 0.0001 ELSE n_expected / sum(n_expected) OVER whole END AS e,
               CASE WHEN n_actual = 0 THEN 0.0001 ELSE n_actual / n_binned END AS a, (a - e) * ln(a / e) AS contribution
        FROM counts WINDOW whole AS (PARTITION BY {keys}))
    SELECT *, sum(contribution) OVER (PARTITION BY {keys}) AS psi FROM shares WHERE n_binned > 0)"""


def chi_square_tail(statistic: str, dof: str) -> str:
    """Return SQL for the chi-square upper-tail probability, rounded to six decimals."""
    term = f"exp(({dof} / 2 + j) * ln({statistic} / 2) - {statistic} / 2 - lgamma({dof} / 2 + j + 1))"
    cdf = f"list_sum([{term} FOR j IN range(ceil({statistic})::BIGINT + 200)])"
    return f"CASE WHEN {statistic} = 0 THEN 1 ELSE round(abs(1 - {cdf}), 6) END"


def json_number(document: str, path: str) -> str:
    """Return SQL that extracts the JSON number at ``path``, or null if it is missing or has another type."""
    is_number = f"json_type({document}, '$.{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(json_extract({document}, '$.{path}') AS DOUBLE) END"


def json_boolean(document: str, path: str) -> str:
    """Return SQL that extracts the JSON boolean at ``path``, or null if it is missing or has another type."""
    return f"CASE json_extract({document}, '$.{path}')::VARCHAR WHEN 'true' THEN true WHEN 'false' THEN false END"


REPORTS = f"""(
    SELECT report_id, portfolio_id, report, try_cast(report ->> '$.timestamp' AS TIMESTAMP) AS report_time,
           {json_number("report", "prediction_psi")} AS psi, {json_number("report", "performance_metrics.auc")} AS auc,
           len([flag FOR flag IN json_extract(report, '$.feature_drift.*.drift_detected') IF flag::VARCHAR = 'true'])
               AS n_drifted
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS report FROM drift_reports)
    WHERE json_type(report) = 'OBJECT')"""
