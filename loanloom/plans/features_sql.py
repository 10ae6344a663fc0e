"""DuckDB reference SQL for the feature queries."""

from itertools import combinations

from loanloom.plans.common_sql import (
    LABEL,
    LOAN_NUMERIC_COLUMNS,
    NUMERICAL,
    OPTIONAL_NUMERIC_COLUMNS,
    expand_template,
    finite_or_null,
    unpivot_categorical,
    unpivot_numeric,
    quantile,
    parse_date,
    sorted_values,
)

_INDICATORS = ("unemployment_rate", "fed_funds_rate", "hpi_yoy_change")

PAYMENT_FEATURES = f"""
WITH once AS (
    SELECT DISTINCT payment_id, loan_id, days_late, {finite_or_null("payment_amount")} AS paid,
           {finite_or_null("scheduled_payment_amount")} AS owed FROM payments)
SELECT loan_id, count(payment_id) AS n_payments, coalesce(avg(paid / nullif(owed, 0)), 0) AS avg_payment_ratio,
       coalesce(max(days_late), 0) AS max_days_late, count(*) FILTER (days_late > 0) / count(*) AS pct_late_payments,
       count(*) FILTER (days_late > 30) AS num_missed_payments,
       if(min(paid) < max(paid), stddev_samp(paid), 0) AS payment_volatility
FROM (SELECT loan_id FROM loans) LEFT JOIN once USING (loan_id) GROUP BY ALL
"""

BUREAU_ENRICHMENT = f"""
WITH latest AS (SELECT DISTINCT ON (customer_id) * FROM bureau_pulls ORDER BY pulled_on DESC, pull_id DESC)
SELECT loan_id, customer_id, pull_id, pulled_on,
       CASE WHEN b.credit_score IS NOT NULL THEN least(greatest(b.credit_score, 300), 850) END AS bureau_score,
       {expand_template("@", OPTIONAL_NUMERIC_COLUMNS)}
FROM loans LEFT JOIN latest b USING (customer_id)
"""

MACRO_NEAREST_JOIN = f"""
SELECT loan_id, month_end AS macro_date, gdp_growth / 12 AS macro_gdp_growth, {expand_template("@ AS macro_@", _INDICATORS)}
FROM (SELECT loan_id, {parse_date("origination_date")} AS opened FROM loans) LEFT JOIN macro_months ON opened IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY abs(month_end - opened), month_end) = 1
"""

DEFAULT_RATE_WITH_MACRO = f"""
WITH months AS (
    SELECT last_day(start) AS month_end
    FROM generate_series(DATE '2022-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) AS months(start)),
rates AS (
    SELECT last_day({parse_date("origination_date")}) AS month_end, count({LABEL}) AS n,
           100 * avg({LABEL}) AS default_pct
    FROM loans GROUP BY ALL)
SELECT month_end, gdp_growth / 12 AS monthly_gdp_growth, {expand_template("@", _INDICATORS)}, coalesce(n, 0) AS volume, default_pct
FROM months LEFT JOIN macro_months USING (month_end) LEFT JOIN rates USING (month_end)
"""

LOAN_FEATURE_TABLE = f"""
SELECT loan_id, default_flag, p.* EXCLUDE (loan_id, n_payments), bureau_score, {expand_template("@", OPTIONAL_NUMERIC_COLUMNS)},
       m.* EXCLUDE (loan_id, macro_date),
       if({finite_or_null("debt_to_income_ratio")} > 0.43, 1, 0) AS high_dti_flag,
       if({finite_or_null("credit_score")} < 620, 1, 0) AS low_credit_flag,
       if(p.max_days_late > 60, 1, 0) AS serious_delinquency_flag,
       if(p.num_missed_payments > 2, 1, 0) AS multiple_missed_payments_flag,
       if(round(p.avg_payment_ratio, 9) < 0.9, 1, 0) AS underpayment_flag,
       greatest(high_dti_flag, low_credit_flag, serious_delinquency_flag, multiple_missed_payments_flag,
                underpayment_flag) AS high_risk_flag
FROM loans JOIN ({PAYMENT_FEATURES}) p USING (loan_id) JOIN ({BUREAU_ENRICHMENT}) b USING (loan_id)
JOIN ({MACRO_NEAREST_JOIN}) m USING (loan_id)
"""

POLYNOMIAL_FEATURES = f"""
SELECT *, {", ".join(f"{a} * {b} AS {a}_x_{b}" for a, b in combinations(NUMERICAL, 2))}
FROM (SELECT loan_id, {expand_template(f"{finite_or_null('@')} AS @", NUMERICAL)} FROM loans)
"""

_CANDIDATES = f"""
train AS (SELECT * FROM loans WHERE dataset = 'train' AND default_flag IN (0, 1)),
categories AS (SELECT default_flag, feature, coalesce(category, 'Unknown') AS category FROM {unpivot_categorical("train")}),
numbers AS (SELECT feature, default_flag AS y, x FROM {unpivot_numeric("train", LOAN_NUMERIC_COLUMNS)}),
indicators AS (
    SELECT feature || '_' || level AS feature, default_flag AS y, (category = level)::DOUBLE AS x
    FROM categories JOIN (SELECT DISTINCT feature, category AS level FROM categories) USING (feature))
"""


def _select_top_twenty(score_column: str) -> str:
    rank_expr = f"row_number() OVER (ORDER BY printf('%.8e', {score_column})::DOUBLE DESC, feature)"
    return f"SELECT feature, ({rank_expr})::INTEGER AS feature_rank, {score_column} FROM scores QUALIFY feature_rank <= 20"


SELECT_FEATURES_ANOVA = f"""
WITH {_CANDIDATES},
centred AS (
    SELECT *, avg(x) OVER (PARTITION BY feature) AS mean, avg(x) OVER class AS class_mean,
           x > min(x) OVER class AS varies
    FROM (FROM numbers UNION ALL FROM indicators) WHERE x IS NOT NULL WINDOW class AS (PARTITION BY feature, y)),
scores AS (
    SELECT feature, fsum((class_mean - mean) ^ 2) * (count(*) - 2) / fsum((x - class_mean) ^ 2) AS f_statistic
    FROM centred GROUP BY ALL HAVING count(DISTINCT y) = 2 AND bool_or(varies))
{_select_top_twenty("f_statistic")}
"""

SELECT_FEATURES_MUTUAL_INFO = f"""
WITH {_CANDIDATES},
edges AS (
    SELECT feature, [{quantile("xs", "i", 10)} FOR i IN range(1, 10)] AS edges
    FROM (SELECT feature, {sorted_values("x")} AS xs FROM numbers GROUP BY ALL)),
binned AS (
    SELECT feature, y, if(x IS NULL, -1, len([edge FOR edge IN edges IF edge < x])) AS bin
    FROM numbers JOIN edges USING (feature) UNION ALL FROM indicators),
cells AS (
    SELECT feature, y, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS s
    FROM binned GROUP BY feature, y, bin),
margins AS (
    SELECT *, sum(s) OVER (PARTITION BY feature, bin) AS b, sum(s) OVER (PARTITION BY feature, y) AS c FROM cells),
scores AS (SELECT feature, sum(s * ln(s / (b * c))) AS mutual_information FROM margins GROUP BY ALL)
{_select_top_twenty("mutual_information")}
"""
