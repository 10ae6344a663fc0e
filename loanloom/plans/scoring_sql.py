"""DuckDB reference SQL for the scoring queries."""

from loanloom.plans.common_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_STRING_COLUMNS,
    DECISION,
    LABEL,
    LOAN_NUMERIC_COLUMNS,
    NUMERICAL,
    OPTIONAL_NUMERIC_COLUMNS,
    RISK_SCORE,
    VALID_APPLICATIONS,
    expand_template,
    finite_or_null,
    unpivot_categorical,
    unpivot_numeric,
    model_terms,
    score_rows,
)
from loanloom.plans.ingestion_sql import REQUEST_ERRORS

SCORE_PORTFOLIO = f"""
SELECT loan_id, customer_id, p AS default_probability, (p >= 0.5)::INTEGER AS default_prediction,
       {RISK_SCORE} AS risk_score,
       CASE WHEN p > 0.3 THEN 'Very High' WHEN p > 0.2 THEN 'High' WHEN p > 0.1 THEN 'Moderate'
            WHEN p > 0.05 THEN 'Low' WHEN p > 0 THEN 'Very Low' END AS risk_tier
FROM {score_rows("loans", "portfolio")}
"""

PORTFOLIO_TIER_SUMMARY = f"""
SELECT dataset, {DECISION}, count(*) AS n_loans, coalesce(sum({finite_or_null("loan_amount")}), 0) AS total_amount,
       avg(p) AS avg_probability, avg({RISK_SCORE}) AS avg_risk_score, avg({LABEL}) AS default_rate
FROM {score_rows("loans", "portfolio")} GROUP BY ALL
"""

APPLY_SCORECARD = f"""
WITH cells AS (
    SELECT loan_id, feature, x, NULL AS text FROM {unpivot_numeric("loans", LOAN_NUMERIC_COLUMNS)}
    UNION ALL SELECT loan_id, feature, NULL, category FROM {unpivot_categorical("loans")}),
tested AS (
    SELECT loan_id, feature, kind, points, coalesce(CASE kind
        WHEN 'base' THEN true
        WHEN 'range' THEN x >= coalesce(lower_bound, x) AND (upper_bound IS NULL OR x < upper_bound)
        WHEN 'category' THEN text = category
        WHEN 'missing' THEN cells.loan_id IS NOT NULL AND x IS NULL AND text IS NULL END, false) AS hit
    FROM (SELECT loan_id, card.* FROM loans, scorecard_points card) LEFT JOIN cells USING (loan_id, feature))
SELECT loan_id, sum(if(hit, points, 0))::BIGINT AS score,
       (count(DISTINCT feature) FILTER (kind <> 'base')
        - count(DISTINCT feature) FILTER (kind <> 'base' AND hit))::INTEGER AS n_unmatched
FROM tested GROUP BY ALL
"""

DECIDE_BATCH_REQUESTS = f"""
WITH {REQUEST_ERRORS},
accepted AS (
    SELECT request_id, item_index, batch_count, {expand_template("item ->> '@' AS @", APPLICATION_STRING_COLUMNS)},
           {expand_template("coalesce(try_cast(item ->> '@' AS DOUBLE), 0) AS @", APPLICATION_NUMERIC_COLUMNS + OPTIONAL_NUMERIC_COLUMNS)}
    FROM items ANTI JOIN faults USING (request_id))
SELECT request_id, item_index, batch_count, customer_id, round(p, 4) AS default_probability,
       {RISK_SCORE} AS risk_score, {DECISION}
FROM {score_rows("accepted", "application")}
"""

EXPLAIN_APPLICATIONS = f"""
WITH parts AS (
    SELECT application_id, customer_id, feature, sum(part) AS contribution,
           1 / (1 + exp(-sum(sum(part)) OVER (PARTITION BY application_id))) AS p
    FROM {model_terms(VALID_APPLICATIONS, "application")} GROUP BY application_id, customer_id, feature)
SELECT application_id,
       (row_number() OVER (PARTITION BY application_id ORDER BY abs(contribution) DESC,
           feature))::INTEGER AS factor_rank,
       customer_id, feature, contribution, abs(contribution) AS importance, round(p, 4) AS default_probability,
       {RISK_SCORE} AS risk_score
FROM parts WHERE feature <> 'intercept' QUALIFY factor_rank <= 5
"""

GLOBAL_ATTRIBUTION = f"""
WITH parts AS (SELECT loan_id, feature, sum(part) AS part FROM {model_terms("loans", "portfolio")} GROUP BY ALL),
sizes AS (SELECT feature, avg(abs(part)) AS importance FROM parts WHERE feature <> 'intercept' GROUP BY ALL)
SELECT feature, (row_number() OVER (ORDER BY importance DESC, feature))::INTEGER AS feature_rank, importance
FROM sizes QUALIFY feature_rank <= 20
"""

WHAT_IF_SCENARIOS = f"""
WITH changed AS (
    SELECT * REPLACE (0.12::DOUBLE AS interest_rate), 'rate_rise' AS scenario FROM loans
    UNION ALL SELECT * REPLACE (0.15::DOUBLE AS debt_to_income_ratio), 'debt_relief' FROM loans
    UNION ALL SELECT * REPLACE ('Unemployed' AS employment_status, 20000::DOUBLE AS income), 'job_loss' FROM loans)
SELECT loan_id, scenario, a.p AS original_probability, b.p AS new_probability, b.p - a.p AS impact,
       if(a.p = 0, 'inf'::DOUBLE, 100 * impact / a.p) AS percentage_change
FROM {score_rows("loans", "portfolio")} a JOIN {score_rows("changed", "portfolio")} b USING (loan_id)
"""

_GRIDS = f"""
test AS (SELECT * FROM loans WHERE dataset = 'test'),
spans AS (
    SELECT feature, list_sort(list(DISTINCT x)) AS seen, quantile_cont(x, 0.05) AS low, quantile_cont(x, 0.95) AS high
    FROM {unpivot_numeric("test")} WHERE x IS NOT NULL GROUP BY ALL),
grids AS (
    SELECT feature AS varied, generate_subscripts(points, 1)::INTEGER AS grid_number, unnest(points) AS grid_value
    FROM (SELECT feature, if(len(seen) < 100, seen, [low + i * (high - low) / 99 FOR i IN range(100)]) AS points
          FROM spans))
"""

PARTIAL_DEPENDENCE_CURVES = f"""
WITH {_GRIDS},
changed AS (SELECT * REPLACE ({expand_template("if(varied = '@', grid_value, @) AS @", NUMERICAL)}) FROM test, grids)
SELECT varied AS feature, grid_number, grid_value, avg(p) AS avg_probability
FROM {score_rows("changed", "portfolio", "loan_id, varied, grid_number, grid_value")} GROUP BY ALL
"""

PARTIAL_DEPENDENCE_SURFACE = f"""
WITH {_GRIDS},
rests AS (
    SELECT loan_id, sum(if(feature IN ('credit_score', 'debt_to_income_ratio'), 0, part)) AS rest
    FROM {model_terms("test", "portfolio")} GROUP BY ALL),
shifts AS (
    SELECT varied, grid_number, grid_value, coalesce(sum(weight * (grid_value - center)), 0) AS shift
    FROM grids LEFT JOIN model_terms ON model_name = 'portfolio' AND feature = varied GROUP BY ALL)
SELECT a.grid_number AS score_number, b.grid_number AS ratio_number, a.grid_value AS credit_score,
       b.grid_value AS debt_to_income_ratio, avg(1 / (1 + exp(-(rest + a.shift + b.shift)))) AS avg_probability
FROM shifts a, shifts b, rests WHERE a.varied = 'credit_score' AND b.varied = 'debt_to_income_ratio' GROUP BY ALL
"""
