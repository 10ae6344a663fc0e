"""DuckDB reference SQL for the preparation queries."""

from loanloom.plans.common_sql import (
    CATEGORICAL,
    NUMERICAL,
    expand_template,
    finite_or_null,
    unpivot_categorical,
    unpivot_numeric,
    quantile,
    parse_date,
    sorted_values,
)

_BOUNDS = (
    f"{quantile('xs', 1, 100)} AS lower_bound, {quantile('xs', 99, 100)} AS upper_bound"
)
_FILLED_CATEGORIES = f"(SELECT * REPLACE (coalesce(category, 'Unknown') AS category) FROM {unpivot_categorical('loans')})"

PROCESS_LOAN_DATA = f"""
WITH medians AS (SELECT feature, median(x) AS median FROM {unpivot_numeric("loans")} WHERE dataset = 'train' GROUP BY ALL),
filled AS (
    SELECT loan_id, dataset, feature, coalesce(x, median) AS x
    FROM {unpivot_numeric("loans")} LEFT JOIN medians USING (feature)),
bounds AS (
    SELECT feature, {_BOUNDS}
    FROM (SELECT feature, {sorted_values("x")} AS xs FROM filled WHERE dataset = 'train' GROUP BY ALL)),
capped AS (
    SELECT loan_id, feature, least(greatest(x, lower_bound), upper_bound) AS capped,
           coalesce((capped - lower_bound) / nullif(upper_bound - lower_bound, 0), capped) AS scaled
    FROM filled LEFT JOIN bounds USING (feature)),
wide AS (
    SELECT loan_id, {expand_template("max(capped) FILTER (feature = '@') AS c_@", NUMERICAL)},
           {expand_template("max(scaled) FILTER (feature = '@') AS s_@", NUMERICAL)} FROM capped GROUP BY ALL),
levels AS (
    SELECT feature, category FROM {_FILLED_CATEGORIES} WHERE dataset = 'train' GROUP BY feature, category
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY category) > 1),
dummies AS (
    SELECT loan_id, list(feature || '_' || category ORDER BY list_position({list(CATEGORICAL)}, feature)) AS names
    FROM {_FILLED_CATEGORIES} JOIN levels USING (feature, category) GROUP BY ALL)
SELECT loan_id, dataset, default_flag, {expand_template("s_@ AS @", NUMERICAL)},
       {expand_template("@(opened)::INTEGER AS origination_date_@", ["year", "month", "quarter"])},
       (DATE '2025-06-30' - opened) / 30 AS loan_age_months,
       {finite_or_null("scheduled_payment_amount")} / if(c_income < 1, 1, c_income) AS payment_income_ratio,
       c_loan_amount / if(c_income < 1, 1, c_income) AS loan_to_income,
       c_debt_to_income_ratio * {finite_or_null("utilization_ratio")} AS dti_utilization,
       (c_credit_score - 300) / 550 * (1 - c_debt_to_income_ratio) AS credit_dti_interaction,
       if(c_debt_to_income_ratio > 0.43, 1, 0) AS high_dti_flag,
       if(c_credit_score < 620, 1, 0) AS low_credit_flag,
       if(max_days_late > 60, 1, 0) AS serious_delinquency_flag,
       if({finite_or_null("avg_payment_ratio")} < 0.9, 1, 0) AS underpayment_flag,
       greatest(high_dti_flag, low_credit_flag, serious_delinquency_flag, underpayment_flag) AS high_risk_flag,
       coalesce(names, []) AS dummies
FROM (SELECT *, {parse_date("origination_date")} AS opened FROM loans WHERE dataset IN ('train', 'test'))
JOIN wide USING (loan_id) LEFT JOIN dummies USING (loan_id)
"""

IMPUTE_MISSING_VALUES = f"""
WITH clean AS (SELECT * REPLACE ({expand_template(f"{finite_or_null('@')} AS @", NUMERICAL)}) FROM loans)
SELECT loan_id, {expand_template("coalesce(c.@, avg(c.@) OVER ()) AS @", NUMERICAL)},
       {expand_template("coalesce(c.@, 'Unknown') AS @", CATEGORICAL)},
       {expand_template("(c.@ IS NULL AND count(c.@) OVER () > 0)::INTEGER", NUMERICAL, " + ")}
           + {expand_template("(c.@ IS NULL)::INTEGER", CATEGORICAL, " + ")} AS n_filled
FROM clean c
"""

OUTLIER_COUNTS = f"""
WITH lists AS (
    SELECT dataset, feature, count(x) AS n_values, count(*) - count(x) AS n_missing,
           coalesce({sorted_values("x")}, []) AS xs FROM {unpivot_numeric("loans")} GROUP BY ALL)
SELECT * EXCLUDE (xs), len([x FOR x IN xs IF x < lower_bound]) AS n_low,
       len([x FOR x IN xs IF x > upper_bound]) AS n_high
FROM (SELECT *, {_BOUNDS} FROM lists)
"""

REMOVE_OUTLIERS = f"""
WITH bounds AS (
    SELECT feature, {_BOUNDS} FROM (SELECT feature, {sorted_values("x")} AS xs
    FROM {unpivot_numeric("loans")} GROUP BY ALL))
SELECT loan_id, {expand_template("@", NUMERICAL)} FROM {unpivot_numeric("loans")} JOIN bounds USING (feature)
WHERE x BETWEEN lower_bound AND upper_bound GROUP BY ALL HAVING count(*) = {len(NUMERICAL)}
"""

LABEL_ENCODE = f"""
SELECT loan_id, {expand_template("(max(code) FILTER (feature = '@'))::INTEGER AS @_code", CATEGORICAL)}
FROM (SELECT *, dense_rank() OVER (PARTITION BY feature ORDER BY category) - 1 AS code FROM {_FILLED_CATEGORIES})
GROUP BY ALL
"""

WOE_ENCODE = f"""
WITH counts AS (
    SELECT feature, category, sum(default_flag) AS bad, sum(1 - default_flag) AS good FROM {_FILLED_CATEGORIES}
    WHERE dataset = 'train' AND default_flag IN (0, 1) GROUP BY ALL),
weights AS (
    SELECT feature, category,
           ln(if(bad = 0, 0.001, bad / sum(bad) OVER whole) / if(good = 0, 0.001, good / sum(good) OVER whole)) AS woe
    FROM counts WINDOW whole AS (PARTITION BY feature))
SELECT loan_id, {expand_template("coalesce(max(woe) FILTER (feature = '@'), 0) AS @_woe", CATEGORICAL)}
FROM {_FILLED_CATEGORIES} LEFT JOIN weights USING (feature, category) GROUP BY ALL
"""

SCALE_FEATURES = f"""
WITH fitted AS (
    SELECT feature, min(x) AS low, max(x) AS high, avg(x) AS mean, stddev_pop(x) AS std, median(x) AS median,
           quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS spread
    FROM {unpivot_numeric("loans")} WHERE dataset = 'train' GROUP BY ALL)
SELECT loan_id, feature, if(high > low, (x - low) / (high - low), x) AS minmax_value,
       if(high > low, (x - mean) / std, x) AS standard_value, if(spread > 0, (x - median) / spread, x) AS robust_value
FROM {unpivot_numeric("loans")} LEFT JOIN fitted USING (feature)
"""
