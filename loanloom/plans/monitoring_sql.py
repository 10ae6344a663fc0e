"""DuckDB reference SQL for the monitoring queries."""

from loanloom.plans.common_sql import (
    CATEGORICAL,
    EXPECTED_SCORES,
    LOGGED_SCORES,
    REPORTS,
    chi_square_tail,
    expand_template,
    json_boolean,
    json_number,
    unpivot_categorical,
    unpivot_numeric,
    classification_metrics,
    score_rows,
    stability_bins,
)
from loanloom.plans.ingestion_sql import LOAD_DRIFT_REPORTS

_DATE_RANGE = "BETWEEN TIMESTAMP '2025-05-31' AND TIMESTAMP '2025-07-01'"
_RECENT_REPORTS = f"(SELECT * FROM {REPORTS} WHERE report_time {_DATE_RANGE})"

DRIFT_BASELINE_STATISTICS = f"""
WITH numbers AS (
    SELECT dataset, feature, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max, median(x) AS median,
           quantile_cont(x, 0.1) AS p10, quantile_cont(x, 0.9) AS p90, avg((x IS NULL)::INTEGER) AS missing_rate
    FROM {unpivot_numeric("loans")} GROUP BY ALL),
texts AS (
    SELECT dataset, feature, count(DISTINCT category)::DOUBLE AS n_categories,
           avg((category IS NULL)::INTEGER) AS missing_rate FROM {unpivot_categorical("loans")} GROUP BY ALL),
shares AS (
    SELECT dataset, feature, category, count(*) / sum(count(*)) OVER (PARTITION BY dataset, feature) AS share
    FROM {unpivot_categorical("loans")} WHERE category IS NOT NULL GROUP BY dataset, feature, category)
SELECT dataset, feature, statistic, '' AS category, stat_value
FROM numbers UNPIVOT INCLUDE NULLS (stat_value FOR statistic IN (mean, std, min, max, median, p10, p90, missing_rate))
UNION ALL SELECT dataset, feature, statistic, '', stat_value
FROM texts UNPIVOT (stat_value FOR statistic IN (n_categories, missing_rate))
UNION ALL SELECT dataset, feature, 'share', category, share FROM shares
UNION ALL SELECT dataset, feature, 'most_common', first(category ORDER BY share DESC, category), max(share)
FROM shares GROUP BY ALL
"""

NUMERIC_FEATURE_DRIFT = f"""
WITH sides AS (
    SELECT feature, x, if(dataset = 'train', x, NULL) AS a, if(dataset = 'current', x, NULL) AS b
    FROM {unpivot_numeric("loans")}),
gaps AS (
    SELECT *, abs(count(a) OVER rising / nullif(count(a) OVER whole, 0)
                  - count(b) OVER rising / nullif(count(b) OVER whole, 0)) AS gap
    FROM sides WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY x)),
tests AS (
    SELECT feature, avg(a) AS mean_ref, avg(b) AS mean_current,
           coalesce(abs(avg(a) - avg(b)) / nullif(sqrt((var_samp(a) + var_samp(b)) / 2), 0), 0) AS std_diff,
           coalesce(max(gap), 0) AS ks_statistic, max(gap) * sqrt(count(a) * count(b) / (count(a) + count(b))) AS z
    FROM gaps GROUP BY ALL)
SELECT * EXCLUDE (z),
       if(z > 0.05, round(2 * list_sum([(-1) ^ (k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 200)]), 6), 1)
           AS ks_pvalue,
       ks_pvalue < 0.05 OR std_diff > 0.5 AS drift_detected
FROM tests
"""

CATEGORICAL_FEATURE_DRIFT = f"""
WITH found AS (
    SELECT feature, category, count(*) FILTER (dataset = 'train') AS a, count(*) FILTER (dataset = 'current') AS b
    FROM {unpivot_categorical("loans")} WHERE category IS NOT NULL AND dataset IN ('train', 'current') GROUP BY ALL),
shares AS (
    SELECT feature, if(a = 0, 0.0001, a / sum(a) OVER whole) AS share_a,
           if(b = 0, 0.0001, b / sum(b) OVER whole) AS share_b,
           round_even(share_a * (SELECT count(*) FROM loans WHERE dataset = 'train'), 0) AS r,
           round_even(share_b * (SELECT count(*) FROM loans WHERE dataset = 'current'), 0) AS o
    FROM found WINDOW whole AS (PARTITION BY feature)),
rescaled AS (
    SELECT *, r * sum(o) OVER whole / sum(r) OVER whole AS e, share_a / sum(share_a) OVER whole AS p,
           share_b / sum(share_b) OVER whole AS q FROM shares WINDOW whole AS (PARTITION BY feature)),
tests AS (
    SELECT feature, count(o) - 1 AS degrees,
           if(count(o) > 1 AND min(least(r, o)) >= 5, sum((o - e) ^ 2 / e), 0) AS chi2_statistic,
           sqrt(greatest(sum(p * ln(2 * p / (p + q)) + q * ln(2 * q / (p + q))) / 2, 0)) AS js_distance
    FROM unnest({list(CATEGORICAL)}) AS features(feature) LEFT JOIN rescaled USING (feature) GROUP BY ALL)
SELECT feature, chi2_statistic, {chi_square_tail("chi2_statistic", "degrees")} AS chi2_pvalue, js_distance,
       chi2_pvalue < 0.05 OR js_distance > 0.2 AS drift_detected
FROM tests
"""

DETECT_DRIFT = f"""
WITH scores AS (SELECT *, 'portfolio' AS model_name FROM {score_rows("loans", "portfolio")}),
earlier AS (FROM scores WHERE dataset = 'train'),
later AS (FROM scores WHERE dataset = 'current'),
flags AS (
    SELECT feature, drift_detected FROM ({NUMERIC_FEATURE_DRIFT})
    UNION ALL SELECT feature, drift_detected FROM ({CATEGORICAL_FEATURE_DRIFT})),
figures AS (
    SELECT (SELECT max(psi) FROM {stability_bins("earlier", "later", "model_name")}) AS psi,
           (SELECT coalesce(list(feature ORDER BY feature), []) FROM flags WHERE drift_detected) AS drifted,
           (SELECT roc_auc FROM {classification_metrics("(FROM later WHERE default_flag IN (0, 1))", "model_name")}) AS auc)
SELECT (SELECT count(*) FROM earlier) AS n_reference, (SELECT count(*) FROM later) AS n_current, psi AS prediction_psi,
       coalesce(psi > 0.25, false) AS prediction_drift_detected, drifted AS drifted_features, auc,
       coalesce(psi > 0.25 OR (len(drifted) > 0 AND auc < 0.7), false) AS retraining_needed
FROM figures
"""

PREDICTION_PSI_BINS = f"""
SELECT model_name, bin_number, lower_bound, upper_bound, n_expected, n_actual, contribution, psi,
       CASE WHEN psi > 0.25 THEN 'High' WHEN psi > 0.1 THEN 'Medium' ELSE 'Low' END AS shift_level
FROM {stability_bins(EXPECTED_SCORES, LOGGED_SCORES, "model_name")}
"""

PREDICTION_STATISTICS = f"""
SELECT model_name, date_trunc('month', score_date)::DATE AS month_start, count(*) AS n_predictions, avg(p) AS p_mean,
       stddev_pop(p) AS p_std, min(p) AS p_min, max(p) AS p_max, quantile_cont(p, 0.1) AS p10, median(p) AS p50,
       quantile_cont(p, 0.9) AS p90, avg((p < 0.05)::INTEGER) AS very_low_risk,
       avg((p >= 0.05 AND p < 0.1)::INTEGER) AS low_risk, avg((p >= 0.1 AND p < 0.2)::INTEGER) AS moderate_risk,
       avg((p >= 0.2 AND p < 0.3)::INTEGER) AS high_risk, avg((p >= 0.3)::INTEGER) AS very_high_risk
FROM {LOGGED_SCORES} GROUP BY ALL
"""

EQUAL_WIDTH_RISK_TIERS = """
SELECT DISTINCT prediction_id, model_name,
       CASE WHEN p < 0 OR NOT isfinite(p) THEN 0 WHEN p < 0.2 THEN 1 WHEN p < 0.4 THEN 2 WHEN p < 0.6 THEN 3
            WHEN p < 0.8 THEN 4 WHEN p <= 1 THEN 5 ELSE 0 END AS risk_tier
FROM (SELECT *, default_probability AS p FROM prediction_log)
"""

LIVE_PERFORMANCE_BY_WEEK = f"""
WITH matched AS (
    SELECT model_name, date_trunc('week', score_date)::DATE AS week_start, p, default_flag
    FROM {LOGGED_SCORES} JOIN loans USING (loan_id) WHERE default_flag IN (0, 1))
SELECT model_name, week_start, n_loans AS n_predictions, tp + fn AS n_defaults, roc_auc AS auc, precision, recall, f1,
       coalesce(roc_auc < 0.7, false) AS degraded
FROM {classification_metrics("matched", "model_name, week_start")}
"""

RECENT_PREDICTIONS = f"""
SELECT prediction_id, (row_number() OVER (ORDER BY moment DESC, prediction_id DESC))::INTEGER AS recency_rank,
       strftime(moment, '%Y-%m-%d %H:%M') AS scored_minute, model_name, loan_id, customer_id, default_probability
FROM (SELECT DISTINCT *, make_timestamp(epoch_us(scored_at)) AS moment FROM prediction_log)
WHERE moment {_DATE_RANGE} QUALIFY recency_rank <= 20
"""

MONITOR_DASHBOARD = f"""
WITH ordered AS (
    SELECT *, {json_number("report", "current_prediction_stats.mean")} AS rate, lag(rate) OVER history AS previous,
           row_number() OVER history AS place, count(*) OVER (PARTITION BY portfolio_id) AS n_reports
    FROM {_RECENT_REPORTS} WINDOW history AS (PARTITION BY portfolio_id ORDER BY report_time, report_id))
SELECT portfolio_id, n_reports, report_id, psi,
       CASE WHEN psi IS NULL THEN 'No data available'
            WHEN psi > 0.25 THEN 'High drift detected - retraining recommended'
            WHEN psi > 0.1 THEN 'Medium drift - monitor closely' ELSE 'Low drift - model stable' END AS psi_status,
       auc,
       CASE WHEN auc IS NULL THEN 'No performance data available' WHEN auc > 0.8 THEN 'Excellent performance'
            WHEN auc > 0.7 THEN 'Good performance' WHEN auc > 0.6 THEN 'Fair performance - consider improvements'
            ELSE 'Poor performance - retraining needed' END AS auc_status,
       rate AS default_rate,
       if(abs(rate - previous) < 0.0001, 0, 100 * (rate - previous) / nullif(previous, 0)) AS change_pct
FROM ordered WHERE place = n_reports
"""

RECENT_DRIFT_REPORTS = f"""
SELECT portfolio_id, (row_number() OVER history)::INTEGER AS recency_rank, report_id,
       strftime(report_time, '%Y-%m-%d %H:%M') AS report_minute, prediction_psi, COLUMNS('_detected$'),
       COLUMNS('^performance_'), pred_mean
FROM ({LOAD_DRIFT_REPORTS}) WHERE report_time {_DATE_RANGE}
WINDOW history AS (PARTITION BY portfolio_id ORDER BY report_time DESC, report_id DESC) QUALIFY recency_rank <= 20
"""

RETRAINING_DECISIONS = f"""
SELECT report_id, portfolio_id, coalesce(psi > 0.25, false) AS psi_exceeded, n_drifted > 0 AS feature_drifted,
       coalesce(auc < 0.7, false) AS performance_degraded,
       psi_exceeded OR (feature_drifted AND performance_degraded) AS retraining_needed
FROM {REPORTS}
"""

MONITOR_TIME_SERIES = f"""
WITH members(chart, series, path) AS (VALUES
    ('psi', 'PSI', '$.prediction_psi'),
    {expand_template("('performance', upper('@'), '$.performance_metrics.@')", ["auc", "precision", "recall", "f1"])},
    {expand_template(
        "('risk_tiers', '@ Risk', '$.current_prediction_stats.' || replace(lower('@ Risk'), ' ', '_'))",
        ["Very Low", "Low", "Moderate", "High", "Very High"],
    )})
SELECT report_id, portfolio_id, report_time, chart, series,
       try_cast(json_extract(report, path) AS DOUBLE) AS series_value
FROM {_RECENT_REPORTS}, members WHERE json_type(report, path) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
"""

_DRIFT_TEST_COLUMNS = "mean_ref mean_current std_diff ks_statistic ks_pvalue chi2_statistic chi2_pvalue js_divergence".split()

FEATURE_DRIFT_STATUS = f"""
SELECT report_id, portfolio_id, report_time, feature, {expand_template(f"{json_number('entry', '@')} AS @", _DRIFT_TEST_COLUMNS)},
       {json_boolean("entry", "drift_detected")} AS drift_detected
FROM (SELECT *, unnest(json_keys(report, '$.feature_drift')) AS feature,
             unnest(json_extract(report, '$.feature_drift.*')) AS entry FROM {_RECENT_REPORTS})
"""
