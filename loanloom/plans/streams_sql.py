"""DuckDB reference SQL for the final output tables of the streaming queries."""

from loanloom.plans.common_sql import (
    DECISION,
    EXPECTED_SCORES,
    LOGGED_SCORES,
    REPORTS,
    RISK_SCORE,
    VALID_APPLICATIONS,
    score_rows,
    stability_bins,
)

APPLICATION_DECISIONS = f"""
SELECT application_id, customer_id, make_timestamp(epoch_us(received_at)) AS received_at,
       make_timestamp(epoch_us(received_at))::DATE AS origination_date, round(p, 4) AS default_probability,
       {RISK_SCORE} AS risk_score, {DECISION}
FROM {score_rows(VALID_APPLICATIONS, "application")}
"""

CLEAN_PREDICTION_LOG = """
SELECT DISTINCT prediction_id, make_timestamp(epoch_us(scored_at)) AS scored_at,
       make_timestamp(epoch_us(logged_at)) AS logged_at, model_name, loan_id, customer_id, default_probability,
       make_timestamp(epoch_us(scored_at))::DATE AS score_date
FROM prediction_log
"""

DAILY_PSI = f"""
SELECT model_name, score_date, n_predictions, coalesce(max(n_binned), 0) AS n_binned, max(psi) AS psi,
       coalesce(max(psi) > 0.25, false) AS retrain_alert
FROM (SELECT model_name, score_date, count(*) AS n_predictions FROM {LOGGED_SCORES} GROUP BY ALL)
LEFT JOIN {stability_bins(EXPECTED_SCORES, LOGGED_SCORES, "model_name, score_date")} USING (model_name, score_date)
GROUP BY ALL
"""

RETRAINING_STATUS = f"""
SELECT portfolio_id, report_id, report_time, psi, auc, n_drifted::INTEGER AS n_drifted_features,
       coalesce(psi > 0.25 OR (n_drifted > 0 AND auc < 0.7), false) AS retraining_needed
FROM {REPORTS} WHERE report_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY report_time DESC, report_id DESC) = 1
"""
