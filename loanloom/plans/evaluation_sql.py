"""DuckDB reference SQL for the evaluation queries."""

from loanloom.plans.common_sql import (
    EXPECTED_SCORES,
    histogram,
    unpivot_categorical,
    classification_metrics,
    score_rows,
)

_SCORES = f"(SELECT * FROM {EXPECTED_SCORES} WHERE default_flag IN (0, 1))"

_CUMULATIVE_COUNTS = f"""(
    SELECT model_name, p AS threshold, row_number() OVER falling AS point_number,
           sum(sum(default_flag)) OVER falling AS tp, sum(sum(1 - default_flag)) OVER falling AS fp,
           sum(sum(default_flag)) OVER whole AS bad, sum(sum(1 - default_flag)) OVER whole AS good
    FROM {_SCORES} GROUP BY model_name, p
    WINDOW whole AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY p DESC))"""

_CONFUSION = f"""(
    SELECT model_name, step::INTEGER AS threshold_percent,
           count(*) FILTER (p >= step / 100 AND default_flag = 1) AS tp,
           count(*) FILTER (p >= step / 100 AND default_flag = 0) AS fp,
           count(*) FILTER (p < step / 100 AND default_flag = 0) AS tn,
           count(*) FILTER (p < step / 100 AND default_flag = 1) AS fn
    FROM {_SCORES}, generate_series(1, 99, 2) AS steps(step) GROUP BY ALL)"""

_TEST_LOANS = "(SELECT * FROM loans WHERE dataset = 'test' AND default_flag IN (0, 1))"


def _is_best(metric: str) -> str:
    return f"row_number() OVER (PARTITION BY model_name ORDER BY {metric} DESC, threshold_percent) = 1"


EVALUATE_SAVED_MODEL = f"SELECT * EXCLUDE (dataset) FROM {classification_metrics(score_rows(_TEST_LOANS, 'portfolio'), 'dataset')}"

COMPARE_MODELS = f"SELECT * FROM {classification_metrics(_SCORES, 'model_name')}"

ROC_POINTS = f"""
WITH points AS (
    SELECT model_name, point_number, threshold, fp / good AS fpr, tp / bad AS tpr
    FROM {_CUMULATIVE_COUNTS} WHERE bad > 0 AND good > 0)
FROM points UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM points
"""

PRECISION_RECALL_POINTS = f"""
WITH points AS (
    SELECT model_name, point_number, threshold, tp / (tp + fp) AS precision, tp / bad AS recall
    FROM {_CUMULATIVE_COUNTS} WHERE bad > 0)
FROM points UNION ALL SELECT DISTINCT model_name, 0, NULL, 1, 0 FROM points
"""

KS_CURVE = f"""
SELECT model_name, threshold, (tp + fp) / (bad + good) AS population_share, tp / bad AS default_share,
       fp / good AS non_default_share, max(abs(tp / bad - fp / good)) OVER (PARTITION BY model_name) AS ks_statistic,
       row_number() OVER (PARTITION BY model_name ORDER BY abs(tp * good - fp * bad) DESC, threshold DESC) = 1
           AS is_ks_point
FROM {_CUMULATIVE_COUNTS} WHERE bad > 0 AND good > 0
"""

CUMULATIVE_GAINS = f"""
SELECT model_name, loan_id, row_number() OVER falling AS risk_rank, risk_rank / count(*) OVER whole AS sample_share,
       sum(default_flag) OVER falling / nullif(sum(default_flag) OVER whole, 0) AS gain
FROM {_SCORES}
WINDOW whole AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY p DESC, loan_id)
"""

LIFT_DECILES = f"""
SELECT model_name, decile, count(*) AS n_loans, sum(default_flag)::BIGINT AS n_defaults,
       avg(default_flag) AS default_rate, avg(default_flag) / nullif(max(overall), 0) AS lift
FROM (SELECT *, (ntile(10) OVER (PARTITION BY model_name ORDER BY p DESC, loan_id))::INTEGER AS decile,
             avg(default_flag) OVER (PARTITION BY model_name) AS overall FROM {_SCORES})
GROUP BY ALL
"""

CALIBRATION_TABLE = f"""
SELECT model_name, list_min([k FOR k IN range(1, 11) IF p <= k / 10])::INTEGER AS bin_number, count(*) AS n_loans,
       avg(p) AS mean_probability, avg(default_flag) AS observed_rate
FROM {_SCORES} GROUP BY ALL
"""

SCORE_HISTOGRAM = f"""
SELECT * EXCLUDE (size) FROM {histogram(f"(SELECT *, p AS x FROM {_SCORES})", "model_name, default_flag", 50)}
"""

FAIRNESS_REPORT = f"""
WITH members AS (
    SELECT s.*, feature AS attribute, category AS group_value
    FROM {_SCORES} s JOIN {unpivot_categorical("loans", ["employment_status", "housing_status"])} USING (loan_id)
    WHERE category IS NOT NULL)
SELECT model_name, attribute, group_value, n_loans, (tp + fn) / n_loans AS default_rate,
       (tn + fn) / n_loans AS approval_rate, avg_score, roc_auc AS auc
FROM {classification_metrics("members", "model_name, attribute, group_value")}
NATURAL JOIN (SELECT model_name, attribute, group_value, avg(p) AS avg_score FROM members GROUP BY ALL)
WHERE n_loans >= 10
"""

THRESHOLD_SEARCH = f"""
SELECT *, {_is_best("f1")} AS best_f1, {_is_best("precision")} AS best_precision, {_is_best("recall")} AS best_recall
FROM (SELECT model_name, threshold_percent, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
             coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
      FROM {_CONFUSION})
"""

PROFIT_THRESHOLD_SEARCH = f"""
SELECT *, {_is_best("profit")} AS is_best FROM (SELECT *, -200 * fp + 1000 * tn - 5000 * fn AS profit FROM {_CONFUSION})
"""
