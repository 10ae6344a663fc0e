"""DuckDB reference SQL for the profiling queries."""

from loanloom.plans.common_sql import (
    CATEGORICAL,
    LABEL,
    LOAN_NUMERIC_COLUMNS,
    chi_square_tail,
    histogram,
    unpivot_categorical,
    unpivot_numeric,
    quantile,
    parse_date,
    sorted_values,
)

_LOANS = (
    f"(SELECT *, {LABEL} AS y, {parse_date('origination_date')} AS opened FROM loans)"
)

_CELLS = f"""(
    SELECT dataset, feature, x IS NULL AS missing FROM {unpivot_numeric("loans", [*LOAN_NUMERIC_COLUMNS, "default_flag"])}
    UNION ALL SELECT dataset, feature, category IS NULL
    FROM {unpivot_categorical("loans", ["loan_id", "customer_id", "dataset", "origination_date", *CATEGORICAL])})"""

_DATE_SPINE = f"(SELECT unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY))::DATE AS opened FROM {_LOANS})"


def _correlation(a: str, b: str) -> str:
    return f"CASE WHEN isfinite(corr({a}, {b})) THEN corr({a}, {b}) END"


DATASET_OVERVIEW = f"""
SELECT dataset, count(*) AS total_records, count(*) FILTER (y = 1) AS n_default,
       count(*) FILTER (y = 0) AS n_non_default,
       100 * n_default / total_records AS default_pct, 100 * n_non_default / total_records AS non_default_pct,
       100 * avg(y) AS default_rate, max(rate) AS missing_rate, 20 AS num_features, 5 AS num_numerical,
       4 AS num_categorical
FROM {_LOANS} JOIN (SELECT dataset, 100 * avg(missing::INTEGER) AS rate FROM {_CELLS} GROUP BY ALL) USING (dataset)
GROUP BY dataset
"""

MISSING_VALUE_PROFILE = f"""
SELECT *, (row_number() OVER (ORDER BY n_missing DESC, column_name))::INTEGER AS missing_rank
FROM (SELECT feature AS column_name, count(*) FILTER (missing) AS n_missing, 100 * avg(missing::INTEGER) AS missing_pct
      FROM {_CELLS} GROUP BY ALL)
WHERE n_missing > 0
"""

NUMERIC_SUMMARY = f"""
SELECT feature, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, median(x) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value,
       100 * avg((x IS NULL)::INTEGER) AS missing_rate, {_correlation("x", "y")} AS target_correlation
FROM {unpivot_numeric(_LOANS)} GROUP BY ALL
"""

INFORMATION_VALUE = f"""
WITH lists AS (
    SELECT feature, {sorted_values("x")} AS xs, least(10, count(DISTINCT x)) AS k
    FROM {unpivot_numeric("loans")} GROUP BY ALL),
edges AS (
    SELECT feature, list_sort(list_distinct([{quantile("xs", "i", "k")} FOR i IN range(k + 1)])) AS edges FROM lists),
bins AS (
    SELECT feature, i::INTEGER AS bin_number, edges[i] AS lower_bound, edges[i + 1] AS upper_bound
    FROM edges, generate_series(1, 10) AS bins(i) WHERE i < len(edges)),
counts AS (
    SELECT bins.*, count(*) FILTER (y = 0) AS n_good, count(*) FILTER (y = 1) AS n_bad
    FROM bins JOIN {unpivot_numeric(_LOANS)} USING (feature)
    WHERE y IS NOT NULL AND x <= upper_bound AND (x > lower_bound OR bin_number = 1) GROUP BY ALL),
shares AS (
    SELECT *, if(n_good = 0, 0.001, n_good / sum(n_good) OVER whole) AS g,
           if(n_bad = 0, 0.001, n_bad / sum(n_bad) OVER whole) AS b
    FROM counts WINDOW whole AS (PARTITION BY feature) QUALIFY sum(n_good) OVER whole > 0 AND sum(n_bad) OVER whole > 0)
SELECT * EXCLUDE (g, b), ln(g / b) AS woe, sum((g - b) * ln(g / b)) OVER (PARTITION BY feature) AS information_value
FROM shares
"""

CATEGORICAL_SUMMARY = f"""
WITH cells AS (SELECT feature, category, y FROM {unpivot_categorical(_LOANS)}),
sizes AS (SELECT feature, category, count(*) AS size FROM cells WHERE category IS NOT NULL GROUP BY ALL),
modes AS (
    SELECT feature, first(category ORDER BY size DESC, category) AS most_common,
           100 * max(size) / sum(size) AS most_common_pct FROM sizes GROUP BY ALL),
observed AS (SELECT *, count(*) AS o FROM cells WHERE category IS NOT NULL AND y IS NOT NULL GROUP BY ALL),
shapes AS (SELECT feature, sum(o) AS n, count(DISTINCT category) AS r, count(DISTINCT y) AS k
    FROM observed GROUP BY ALL),
expected AS (
    SELECT *, across * down / n AS e, greatest(abs(coalesce(o, 0) - e) - if(r = 2 AND k = 2, 0.5, 0), 0) AS deviation
    FROM (SELECT feature, category, sum(o) AS across FROM observed GROUP BY ALL)
    JOIN (SELECT feature, y, sum(o) AS down FROM observed GROUP BY ALL) USING (feature)
    JOIN shapes USING (feature) LEFT JOIN observed USING (feature, category, y)),
tests AS (SELECT feature, n, r, k, (r - 1) * (k - 1) AS degrees, sum(deviation ^ 2 / e) AS chi2
    FROM expected GROUP BY ALL)
SELECT feature, unique_values, missing_rate, most_common, most_common_pct, chi2 AS chi2_statistic,
       {chi_square_tail("chi2", "degrees")} AS p_value,
       CASE WHEN chi2 > 0 THEN sqrt(greatest(0, chi2 / n - degrees / (n - 1))
            / nullif(least(r - 1 - (r - 1) ^ 2 / (n - 1), k - 1 - (k - 1) ^ 2 / (n - 1)), 0)) END AS cramers_v
FROM (SELECT feature, count(DISTINCT category) AS unique_values, 100 * avg((category IS NULL)::INTEGER) AS missing_rate
      FROM cells GROUP BY ALL)
LEFT JOIN modes USING (feature) LEFT JOIN tests USING (feature)
"""

CORRELATION_MATRIX = f"""
WITH cells AS (SELECT loan_id, feature, x FROM {unpivot_numeric("loans")}),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, if(b.x IS NULL, NULL, a.x) AS u,
           if(a.x IS NULL, NULL, b.x) AS v
    FROM cells a JOIN cells b ON a.loan_id = b.loan_id AND a.feature < b.feature),
ranked AS (
    SELECT *, if(u IS NULL, NULL, (rank() OVER by_u + count(*) OVER by_u) / 2) AS rank_u,
           (rank() OVER by_v + count(*) OVER by_v) / 2 AS rank_v
    FROM pairs WINDOW by_u AS (PARTITION BY feature_a, feature_b ORDER BY u),
                      by_v AS (PARTITION BY feature_a, feature_b ORDER BY v))
SELECT feature_a, feature_b, count(u) AS n_loans, {_correlation("u", "v")} AS pearson,
       {_correlation("rank_u", "rank_v")} AS spearman
FROM ranked GROUP BY ALL
"""

CATEGORY_DEFAULT_RATES = f"""
SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY default_pct DESC NULLS LAST,
       category))::INTEGER AS rate_rank
FROM (SELECT feature, category, count(*) AS n_loans, count(y) AS n_labelled, 100 * sum(y) / count(y) AS default_pct,
             100 * sum(1 - y) / count(y) AS non_default_pct
      FROM {unpivot_categorical(_LOANS)} WHERE category IS NOT NULL GROUP BY ALL)
"""

NUMERIC_BIN_DEFAULT_RATES = f"""
WITH cells AS (SELECT feature, x, y FROM {unpivot_numeric(_LOANS)}),
ranges AS (SELECT feature, min(x) AS low, max(x) AS high, 100 * avg(y) AS overall FROM cells GROUP BY ALL),
bins AS (
    SELECT feature, i::INTEGER AS bin_number, overall,
           if(i = 1, low - 0.001 * (high - low), low + ((i - 1) * (high - low)) / 10) AS lower_bound,
           if(i = 10, high, low + (i * (high - low)) / 10) AS upper_bound
    FROM ranges, generate_series(1, 10) AS bins(i) WHERE low < high)
SELECT bins.feature, bin_number, lower_bound, upper_bound, count(x) AS n_loans, 100 * avg(y) AS default_pct,
       overall AS overall_default_pct
FROM bins LEFT JOIN cells ON bins.feature = cells.feature AND x > lower_bound AND x <= upper_bound GROUP BY ALL
"""

CLASS_DENSITY_HISTOGRAMS = f"""
WITH cells AS (SELECT feature, default_flag, x
    FROM {unpivot_numeric("loans")} WHERE default_flag IN (0, 1) AND x IS NOT NULL)
SELECT * EXCLUDE (size), n_loans / size / (upper_bound - lower_bound) AS density
FROM {histogram("cells", "feature, default_flag", 30)}
"""

DEFAULT_RATE_OVER_TIME = f"""
SELECT frequency, (date_trunc(unit, opened) + ('1 ' || unit)::INTERVAL)::DATE - 1 AS period_end, count(y) AS volume,
       100 * avg(y) AS default_pct
FROM (FROM {_DATE_SPINE} LEFT JOIN {_LOANS} USING (opened)),
     (VALUES ('D', 'day'), ('W', 'week'), ('M', 'month'), ('Q', 'quarter'), ('Y', 'year')) AS units(frequency, unit)
GROUP BY ALL
"""

NUMERIC_TREND_OVER_TIME = f"""
WITH days AS (FROM {_DATE_SPINE} LEFT JOIN {_LOANS} USING (opened))
SELECT *, mean_value - std_value AS band_low, mean_value + std_value AS band_high
FROM (SELECT feature, last_day(opened) AS period_end, count(x) AS volume, avg(x) AS mean_value,
             stddev_samp(x) AS std_value FROM {unpivot_numeric("days")} GROUP BY ALL)
"""

CATEGORY_MIX_OVER_TIME = f"""
WITH counts AS (
    SELECT feature, date_trunc('month', opened)::DATE AS period_start, category, count(*) AS n
    FROM {unpivot_categorical(_LOANS)} WHERE category IS NOT NULL AND opened IS NOT NULL GROUP BY ALL)
SELECT feature, period_start, category, coalesce(n, 0) AS n_loans,
       100 * n_loans / sum(n) OVER (PARTITION BY feature, period_start) AS share_pct
FROM (SELECT DISTINCT feature, period_start FROM counts) JOIN (SELECT DISTINCT feature, category FROM counts)
USING (feature) LEFT JOIN counts USING (feature, period_start, category)
"""
