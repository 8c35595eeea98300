"""DuckDB reference queries for the monitoring jobs."""

from riskloom.plans.shared_sql import (
    ARCHIVE_CTES,
    CATEGORY_COLUMNS,
    INPUT_CTES,
    NUMERIC_COLUMNS,
    SCORE_BIN,
    UTC_DATE,
    json_number_sql,
    unpivot_sql,
)

SUMMARY_AGGREGATES = """
    count(*) AS scored_transactions, avg(score) AS average_score,
    count(*) FILTER (score >= threshold) AS review_count,
    count(*) FILTER (score >= 0.9) AS critical_count
"""

_DECISION_CTES = f"""{ARCHIVE_CTES},
decisions AS (
    SELECT run_id, transactionid, score,
        CASE WHEN score >= 0.9 THEN 'Critical' WHEN score >= 0.7 THEN 'High'
            WHEN score >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_band,
        if(score >= threshold, 'Review', 'Approve') AS recommended_action
    FROM scores
)
"""

_PSI = "sum((greatest(q, 1e-4) - greatest(p, 1e-4)) * ln(greatest(q, 1e-4) / greatest(p, 1e-4)))"

DASHBOARD_REFRESH = f"""
WITH {ARCHIVE_CTES} SELECT run_id, threshold, {SUMMARY_AGGREGATES} FROM scores GROUP BY ALL
"""

SCORE_DECISIONS = f"WITH {_DECISION_CTES} SELECT * FROM decisions"

SCORE_HISTOGRAM = f"""
WITH {ARCHIVE_CTES}
SELECT run_id, bin_no,
    if(bin_no = 0, '(-0.001, 0.1]', printf('(%.1f, %.1f]', bin_no / 10, (bin_no + 1) / 10))
        AS score_band,
    count(*) FILTER (score BETWEEN 0 AND 1 AND {SCORE_BIN} = bin_no) AS transactions
FROM (SELECT *, unnest(range(10))::INT AS bin_no FROM scores) GROUP BY run_id, bin_no
"""

RISK_BAND_BREAKDOWN = f"""
WITH {_DECISION_CTES}
SELECT run_id, band AS risk_band, band_order, count(*) FILTER (d.risk_band = band) AS transactions
FROM (
    SELECT *, unnest(['Low', 'Medium', 'High', 'Critical']) AS band,
        unnest([1, 2, 3, 4]) AS band_order
    FROM decisions
) d
GROUP BY run_id, band, band_order
"""

REVIEW_QUEUE = f"""
WITH {_DECISION_CTES}
SELECT run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY score DESC NULLS LAST, transactionid)::INT
        AS queue_rank,
    transactionid, score, risk_band, recommended_action
FROM decisions QUALIFY queue_rank <= 25
"""


def _report_number_sql(path: str) -> str:
    return json_number_sql("report", f"$.{path}")


def _report_integer_sql(path: str) -> str:
    return f"CASE WHEN {_report_number_sql(path)} % 1 = 0 THEN try_cast({_report_number_sql(path)} AS BIGINT) END"


LOAD_RUN_SUMMARIES = f"""
WITH {ARCHIVE_CTES}
SELECT run_id, coalesce(json_type(report) = 'OBJECT', false) AS readable,
    {_report_integer_sql("rows_train")} AS rows_train,
    {_report_integer_sql("rows_test")} AS rows_test,
    {_report_number_sql("train_fraud_rate")} AS train_fraud_rate,
    {_report_number_sql("validation_fraud_rate")} AS validation_fraud_rate,
    {_report_integer_sql("features_before_imputation")} AS features_before_imputation,
    {_report_number_sql("scale_pos_weight")} AS scale_pos_weight,
    {_report_number_sql("validation_pr_auc")} AS validation_pr_auc,
    {_report_number_sql("validation_roc_auc")} AS validation_roc_auc,
    {_report_number_sql("best_threshold_by_f1.threshold")} AS threshold,
    {_report_number_sql("best_threshold_by_f1.precision")} AS "precision",
    {_report_number_sql("best_threshold_by_f1.recall")} AS recall,
    {_report_number_sql("best_threshold_by_f1.f1")} AS f1,
    {_report_integer_sql("confusion_matrix_at_best_threshold[0][0]")} AS tn,
    {_report_integer_sql("confusion_matrix_at_best_threshold[0][1]")} AS fp,
    {_report_integer_sql("confusion_matrix_at_best_threshold[1][0]")} AS fn,
    {_report_integer_sql("confusion_matrix_at_best_threshold[1][1]")} AS tp
FROM reports
"""

TOP_MODEL_DRIVERS = f"""
WITH {ARCHIVE_CTES},
entries AS (
    SELECT run_id, entry ->> 'feature' AS feature,
        {json_number_sql("entry", "$.gain_importance")} AS gain_importance
    FROM (SELECT run_id, unnest(json_extract(report, '$.top_25_features[*]')) AS entry FROM reports)
    WHERE json_type(entry, '$.feature') = 'VARCHAR' AND gain_importance IS NOT NULL
)
SELECT run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY gain_importance DESC, feature)::INT
        AS driver_rank,
    feature, gain_importance
FROM entries QUALIFY driver_rank <= 15
"""

VALIDATION_SNAPSHOT = f"""
SELECT run_id, metric, round_even(figure::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS metric_value
FROM (
    SELECT run_id,
        unnest(['PR-AUC', 'ROC-AUC', 'Best F1 Threshold', 'Precision', 'Recall', 'F1']) AS metric,
        unnest([validation_pr_auc, validation_roc_auc, threshold, "precision", recall, f1])
            AS figure
    FROM ({LOAD_RUN_SUMMARIES})
)
WHERE figure IS NOT NULL
"""

_DRIFT_COLUMNS = [
    name
    for name in NUMERIC_COLUMNS
    if name not in ("transactiondt", "flagged_for_review")
]
_TRAIN_TEST_PROPORTIONS = """
    count(*) FILTER (dataset = 'train') / (SELECT count(*) FROM train) AS p,
    count(*) FILTER (dataset = 'test') / (SELECT count(*) FROM test) AS q
"""

NUMERIC_FEATURE_DRIFT = f"""
WITH {INPUT_CTES},
cells AS ({unpivot_sql("pooled", _DRIFT_COLUMNS, "DOUBLE", "dataset")}),
sorted AS (
    SELECT name, list(value ORDER BY value) AS xs
    FROM cells WHERE dataset = 'train' AND value IS NOT NULL GROUP BY name
),
deciles AS (
    SELECT name,
        list_distinct(list_transform(range(1, 10), lambda k: xs[(k * len(xs) + 9) // 10])) AS edges
    FROM sorted
),
bins AS (
    SELECT name,
        if(value IS NULL, -1, coalesce(len(list_filter(edges, lambda e: e < value)), 0)) AS bin,
        {_TRAIN_TEST_PROPORTIONS}
    FROM cells LEFT JOIN deciles USING (name) GROUP BY name, bin
)
SELECT name AS feature, {_PSI} AS psi, sum(if(bin = -1, p, 0)) AS train_missing_rate,
    sum(if(bin = -1, q, 0)) AS test_missing_rate
FROM bins GROUP BY name
"""

CATEGORY_DRIFT = f"""
WITH {INPUT_CTES},
categories AS (
    SELECT name, value, {_TRAIN_TEST_PROPORTIONS}
    FROM ({unpivot_sql("pooled", CATEGORY_COLUMNS, "VARCHAR", "dataset")}) GROUP BY name, value
)
SELECT name AS column_name, count(*) FILTER (p > 0) AS train_categories,
    count(*) FILTER (q > 0) AS test_categories, count(*) FILTER (p = 0) AS unseen_categories,
    sum(if(p = 0, q, 0)) AS unseen_share, sum(abs(p - q)) / 2 AS total_variation
FROM categories GROUP BY name
"""

WEEKLY_SCORE_DRIFT = f"""
WITH {ARCHIVE_CTES},
dated AS (
    SELECT run_id, score, date_trunc('week', {UTC_DATE})::DATE AS week_start,
        unnest(range(10)) AS bin_no
    FROM scores WHERE scored_at IS NOT NULL AND score BETWEEN 0 AND 1
),
bins AS (
    SELECT run_id, week_start, bin_no, count(*) AS n, avg(score) AS mean_score,
        avg(({SCORE_BIN} = bin_no)::INT) AS q
    FROM dated GROUP BY ALL
)
SELECT run_id, week_start, max(n) AS n, max(mean_score) AS mean_score, {_PSI} AS psi
FROM (SELECT *, first(q) OVER (PARTITION BY run_id, bin_no ORDER BY week_start) AS p FROM bins)
GROUP BY run_id, week_start
"""
