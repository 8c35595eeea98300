"""DuckDB reference queries for the evaluation jobs."""

from riskloom.plans.shared_sql import ARCHIVE_CTES, INPUT_CTES, SCORE_BIN

_LABELLED_SCORES_CTES = f"""{INPUT_CTES}, {ARCHIVE_CTES},
scored AS (SELECT * FROM scores JOIN train USING (transactionid) WHERE score IS NOT NULL)
"""

_CONFUSION_COUNTS = """
    count(*) FILTER (score < threshold AND isfraud = 0) AS tn,
    count(*) FILTER (score >= threshold AND isfraud = 0) AS fp,
    count(*) FILTER (score < threshold AND isfraud = 1) AS fn,
    count(*) FILTER (score >= threshold AND isfraud = 1) AS tp
"""

_THRESHOLD_SWEEP_CTES = f"""{_LABELLED_SCORES_CTES},
trials AS (
    SELECT *, step_no * ((0.95e0 - 0.05e0) / 90) + 0.05e0 AS threshold
    FROM (SELECT run_id, score, isfraud, unnest(range(91))::INT AS step_no FROM scored)
),
screen AS (
    SELECT run_id, step_no, threshold, {_CONFUSION_COUNTS},
        tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM trials GROUP BY run_id, step_no, threshold
)
"""

THRESHOLD_SCREEN = f"""
WITH {_THRESHOLD_SWEEP_CTES}
SELECT run_id, step_no, threshold, tp, fp, fn, "precision", recall, f1 FROM screen
"""

BEST_THRESHOLD_CONFUSION = f"""
WITH {_THRESHOLD_SWEEP_CTES}
SELECT run_id, threshold, "precision", recall, f1, tn, fp, fn, tp FROM screen
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, "precision" DESC, threshold) = 1
"""

RANKING_METRICS = f"""
WITH {_LABELLED_SCORES_CTES},
placed AS (
    SELECT run_id, isfraud,
        avg(isfraud) OVER (PARTITION BY run_id ORDER BY score DESC) AS precision_here,
        rank() OVER (PARTITION BY run_id ORDER BY score)
            + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS mean_rank
    FROM scored
)
SELECT run_id, count(*) AS n, sum(isfraud)::BIGINT AS frauds,
    avg(precision_here) FILTER (isfraud = 1) AS average_precision,
    (sum(mean_rank * isfraud) - frauds * (frauds + 1) / 2) / nullif(frauds * (n - frauds), 0)
        AS roc_auc
FROM placed GROUP BY run_id
"""

RECALL_AT_REVIEW_BUDGET = f"""
WITH {_LABELLED_SCORES_CTES},
placed AS (
    SELECT run_id, score, isfraud, count(*) OVER run AS n, sum(isfraud) OVER run AS frauds,
        row_number() OVER (PARTITION BY run_id ORDER BY score DESC, transactionid) AS place
    FROM scored WINDOW run AS (PARTITION BY run_id)
)
SELECT run_id, budget_pct, count(*) AS reviewed, sum(isfraud)::BIGINT AS frauds_caught,
    min(score) AS cutoff_score, avg(isfraud) AS "precision",
    frauds_caught / nullif(max(frauds), 0) AS recall
FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS budget_pct FROM placed)
WHERE place <= (n * budget_pct + 99) // 100 GROUP BY run_id, budget_pct
"""

CALIBRATION_TABLE = f"""
WITH {_LABELLED_SCORES_CTES}
SELECT run_id, {SCORE_BIN} AS bin_no, count(*) AS n, avg(score) AS mean_score,
    avg(isfraud) AS fraud_rate, avg(pow(score - isfraud, 2)) AS brier
FROM scored WHERE score BETWEEN 0 AND 1 GROUP BY ALL
"""

CHANNEL_ALARM_PERFORMANCE = f"""
WITH {_LABELLED_SCORES_CTES}
SELECT run_id, channel, currency, {_CONFUSION_COUNTS},
    sum(if(score >= threshold, fraud_money, 0)) AS caught_amount,
    sum(if(score < threshold, fraud_money, 0)) AS missed_amount
FROM (SELECT *, isfraud * if(transactionamt > 0, transactionamt, 0) AS fraud_money FROM scored)
WHERE channel IS NOT NULL AND currency IS NOT NULL GROUP BY ALL
"""

SHADOW_RUN_COMPARISON = f"""
WITH {_LABELLED_SCORES_CTES},
highest AS (
    SELECT run_id, transactionid, isfraud, max(score) AS top, bool_or(score >= threshold) AS alarm
    FROM scored GROUP BY ALL
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared,
    count(*) FILTER (a.alarm AND b.alarm) AS both_alarm,
    count(*) FILTER (a.alarm AND NOT b.alarm) AS only_a,
    count(*) FILTER (b.alarm AND NOT a.alarm) AS only_b,
    count(*) FILTER (a.alarm AND NOT b.alarm AND a.isfraud = 1) AS frauds_only_a,
    count(*) FILTER (b.alarm AND NOT a.alarm AND a.isfraud = 1) AS frauds_only_b,
    avg(abs(a.top - b.top)) AS mean_abs_difference
FROM highest a JOIN highest b ON a.transactionid = b.transactionid AND a.run_id < b.run_id
GROUP BY ALL
"""
