"""DuckDB reference queries for the monitoring streams' output once all input is processed."""

from riskloom.plans.features_sql import IDENTITY_FEATURES
from riskloom.plans.monitoring_sql import SUMMARY_AGGREGATES
from riskloom.plans.shared_sql import ARCHIVE_CTES, UTC_DATE, VERDICT_CTES

STREAM_IDENTITY_ENRICHMENT = f"""
SELECT transactionid, session_count, devicetype_unique_count, deviceinfo_unique_count,
    identity_table_completeness
FROM ({IDENTITY_FEATURES}) WHERE dataset = 'test'
"""

STREAM_DAILY_SCORE_MONITOR = f"""
WITH {ARCHIVE_CTES}
SELECT run_id, {UTC_DATE} AS score_date, {SUMMARY_AGGREGATES}
FROM scores WHERE scored_at IS NOT NULL GROUP BY ALL
"""

STREAM_LATEST_OUTCOMES = f"""
WITH {VERDICT_CTES},
tallies AS (
    SELECT transactionid, count(DISTINCT outcome_id) AS decided_outcomes,
        count(DISTINCT isfraud) = 2 AS disputed
    FROM decided GROUP BY transactionid
)
SELECT transactionid, outcome_id, outcomedt, reported_by, isfraud, decided_outcomes, disputed
FROM verdicts JOIN tallies USING (transactionid)
"""

STREAM_ACCOUNT_BURSTS = """
WITH payments AS (
    SELECT card1, transactiondt AS t,
        t - lag(transactiondt) OVER (PARTITION BY card1 ORDER BY transactiondt) AS pause
    FROM txn_test WHERE card1 IS NOT NULL AND transactiondt IS NOT NULL
),
grouped AS (
    SELECT *, count(*) FILTER (pause > 600) OVER (PARTITION BY card1 ORDER BY t) AS group_no
    FROM payments
)
SELECT card1, min(t) AS start_dt, max(t) AS end_dt, count(*) AS transactions
FROM grouped GROUP BY card1, group_no HAVING count(*) >= 3
"""
