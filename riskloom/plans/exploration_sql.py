"""DuckDB reference queries for the exploration jobs."""

from riskloom.plans.shared_sql import (
    CATEGORY_COLUMNS,
    VELOCITY_TOTAL,
    VELOCITY_COUNTS,
    FALSE_FLAG_COUNT,
    MATCH_FLAGS,
    INPUT_CTES,
    NON_NULL_FLAG_COUNT,
    MATURITY_COLUMNS,
    ANONYMOUS_MEASURES,
    NUMERIC_COLUMNS,
    SESSION_MEASURES,
    decile,
    format_per_column,
    unpivot_sql,
)

_FRAUD_AGGREGATES = (
    "count(*) AS n, sum(isfraud)::BIGINT AS frauds, avg(isfraud) AS fraud_rate"
)
_MEDIAN_RATIO_TEMPLATE = """CASE WHEN {0} IS NOT NULL
    THEN transactionamt / nullif(median(transactionamt) OVER (PARTITION BY {0}), 0)
    END AS amt_vs_{0}_median"""
_SIGNAL_NAMES = ["amt_vs_country_median", *MATURITY_COLUMNS, "m_false_count", "c_total"]

_SIGNAL_CTES = f"""{INPUT_CTES},
signals AS (
    SELECT *, {format_per_column(_MEDIAN_RATIO_TEMPLATE, ["country", "channel"])},
        {FALSE_FLAG_COUNT} AS m_false_count, {VELOCITY_TOTAL} AS c_total
    FROM train
),
deciles AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY value, transactionid) AS place,
        count(*) OVER (PARTITION BY name) AS size, {decile("place", "size")} AS decile
    FROM ({unpivot_sql("signals", _SIGNAL_NAMES, "DOUBLE", "transactionid, isfraud")})
    WHERE value IS NOT NULL
)
"""

EXPLORATORY_REPORT = f"""
WITH {_SIGNAL_CTES}
SELECT name AS signal, decile, count(*) AS n, avg(isfraud) AS fraud_rate,
    min(value) AS value_min, median(value) AS value_median, max(value) AS value_max
FROM deciles GROUP BY name, decile
"""

INPUT_SHAPES = format_per_column(
    """SELECT '{0}' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {0}))::INT AS column_count FROM {0}""",
    ["txn_train", "txn_test", "identity_sessions"],
    " UNION ALL ",
)

PORTFOLIO_BASELINE = """
SELECT *, coalesce(test_time_min > train_time_max, false) AS test_after_train
FROM (
    SELECT count(*) AS train_rows, (SELECT count(*) FROM txn_test) AS test_rows,
        count(*) FILTER (isfraud = 1) AS fraud_count, avg(isfraud) AS fraud_rate,
        min(transactiondt) AS train_time_min, max(transactiondt) AS train_time_max,
        (SELECT min(transactiondt) FROM txn_test) AS test_time_min,
        (SELECT max(transactiondt) FROM txn_test) AS test_time_max
    FROM txn_train
)
"""

CHANNEL_FRAUD_RATES = f"""
WITH {INPUT_CTES}
SELECT channel, count(*) AS n, sum(isfraud) / count(*) AS fraud_rate,
    median(transactionamt) AS amount_median,
    row_number() OVER (ORDER BY fraud_rate DESC, channel)::INT AS rate_rank
FROM train WHERE channel IS NOT NULL GROUP BY channel
"""

SEGMENT_FRAUD_LIFT = f"""
WITH paired AS (SELECT *, country || '/' || channel AS country_channel FROM txn_train)
SELECT name AS dimension, value AS segment, {_FRAUD_AGGREGATES},
    avg(isfraud) / (SELECT nullif(avg(isfraud), 0) FROM txn_train) AS lift
FROM ({unpivot_sql("paired", [*CATEGORY_COLUMNS, "country_channel"], "VARCHAR", "isfraud")})
WHERE value IS NOT NULL GROUP BY name, value
"""

WEEKLY_FRAUD_TREND = f"""
SELECT *, sum(frauds) OVER to_date / sum(n) OVER to_date AS cumulative_fraud_rate
FROM (
    SELECT floor(transactiondt / 604800)::BIGINT AS week_no, channel, {_FRAUD_AGGREGATES}
    FROM txn_train WHERE transactiondt IS NOT NULL AND channel IS NOT NULL GROUP BY ALL
)
WINDOW to_date AS (PARTITION BY channel ORDER BY week_no)
"""

AMOUNT_TO_GROUP_MEDIAN = f"""
WITH {_SIGNAL_CTES} SELECT transactionid, amt_vs_country_median, amt_vs_channel_median FROM signals
"""

BEHAVIOUR_PROFILE = f"""
SELECT transactionid, {FALSE_FLAG_COUNT} AS m_false_count,
    len(list_filter([{", ".join(MATCH_FLAGS)}], lambda flag: flag = 'T'))::INT AS m_true_count,
    6 - {NON_NULL_FLAG_COUNT} AS m_missing_count,
    m_true_count / nullif(m_true_count + m_false_count, 0) AS m_match_rate,
    {VELOCITY_TOTAL} AS c_total, list_max([{", ".join(VELOCITY_COUNTS)}]) AS c_max,
    len(list_filter([{", ".join(VELOCITY_COUNTS)}], lambda c: c > 0))::INT AS c_nonzero_count
FROM txn_train
"""

AMOUNT_RANKS = f"""
WITH {INPUT_CTES},
ranked AS (
    SELECT transactionid,
        row_number() OVER (ORDER BY transactionamt, transactionid) AS amount_rank,
        count(*) OVER () AS size, count(*) OVER (PARTITION BY transactionamt) AS tied,
        rank() OVER (ORDER BY transactionamt) - 1 AS smaller,
        rank() OVER (ORDER BY transactionamt DESC) - 1 AS larger,
        {decile("amount_rank", "size")} AS decile
    FROM train WHERE transactionamt IS NOT NULL
)
SELECT transactionid, amount_rank, decile, (smaller + (tied + 1) / 2) / size AS pct_rank_asc,
    (larger + (tied + 1) / 2) / size AS pct_rank_desc
FROM train LEFT JOIN ranked USING (transactionid)
"""

COMPOUND_RISK_GRID = f"""
WITH {_SIGNAL_CTES}
SELECT coalesce(amount.decile, -1) AS amount_decile, coalesce(age.decile, -1) AS age_decile,
    m_false_count, {_FRAUD_AGGREGATES}
FROM signals
LEFT JOIN (SELECT transactionid, decile FROM deciles WHERE name = 'amt_vs_country_median') amount
    USING (transactionid)
LEFT JOIN (SELECT transactionid, decile FROM deciles WHERE name = 'recipient_account_age_days') age
    USING (transactionid)
GROUP BY ALL
"""

_UNPIVOTED_CTES = f"{INPUT_CTES}, cells AS ({unpivot_sql('train', NUMERIC_COLUMNS, 'DOUBLE', 'transactionid, isfraud')})"

CLASS_CONDITIONAL_PROFILE = f"""
WITH {_UNPIVOTED_CTES}
SELECT name AS feature, 100 * avg((value IS NULL)::INT) AS missing_pct,
    median(value) FILTER (isfraud = 0) AS legit_median,
    median(value) FILTER (isfraud = 1) AS fraud_median
FROM cells GROUP BY name
"""

UNIVARIATE_SCREEN = f"""
WITH {_UNPIVOTED_CTES},
fills AS (SELECT name, median(value) AS fill FROM cells GROUP BY name),
counted AS (
    SELECT name, coalesce(value, fill) AS x, count(*) AS n, sum(isfraud) AS frauds
    FROM cells JOIN fills USING (name) WHERE fill IS NOT NULL GROUP BY ALL
),
terms AS (
    SELECT name, frauds, frauds * sum(frauds) OVER down / sum(n) OVER down AS high_term,
        frauds * sum(frauds) OVER up / sum(n) OVER up AS low_term
    FROM counted
    WINDOW down AS (PARTITION BY name ORDER BY x DESC), up AS (PARTITION BY name ORDER BY x)
),
precisions AS (
    SELECT name, round(sum(high_term) / nullif(sum(frauds), 0), 13) AS high,
        round(sum(low_term) / nullif(sum(frauds), 0), 13) AS low
    FROM fills LEFT JOIN terms USING (name) GROUP BY name
)
SELECT name AS feature, greatest(high, low) AS best_univariate_ap,
    CASE WHEN high >= low THEN 'high' WHEN high < low THEN 'low' END AS direction,
    row_number() OVER (ORDER BY greatest(high, low) DESC NULLS LAST, name)::INT AS ap_rank
FROM precisions
"""

V_BLOCK_CORRELATIONS = f"""
WITH {_UNPIVOTED_CTES},
measures AS (SELECT *, name[2:]::INT AS number FROM cells WHERE name IN {tuple(ANONYMOUS_MEASURES)})
SELECT a.name AS feature_a, b.name AS feature_b, count(a.value + b.value) AS n,
    CASE WHEN count(DISTINCT a.value) FILTER (b.value IS NOT NULL) > 1
        AND count(DISTINCT b.value) FILTER (a.value IS NOT NULL) > 1
        THEN corr(a.value, b.value) END AS correlation
FROM measures a JOIN measures b ON a.transactionid = b.transactionid AND a.number < b.number
GROUP BY ALL
"""

_COVERAGE_TEMPLATE = """(SELECT count(*) FROM txn_{0} SEMI JOIN identity_sessions USING (transactionid))
    / (SELECT nullif(count(*), 0) FROM txn_{0}) AS {0}_transactions_with_identity"""

IDENTITY_FEED_AUDIT = f"""
SELECT count(*) AS identity_rows, count(DISTINCT transactionid) AS unique_transaction_ids,
    identity_rows - unique_transaction_ids AS extra_rows_from_multiple_sessions,
    {format_per_column(_COVERAGE_TEMPLATE, ["train", "test"])}
FROM identity_sessions
"""

_MEASURE_PROFILE_TEMPLATE = (
    "avg({0}) AS {0}_mean, avg(({0} IS NULL)::INT) AS {0}_missing_rate"
)

IDENTITY_PROFILE = f"""
WITH {INPUT_CTES}
SELECT transactionid, count(*) AS identity_session_count,
    count(DISTINCT devicetype) AS device_type_nunique,
    count(DISTINCT deviceinfo) AS device_info_nunique,
    avg((devicetype IS NULL)::INT) AS device_type_missing_rate,
    avg((deviceinfo IS NULL)::INT) AS device_info_missing_rate,
    {format_per_column(_MEASURE_PROFILE_TEMPLATE, SESSION_MEASURES)}
FROM sessions WHERE transactionid IS NOT NULL GROUP BY transactionid
"""

IDENTITY_FOOTPRINT_FRAUD_RATES = f"""
SELECT session_count, device_count, {_FRAUD_AGGREGATES}
FROM (
    SELECT t.transactionid, isfraud, count(s.transactionid) AS session_count,
        count(DISTINCT deviceinfo) AS device_count
    FROM txn_train t LEFT JOIN identity_sessions s ON s.transactionid = t.transactionid
    GROUP BY ALL
)
GROUP BY ALL
"""

REVIEW_FLAG_AUDIT = f"""
WITH {INPUT_CTES}
SELECT flagged_for_review, count(*) AS n, avg(isfraud) AS fraud_rate,
    (SELECT avg((flagged_for_review IS NULL)::INT) FROM test) AS test_missing_rate
FROM train WHERE flagged_for_review IS NOT NULL GROUP BY flagged_for_review
"""
