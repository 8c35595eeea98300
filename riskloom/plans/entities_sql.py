"""DuckDB reference queries for the account and device jobs."""

from riskloom.plans.shared_sql import INPUT_CTES

_TRANSACTION_DEVICES_CTES = f"""{INPUT_CTES},
uses AS (
    SELECT DISTINCT dataset, transactionid, deviceinfo, card1, transactiondt, isfraud
    FROM pooled JOIN sessions USING (transactionid) WHERE deviceinfo IS NOT NULL
)
"""


def _trailing_window_sql(aggregate: str, lookback: str) -> str:
    return f"""CASE WHEN card1 IS NOT NULL AND transactiondt IS NOT NULL THEN {aggregate} OVER (
        PARTITION BY card1 ORDER BY transactiondt RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING
    ) END"""


ROLLING_ACCOUNT_VELOCITY = f"""
WITH {INPUT_CTES}
SELECT dataset, transactionid,
    {_trailing_window_sql("count(*)", "3600")} AS txns_1h,
    {_trailing_window_sql("count(*)", "86400")} AS txns_24h,
    {_trailing_window_sql("count(*)", "604800")} AS txns_7d,
    transactiondt - {_trailing_window_sql("max(transactiondt)", "UNBOUNDED")} AS seconds_since_last
FROM pooled
"""

ACCOUNT_TAKEOVER_SIGNALS = f"""
WITH {INPUT_CTES},
payments AS (
    SELECT dataset, transactionid, card1, transactiondt, currency, r_emaildomain,
        CASE WHEN isfinite(transactionamt) THEN transactionamt END AS amount,
        CASE WHEN isfinite(addr1) THEN addr1 END AS address
    FROM pooled
), uses AS (
    SELECT dataset, transactionid, card1, transactiondt, deviceinfo
    FROM payments JOIN sessions USING (transactionid) WHERE deviceinfo IS NOT NULL
), devices AS (
    SELECT dataset, transactionid, max(is_first::INT) AS new_device
    FROM (
        SELECT *, transactiondt = min(transactiondt) OVER (PARTITION BY card1, deviceinfo) is_first
        FROM uses
    )
    GROUP BY ALL
), signals AS (
    SELECT dataset, transactionid, new_device,
        CASE WHEN address IS NOT NULL THEN
            transactiondt = min(transactiondt) OVER (PARTITION BY card1, address)
        END::INT AS new_address,
        CASE WHEN r_emaildomain IS NOT NULL THEN
            transactiondt = min(transactiondt) OVER (PARTITION BY card1, r_emaildomain)
        END::INT AS new_recipient_domain,
        CASE WHEN currency IS NOT NULL THEN amount / avg(amount) FILTER (amount > 0) OVER (
            PARTITION BY card1, currency ORDER BY transactiondt
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) END AS amount_vs_account_mean
    FROM payments LEFT JOIN devices USING (dataset, transactionid)
    WHERE card1 IS NOT NULL AND transactiondt IS NOT NULL
    QUALIFY transactiondt > min(transactiondt) OVER (PARTITION BY card1)
)
SELECT dataset, transactionid, signals.* EXCLUDE (dataset, transactionid)
FROM payments LEFT JOIN signals USING (dataset, transactionid)
"""

DEVICE_HISTORY_FEATURES = f"""
WITH {_TRANSACTION_DEVICES_CTES}
SELECT dataset, transactionid, deviceinfo, count(*) OVER earlier AS prior_transactions,
    count(DISTINCT card1) OVER earlier AS prior_accounts,
    transactiondt - min(transactiondt) OVER (PARTITION BY deviceinfo) AS device_age_seconds
FROM uses WHERE transactiondt IS NOT NULL
WINDOW earlier AS (
    PARTITION BY deviceinfo ORDER BY transactiondt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""


def _reputation_sql(prefix: str, column: str) -> str:
    not_null = f"{column} IS NOT NULL AND transactiondt IS NOT NULL"
    prior_days_window = f"""OVER (
        PARTITION BY {column} ORDER BY floor(transactiondt / 86400)::BIGINT NULLS LAST
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    return f"""
    CASE WHEN {not_null} THEN count(isfraud) {prior_days_window} END AS {prefix}_prior_count,
    CASE WHEN {not_null} THEN avg(isfraud) {prior_days_window} END AS {prefix}_prior_fraud_rate"""


ENTITY_REPUTATION = f"""
WITH {INPUT_CTES}
SELECT dataset, transactionid, {_reputation_sql("account", "card1")},
    {_reputation_sql("domain", "r_emaildomain")}, {_reputation_sql("channel", "channel")}
FROM pooled
"""

DEVICE_REPUTATION = f"""
WITH {_TRANSACTION_DEVICES_CTES}
SELECT dataset, transactionid, deviceinfo, {_reputation_sql("device", "deviceinfo")} FROM uses
"""

_DEVICE_LINK_CTES = f"""{_TRANSACTION_DEVICES_CTES},
users AS (
    SELECT deviceinfo, card1 FROM uses WHERE card1 IS NOT NULL GROUP BY deviceinfo, card1
    QUALIFY count(*) OVER (PARTITION BY deviceinfo) <= 20
),
links AS (
    SELECT DISTINCT a.card1, b.card1 AS neighbour
    FROM users a JOIN users b ON a.deviceinfo = b.deviceinfo AND a.card1 <> b.card1
),
frauds AS (
    SELECT card1, count(*) AS n FROM train WHERE isfraud = 1 AND card1 IS NOT NULL GROUP BY card1
)
"""

SHARED_DEVICE_RINGS = f"""
WITH RECURSIVE {_DEVICE_LINK_CTES},
smallest(card1, ring_id) USING KEY (card1) AS (
    SELECT DISTINCT card1, card1 FROM links
    UNION ALL
    SELECT neighbour, min(changed.ring_id)
    FROM smallest changed JOIN links USING (card1)
    JOIN recurring.smallest known ON known.card1 = neighbour AND changed.ring_id < known.ring_id
    GROUP BY neighbour
)
SELECT card1, ring_id, count(*) OVER ring AS ring_size,
    coalesce(sum(n) OVER ring, 0)::BIGINT AS ring_frauds
FROM smallest LEFT JOIN frauds USING (card1) WINDOW ring AS (PARTITION BY ring_id)
"""

HOPS_TO_KNOWN_FRAUD = f"""
WITH RECURSIVE {_DEVICE_LINK_CTES},
reached(card1, hops, nearest_fraud_card1) USING KEY (card1) AS (
    SELECT card1, 0, card1 FROM frauds
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_fraud_card1)
    FROM reached JOIN links USING (card1)
    WHERE neighbour NOT IN (SELECT card1 FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
"""
