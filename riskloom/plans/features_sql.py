"""DuckDB reference queries for the feature jobs."""

from riskloom.plans.ingestion_sql import TRANSACTION_LINE_CTES
from riskloom.plans.shared_sql import (
    CATEGORY_COLUMNS,
    VELOCITY_TOTAL,
    VELOCITY_COUNTS,
    FALSE_FLAG_COUNT,
    MATCH_FLAGS,
    INPUT_CTES,
    NON_NULL_FLAG_COUNT,
    PASSTHROUGH_COLUMNS,
    ROLLUP_AGGREGATES,
    SESSION_MEASURES,
    format_per_column,
    unpivot_sql,
)

_RECIPIENT_AGE_EXPR = "greatest(coalesce(recipient_account_age_days, 0), 0)"
_AMOUNT_RATIO_TEMPLATE = "transactionamt / nullif(coalesce({0}.m, (FROM overall)), 0)"

# Each feature group maps feature names to SQL expressions, in model order.
_ROLLUP_EXPRS = {
    "session_count": "coalesce(r.session_count, 0)",
    "devicetype_unique_count": "coalesce(r.devicetype_unique_count, 0)",
    "devicetype_missing_rate": "coalesce(r.devicetype_missing_rate, 1)",
    "deviceinfo_unique_count": "coalesce(r.deviceinfo_unique_count, 0)",
    "deviceinfo_missing_rate": "coalesce(r.deviceinfo_missing_rate, 1)",
    "id_numeric_missing_rate": "coalesce(r.id_numeric_missing_rate, 1)",
    "id_numeric_present_count": "coalesce(r.id_numeric_present_count, 0)",
    **{f"agg_{name}": f"r.agg_{name}" for name in SESSION_MEASURES},
}
_AMOUNT_EXPRS = {
    "log_transaction_amount": "ln(1 + if(transactionamt < 0, 0, transactionamt))",
    "amount_vs_country_median": _AMOUNT_RATIO_TEMPLATE.format("by_country"),
    "amount_vs_channel_median": _AMOUNT_RATIO_TEMPLATE.format("by_channel"),
}
_MATURITY_EXPRS = {
    "sender_maturity_score": "ln(1e0 + greatest(coalesce(sender_prev_txn_count, 0), 0))",
    "recipient_maturity_score": f"ln(1e0 + {_RECIPIENT_AGE_EXPR})",
    "recipient_risk": f"1 / (1e0 + {_RECIPIENT_AGE_EXPR})",
}
_VELOCITY_EXPRS = {
    "velocity_mean": f"{VELOCITY_TOTAL} / 8",
    "velocity_max": f"greatest({format_per_column('coalesce({0}, 0)', VELOCITY_COUNTS)})::DOUBLE",
    "log_velocity_total": f"ln(1 + greatest({VELOCITY_TOTAL}, 0))",
}
_MATCH_FLAG_EXPRS = {
    "m_false_count": FALSE_FLAG_COUNT,
    "m_available_count": NON_NULL_FLAG_COUNT,
    "identity_false_rate": f"{FALSE_FLAG_COUNT} / greatest({NON_NULL_FLAG_COUNT}, 1)",
    "identity_completeness": f"{NON_NULL_FLAG_COUNT} / 6",
}
_PRESENCE_EXPRS = {
    "has_identity_record": "(r.session_count IS NOT NULL)::INT",
    "identity_table_completeness": "coalesce(1 - r.id_numeric_missing_rate, 0)",
}
_INTERACTION_EXPRS = {
    "amount_x_recipient_risk": "amount_vs_country_median * recipient_risk",
    "amount_x_identity_risk": "amount_vs_country_median * identity_false_rate",
    "velocity_x_identity_risk": "log_velocity_total * identity_false_rate",
    "amount_x_velocity": "amount_vs_country_median * log_velocity_total",
}
_FREQUENCY_EXPRS = {f"{column}_freq": f"""coalesce((
        SELECT share FROM shares
        WHERE column_name = '{column}' AND category IS NOT DISTINCT FROM t.{column}
    ), 0)""" for column in CATEGORY_COLUMNS}
_BASE_FEATURE_EXPRS = (
    _ROLLUP_EXPRS
    | _AMOUNT_EXPRS
    | _MATURITY_EXPRS
    | _VELOCITY_EXPRS
    | _MATCH_FLAG_EXPRS
    | _PRESENCE_EXPRS
)

FEATURE_NAMES = [
    *PASSTHROUGH_COLUMNS,
    *_BASE_FEATURE_EXPRS,
    *_INTERACTION_EXPRS,
    *_FREQUENCY_EXPRS,
]


def _aliased_select_list(exprs: dict[str, str]) -> str:
    return ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())


_LOOKUP_CTES = f"""{INPUT_CTES},
overall AS (SELECT median(transactionamt) AS m FROM train),
by_country AS (SELECT country, median(transactionamt) AS m FROM train GROUP BY country),
by_channel AS (SELECT channel, median(transactionamt) AS m FROM train GROUP BY channel),
shares AS (
    SELECT name AS column_name, value AS category, count(*) AS n,
        count(*) / (SELECT count(*) FROM train) AS share
    FROM ({unpivot_sql("train", CATEGORY_COLUMNS, "VARCHAR")}) GROUP BY name, value
),
rolled_up AS (
    SELECT transactionid, {ROLLUP_AGGREGATES}
    FROM sessions WHERE transactionid IS NOT NULL GROUP BY transactionid
)
"""

FEATURE_CTES = f"""{_LOOKUP_CTES},
features AS (
    SELECT *, {_aliased_select_list(_INTERACTION_EXPRS)}
    FROM (
        SELECT dataset, transactionid, isfraud, {", ".join(PASSTHROUGH_COLUMNS)},
            {_aliased_select_list(_BASE_FEATURE_EXPRS | _FREQUENCY_EXPRS)}
        FROM pooled t
        LEFT JOIN rolled_up r USING (transactionid)
        LEFT JOIN by_country USING (country)
        LEFT JOIN by_channel USING (channel)
    )
)
"""


def _select_features_sql(*names: str) -> str:
    return f"WITH {FEATURE_CTES} SELECT dataset, transactionid, {', '.join(names)} FROM features"


BUILD_FEATURE_TABLE = _select_features_sql(
    "isfraud", f"[{format_per_column('{0}::DOUBLE', FEATURE_NAMES)}] AS features"
)
ENGINEERED_FEATURES = _select_features_sql(
    format_per_column(
        "{0}::DOUBLE AS {0}",
        [
            *_AMOUNT_EXPRS,
            *_MATURITY_EXPRS,
            *_VELOCITY_EXPRS,
            *_MATCH_FLAG_EXPRS,
            "session_count",
            *_PRESENCE_EXPRS,
        ],
    ),
    *_INTERACTION_EXPRS,
)
IDENTITY_FEATURES = _select_features_sql(*_ROLLUP_EXPRS, *_PRESENCE_EXPRS)
AMOUNT_FEATURES = _select_features_sql(*_AMOUNT_EXPRS)
MATURITY_FEATURES = _select_features_sql(*_MATURITY_EXPRS)
VELOCITY_FEATURES = _select_features_sql(*_VELOCITY_EXPRS)
MATCH_FLAG_FEATURES = _select_features_sql(*_MATCH_FLAG_EXPRS)
INTERACTION_FEATURES = _select_features_sql(*_INTERACTION_EXPRS)
FREQUENCY_ENCODING = _select_features_sql(*_FREQUENCY_EXPRS)

IDENTITY_ROLLUP = f"WITH {_LOOKUP_CTES} SELECT * FROM rolled_up"

CATEGORY_SHARES = f"WITH {_LOOKUP_CTES} SELECT * FROM shares"

AMOUNT_REFERENCE_MEDIANS = f"""
WITH {_LOOKUP_CTES}
SELECT 'global' AS scope, 'all' AS group_value, m AS amount_median FROM overall
UNION ALL SELECT 'country', country, m FROM by_country WHERE country IS NOT NULL
UNION ALL SELECT 'channel', channel, m FROM by_channel WHERE channel IS NOT NULL
"""


def _decile_flag_sql(column: str, comparison: str, cutoff_decile: int) -> str:
    position = f"({cutoff_decile} * count({column}) + 9) // 10"
    cutoff = (
        f"SELECT list({column} ORDER BY {column} NULLS LAST)[{position}] FROM labelled"
    )
    return f"coalesce({column} {comparison} ({cutoff}), false)::INT"


CANDIDATE_RISK_FLAGS = f"""
WITH {FEATURE_CTES},
measured AS (
    SELECT dataset, transactionid, recipient_account_age_days, sender_prev_txn_count,
        amount_vs_country_median, m_false_count, {VELOCITY_TOTAL} AS c_total
    FROM pooled JOIN features USING (dataset, transactionid)
),
labelled AS (SELECT * FROM measured WHERE dataset = 'train')
SELECT *,
    large_amount * new_recipient AS large_amount_x_new_recipient,
    high_velocity * weak_identity AS high_velocity_x_weak_identity,
    large_amount * low_sender_history AS large_amount_x_low_sender
FROM (
    SELECT dataset, transactionid,
        {_decile_flag_sql("recipient_account_age_days", "<=", 1)} AS new_recipient,
        {_decile_flag_sql("sender_prev_txn_count", "<=", 1)} AS low_sender_history,
        {_decile_flag_sql("amount_vs_country_median", ">=", 9)} AS large_amount,
        {_decile_flag_sql("c_total", ">=", 9)} AS high_velocity,
        {_decile_flag_sql("m_false_count", ">=", 9)} AS weak_identity
    FROM measured
)
"""

_IF_IN_HEADER_TEMPLATE = (
    "CASE WHEN list_contains(header, upper('{0}')) THEN coalesce({0}, 0) END"
)

PARTIAL_FILE_FEATURES = f"""
WITH {_LOOKUP_CTES}, {TRANSACTION_LINE_CTES},
delivered AS (
    SELECT *, [{format_per_column(_IF_IN_HEADER_TEMPLATE, VELOCITY_COUNTS)}] AS counts,
        len(list_intersect(header, {[flag.upper() for flag in MATCH_FLAGS]})) AS flag_columns
    FROM accepted JOIN headers USING (file_id)
)
SELECT file_id, line_no, transactionid,
    coalesce(list_avg(counts), 0) AS velocity_mean,
    coalesce(list_max(counts), 0)::DOUBLE AS velocity_max,
    {_VELOCITY_EXPRS["log_velocity_total"]} AS log_velocity_total,
    {_MATCH_FLAG_EXPRS["identity_false_rate"]} AS identity_false_rate,
    {NON_NULL_FLAG_COUNT} / greatest(flag_columns, 1) AS identity_completeness,
    if(list_contains(header, 'card_bank'), {_FREQUENCY_EXPRS["card_bank_freq"]}, NULL) AS card_bank_freq,
    if(list_contains(header, 'R_emaildomain'), {_FREQUENCY_EXPRS["r_emaildomain_freq"]}, NULL)
        AS r_emaildomain_freq
FROM delivered t
"""
