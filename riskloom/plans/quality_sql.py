"""DuckDB reference queries for the data quality jobs."""

from riskloom.plans.shared_sql import (
    VELOCITY_COUNTS,
    DOUBLE_COLUMNS,
    MATCH_FLAGS,
    INPUT_CTES,
    MATURITY_COLUMNS,
    SESSION_MEASURES,
    STRING_COLUMNS,
    INTEGER_COLUMNS,
    format_per_column,
)


def _column_health_sql(
    table_name: str, source: str, numeric_columns: list[str], string_columns: list[str]
) -> str:
    def build_template(range_expr: str) -> str:
        return f"""
        SELECT '{table_name}' AS table_name, '{{0}}' AS column_name, count(*) AS row_count,
            count(*) - count({{0}}) AS missing_count, count(DISTINCT {{0}}) AS distinct_count,
            min({range_expr})::DOUBLE AS min_value, max({range_expr})::DOUBLE AS max_value
        FROM {source}"""

    queries = [
        *map(build_template("{0}").format, numeric_columns),
        *map(build_template("NULL").format, string_columns),
    ]
    return " UNION ALL ".join(queries)


_DEVICE_STRING_COLUMNS = ["devicetype", "deviceinfo"]

INPUT_COLUMN_HEALTH = f"""
WITH {INPUT_CTES}
{_column_health_sql("txn_train", "train", [*INTEGER_COLUMNS, *DOUBLE_COLUMNS, "isfraud"], STRING_COLUMNS)}
UNION ALL {_column_health_sql("txn_test", "test", [*INTEGER_COLUMNS, *DOUBLE_COLUMNS], STRING_COLUMNS)}
UNION ALL
{_column_health_sql("identity_sessions", "sessions", ["transactionid", *SESSION_MEASURES], _DEVICE_STRING_COLUMNS)}
"""

_VIOLATION_CONDITIONS = {
    "country": "country NOT IN ('KE', 'NG')",
    "currency": "currency NOT IN ('KES', 'NGN')",
    "currency_mismatch": (
        "country = 'KE' AND currency = 'NGN' OR country = 'NG' AND currency = 'KES'"
    ),
    "channel": (
        "channel NOT IN ('mobile_money', 'p2p', 'bank_transfer', 'card', 'airtime', 'bill_pay')"
    ),
    "card_type": "card_type NOT IN ('debit', 'credit', 'prepaid')",
    "match_flag": format_per_column("{0} NOT IN ('T', 'F')", MATCH_FLAGS, " OR "),
    "negative_count": format_per_column(
        "{0} < 0", [*VELOCITY_COUNTS, *MATURITY_COLUMNS], " OR "
    ),
    "missing_core": format_per_column(
        "{0} IS NULL", ["transactiondt", "transactionamt", "country", "channel"], " OR "
    ),
}

DICTIONARY_VIOLATIONS = f"WITH {INPUT_CTES}" + " UNION ALL ".join(
    f"SELECT dataset, transactionid, '{name}' AS rule_name FROM pooled WHERE {condition}"
    for name, condition in _VIOLATION_CONDITIONS.items()
)

EXPORT_SCORE_FILES = """
SELECT run_id, transactionid, score FROM score_archive WHERE score BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY run_id, transactionid ORDER BY scored_at DESC NULLS LAST, score DESC
) = 1
"""

VALIDATE_SCORE_FILES = """
WITH expected AS (
    SELECT run_id, transactionid, true AS is_expected
    FROM model_runs JOIN txn_train ON from_dt <= transactiondt AND transactiondt < until_dt
),
scored AS (
    SELECT run_id, transactionid, count(*) AS copies,
        count(*) - count(*) FILTER (score BETWEEN 0 AND 1) AS invalid
    FROM score_archive GROUP BY ALL
),
ids AS (SELECT * FROM expected FULL JOIN scored USING (run_id, transactionid))
SELECT run_id, count(is_expected) AS expected_ids,
    coalesce(sum(copies), 0)::BIGINT AS score_rows,
    count(*) FILTER (copies > 1) AS repeated_ids,
    count(is_expected) FILTER (copies IS NULL) AS missing_ids,
    count(copies) FILTER (is_expected IS NULL) AS unexpected_ids,
    coalesce(sum(invalid), 0)::BIGINT AS invalid_scores,
    repeated_ids + missing_ids + unexpected_ids + invalid_scores = 0 AS passed
FROM model_runs LEFT JOIN ids USING (run_id) GROUP BY run_id
"""
