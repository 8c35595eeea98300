"""Shared CTEs, SQL expressions and column lists for the DuckDB reference queries.

Column lists are deliberately duplicated rather than imported, so that an error in the declared
schemas cannot go undetected by appearing on both sides of a comparison.
"""

from collections.abc import Iterable

VELOCITY_COUNTS = [f"c{i}" for i in range(1, 9)]
DAY_GAPS = [f"d{i}" for i in range(1, 6)]
MATCH_FLAGS = [f"m{i}" for i in range(1, 7)]
ANONYMOUS_MEASURES = [f"v{i}" for i in range(1, 21)]
SESSION_MEASURES = [f"id_{i:02}" for i in range(1, 12)]
CATEGORY_COLUMNS = (
    "country currency channel card_type card_bank p_emaildomain r_emaildomain".split()
)
CODE_COLUMNS = "card2 card3 card5 addr1 addr2 dist1 dist2".split()
MATURITY_COLUMNS = ["recipient_account_age_days", "sender_prev_txn_count"]

PASSTHROUGH_COLUMNS = [
    "transactiondt",
    "transactionamt",
    "card1",
    *CODE_COLUMNS,
    *DAY_GAPS,
    *ANONYMOUS_MEASURES,
]
NUMERIC_COLUMNS = [
    *PASSTHROUGH_COLUMNS,
    *MATURITY_COLUMNS,
    *VELOCITY_COUNTS,
    "flagged_for_review",
]
DOUBLE_COLUMNS = [
    "transactionamt",
    *CODE_COLUMNS,
    *DAY_GAPS,
    *ANONYMOUS_MEASURES,
    "flagged_for_review",
]
INTEGER_COLUMNS = [
    "transactionid",
    "transactiondt",
    "card1",
    *MATURITY_COLUMNS,
    *VELOCITY_COUNTS,
]
STRING_COLUMNS = [*CATEGORY_COLUMNS, *MATCH_FLAGS]


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Format the template with each column name as ``{0}``, and join the results."""
    return separator.join(template.format(column) for column in columns)


def unpivot_sql(
    table: str, columns: Iterable[str], sql_type: str, keep: str = ""
) -> str:
    """Build a query that unpivots ``columns`` into ``name`` and ``value``, retaining ``keep``."""
    template = (
        f"SELECT '{{0}}' AS name, {{0}}::{sql_type} AS value, {keep} FROM {table}"
    )
    return format_per_column(template, columns, " UNION ALL ")


def decile(rank: str, size: str) -> str:
    return f"greatest(0, (10 * ({rank} - 1) + {size} - 2) // greatest({size} - 1, 1) - 1)::INT"


_NAN_AS_NULL = "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}"

VELOCITY_TOTAL = f"({format_per_column('coalesce({0}, 0)', VELOCITY_COUNTS, ' + ')})"
FALSE_FLAG_COUNT = (
    f"len(list_filter([{', '.join(MATCH_FLAGS)}], lambda flag: flag = 'F'))::INT"
)
NON_NULL_FLAG_COUNT = f"list_count([{', '.join(MATCH_FLAGS)}])::INT"

INPUT_CTES = f"""
train AS (SELECT * REPLACE ({format_per_column(_NAN_AS_NULL, DOUBLE_COLUMNS)}) FROM txn_train),
test AS (SELECT * REPLACE ({format_per_column(_NAN_AS_NULL, DOUBLE_COLUMNS)}) FROM txn_test),
pooled AS (
    SELECT 'train' AS dataset, * FROM train UNION ALL BY NAME SELECT 'test' AS dataset, * FROM test
),
sessions AS (SELECT * REPLACE ({format_per_column(_NAN_AS_NULL, SESSION_MEASURES)}) FROM identity_sessions)
"""


def json_number_sql(document: str, path: str) -> str:
    return f"""CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract({document}, '{path}')::DOUBLE END"""


ARCHIVE_CTES = f"""
reports AS (
    SELECT run_id, CASE WHEN json_valid(summary_json) THEN summary_json::JSON END AS report
    FROM model_runs
),
thresholds AS (
    SELECT run_id, coalesce(
        {json_number_sql("report", "$.best_threshold_by_f1.threshold")},
        {json_number_sql("report", "$.best_threshold")}
    ) AS stated
    FROM reports
),
scores AS (
    SELECT run_id, transactionid, scored_at, {_NAN_AS_NULL.format("score")},
        coalesce(stated, 0.75) AS threshold
    FROM score_archive LEFT JOIN thresholds USING (run_id)
)
"""

SCORE_BIN = "len(list_filter(range(1, 10), lambda edge: score > edge / 10e0))::INT"
UTC_DATE = "make_timestamp(epoch_us(scored_at))::DATE"

ROLLUP_AGGREGATES = f"""
    count(*) AS session_count,
    count(DISTINCT devicetype) AS devicetype_unique_count,
    avg((devicetype IS NULL)::INT) AS devicetype_missing_rate,
    count(DISTINCT deviceinfo) AS deviceinfo_unique_count,
    avg((deviceinfo IS NULL)::INT) AS deviceinfo_missing_rate,
    avg(1 - list_count([{", ".join(SESSION_MEASURES)}]) / 11) AS id_numeric_missing_rate,
    avg(list_count([{", ".join(SESSION_MEASURES)}])) AS id_numeric_present_count,
    {format_per_column("avg({0}) AS agg_{0}", SESSION_MEASURES)}
"""

VERDICT_CTES = """
decided AS (
    SELECT DISTINCT * FROM review_outcomes WHERE isfraud IN (0, 1) AND transactionid IS NOT NULL
),
verdicts AS (
    SELECT * FROM decided QUALIFY row_number() OVER (
        PARTITION BY transactionid ORDER BY outcomedt DESC NULLS LAST, outcome_id DESC
    ) = 1
)
"""
