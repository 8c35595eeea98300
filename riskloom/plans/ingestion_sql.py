"""DuckDB reference queries for the ingestion jobs."""

import re

from riskloom.plans import shared_sql as shared
from riskloom.plans.shared_sql import (
    INPUT_CTES,
    ROLLUP_AGGREGATES,
    SESSION_MEASURES,
    VERDICT_CTES,
)

# Source headers that match neither the column name nor its uppercase form.
_MIXED_CASE_HEADERS = (
    "TransactionID TransactionDT TransactionAmt P_emaildomain R_emaildomain DeviceType DeviceInfo"
).split()
_REQUIRED_HEADERS = [
    "TransactionID",
    "TransactionAmt",
    "country",
    "channel",
    *shared.MATURITY_COLUMNS,
]
# Values parsed as null when they match the entire field.
_NULL_MARKERS = """(
    '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)"""

_TRANSACTION_TYPES = {
    **dict.fromkeys(shared.INTEGER_COLUMNS, "whole"),
    **dict.fromkeys(shared.DOUBLE_COLUMNS, "number"),
    **dict.fromkeys(shared.STRING_COLUMNS, "string"),
}
_SESSION_TYPES = {
    "transactionid": "whole",
    "devicetype": "string",
    "deviceinfo": "string",
    **dict.fromkeys(SESSION_MEASURES, "number"),
}

_PACKED_TRANSACTION_COLUMNS = f"""
    transactionid, transactiondt, transactionamt, country, currency, channel, card_type,
    card_bank, card1, {", ".join(shared.CODE_COLUMNS)}, p_emaildomain, r_emaildomain,
    recipient_account_age_days, sender_prev_txn_count,
    [{", ".join(shared.VELOCITY_COUNTS)}] AS c_values, [{", ".join(shared.DAY_GAPS)}] AS d_values,
    [{", ".join(shared.MATCH_FLAGS)}] AS m_values, [{", ".join(shared.ANONYMOUS_MEASURES)}] AS v_values,
    flagged_for_review
"""


def _data_dictionary_cte(types: dict[str, str]) -> str:
    def to_header(column: str) -> str:
        headers = {name.lower(): name for name in _MIXED_CASE_HEADERS}
        return (
            column.upper()
            if re.fullmatch(r"[cdmv]\d+", column)
            else headers.get(column, column)
        )

    rows = ", ".join(
        f"('{to_header(name)}', '{name}', '{dtype}')" for name, dtype in types.items()
    )
    return f"dictionary(source, name, kind) AS (VALUES {rows})"


def _pivot_columns_sql(types: dict[str, str]) -> str:
    columns = (
        f"max({dtype}) FILTER (name = '{name}') AS {name}"
        for name, dtype in types.items()
    )
    return ", ".join(columns)


def _parse_integer_sql(expr: str) -> str:
    decimal_expr = f"try_cast({expr} AS DECIMAL(38, 19))"
    return f"CASE WHEN {decimal_expr} = floor({decimal_expr}) THEN try_cast({decimal_expr} AS BIGINT) END"


def _parse_delivery_ctes(
    table: str, types: dict[str, str], required_headers: list[str]
) -> str:
    """Build the CTEs that parse delivered CSV files: ``headers``, ``lines`` and ``accepted``."""
    field_pattern = '(?:"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*)?,'
    unquote_expr = """CASE WHEN c[1] = '"'
        THEN replace(regexp_replace(c[:-2], '^"((?:[^"]|"")*)"', '\\1'), '""', '"')
        ELSE c[:-2] END"""
    return rf"""
{_data_dictionary_cte(types)},
files AS (SELECT file_id, regexp_replace(csv_text, '^\x{{FEFF}}', '') AS body FROM {table}),
numbered AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT file_id, regexp_split_to_array(body, '\r?\n') AS parts FROM files WHERE body <> '')
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:{field_pattern})*') THEN
        list_transform(regexp_extract_all(line || ',', '{field_pattern}'), lambda c: {unquote_expr}) END AS cells
    FROM numbered
),
headers AS (
    SELECT file_id, coalesce(cells, []) AS header, list_has_all(header, {required_headers}) AS usable
    FROM split WHERE line_no = 1
),
lines AS (SELECT * FROM split WHERE line_no > 1 AND line <> ''),
bound AS (
    SELECT file_id, line_no, name, kind, cells[list_position(header, source)] AS cell
    FROM lines JOIN headers USING (file_id) JOIN dictionary ON list_contains(header, source)
    WHERE usable AND len(cells) <= len(header)
),
typed AS (
    SELECT *, cell AS string,
        CASE WHEN regexp_full_match(cell, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number,
        CASE WHEN number IS NOT NULL THEN {_parse_integer_sql("cell")} END AS whole
    FROM bound WHERE cell NOT IN {_NULL_MARKERS}
),
accepted AS (
    SELECT file_id, line_no, {_pivot_columns_sql(types)}
    FROM typed GROUP BY file_id, line_no
    HAVING transactionid IS NOT NULL
        AND NOT bool_or(kind = 'number' AND number IS NULL OR kind = 'whole' AND whole IS NULL)
)"""


TRANSACTION_LINE_CTES = _parse_delivery_ctes(
    "txn_files", _TRANSACTION_TYPES, _REQUIRED_HEADERS
)
_SESSION_LINE_CTES = _parse_delivery_ctes(
    "identity_files", _SESSION_TYPES, ["TransactionID"]
)

INGEST_TRANSACTION_FILES = f"""
WITH {TRANSACTION_LINE_CTES} SELECT file_id, line_no, {_PACKED_TRANSACTION_COLUMNS} FROM accepted
"""

INGEST_IDENTITY_FILES = f"WITH {_SESSION_LINE_CTES} SELECT * FROM accepted"

TRANSACTION_FILE_AUDIT = f"""
WITH {TRANSACTION_LINE_CTES},
header_cells AS (SELECT file_id, unnest(header) AS source FROM headers),
described AS (
    SELECT file_id, usable,
        (SELECT count(*) FROM dictionary WHERE NOT list_contains(header, source))::INT
            AS absent_columns,
        (SELECT count(*) FROM header_cells c ANTI JOIN dictionary USING (source)
            WHERE c.file_id = h.file_id AND source <> 'isFraud')::INT AS unknown_columns,
        list_contains(header, 'isFraud') AS has_label,
        (SELECT count(*) FROM lines l WHERE l.file_id = h.file_id) AS data_lines,
        (SELECT count(*) FROM accepted a WHERE a.file_id = h.file_id) AS accepted_lines
    FROM headers h
)
SELECT file_id,
    CASE WHEN usable THEN 'ok' WHEN NOT usable THEN 'missing_required' ELSE 'empty' END AS status,
    absent_columns, unknown_columns, has_label, data_lines, accepted_lines,
    data_lines - accepted_lines AS rejected_lines
FROM txn_files LEFT JOIN described USING (file_id)
"""

_REQUEST_CTES = f"""
{_data_dictionary_cte(_TRANSACTION_TYPES)},
documents AS (
    SELECT request_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM (SELECT DISTINCT request_id, payload FROM score_requests)
),
envelopes AS (
    SELECT request_id, CASE WHEN json_type(document, '$.records') = 'ARRAY'
        THEN json_extract(document, '$.records[*]') END AS items
    FROM documents
),
records AS (
    SELECT request_id, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS record_no
    FROM envelopes
),
members AS (
    SELECT request_id, record_no, member.key AS source, member.type, member.value
    FROM records, json_each(item) AS member WHERE json_type(item) = 'OBJECT'
    QUALIFY member.id = max(member.id) OVER (PARTITION BY request_id, record_no, member.key)
),
typed AS (
    SELECT *,
        CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS string,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END AS number,
        CASE WHEN number IS NOT NULL THEN {_parse_integer_sql("value::VARCHAR")} END AS whole
    FROM members LEFT JOIN dictionary USING (source)
),
findings AS (
    SELECT request_id, list_has_all(list(source), {_REQUIRED_HEADERS}) AS has_required,
        count(whole) FILTER (name = 'transactionid') AS ids,
        bool_or(type <> 'NULL' AND CASE kind WHEN 'string' THEN string IS NULL
            WHEN 'number' THEN number IS NULL WHEN 'whole' THEN whole IS NULL END) AS mistyped
    FROM typed GROUP BY request_id
),
statuses AS (
    SELECT request_id,
        CASE
            WHEN items IS NULL OR len(list_filter(
                items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT'
            )) > 0 THEN 'malformed'
            WHEN has_required IS NULL THEN 'empty'
            WHEN NOT has_required THEN 'missing_field'
            WHEN mistyped OR ids < len(items) THEN 'bad_value'
            ELSE 'ok'
        END AS status,
        CASE WHEN status <> 'malformed' THEN len(items)::INT END AS record_count
    FROM envelopes LEFT JOIN findings USING (request_id)
)
"""

VALIDATE_SCORE_REQUESTS = f"WITH {_REQUEST_CTES} SELECT * FROM statuses"

PARSE_REQUEST_RECORDS = f"""
WITH {_REQUEST_CTES}
SELECT request_id, record_no, {_PACKED_TRANSACTION_COLUMNS}
FROM (
    SELECT request_id, record_no, {_pivot_columns_sql(_TRANSACTION_TYPES)}
    FROM typed JOIN statuses USING (request_id) WHERE status = 'ok'
    GROUP BY request_id, record_no
)
"""

UPSERT_TRANSACTIONS = f"""
WITH {INPUT_CTES}, {TRANSACTION_LINE_CTES},
winners AS (
    SELECT accepted.* FROM accepted JOIN txn_files USING (file_id)
    QUALIFY row_number() OVER (
        PARTITION BY transactionid ORDER BY arrived_at DESC, file_id DESC, line_no DESC
    ) = 1
),
merged AS (
    SELECT *, 'kept' AS merge_action FROM test ANTI JOIN winners USING (transactionid)
    UNION ALL BY NAME
    SELECT *, 'replaced' AS merge_action FROM winners SEMI JOIN test USING (transactionid)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS merge_action FROM winners ANTI JOIN test USING (transactionid)
)
SELECT {_PACKED_TRANSACTION_COLUMNS}, merge_action, file_id, line_no FROM merged
"""

MERGE_IDENTITY_ROLLUP = f"""
WITH {INPUT_CTES}, {_SESSION_LINE_CTES},
everything AS (
    SELECT * FROM sessions
    UNION ALL BY NAME
    SELECT * FROM accepted
    WHERE file_id IN (SELECT min(file_id) FROM identity_files GROUP BY file_name)
)
SELECT transactionid, count(file_id) AS new_sessions, {ROLLUP_AGGREGATES}
FROM everything WHERE transactionid IS NOT NULL GROUP BY transactionid
"""

MERGE_LABEL_FEEDBACK = f"""
WITH {INPUT_CTES}, {VERDICT_CTES}
SELECT dataset, transactionid, coalesce(v.isfraud, p.isfraud) AS isfraud, outcome_id,
    CASE WHEN outcome_id IS NULL THEN 'kept' WHEN dataset = 'test' THEN 'added'
        WHEN v.isfraud = p.isfraud THEN 'confirmed' ELSE 'corrected' END AS label_change
FROM pooled p LEFT JOIN verdicts v USING (transactionid)
WHERE dataset = 'train' OR outcome_id IS NOT NULL
"""
