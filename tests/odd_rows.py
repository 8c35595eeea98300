"""Synthetic edge-case rows for every feed. Malformed text is intentional."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

from riskloom import schema
from tests.support import (
    NAN,
    write_feed_file,
    create_feed_table,
    read_feed,
    get_sample_data_dir,
)

BOM = "\N{BYTE ORDER MARK}"
DAY = 86_400
MONDAY = datetime(2024, 1, 1, tzinfo=UTC)
SHORT_HEADER = "TransactionID,TransactionAmt,country,channel,sender_prev_txn_count,recipient_account_age_days"
MINIMAL_RECORD = dict(zip(SHORT_HEADER.split(","), (1, 10.5, "KE", "p2p", 3, 4)))


def make_request_payload(*records: dict) -> str:
    return json.dumps({"records": list(records)})


def make_file_records(*texts: str | None, first_id: int = 1) -> list[dict]:
    """Build file delivery records with sequential IDs and arrival times one hour apart."""
    return [
        {
            "file_id": file_id,
            "file_name": f"file_{file_id}.csv",
            "arrived_at": MONDAY + timedelta(hours=file_id),
            "csv_text": text,
        }
        for file_id, text in enumerate(texts, first_id)
    ]


def _make_hot_key_transactions(
    first_id: int, count: int, start_time: int
) -> list[dict]:
    """Build transactions with the same account and amount within a three-second window."""
    payment = {
        "card1": 7,
        "transactionamt": 50.0,
        "country": "KE",
        "channel": "p2p",
        "v1": 2.0,
    }
    return [
        {**payment, "transactionid": first_id + i, "transactiondt": start_time + i % 3}
        for i in range(count)
    ]


def _make_labelled_transactions() -> list[dict]:
    rows = [
        {"transactionid": 1},
        {
            "transactionid": -2,
            "transactiondt": -1,
            "transactionamt": NAN,
            "card1": 7,
            "v2": NAN,
        },
        {"transactionid": 3, "transactiondt": 0, "transactionamt": -0.0, "country": ""},
        {
            "transactionid": 4,
            "transactiondt": 5,
            "transactionamt": 1e15,
            "channel": "all",
        },
        {
            "transactionid": 2**62 + 1,
            "transactiondt": 5,
            "c1": -3,
            "m1": "F ",
            "m2": "f",
        },
        {
            "transactionid": 2**62 + 2,
            **dict.fromkeys(schema.VELOCITY_COUNTS, -2),
            "card1": 7,
        },
        {
            "transactionid": 5,
            "channel": "no amounts",
            "country": "NG",
            "currency": "KES",
        },
        *_make_hot_key_transactions(100, 500, 150 * DAY),
        *(
            {"transactionid": 700 + i, "transactiondt": 9, "card1": -i}
            for i in range(5)
        ),
    ]
    return [{**row, "isfraud": int(row["transactionid"] % 50 == 0)} for row in rows]


def _make_unlabelled_transactions() -> list[dict]:
    return [
        {"transactionid": 1},
        {
            "transactionid": 4,
            "transactiondt": 5,
            "transactionamt": 3.0,
            "country": "UG",
        },
        *(
            {"transactionid": 10 + i, "transactiondt": 200 * DAY + offset, "card1": 8}
            for i, offset in enumerate(
                (0, 600, 1200, 1801, 3600, DAY, 7 * DAY, 40 * DAY)
            )
        ),
        *_make_hot_key_transactions(1000, 150, 200 * DAY),
    ]


def _make_sessions() -> list[dict]:
    chain_edges = [
        (700 + i + offset, f"link {i}") for i in range(4) for offset in (0, 1)
    ]
    return [
        {},
        {"transactionid": 1},
        {
            "transactionid": 4,
            "devicetype": "",
            "deviceinfo": "",
            "id_01": NAN,
            "id_02": 1.0,
        },
        {"transactionid": 999_999, "deviceinfo": "of no transaction"},
        *(
            {"transactionid": 100, "deviceinfo": f"retry {i % 40}", "id_03": i}
            for i in range(400)
        ),
        *(
            {"transactionid": txn_id, "deviceinfo": device}
            for txn_id, device in chain_edges
        ),
    ]


def _make_transaction_files() -> list[dict]:
    return make_file_records(
        None,
        "",
        "\n",
        SHORT_HEADER,
        "transactionid,TransactionAmt\n1,2\n",
        f'{BOM}{SHORT_HEADER},C1,C2,M1\r\n4, 2.5 ,"K,E","a""b",3.0,NA,-1,-2,F\r\n\r\n20,1e2\r\n',
        f'{SHORT_HEADER},country,extra,isFraud\n4,1,KE,p2p,1,1,NG,x,?\n21,1,"KE,p2p,1,1\n',
        f"{SHORT_HEADER}\n22,inf,KE\n23,1,KE,p2p,1.5\n,1\n24,1,KE,p2p,1,1,1\n{SHORT_HEADER}\n25",
    )


def _make_session_files() -> list[dict]:
    header = "DeviceInfo,TransactionID,id_01"
    original = f'{header}\n"a, b",4,1\nc,30,x\nc,30,\n'
    files = make_file_records(original, f"{header}\nsent again,4,9\n", "id_01\n1")
    files[1]["file_name"] = files[0]["file_name"]
    return files


def _make_requests() -> list[dict]:
    payloads = [
        None,
        "",
        "[]",
        '{"records": [1]}',
        '{"records": [{}]}',
        make_request_payload(),
        make_request_payload({"unknown": 1}),
        make_request_payload(MINIMAL_RECORD)[:-3],
        make_request_payload(MINIMAL_RECORD) + " trailing",
        make_request_payload(MINIMAL_RECORD | {"C1": "3"}),
        make_request_payload(
            MINIMAL_RECORD | {"C1": 3.0, "M1": "", "isFraud": [1]}, {"TransactionID": 4}
        ),
    ]
    rows = [
        {"request_id": request_id, "received_at": MONDAY, "payload": payload}
        for request_id, payload in enumerate(payloads)
    ]
    return rows + rows[-2:] * 10


def _scores() -> list[dict]:
    boundary_scores = [
        None,
        NAN,
        -0.1,
        0.0,
        0.05,
        0.1,
        0.4,
        0.7,
        0.7499999999999999,
        0.75,
        0.9,
        1.0,
        1.5,
    ]
    rows = [
        *(
            (1, 100 + i, score, MONDAY + timedelta(hours=23 * i - 1))
            for i, score in enumerate(boundary_scores)
        ),
        *((2, 100, 0.5, MONDAY) for _ in range(400)),
        *((2, 100 + i, 0.5, None) for i in range(120)),
        (3, 101, 0.2, MONDAY),
        (4, 999_999, None, None),
    ]
    return [
        dict(zip(("run_id", "transactionid", "score", "scored_at"), row))
        for row in rows
    ]


def _make_runs() -> list[dict]:
    features = [
        {"feature": "b", "gain_importance": 1},
        {"feature": "a", "gain_importance": 1.0},
    ]
    report = {
        "rows_train": "many",
        "best_threshold_by_f1": {"threshold": "0.3", "f1": 0.12345},
        "best_threshold": 0.5,
        "confusion_matrix_at_best_threshold": [[1], [2.5, 3]],
        "top_25_features": [
            *features,
            7,
            {"feature": 1, "gain_importance": 2},
            {"feature": "c"},
        ],
    }
    return [
        {
            "run_id": 1,
            "from_dt": -5,
            "until_dt": 2**62,
            "summary_json": json.dumps(report),
        },
        {
            "run_id": 2,
            "from_dt": 150 * DAY,
            "until_dt": 150 * DAY + 2,
            "summary_json": "[1]",
        },
        {"run_id": 5, "from_dt": 9, "until_dt": 0, "summary_json": '{"rows_test": 1'},
        {"run_id": 6},
    ]


def _make_outcomes() -> list[dict]:
    rows = [
        *[(1, 4, 10, 1)] * 40,
        (2, 4, 10, 0),
        (3, 4, None, 1),
        (4, 4, 11, None),
        (5, 1, None, 1),
        (6, None, 5, 1),
        (7, 3, 5, 2),
    ]
    return [
        dict(zip(("outcome_id", "transactionid", "outcomedt", "isfraud"), row))
        for row in rows
    ]


def write_tables(data_dir: Path) -> None:
    """Write two files per feed: the smallest sample dataset and the edge-case rows."""
    edge_cases = [
        (schema.LABELLED, _make_labelled_transactions()),
        (schema.UNLABELLED, _make_unlabelled_transactions()),
        (schema.SESSIONS, _make_sessions()),
        (schema.TRANSACTION_FILES, _make_transaction_files()),
        (schema.SESSION_FILES, _make_session_files()),
        (schema.REQUESTS, _make_requests()),
        (schema.SCORES, _scores()),
        (schema.RUNS, _make_runs()),
        (schema.OUTCOMES, _make_outcomes()),
    ]
    for feed, records in edge_cases:
        write_feed_file(data_dir, feed, read_feed(get_sample_data_dir("sf0.001"), feed))
        write_feed_file(data_dir, feed, create_feed_table(feed, records))
