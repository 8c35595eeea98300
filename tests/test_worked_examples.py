"""Tests that run jobs on small inputs and check them against hand-calculated results."""

import json
from datetime import date, timedelta
from math import inf, log

import pytest

from riskloom.plans import (
    entities,
    evaluation,
    exploration,
    features,
    monitoring,
    quality,
)
from riskloom.schema import LABELLED, RUNS, SCORES, SESSIONS, UNLABELLED
from tests.odd_rows import DAY, MONDAY
from tests.support import NAN, assert_same_rows, write_feed_file, create_feed_table

FEEDS = dict(
    train=LABELLED, test=UNLABELLED, sessions=SESSIONS, scores=SCORES, runs=RUNS
)


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a job runner that takes each table as a space-separated header followed by rows."""

    def run_job(job, **tables):
        for name, feed in FEEDS.items():
            header, *rows = tables.get(name, [""])
            records = (dict(zip(header.split(), row, strict=True)) for row in rows)
            write_feed_file(tmp_path, feed, create_feed_table(feed, records))
        return job(spark, str(tmp_path)).collect()

    return run_job


def make_run_summary_json(threshold: float) -> str:
    return json.dumps({"best_threshold_by_f1": {"threshold": threshold}})


def test_numeric_drift(result_of):
    rows = result_of(
        monitoring.numeric_feature_drift,
        train=["v1", (1.0,), (1.0,), (2.0,), (None,)],
        test=["v1", (0.0,), (1.5,), (2.0,), (3.0,)],
    )

    # Bin counts for <= 1, (1, 2], > 2 and missing are 2, 1, 0, 1 in train and 1, 2, 1, 0 in test.
    psi = 2 * 0.25 * log(2) + 2 * (0.25 - 0.0001) * log(2500)
    actual = [row for row in rows if row.feature in ("v1", "v2")]
    assert_same_rows(actual, [("v1", psi, 0.25, 0.0), ("v2", 0.0, 1.0, 1.0)])


def test_category_drift(result_of):
    rows = result_of(
        monitoring.category_drift,
        train=["country", ("KE",), ("KE",), ("NG",), (None,)],
        test=["country", ("KE",), ("ke",), ("ke",), ("",), (None,)],
    )

    actual = [row for row in rows if row.column_name in ("country", "channel")]
    assert_same_rows(
        actual, [("country", 3, 4, 2, 0.6, 0.6), ("channel", 1, 1, 0, 0.0, 0.0)]
    )


def test_weekly_score_drift(result_of):
    sunday = MONDAY + timedelta(days=6, hours=23)
    next_monday = MONDAY + timedelta(days=7)
    scores = [
        (MONDAY, 0.1),
        (sunday, 0.9),
        (next_monday, 0.0),
        (next_monday, 1.5),
        (None, 0.5),
    ]

    rows = result_of(
        monitoring.weekly_score_drift,
        scores=["run_id scored_at score", *((1, *s) for s in scores)],
    )

    psi = 0.5 * log(2) + (0.5 - 0.0001) * log(5000)
    assert_same_rows(
        rows, [(1, date(2024, 1, 1), 2, 0.5, 0.0), (1, date(2024, 1, 8), 1, 0.0, psi)]
    )


def test_entity_reputation(result_of):
    columns = "transactionid transactiondt card1 r_emaildomain channel"

    rows = result_of(
        entities.entity_reputation,
        train=[
            f"{columns} isfraud",
            (1, 0, 7, "a", "p2p", 1),
            (2, DAY - 1, 7, "b", "p2p", 0),
            (3, DAY, 7, "a", None, 0),
            (4, None, 7, "a", "p2p", 1),
        ],
        test=[columns, (5, 2 * DAY, 7, "A", "p2p")],
    )

    assert_same_rows(
        rows,
        [
            ("train", 1, 0, None, 0, None, 0, None),
            ("train", 2, 0, None, 0, None, 0, None),
            ("train", 3, 2, 0.5, 1, 1.0, None, None),
            ("train", 4, None, None, None, None, None, None),
            ("test", 5, 3, 1 / 3, 0, None, 2, 0.5),
        ],
    )


DEVICE_USAGE_TABLES = {
    "train": [
        "transactionid transactiondt card1 isfraud",
        *(
            (1, 10, 7, 1),
            (2, 10, 7, 0),
            (3, 50, None, 0),
            (4, DAY, 8, 0),
            (5, None, 9, 1),
        ),
    ],
    "test": ["transactionid transactiondt card1", (6, 30 * DAY, 7)],
    "sessions": [
        "transactionid deviceinfo",
        *((txn_id, "till") for txn_id in (1, 1, 2, 3, 4, 5, 6, 99)),
        *((6, "phone"), (6, None)),
    ],
}


def test_device_history(result_of):
    assert_same_rows(
        result_of(entities.device_history_features, **DEVICE_USAGE_TABLES),
        [
            ("train", 1, "till", 0, 0, 0),
            ("train", 2, "till", 0, 0, 0),
            ("train", 3, "till", 2, 1, 40),
            ("train", 4, "till", 3, 1, DAY - 10),
            ("test", 6, "till", 4, 2, 30 * DAY - 10),
            ("test", 6, "phone", 0, 0, 0),
        ],
    )


def test_device_reputation(result_of):
    assert_same_rows(
        result_of(entities.device_reputation, **DEVICE_USAGE_TABLES),
        [
            *(("train", txn_id, "till", 0, None) for txn_id in (1, 2, 3)),
            ("train", 4, "till", 3, 1 / 3),
            ("train", 5, "till", None, None),
            ("test", 6, "till", 4, 0.25),
            ("test", 6, "phone", 0, None),
        ],
    )


def test_account_takeover_signals(result_of):
    columns = (
        "transactionid transactiondt card1 addr1 r_emaildomain currency transactionamt"
    )

    rows = result_of(
        entities.account_takeover_signals,
        train=[
            columns,
            (1, 10, 7, 0.0, "a", "KES", 0.1),
            (2, 10, 7, 5.0, "b", "KES", -4.0),
            (3, 20, 7, -0.0, "A", "KES", 1e17),
            (4, 20, 7, 6.0, "A", "NGN", 3.0),
            (5, None, 7, 9.0, "z", "NGN", 1.0),
        ],
        test=[
            columns,
            (6, 90 * DAY, 7, 9.0, "b", "NGN", -6.0),
            (7, 99, 7, inf, None, "KES", inf),
        ],
        sessions=[
            "transactionid deviceinfo",
            (1, "x"),
            (3, "x"),
            (3, "y"),
            (4, "x"),
            (6, "y"),
        ],
    )

    assert_same_rows(
        rows,
        [
            *(("train", txn_id, None, None, None, None) for txn_id in (1, 2, 5)),
            ("train", 3, 1, 0, 1, 1e18),
            ("train", 4, 0, 1, 1, None),
            ("test", 6, 0, 1, 0, -2.0),
            ("test", 7, None, None, None, None),
        ],
    )


def test_shadow_run_comparison(result_of):
    rows = result_of(
        evaluation.shadow_run_comparison,
        train=["transactionid isfraud", (1, 1), (2, 1), (3, 0), (4, 0)],
        scores=[
            "run_id transactionid score",
            *(
                (1, 1, 0.2),
                (1, 1, 0.5),
                (1, 2, 0.9),
                (1, 3, 0.4),
                (1, 4, 0.9),
                (1, 9, 0.9),
            ),
            *((2, 1, 0.7), (2, 2, 0.8), (2, 3, 1.0), (2, 4, NAN), (2, 9, 0.9)),
        ],
        runs=["run_id summary_json", (1, make_run_summary_json(0.5))],
    )

    assert_same_rows(rows, [(1, 2, 3, 1, 1, 1, 1, 0, 0.3)])


def test_recall_at_review_budget(result_of):
    rows = result_of(
        evaluation.recall_at_review_budget,
        train=[
            "transactionid isfraud",
            *((n, int(n in (2, 3, 9, 20))) for n in range(1, 22)),
        ],
        scores=[
            "run_id transactionid score",
            *((1, n, 0.9 if n < 3 else 1 / n) for n in range(1, 22)),
        ],
    )

    assert_same_rows(
        rows,
        [
            (1, 1, 1, 0, 0.9, 0.0, 0.0),
            (1, 2, 1, 0, 0.9, 0.0, 0.0),
            (1, 5, 2, 1, 0.9, 0.5, 0.25),
            (1, 10, 3, 2, 1 / 3, 2 / 3, 0.5),
            (1, 20, 5, 2, 0.2, 0.4, 0.5),
        ],
    )


def test_channel_alarm_performance(result_of):
    rows = result_of(
        evaluation.channel_alarm_performance,
        train=[
            "transactionid channel currency transactionamt isfraud",
            *(
                (1, "p2p", "KES", 30.0, 1),
                (2, "p2p", "KES", -5.0, 1),
                (3, "p2p", "KES", 8.0, 1),
            ),
            *((4, "p2p", "NGN", 9.0, 0), (5, None, "KES", 9.0, 1)),
        ],
        scores=[
            "run_id transactionid score",
            *(
                (1, 1, 0.5),
                (1, 1, 2.0),
                (1, 2, 0.6),
                (1, 3, 0.4),
                (1, 4, 0.5),
                (1, 4, 0.1),
            ),
            *((1, 4, None), (1, 5, 0.9)),
        ],
        runs=["run_id summary_json", (1, make_run_summary_json(0.5))],
    )

    assert_same_rows(
        rows,
        [
            (1, "p2p", "KES", 0, 0, 1, 3, 60.0, 8.0),
            (1, "p2p", "NGN", 1, 1, 0, 0, 0.0, 0.0),
        ],
    )


def test_score_file_validation(result_of):
    rows = result_of(
        quality.validate_score_files,
        train=["transactionid transactiondt", (1, 10), (2, 19), (3, 20), (4, None)],
        scores=[
            "run_id transactionid score",
            *(
                (1, 1, 0.0),
                (1, 2, 1.0),
                (2, 2, 0.5),
                (2, 2, 1.1),
                (2, 4, NAN),
                (9, 1, 0.5),
            ),
        ],
        runs=["run_id from_dt until_dt", (1, 10, 20), (2, 19, 30), (3, None, 30)],
    )

    assert_same_rows(
        rows,
        [
            (1, 2, 2, 0, 0, 0, 0, True),
            (2, 2, 3, 1, 1, 1, 2, False),
            (3, 0, 0, 0, 0, 0, 0, True),
        ],
    )


def test_candidate_risk_flags(result_of):
    columns = "transactionid recipient_account_age_days sender_prev_txn_count transactionamt c1 m1"

    rows = result_of(
        features.candidate_risk_flags,
        train=[
            columns,
            *((n, n, 11 - n, n, n, "F" if n > 8 else "T") for n in range(1, 11)),
        ],
        test=[columns, (11, 1, 2, 9.0, 8, "F"), (12, None, -1, 8.9, 9, "f")],
    )

    assert_same_rows(
        (row[1:] for row in rows if row.transactionid in (1, 5, 10, 11, 12)),
        [
            (1, 1, 0, 0, 0, 0, 0, 0, 0),
            (5, 0, 0, 0, 0, 0, 0, 0, 0),
            (10, 0, 1, 1, 1, 1, 0, 1, 1),
            (11, 1, 0, 1, 0, 1, 1, 0, 0),
            (12, 0, 1, 0, 1, 0, 0, 0, 0),
        ],
    )


def test_amount_ranks(result_of):
    amounts = [(1, 5.0), (2, 5.0), (3, -1.0), (4, 9.0), (5, NAN)]

    assert_same_rows(
        result_of(
            exploration.amount_ranks, train=["transactionid transactionamt", *amounts]
        ),
        [
            (3, 1, 0, 0.25, 1.0),
            (1, 2, 3, 0.625, 0.625),
            (2, 3, 6, 0.625, 0.625),
            (4, 4, 9, 1.0, 0.25),
            (5, None, None, None, None),
        ],
    )


def test_dictionary_violations(result_of):
    columns = "transactionid transactiondt transactionamt country currency channel card_type m6 c8"

    rows = result_of(
        quality.dictionary_violations,
        train=[
            columns,
            (1, 0, 1.0, "KE", None, "p2p", None, None, 0),
            (2, 0, NAN, "KE", "NGN", "p2p", "debit", "t", -1),
        ],
        test=[columns, (3, 0, 1.0, "ke", "KES ", "cash", "", "T", None)],
    )

    train_violations = (
        "missing_core",
        "currency_mismatch",
        "match_flag",
        "negative_count",
    )
    test_violations = ("country", "currency", "channel", "card_type")
    assert_same_rows(
        rows,
        [
            *(("train", 2, r) for r in train_violations),
            *(("test", 3, r) for r in test_violations),
        ],
    )


def test_input_column_health(result_of):
    sessions = [("", 0.0), ("a", -0.0), ("A", NAN), ("a", 2.5), (None, None)]

    rows = result_of(
        quality.input_column_health, sessions=["deviceinfo id_01", *sessions]
    )

    assert len(rows) == 135
    assert_same_rows(
        (
            row[1:]
            for row in rows
            if row.column_name in ("deviceinfo", "id_01", "id_02", "isfraud")
        ),
        [
            ("deviceinfo", 5, 1, 3, None, None),
            ("id_01", 5, 2, 2, 0.0, 2.5),
            ("id_02", 5, 5, 0, None, None),
            ("isfraud", 0, 0, 0, None, None),
        ],
    )


def test_run_summaries_tolerate_duplicate_and_unknown_keys(result_of):
    reports = [
        '{"rows_train":5,"best_threshold_by_f1":{"threshold":0.3,"f1":0.1,"f1":0.2}}',
        '{"rows_train":"5","rows_train":6.0,"_end":"x","end":true,"other":{"a":1,"a":2}}',
        '{"rows_train":7},{"end":true}',
    ]

    rows = result_of(
        monitoring.load_run_summaries, runs=["run_id summary_json", *enumerate(reports)]
    )

    assert_same_rows(
        ((row.readable, row.rows_train, row.threshold, row.f1) for row in rows),
        [(True, 5, 0.3, 0.2), (True, 6, None, None), (False, None, None, None)],
    )
