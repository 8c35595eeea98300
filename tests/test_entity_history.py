"""Tests that the regular and hot-key code paths produce the same point-in-time features."""

import random
from unittest.mock import patch

import pytest

from riskloom import runtime
from riskloom.functions.numeric import DAY, HOUR, WEEK
from riskloom.operators import history, joins
from tests.support import assert_same_rows, create_df, rows_of, count_shuffles

PAYMENTS_SCHEMA = "transactionid bigint, card1 bigint, transactiondt bigint"
# Covers ties, both sides of each window boundary, negative timestamps and a long gap.
BOUNDARY_TIMES = [
    None,
    -WEEK,
    -1,
    0,
    0,
    1,
    HOUR,
    HOUR + 1,
    DAY,
    DAY + 1,
    WEEK,
    WEEK + 1,
    9 * WEEK,
]


def make_edge_case_payments() -> list[tuple]:
    """Build payments with hot account 0, small accounts, null accounts and times, and duplicates."""
    rng = random.Random(3)
    accounts = [*[0] * 80, *[None] * 20, *[*range(1, 41)] * 4]
    rows = [
        (txn_id, account, rng.choice(BOUNDARY_TIMES))
        for txn_id, account in enumerate(accounts)
    ]
    return rows + rows[::7]


def test_oversized_groups_are_detected_by_share_or_row_count(spark):
    session = spark.newSession()
    df = session.range(10_000).selectExpr(
        "CASE WHEN id < 3000 THEN -1 WHEN id < 3200 THEN -2 WHEN id < 7000 THEN id END AS key"
    )

    def find_oversized_keys(max_rows_per_task: int) -> list[tuple]:
        session.conf.set(runtime.ROWS_PER_TASK, max_rows_per_task)
        return rows_of(df.filter(joins.is_in_oversized_group(df, "key")).distinct())

    assert find_oversized_keys(5000) == [(-1,)]
    assert find_oversized_keys(100) == [(-2,), (-1,)]


@pytest.mark.parametrize(
    "payments", [make_edge_case_payments(), [(1, None, None)] * 20, []]
)
def test_account_velocity_matches_brute_force(either_spark, payments):
    def reference_velocity(account: int | None, time: int | None) -> tuple:
        if account is None or time is None:
            return (None,) * 4
        ages = [
            time - t
            for _, a, t in payments
            if a == account and t is not None and t < time
        ]
        counts = (sum(age <= window for age in ages) for window in (HOUR, DAY, WEEK))
        return *counts, min(ages, default=None)

    result = history.with_account_velocity(
        create_df(either_spark, PAYMENTS_SCHEMA, payments)
    )

    expected = [(a, t, txn_id, *reference_velocity(a, t)) for txn_id, a, t in payments]
    assert_same_rows(result.collect(), expected)


def test_non_skewed_accounts_are_shuffled_once(huge_spark):
    payments_df = huge_spark.range(600).selectExpr(
        "id % 200 AS card1", "id AS transactiondt"
    )

    assert count_shuffles(history.with_account_velocity(payments_df)) == 1


def test_only_hot_accounts_use_skew_join(huge_spark):
    with patch.object(
        history, "join_skewed", side_effect=joins.join_skewed
    ) as mock_join:
        history.with_account_velocity(
            create_df(huge_spark, PAYMENTS_SCHEMA, make_edge_case_payments())
        )

    assert rows_of(mock_join.call_args.args[0].select("card1").distinct()) == [(0,)]
