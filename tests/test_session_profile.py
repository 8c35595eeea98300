"""Test that session profiles count devices exactly, with no join or single-task hot key."""

import pytest

from riskloom.operators import identity
from tests.support import assert_same_rows, create_df, get_physical_plan, rows_of

SESSIONS_SCHEMA = (
    "transactionid bigint, devicetype string, deviceinfo string, id_01 double"
)
# Synthetic sessions: duplicates, case and whitespace variants, empty strings, nulls and null IDs.
SESSION_ROWS = [
    *[(1, "mobile", "phone", 2.0)] * 2,
    *(
        (2, "mobile", device, None)
        for device in ("phone", "phone", "Phone", "phone ", "")
    ),
    (3, None, None, None),
    *[(4, "", None, 1.0), (4, "desktop", "desktop", 4.0), (4, None, None, None)],
    *[(None, "mobile", "phone", 1.0), (None, "desktop", "till", 1.0)] * 10,
]
HOT_KEY_SESSION_ROWS = [
    (5, "mobile", f"till {n % 30}" if n < 150 else None, 3.0) for n in range(200)
]


def get_executed_plan(df) -> str:
    """Run the query and return its final plan, since AQE only prunes empty branches at runtime."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_profile_handles_edge_cases_and_hot_key(either_spark):
    profile_df = identity.profile_sessions(
        create_df(either_spark, SESSIONS_SCHEMA, SESSION_ROWS + HOT_KEY_SESSION_ROWS)
    )

    assert [dtype for _, dtype in profile_df.dtypes] == ["bigint"] * 4 + ["double"] * 4
    assert_same_rows(
        profile_df.collect(),
        [
            (1, 2, 1, 1, 0.0, 0.0, 2.0, 0.0),
            (2, 5, 1, 4, 0.0, 0.0, None, 1.0),
            (3, 1, 0, 0, 1.0, 1.0, None, 1.0),
            (4, 3, 2, 1, 1 / 3, 2 / 3, 2.5, 1 / 3),
            (5, 200, 1, 30, 0.0, 0.25, 3.0, 0.0),
        ],
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [(SESSION_ROWS[:2], [(1, 2, 2.0, 0.0)]), ([], [])]
)
def test_profile_handles_missing_device_columns(spark, rows, expected):
    sessions_df = create_df(spark, SESSIONS_SCHEMA, rows).drop(
        "devicetype", "deviceinfo"
    )

    assert rows_of(identity.profile_sessions(sessions_df)) == expected


def test_unskewed_sessions_are_profiled_with_two_shuffles_and_no_join(huge_spark):
    profile_df = identity.profile_sessions(
        create_df(huge_spark, SESSIONS_SCHEMA, SESSION_ROWS)
    )

    assert get_executed_plan(profile_df).count("ShuffleQueryStage") == 2
    assert "Join" not in get_physical_plan(profile_df)


def test_hot_key_is_profiled_without_window(huge_spark):
    profile_df = identity.profile_sessions(
        create_df(huge_spark, SESSIONS_SCHEMA, HOT_KEY_SESSION_ROWS)
    )

    assert "Window" not in get_executed_plan(profile_df)
