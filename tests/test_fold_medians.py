"""Test that imputation medians for large training folds are exact and need few data scans."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr

from riskloom import runtime
from riskloom.model.training import BACKTEST_FRACTIONS, Folds, backtest
from riskloom.operators import brackets, features
from riskloom.operators.identity import aggregate_sessions
from riskloom.operators.quantiles import compute_column_medians
from riskloom.schema import ABSENT_COLUMNS, LABELLED, SESSIONS
from tests.support import (
    FAST_TRAINING_SETTINGS,
    create_feed_df,
    get_physical_plan,
    rows_of,
)

CAPPED_FIT_SETTINGS = replace(FAST_TRAINING_SETTINGS, trees=1, max_fit_rows=50)


@pytest.fixture(scope="module")
def inputs(spark):
    """Return synthetic transactions and a session rollup with drift, so medians differ by fold."""
    transactions = (
        {
            "transactionid": i,
            "transactiondt": i // 3,
            "transactionamt": 1.5 * i,
            "country": None if i % 4 == 0 else f"c{i // 45}",
            "channel": f"h{i * i % 7}",
            "card_bank": f"b{int(i**0.5)}",
            "currency": "late" if i >= 160 else f"early{i % 2}",
            "v17": None if i % 3 == 0 else float(i),
            "isfraud": int(i % 9 == 0),
        }
        for i in range(200)
    )
    sessions = ({"transactionid": i, "id_01": 2.0 * i} for i in range(50, 200))
    return (
        runtime.stage(create_feed_df(spark, LABELLED, transactions), "labelled"),
        runtime.stage(
            aggregate_sessions(create_feed_df(spark, SESSIONS, sessions)), "rollup"
        ),
    )


def assert_exact_fill_values(labelled_df, folds: Folds) -> None:
    train_pdf = folds.builder.transform(
        labelled_df.where(folds.is_training), keep=()
    ).toPandas()
    medians = train_pdf.median().fillna(0.0)

    assert rows_of(folds.fill_values) == sorted(
        zip(train_pdf.columns, train_pdf.isna().sum(), medians)
    )


def test_backtest_steps_share_median_scans(inputs):
    with (
        patch.object(brackets, "_tally", wraps=brackets._tally) as tally_spy,
        patch.object(
            features, "with_identity", wraps=features.with_identity
        ) as join_spy,
    ):
        assert backtest(*inputs, CAPPED_FIT_SETTINGS).count() == 3

    assert (
        sum(
            "v17" in get_physical_plan(call.args[0])
            for call in tally_spy.call_args_list
        )
        == 1
    )
    assert join_spy.call_count == 3 + 1


def test_each_backtest_step_uses_medians_from_its_training_fold(inputs):
    absent_columns = expr("IF(transactionid < 30, array('card_bank', 'c1'), array())")
    labelled_df = inputs[0].withColumn(ABSENT_COLUMNS, absent_columns)
    settings = replace(CAPPED_FIT_SETTINGS, max_fit_rows=80)

    splits = Folds.walking_forward(labelled_df, inputs[1], BACKTEST_FRACTIONS, settings)

    assert [folds.is_stored_whole for folds in splits] == [True, False, False]
    for folds in splits:
        assert_exact_fill_values(labelled_df, folds)


def test_subset_medians_handle_overlap_empty_subsets_and_biased_samples(either_spark):
    input_df = either_spark.range(600).selectExpr(
        "id", "sqrt(id) AS a", "nullif(id % 5, 0) AS b"
    )
    conditions = [expr(sql) for sql in ("id < 400", "false", "id >= 300")]
    sample_df = input_df.where("id < 400")

    actual = brackets.bracketed_medians_by_subset(
        input_df, ["b", "a"], [(c, sample_df) for c in conditions]
    )

    expected = (
        compute_column_medians(input_df.where(condition), ["b", "a"])
        for condition in conditions
    )
    assert [*map(rows_of, actual)] == [*map(rows_of, expected)]
