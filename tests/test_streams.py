"""Test that monitoring streams produce the same table regardless of order, batching and failures."""

import numpy as np
import pytest

from riskloom.plans import streams, streams_sql
from riskloom.schema import (
    LABELLED,
    OUTCOMES,
    REQUESTS,
    RUNS,
    SCORES,
    SESSIONS,
    UNLABELLED,
)
from riskloom.sources.tables import read_stream
from riskloom.streaming.monitors import LatestVerdicts
from tests.support import (
    assert_same_table,
    crash_before_commit,
    write_feed_file,
    create_feed_table,
    read_feed,
    rows_of,
    run_duckdb_query,
)


@pytest.mark.parametrize(
    ("name", "feeds", "failing_table"),
    [
        ("stream_identity_enrichment", (UNLABELLED, SESSIONS), "identity_evidence"),
        ("stream_daily_score_monitor", (SCORES,), "daily_scores"),
        ("stream_latest_outcomes", (OUTCOMES,), "verdicts"),
        ("stream_account_bursts", (UNLABELLED,), "payment_groups"),
    ],
)
def test_out_of_order_batches_with_restarts(
    spark, odd_data, tmp_path, name, feeds, failing_table
):
    def run_stream():
        return getattr(streams, name)(spark, str(tmp_path), str(tmp_path / "out"))

    def write_batch(batch_index: int) -> None:
        for feed in feeds:
            table = read_feed(odd_data, feed)
            shuffled_indices = np.random.default_rng(1).permutation(len(table))
            write_feed_file(
                tmp_path, feed, table.take(shuffled_indices[batch_index::3])
            )

    for feed in (LABELLED, RUNS):
        write_feed_file(tmp_path, feed, read_feed(odd_data, feed))
    write_batch(0)
    run_stream()
    write_batch(1)
    with crash_before_commit(failing_table), pytest.raises(
        Exception, match="made up by the test"
    ):
        run_stream()
    write_batch(2)

    expected = run_duckdb_query(getattr(streams_sql, name.upper()), odd_data)
    assert_same_table(run_stream().toArrow(), expected)


def test_replaying_committed_batch_is_idempotent(spark, tmp_path):
    def ingest_outcome(outcome_id: int):
        outcome = {
            "outcome_id": outcome_id,
            "transactionid": 1,
            "isfraud": outcome_id % 2,
        }
        write_feed_file(tmp_path, OUTCOMES, create_feed_table(OUTCOMES, [outcome]))
        return streams.stream_latest_outcomes(spark, str(tmp_path), str(tmp_path))

    ingest_outcome(1)
    ingest_outcome(2)
    # Simulate a crash between the table commit and Spark's checkpoint commit.
    for commit_file in (tmp_path / "latest_outcomes" / "progress" / "commits").glob(
        "*1*"
    ):
        commit_file.unlink()

    assert rows_of(ingest_outcome(3), "outcome_id", "decided_outcomes", "disputed") == [
        (3, 3, True)
    ]


def test_late_payment_merges_two_bursts(spark, tmp_path):
    def ingest_payments(*timestamps: int):
        payments = [
            {"transactionid": ts, "card1": 1, "transactiondt": ts} for ts in timestamps
        ]
        write_feed_file(tmp_path, UNLABELLED, create_feed_table(UNLABELLED, payments))
        return rows_of(
            streams.stream_account_bursts(spark, str(tmp_path), str(tmp_path))
        )

    assert ingest_payments(0, 1, 600, 1800, 1801, 1802, 2403) == [
        (1, 0, 600, 3),
        (1, 1800, 1802, 3),
    ]
    assert ingest_payments() == [(1, 0, 600, 3), (1, 1800, 1802, 3)]
    assert ingest_payments(1200) == [(1, 0, 1802, 7)]


def test_stream_reads_csv_with_header(spark, tmp_path):
    lines = [
        "isfraud,transactionid,outcome_id,outcomedt,reported_by",
        "1,7,1,5,NA",
        "0,7,2,,audit",
    ]
    (tmp_path / "review_outcomes.csv").write_text("\n".join(lines))

    outcomes_df = streams.stream_latest_outcomes(spark, str(tmp_path))

    assert rows_of(outcomes_df) == [(7, 1, 5, None, 1, 2, True)]


def test_running_stream_processes_new_files(spark, tmp_path):
    def write_outcome(outcome_id: int, label: int) -> None:
        outcome = {"outcome_id": outcome_id, "transactionid": 1, "isfraud": label}
        write_feed_file(tmp_path, OUTCOMES, create_feed_table(OUTCOMES, [outcome]))

    write_outcome(1, label=1)
    monitor = LatestVerdicts(spark, str(tmp_path / "out"))
    stream_df = read_stream(spark, str(tmp_path / "review_outcomes.parquet"), OUTCOMES)
    query = monitor.start(stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        before_df = monitor.read()
        write_outcome(2, label=0)
        # The first call may return based on a file listing taken just before the write.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert rows_of(before_df, "isfraud") == [(1,)]
    assert rows_of(monitor.read(), "isfraud") == [(0,)]


@pytest.mark.parametrize(
    "name", [name for name in vars(streams) if name.startswith("stream_")]
)
def test_stream_returns_empty_table_for_empty_feed(spark, training_run, tmp_path, name):
    write_feed_file(tmp_path, RUNS, create_feed_table(RUNS, []))
    (tmp_path / f"{UNLABELLED.name}.csv").mkdir()
    for feed in (SESSIONS, SCORES, OUTCOMES, REQUESTS):
        (tmp_path / f"{feed.name}.parquet").mkdir()
    options = (
        {"bundle_dir": str(training_run / "bundle")} if "stream_score" in name else {}
    )

    result_df = getattr(streams, name)(spark, str(tmp_path), **options)

    assert result_df.collect() == [] and len(result_df.columns) >= 4
