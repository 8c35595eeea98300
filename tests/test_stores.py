"""Test that merges are idempotent, independent of order and batching, and crash-safe."""

import pytest

from riskloom import runtime
from riskloom.operators.reshape import pack_column_blocks
from riskloom.plans import ingestion_sql
from riskloom.schema import (
    OUTCOMES,
    SESSION_FILES,
    SESSIONS,
    TRANSACTION_FILES,
    UNLABELLED,
)
from riskloom.sources.batch_table import BatchTable, UpsertTable
from riskloom.sources.stores import IdentityStore, LabelStore, TransactionStore
from riskloom.sources.tables import read_all_transactions, read_table
from tests.odd_rows import SHORT_HEADER, make_file_records
from tests.support import (
    assert_same_table,
    crash_before_commit,
    create_feed_df,
    create_df,
    rows_of,
    corrupt_ranges_except,
    run_duckdb_query,
)


def make_out_of_order_batches(df, key: str) -> list:
    """Return batches of even, odd, then replayed even keys, so redelivered files arrive first."""
    return [df.filter(f"{key} % 2 = {remainder}") for remainder in (0, 1, 0)]


def test_transactions_merge_in_any_order(spark, odd_data, tmp_path):
    store = TransactionStore(spark, str(tmp_path))
    store.start_from(read_table(spark, str(odd_data), UNLABELLED))

    for files_df in make_out_of_order_batches(
        read_table(spark, str(odd_data), TRANSACTION_FILES), "file_id"
    ):
        store.merge(files_df)

    expected = run_duckdb_query(ingestion_sql.UPSERT_TRANSACTIONS, odd_data)
    assert_same_table(pack_column_blocks(store.read()).toArrow(), expected)


def test_failed_merge_leaves_table_readable_and_can_be_retried(
    spark, odd_data, tmp_path
):
    store = TransactionStore(spark, str(tmp_path))
    store.start_from(read_table(spark, str(odd_data), UNLABELLED))
    files_df = read_table(spark, str(odd_data), TRANSACTION_FILES)

    with crash_before_commit("current_transactions"), pytest.raises(OSError):
        store.merge(files_df)
    assert set(rows_of(store.read(), "merge_action")) == {("kept",)}

    store.merge(files_df)
    expected = run_duckdb_query(ingestion_sql.UPSERT_TRANSACTIONS, odd_data)
    assert_same_table(pack_column_blocks(store.read()).toArrow(), expected)


def test_sessions_merge_in_any_order(spark, odd_data, tmp_path):
    store = IdentityStore(spark, str(tmp_path))
    store.start_from(read_table(spark, str(odd_data), SESSIONS))

    for files_df in make_out_of_order_batches(
        read_table(spark, str(odd_data), SESSION_FILES), "file_id"
    ):
        store.merge(files_df)

    expected = run_duckdb_query(ingestion_sql.MERGE_IDENTITY_ROLLUP, odd_data)
    assert_same_table(store.read().toArrow(), expected)


def test_late_arriving_older_outcome_does_not_overwrite_label(
    spark, odd_data, tmp_path
):
    store = LabelStore(spark, str(tmp_path))
    store.start_from(read_all_transactions(spark, str(odd_data)))

    for outcomes_df in make_out_of_order_batches(
        read_table(spark, str(odd_data), OUTCOMES), "outcome_id"
    ):
        store.merge(outcomes_df)

    expected = run_duckdb_query(ingestion_sql.MERGE_LABEL_FEEDBACK, odd_data)
    assert_same_table(store.read().toArrow(), expected)


def test_small_commits_are_compacted_without_data_loss(spark, tmp_path):
    append_table = BatchTable(spark, str(tmp_path / "appended"))
    upsert_table = UpsertTable(spark, str(tmp_path / "upserted"), ["key"])
    rows = [(i % 5 if i else -1, i) for i in range(18)]

    for row in rows:
        for table in (append_table, upsert_table):
            table.commit(create_df(spark, "key int, number int", [row]).coalesce(1))

    assert rows_of(append_table.read()) == sorted(rows)
    assert rows_of(upsert_table.read()) == sorted(dict(rows).items())
    assert (
        len({file.rpartition("/")[0] for file in append_table.read().inputFiles()}) == 3
    )
    assert rows_of(spark.read.parquet(append_table.path), "key", "number") == sorted(
        rows
    )


def test_merge_applies_only_given_files_regardless_of_size(either_spark, tmp_path):
    file_contents = (f"{SHORT_HEADER}\n{txn_id},5" for txn_id in (1, 2, 3))
    files_df = create_feed_df(
        either_spark, TRANSACTION_FILES, make_file_records(*file_contents)
    )
    store = TransactionStore(either_spark, str(tmp_path))
    store.start_from(create_feed_df(either_spark, UNLABELLED, []))
    store.lines.load(files_df)

    store.merge(files_df.filter("file_id != 2"))

    assert rows_of(store.read(), "file_id") == [(1,), (3,)]


def test_session_merge_reads_only_matching_range_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(runtime.ROWS_PER_RANGE, "100")
    store = IdentityStore(session, str(tmp_path))
    store.start_from(session.range(1000).toDF("transactionid"))
    assert corrupt_ranges_except(tmp_path / "starting_sessions", {0, 9}) >= 8

    store.merge(
        create_feed_df(
            session, SESSION_FILES, make_file_records("TransactionID\n20\n980")
        )
    )

    assert rows_of(store.read().filter("session_count = 2"), "transactionid") == [
        (20,),
        (980,),
    ]
