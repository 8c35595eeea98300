"""Test that transaction scores are consistent across table, file, request and stream inputs."""

import csv
import io
import json
import math

import pytest

from riskloom import runtime
from riskloom.errors import BundleError
from riskloom.model.bundle import compute_gain_importances, load_bundle, save_bundle
from riskloom.model.explanation import ValuedTrees
from riskloom.operators import identity
from riskloom.plans import scoring, streams
from riskloom.schema import (
    OUTCOMES,
    REQUESTS,
    SESSION_FILES,
    SESSIONS,
    TRANSACTION_FILES,
    UNLABELLED,
)
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.tables import read_table
from tests.odd_rows import (
    DAY,
    MONDAY,
    SHORT_HEADER,
    make_file_records,
    make_request_payload,
)
from tests.support import (
    assert_same_rows,
    crash_before_commit,
    write_feed_file,
    create_feed_df,
    create_feed_table,
    create_df,
    read_csv_parts,
    read_feed,
    rows_of,
    get_sample_data_dir,
    corrupt_ranges_except,
)


@pytest.fixture(scope="module")
def bundle(training_run) -> str:
    return str(training_run / "bundle")


@pytest.fixture(scope="module")
def published(training_run) -> dict[int, float]:
    """Return the scores written by the training run, keyed by transaction ID."""
    scores = read_csv_parts(training_run / "scores")
    return dict(zip(scores.TransactionID, scores.isFraud))


@pytest.fixture(scope="module")
def records() -> list[dict]:
    """Return unlabelled rows with source column names, plus a review flag and label scoring must ignore."""
    return [
        {
            UNLABELLED.source_names[column]: value
            for column, value in row.items()
            if not (isinstance(value, float) and math.isnan(value))
        }
        | {"flagged_for_review": 1.0, "isFraud": 1}
        for row in read_feed(get_sample_data_dir("sf0.01"), UNLABELLED)
        .slice(0, 60)
        .to_pylist()
    ]


def to_csv_text(records: list[dict], header: list[str]) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, header, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def create_requests_table(payloads: dict[int, str]):
    rows = (
        {"request_id": request_id, "received_at": MONDAY, "payload": payload}
        for request_id, payload in payloads.items()
    )
    return create_feed_table(REQUESTS, rows)


def test_batch_scores_match_training_run(spark, bundle, published):
    scores_df = scoring.score_batch(
        spark, get_sample_data_dir("sf0.01"), bundle_dir=bundle
    )

    assert rows_of(scores_df) == sorted(published.items())
    assert len(published) == 3300


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_batch,
        scoring.answer_score_requests,
        streams.stream_score_transactions,
    ],
    ids=lambda job: job.__name__,
)
def test_scoring_raises_if_bundle_is_missing(spark, odd_data, tmp_path, job):
    with pytest.raises(BundleError, match="train a model first"):
        job(spark, str(odd_data), bundle_dir=str(tmp_path))


def test_files_are_scored_using_available_columns(
    spark, bundle, published, records, tmp_path
):
    partial_csv = to_csv_text(records, [*SHORT_HEADER.split(","), "C1", "M2", "V3"])
    (tmp_path / "partial.csv").write_text(partial_csv, newline="")
    files = make_file_records(
        to_csv_text(records, sorted([*UNLABELLED.source_types, "isFraud"])),
        partial_csv,
        "",
    )
    write_feed_file(
        tmp_path, TRANSACTION_FILES, create_feed_table(TRANSACTION_FILES, files)
    )

    scores_df = scoring.score_delivered_files(
        spark, str(tmp_path), str(tmp_path / "out"), bundle
    )

    single_file_df = scoring.score_file(
        spark, str(tmp_path / "partial.csv"), str(tmp_path), bundle
    )
    full_scores, partial_scores = (
        rows_of(
            scores_df.filter(f"file_id = {file_id}"),
            "transactionid",
            "fraud_probability",
        )
        for file_id in (1, 2)
    )
    ids = [record["TransactionID"] for record in records]
    assert full_scores == sorted((txn_id, published[txn_id]) for txn_id in ids)
    assert partial_scores == rows_of(single_file_df) != full_scores
    written_scores = read_csv_parts(tmp_path / "out" / "scores" / "file_id=1")
    assert list(written_scores.TransactionID) == ids


def test_response_preserves_record_order(spark, bundle, published, records, tmp_path):
    request_records = [*reversed(records), records[0]]
    for _ in range(2):
        write_feed_file(
            tmp_path,
            REQUESTS,
            create_requests_table(
                {1: make_request_payload(*request_records), 2: make_request_payload()}
            ),
        )
    threshold = load_bundle(spark, bundle).threshold

    accepted, rejected = rows_of(
        scoring.answer_score_requests(
            spark, str(tmp_path), str(tmp_path / "out"), bundle
        )
    )

    assert accepted[:3] == (1, "ok", len(request_records))
    assert json.loads(accepted[3]) == {
        "threshold": threshold,
        "predictions": [
            {
                "TransactionID": txn_id,
                "fraud_probability": published[txn_id],
                "recommended_action": (
                    "review" if published[txn_id] >= threshold else "approve"
                ),
            }
            for txn_id in (record["TransactionID"] for record in request_records)
        ],
    }
    assert rejected == (2, "empty", 0, None)
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected_requests"))
    assert rows_of(rejected_df) == [(2, "empty", make_request_payload())]


def test_rescoring_with_late_sessions_matches_full_recompute(
    spark, bundle, published, tmp_path
):
    for feed in (UNLABELLED, SESSIONS):
        write_feed_file(tmp_path, feed, read_feed(get_sample_data_dir("sf0.01"), feed))
    late_sessions = [
        {"transactionid": txn_id, "id_01": -90.0} for txn_id in sorted(published)[:200]
    ] * 5
    lines = "".join(f"\n{row['transactionid']},{row['id_01']}" for row in late_sessions)
    files = make_file_records(f"TransactionID,id_01{lines}")
    write_feed_file(tmp_path, SESSION_FILES, create_feed_table(SESSION_FILES, files))

    rescored = scoring.rescore_with_fresh_identity(
        spark, str(tmp_path), None, bundle
    ).collect()

    sessions_df = read_table(spark, str(tmp_path), SESSIONS).union(
        create_feed_df(spark, SESSIONS, late_sessions)
    )
    model = load_bundle(spark, bundle).with_rollup(
        identity.aggregate_sessions(sessions_df)
    )
    recomputed_scores = dict(
        model.score(read_table(spark, str(tmp_path), UNLABELLED)).collect()
    )
    assert len(rescored) == 200
    assert any(row.old_probability != row.new_probability for row in rescored)
    for row in rescored:
        assert row.new_sessions == 5
        assert row.old_probability == published[row.transactionid]
        assert row.new_probability == recomputed_scores[row.transactionid]


def test_stream_scores_transactions_exactly_once_after_crash(
    spark, bundle, published, tmp_path
):
    transactions = read_feed(get_sample_data_dir("sf0.01"), UNLABELLED)
    job_args = (spark, str(tmp_path), str(tmp_path / "out"), bundle)

    write_feed_file(tmp_path, UNLABELLED, transactions[2000:])
    streams.stream_score_transactions(*job_args)
    write_feed_file(tmp_path, UNLABELLED, transactions[:2000])
    with crash_before_commit("decisions"), pytest.raises(
        Exception, match="made up by the test"
    ):
        streams.stream_score_transactions(*job_args)
    decisions = rows_of(streams.stream_score_transactions(*job_args))

    assert [decision[:2] for decision in decisions] == sorted(published.items())
    for _, probability, threshold, action in decisions:
        assert action == ("review" if probability >= threshold else "approve")


def test_stream_deduplicates_requests_by_id(
    spark, bundle, published, records, tmp_path
):
    first_batch = {1: make_request_payload(*records[:2]), 2: "not JSON"}
    retry_with_new_id = {3: first_batch[1]}

    for payloads in (first_batch, first_batch | retry_with_new_id):
        write_feed_file(tmp_path, REQUESTS, create_requests_table(payloads))
        decisions_df = streams.stream_score_requests(
            spark, str(tmp_path), str(tmp_path), bundle
        )

    ids = [record["TransactionID"] for record in records[:2]]
    assert [decision[:4] for decision in rows_of(decisions_df)] == [
        (request_id, record_no, txn_id, published[txn_id])
        for request_id in (1, 3)
        for record_no, txn_id in enumerate(ids)
    ]
    rejected_table = BatchTable(
        spark, str(tmp_path / "request_decisions" / "rejected_requests")
    )
    assert rows_of(rejected_table.read()) == [(2, "malformed", "not JSON")]


@pytest.mark.parametrize(
    "job",
    [scoring.score_batch, streams.stream_score_transactions],
    ids=lambda job: job.__name__,
)
def test_duplicate_csv_columns_do_not_affect_scores(
    spark, bundle, published, records, tmp_path, job
):
    header, *lines = to_csv_text(records, list(UNLABELLED.source_types)).splitlines()
    text = "\n".join([f"{header},V3,v3", *(f"{line},99,99" for line in lines)])
    (tmp_path / "txn_test.csv").write_text(text)

    scores_df = job(spark, str(tmp_path), bundle_dir=bundle)

    expected = sorted(
        (row["TransactionID"], published[row["TransactionID"]]) for row in records
    )
    assert rows_of(scores_df, "transactionid", "fraud_probability") == expected


def test_batch_with_distant_ids_reads_only_matching_range_partitions(
    spark, bundle, tmp_path
):
    session = spark.newSession()
    session.conf.set(runtime.ROWS_PER_RANGE, "500")
    save_bundle(load_bundle(session, bundle), str(tmp_path))
    model = load_bundle(session, str(tmp_path))
    rollup_rows = rows_of(
        model.features.identity_rollup, "transactionid", "session_count", "range_no"
    )
    old_row = rollup_rows[100]
    new_row = rollup_rows[-100]
    assert (
        corrupt_ranges_except(tmp_path / "identity_rollup", {old_row[2], new_row[2]})
        >= 8
    )
    batch_df = create_feed_df(
        session, UNLABELLED, [{"transactionid": row[0]} for row in (old_row, new_row)]
    )

    features_df = model.for_batch(batch_df).features.transform(batch_df)

    assert rows_of(features_df, "transactionid", "session_count") == [
        old_row[:2],
        new_row[:2],
    ]


def test_contributions_reconstruct_score_and_determine_top_reason(
    spark, bundle, published, tmp_path
):
    feature_names = load_bundle(spark, bundle).features.feature_names
    unused_features = {
        row.feature
        for row in compute_gain_importances(spark, bundle).collect()
        if not row[1]
    }

    explanations_df = scoring.explain_scores(
        spark, get_sample_data_dir("sf0.01"), str(tmp_path), bundle
    )
    explanations = explanations_df.collect()

    assert {
        row.transactionid: row.fraud_probability for row in explanations
    } == published
    for row in explanations:
        contributions = dict(zip(feature_names, row.contributions, strict=True))
        odds = math.exp(row.base_log_odds + sum(row.contributions))
        assert math.isclose(odds / (1 + odds), row.fraud_probability)
        assert not any(contributions[name] for name in unused_features)
        positive_features = sorted(
            name for name in feature_names if contributions[name] > 0
        )
        assert row.top_reason == max(
            positive_features, key=contributions.get, default=None
        )
    stored_df = spark.read.parquet(str(tmp_path / "explanations"))
    assert tuple(stored_df.select("contributions.*").columns) == feature_names


def test_split_contribution_is_relative_to_weighted_leaf_mean(spark):
    ddl = """treeID int, id int, prediction double, impurityStats array<double>, leftChild int,
        rightChild int, split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>"""
    nodes = [
        (0, 0, 99.0, [8.0], 1, 2, (1, [5.0])),
        (0, 1, -1.0, [4.0], -1, -1, None),
        (0, 2, 99.0, [4.0], 3, 4, (0, [0.0])),
        (0, 3, 1.0, [3.0], -1, -1, None),
        (0, 4, 5.0, [1.0], -1, -1, None),
    ]
    df = create_df(
        spark, "values array<double>", [([9.0, 5.0, 0.0],), ([1.0, 6.0, 0.0],)]
    )

    trees = ValuedTrees.from_nodes(create_df(spark, ddl, nodes), tree_weights=[0.5])

    assert trees.base_log_odds == 0.5
    contributions = rows_of(df.select(trees.contributions(df["values"])))
    assert contributions == [([0.0, -1.5, 0.0],), ([3.0, 1.5, 0.0],)]


def test_live_performance_uses_labels_as_of_each_week(
    spark, bundle, published, tmp_path
):
    low_score_id, *_, high_score_id = sorted(published, key=published.get)
    week = 7 * DAY
    label_events = [
        (high_score_id, 0, 1),
        (low_score_id, 5, 1),
        (low_score_id, 5, 0),
        (high_score_id, 3 * week, 0),
        (-1, week, 1),
    ]
    label_events += [
        (low_score_id, None, 1),
        (low_score_id, 9 * week, None),
        (low_score_id, 4 * week, 1),
    ]
    columns = ("outcome_id", "transactionid", "outcomedt", "isfraud")
    outcomes = [
        dict(zip(columns, (outcome_id, *event)))
        for outcome_id, event in enumerate(label_events)
    ]
    write_feed_file(tmp_path, OUTCOMES, create_feed_table(OUTCOMES, outcomes * 2))
    write_feed_file(
        tmp_path, UNLABELLED, read_feed(get_sample_data_dir("sf0.01"), UNLABELLED)
    )

    weekly_df = scoring.monitor_live_performance(
        spark, str(tmp_path), bundle_dir=bundle
    )

    def compute_brier_score(low_label: int, high_label: int) -> float:
        return (
            (published[low_score_id] - low_label) ** 2
            + (published[high_score_id] - high_label) ** 2
        ) / 2

    assert_same_rows(
        weekly_df.drop("threshold").collect(),
        [
            (0, 2, 1, 2 / 3300, 1, 0, 0, 1, 1.0, 1.0, compute_brier_score(0, 1)),
            (3, 2, 0, 2 / 3300, 1, 1, 0, 0, None, None, compute_brier_score(0, 0)),
            (4, 2, 1, 2 / 3300, 0, 1, 1, 0, 0.5, 0.0, compute_brier_score(1, 0)),
        ],
    )
