"""Test feature engineering against hand-computed values for a few transactions."""

from dataclasses import replace
from math import log

import pytest
from pyspark.sql.functions import col

from riskloom import runtime
from riskloom.errors import MissingColumnsError
from riskloom.operators import identity
from riskloom.operators.features import FeatureBuilder, impute_features
from riskloom.operators.lookups import AmountMedians, CategoryShares
from riskloom.operators.reshape import add_missing_columns
from riskloom.plans import features as jobs
from riskloom.schema import UNLABELLED
from riskloom.sources.sinks import OutputFolder
from riskloom.sources.tables import conform_to_schema
from tests.support import NAN, assert_same_rows, create_df, get_physical_plan, rows_of

# The schema has only two count columns and three match flags, so means divide by 2 and rates by 3.
TRANSACTIONS_SCHEMA = """transactionid bigint, transactionamt double, country string, channel string,
    recipient_account_age_days bigint, sender_prev_txn_count bigint, c1 bigint, c2 bigint,
    m1 string, m2 string, m3 string, flagged_for_review double, isfraud int"""
LABELLED_ROWS = [
    (1, 100, "KE", "p2p", 0, 0, 1, 3, "F", "T", None, 1, 1),
    (2, 300, "KE", "card", 9, 3, None, 4, "T", "T", "T", 0, 0),
    (3, 0, "NG", "card", None, None, None, None, None, None, None, 0, 0),
    (4, -50, None, "p2p", -5, -1, -2, -1, "F", "F", "X", 0, 0),
    (5, None, "KE", "card", 99, 7, 0, 0, "T", None, None, 1, 1),
]
UNSEEN_ROW = (6, 200, "UG", "ussd", 1, 1, 2, 2, "F", None, None, None, None)
SESSIONS_SCHEMA = "transactionid bigint, devicetype string, deviceinfo string, id_01 double, id_02 double"
SESSION_ROWS = [
    (1, "mobile", "a", 1, None),
    (1, "desktop", None, 3, 4),
    (2, None, None, None, None),
    (99, "mobile", "b", 5, 5),
    (None, "mobile", "b", 5, 5),
]

EXPECTED_FEATURES = {
    "log_transaction_amount": [log(101), log(301), 0, 0, None, log(201)],
    "amount_vs_country_median": [0.5, 1.5, None, -1, None, 4],
    "amount_vs_channel_median": [4, 2, 0, -2, None, 4],
    "sender_maturity_score": [0, log(4), 0, 0, log(8), log(2)],
    "recipient_risk": [1, 0.1, 1, 1, 0.01, 0.5],
    "velocity_mean": [2, 2, 0, -1.5, 0, 2],
    "velocity_max": [3, 4, 0, -1, 0, 2],
    "log_velocity_total": [log(5), log(5), 0, 0, 0, log(5)],
    "identity_false_rate": [1 / 2, 0, 0, 2 / 3, 0, 1],
    "identity_completeness": [2 / 3, 1, 0, 1, 1 / 3, 1 / 3],
    "amount_x_identity_risk": [0.25, 0, None, -2 / 3, None, 4],
    "country_freq": [0.6, 0.6, 0.2, 0.2, 0.6, 0],
    "session_count": [2, 1, 0, 0, 0, 0],
    "devicetype_unique_count": [2, 0, 0, 0, 0, 0],
    "deviceinfo_missing_rate": [0.5, 1, 1, 1, 1, 1],
    "id_numeric_present_count": [1.5, 0, 0, 0, 0, 0],
    "agg_id_01": [2, None, None, None, None, None],
    "has_identity_record": [1, 1, 0, 0, 0, 0],
    "identity_table_completeness": [0.75, 0, 0, 0, 0, 0],
}


@pytest.fixture(scope="module")
def builder(spark) -> FeatureBuilder:
    rollup_df = identity.aggregate_sessions(
        create_df(spark, SESSIONS_SCHEMA, SESSION_ROWS)
    )
    return FeatureBuilder.fit(
        create_df(spark, TRANSACTIONS_SCHEMA, LABELLED_ROWS), rollup_df
    )


@pytest.fixture(scope="module")
def built(spark, builder) -> dict[str, list]:
    features_df = builder.transform(
        create_df(spark, TRANSACTIONS_SCHEMA, [*LABELLED_ROWS, UNSEEN_ROW])
    )
    return features_df.toArrow().sort_by("transactionid").to_pydict()


@pytest.mark.parametrize("feature", EXPECTED_FEATURES)
def test_feature_values(built, feature):
    assert_same_rows([built[feature]], [EXPECTED_FEATURES[feature]])


def test_features_exclude_outcome_and_raw_columns(spark, builder):
    raw_columns = set(create_df(spark, TRANSACTIONS_SCHEMA, []).columns)

    assert raw_columns & set(builder.feature_names) == {"transactionamt"}


def test_error_lists_missing_required_columns(spark, builder):
    with pytest.raises(MissingColumnsError, match="TransactionAmt, channel"):
        builder.transform(
            create_df(spark, TRANSACTIONS_SCHEMA, LABELLED_ROWS).drop(
                "transactionamt", "channel"
            )
        )


def test_extra_categorical_columns_are_frequency_encoded(spark, builder):
    labelled_df = create_df(spark, TRANSACTIONS_SCHEMA, LABELLED_ROWS)
    extended_df = labelled_df.withColumn("is_first", col("transactionid") == 1)

    refitted_builder = FeatureBuilder.fit(extended_df, builder.identity_rollup)

    assert rows_of(refitted_builder.transform(extended_df), "is_first_freq") == [
        (0.2,),
        *[(0.8,)] * 4,
    ]
    assert (
        rows_of(refitted_builder.transform(labelled_df), "is_first_freq")
        == [(None,)] * 5
    )


def test_global_median_is_null_for_empty_input(spark):
    medians = AmountMedians.fit(create_df(spark, TRANSACTIONS_SCHEMA, []))

    assert rows_of(medians.table.rows) == [("global", "all", None)]


def test_frequency_encoding_is_exact_when_lookup_exceeds_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set(runtime.BROADCAST_BYTES, "2000")
    train_rows = [("big", None)] * 60 + [
        (f"rare {i}", f"small {i // 2}") for i in range(40)
    ]
    batch_rows = [("big", None), ("big", "small 3"), ("rare 7", None), (None, "unseen")]
    full_encoder = CategoryShares.fit(
        create_df(session, "payer string, payee string", train_rows)
    )
    batch_df = add_missing_columns(
        create_df(session, "payer string, payee string", batch_rows), {}
    )

    batch_encoder = full_encoder.for_batch(batch_df)

    assert (
        max(batch_encoder.bytes_by_column.values())
        < 2000
        < min(full_encoder.bytes_by_column.values())
    )
    for encoder in (replace(full_encoder, common_share=0.1), batch_encoder):
        assert rows_of(encoder.with_features(batch_df), "payer_freq", "payee_freq") == [
            (0.0, 0.0),
            (0.01, 0.6),
            (0.6, 0.02),
            (0.6, 0.6),
        ]


def test_imputation_restores_training_order_and_fills_missing_features(spark):
    input_df = create_df(
        spark, "transactionid bigint, extra string, b double, a int", [(1, "x", NAN, 7)]
    )

    imputed_df = impute_features(input_df, {"a": 1.0, "b": 0.1 + 0.2, "absent": -3.0})

    assert rows_of(imputed_df) == [(1, [7.0, 0.1 + 0.2, -3.0])]


def test_feature_job_writes_all_fitted_artifacts(spark, odd_data, tmp_path):
    jobs.build_feature_table(spark, str(odd_data), str(tmp_path))

    output = OutputFolder(spark, str(tmp_path))
    feature_order = [
        row.feature
        for row in output.read_csv("feature_order", "feature string").collect()
    ]
    assert len(feature_order) == 79
    assert spark.read.parquet(output.path("features")).columns[3:] == feature_order
    assert output.read_csv("engineered_features", "feature string").count() == 20
    for table in ("amount_medians", "category_shares", "identity_rollup"):
        assert not spark.read.parquet(output.path(table)).isEmpty()


def test_row_level_features_prune_columns_and_avoid_shuffle(spark, odd_data):
    plan = get_physical_plan(jobs.maturity_features(spark, str(odd_data)))

    assert "Exchange" not in plan
    assert "transactionamt" not in plan


def test_transform_avoids_shuffle_for_tables_bucketed_by_id(spark, builder, tmp_path):
    def create_bucketed_table(name: str, df):
        writer = df.write.bucketBy(2, "transactionid")
        writer.saveAsTable(f"bucketed_{name}", path=str(tmp_path / name))
        return spark.table(f"bucketed_{name}")

    rollup_df = create_bucketed_table("rollup", builder.identity_rollup).hint("merge")
    transactions_df = conform_to_schema(
        create_bucketed_table(
            "transactions", create_df(spark, TRANSACTIONS_SCHEMA, LABELLED_ROWS)
        ),
        UNLABELLED,
    )

    plan = get_physical_plan(builder.with_rollup(rollup_df).transform(transactions_df))

    assert "SortMergeJoin" in plan
    assert "ENSURE_REQUIREMENTS" not in plan
