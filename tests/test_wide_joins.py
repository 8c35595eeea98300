"""Tests that wide rows are joined to a large lookup table without a sort."""

from unittest.mock import patch

from riskloom import runtime
from riskloom.operators import joins
from riskloom.plans.features import build_feature_table
from riskloom.sources.sinks import OutputFolder
from tests.support import get_physical_plan, rows_of, get_sample_data_dir


def test_large_lookup_join_partitions_by_size_and_preserves_fact_rows(huge_spark):
    facts_df = huge_spark.range(300).selectExpr(
        "id", "IF(id < 200, 7, nullif(id, 250)) AS key"
    )
    lookup_df = huge_spark.range(280).selectExpr("id AS key", "id * 2 AS twice")

    joined_df = joins.join_lookup_without_sort(
        facts_df, joins.Lookup(lookup_df, 2**30), ["key"]
    )

    assert joined_df.rdd.getNumPartitions() == 16
    assert rows_of(joined_df, "key", "id", "twice") == rows_of(
        facts_df.join(lookup_df, "key", "left")
    )


def test_feature_table_uses_shuffled_hash_join_without_sort(spark):
    session = spark.newSession()
    session.conf.set(runtime.BROADCAST_BYTES, "100000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    original_write = OutputFolder.write_tables

    with patch.object(
        OutputFolder, "write_tables", autospec=True, side_effect=original_write
    ) as write_spy:
        assert (
            build_feature_table(session, get_sample_data_dir("sf0.001")).count() == 1330
        )

    plan = get_physical_plan(write_spy.call_args.args[1]["features"])
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
