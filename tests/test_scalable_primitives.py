"""Test ranks, running totals, order statistics and joins against brute force and under skew."""

import math
import random
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    floor,
    lit,
    spark_partition_id,
)

from riskloom.operators import (
    cuts,
    evaluation,
    folds,
    history,
    joins,
    ordering,
    quantiles,
    signals,
)
from tests.support import assert_same_rows, create_df, get_physical_plan, rows_of

VALUES_SCHEMA = "id bigint, key string, value double"


def make_skewed_rows(count: int = 600) -> list[tuple]:
    """Generate rows with hot and null keys, ties, close and extreme values, and an all-null group."""
    rng = random.Random(5)
    value_generators = [
        lambda: None,
        lambda: 7.0,
        lambda: rng.gauss(0, 100),
        lambda: 7 + rng.random() * 1e-9,
        lambda: rng.choice([-math.inf, -0.0, 0.0, 5e-324, 1e308, math.inf]),
    ]
    keys = ["hot", "hot", "hot", "", None]
    rows = [(i, rng.choice(keys), rng.choice(value_generators)()) for i in range(count)]
    return [*rows, (count, "no values", None), (count + 1, "single", 1.0)]


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for row_id, key, value in rows:
        groups[key].append((value is None, value, row_id))
    return {key: sorted(members) for key, members in groups.items()}


def get_max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_medians_are_exact(either_spark):
    expected = []
    for key, members in group_by_key(make_skewed_rows()).items():
        non_null = [value for _, value, _ in members if value is not None]
        median = statistics.median(non_null) if non_null else None
        expected.append((key, len(non_null), len(members) - len(non_null), median))

    actual_df = quantiles.medians(
        create_df(either_spark, VALUES_SCHEMA, make_skewed_rows()), ["key"]
    )
    assert set(rows_of(actual_df)) == set(expected)


def test_order_statistics_count_smaller_and_equal_values(either_spark):
    expected = []
    for key, members in group_by_key(make_skewed_rows()).items():
        values = [value for _, value, _ in members]
        for index, position in enumerate([1, max(len(values) // 3, 1), len(values)]):
            value = values[position - 1]
            expected.append(
                (key, index, value, values.index(value), values.count(value))
            )

    actual_df = quantiles.compute_order_statistics(
        create_df(either_spark, VALUES_SCHEMA, make_skewed_rows()),
        ["key"],
        ["0", "(n + missing) div 3", "n + missing"],
    )
    assert set(rows_of(actual_df, "key", "place", "value", "smaller", "copies")) == set(
        expected
    )


def test_empty_input_returns_no_medians_or_ranks(spark):
    empty_df = create_df(spark, VALUES_SCHEMA, [])

    assert quantiles.compute_column_medians(empty_df, ["id", "value"]).isEmpty()
    assert ordering.with_rank(empty_df, ["value"], ["key"]).isEmpty()


def test_ranks_are_consecutive_within_each_group(either_spark):
    expected = [
        (row_id, rank, len(members))
        for members in group_by_key(make_skewed_rows()).values()
        for rank, (_, _, row_id) in enumerate(members, start=1)
    ]

    df = create_df(either_spark, VALUES_SCHEMA, make_skewed_rows())
    ranked_df = ordering.with_rank(df, [asc_nulls_last("value"), "id"], ["key"])
    assert_same_rows(rows_of(ranked_df, "id", "rank", "group_size"), expected)


def test_identical_rows_are_ranked_across_partitions(huge_spark):
    duplicates_df = huge_spark.range(900, numPartitions=9).select(lit(1).alias("value"))

    ranked_df = ordering.with_rank(duplicates_df, ["value"])

    assert rows_of(ranked_df, "rank") == [(rank,) for rank in range(1, 901)]
    assert get_max_partition_size(ranked_df) < 500


@pytest.mark.parametrize("slice_width", [None, 1000])
def test_running_totals_accumulate_across_slices(huge_spark, slice_width):
    df = huge_spark.range(210_000).selectExpr(
        "id", "int(id % 7 = 0) AS key", "id % 5 AS n"
    )
    slice_by = slice_width and floor(col("id") / slice_width)

    totals_df = ordering.with_running_totals(df, "id", ["key"], ["n"], slice_by)

    large_group = totals_df.filter("key = 0").toArrow().sort_by("id").to_pydict()
    assert large_group["n_through"] == list(accumulate(large_group["n"]))
    assert set(large_group["n_total"]) == {sum(large_group["n"])}


def test_deciles_break_ties_by_id(either_spark):
    df = create_df(either_spark, VALUES_SCHEMA, make_skewed_rows()).withColumnRenamed(
        "id", "transactionid"
    )
    non_null = sorted(
        (value, row_id) for row_id, _, value in make_skewed_rows() if value is not None
    )
    expected = [
        (row_id, max(math.ceil(Fraction(10 * index, len(non_null) - 1)) - 1, 0))
        for index, (_, row_id) in enumerate(non_null)
    ]

    deciles_df = df.select(
        "transactionid", cuts.assign_deciles(df, ["value"])["value"].alias("decile")
    )
    assert_same_rows(deciles_df.dropna().collect(), expected)


def test_decile_profiles_skip_empty_deciles(spark):
    df = create_df(
        spark,
        "transactionid bigint, isfraud int, three double, one double, none double",
        [(1, 1, 5.0, None, None), (2, 0, 5.0, 8.0, None), (3, 0, 1.0, None, None)],
    )

    profiles_df = signals.decile_profiles(df, ["three", "one", "none"])

    assert rows_of(
        profiles_df, "signal", "decile", "n", "fraud_rate", "value_median"
    ) == [
        ("one", 0, 1, 0.0, 8.0),
        ("three", 0, 1, 0.0, 1.0),
        ("three", 4, 1, 1.0, 5.0),
        ("three", 9, 1, 0.0, 5.0),
    ]


def test_earliest_share_filters_order_by_time_then_id_then_dataset(spark):
    sorted_rows = [
        (-1, 9, "train"),
        (2**62, 3, "test"),
        (2**62, 3, "train"),
        (2**62 + 1, 1, "train"),
        (None, 2, "train"),
        (None, 4, "test"),
    ]
    df = create_df(
        spark, "transactiondt bigint, transactionid bigint, dataset string", sorted_rows
    )

    filters = folds.earliest_share_filters(
        df, [Fraction(count, 6) for count in range(7)]
    )

    for count, is_early in enumerate(filters):
        assert rows_of(df.filter(is_early)) == sorted_rows[:count]
        assert rows_of(df.filter(~is_early)) == sorted_rows[count:]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_joins_are_null_safe_and_do_not_duplicate_rows(either_spark, how):
    names = {"hot": "frequent", None: "missing", "unused": "rare"}
    expected = {
        "left": [(*row, names.get(row[1])) for row in make_skewed_rows()],
        "inner": [
            (*row, names[row[1]]) for row in make_skewed_rows() if row[1] in names
        ],
        "left_semi": [row for row in make_skewed_rows() if row[1] in names],
        "left_anti": [row for row in make_skewed_rows() if row[1] not in names],
    }

    lookup = joins.materialize_lookup(
        create_df(either_spark, "key string, name string", names.items())
    )
    joined_df = joins.join_lookup(
        create_df(either_spark, VALUES_SCHEMA, make_skewed_rows()), lookup, ["key"], how
    )
    assert_same_rows(joined_df.collect(), expected[how])


def test_large_lookup_join_avoids_broadcast_and_hot_key_skew(huge_spark):
    facts_df = huge_spark.range(6000, numPartitions=24).selectExpr(
        "IF(id % 10 < 9, 0, id) AS key"
    )
    lookup = joins.materialize_lookup(
        huge_spark.range(6000).selectExpr("id AS key", "-id AS other")
    )

    joined_df = joins.join_lookup(facts_df, lookup, ["key"])

    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_size(joined_df) < 4000


def test_small_batch_filters_stored_table_without_shuffle(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "table"))
    batch_df = create_df(spark, "id bigint", [(20,), (20,), (None,), (30,)])

    filtered_df = joins.filter_by_batch_keys(
        spark.read.parquet(str(tmp_path / "table")), batch_df, "id"
    )

    assert rows_of(filtered_df) == [(20,), (30,)]
    assert "GreaterThanOrEqual(id,20)" in get_physical_plan(filtered_df)
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


def test_label_join_spreads_hot_key_across_partitions(huge_spark):
    scores_df = huge_spark.range(6000, numPartitions=24).selectExpr(
        "IF(id % 10 < 9, 0, id) AS transactionid", "0.5D AS score"
    )
    labels_df = huge_spark.range(6000).selectExpr(
        "int(id) transactionid", "int(id % 2) isfraud"
    )

    joined_df = evaluation.join_labels(scores_df, labels_df)

    assert rows_of(joined_df.groupBy("isfraud").count()) == [(0, 5400), (1, 600)]
    assert get_max_partition_size(joined_df) < 4000


def test_account_velocity_spreads_hot_timestamp_across_partitions(huge_spark):
    payments_df = huge_spark.range(6000, numPartitions=24).selectExpr(
        "id", "7L + id DIV 5900 AS card1", "IF(id < 100, id, 100) AS transactiondt"
    )

    velocity_df = history.with_account_velocity(payments_df)

    assert velocity_df.count() == 6000
    assert get_max_partition_size(velocity_df) < 4000


def test_large_top_n_matches_full_sort(huge_spark):
    df = huge_spark.range(9000, numPartitions=4).selectExpr(
        "id % 2 AS key", "id * 7 % 9001 AS n"
    )

    top_df = ordering.top_n_per_group(df, ["n"], ["key"], 1001)

    smallest = sorted(row_id * 7 % 9001 for row_id in range(0, 9000, 2))[:1001]
    assert rows_of(top_df.filter("key = 0"), "rank", "n") == list(
        enumerate(smallest, start=1)
    )


@pytest.mark.parametrize("copies", [1, 3000])
def test_hash_ordered_totals_range_partition_only_with_many_duplicates(
    huge_spark, copies
):
    max_id = 3000
    df = huge_spark.range(max_id + copies, numPartitions=6).selectExpr(
        f"least(id, {max_id}) AS id",
        f"xxhash64(least(id, {max_id})) AS lot",
        "1 AS one",
    )

    totals_df = ordering.with_hash_ordered_totals(
        df, [col("lot")], [], ["one"], slices=8
    )

    actual = rows_of(totals_df, "one_through", "lot")
    assert [row[0] for row in actual] == list(range(1, max_id + copies + 1))
    assert [row[1:] for row in actual] == rows_of(df, "lot")
    assert ("ExistingRDD" in get_physical_plan(totals_df)) == (copies > 1)


def test_write_order_is_recovered_from_table_files(either_spark, tmp_path):
    # Later rows are longer, so Spark reads the later files first.
    df = either_spark.range(300).selectExpr(
        "id", "repeat(sha(string(id)), id) AS _metadata"
    )
    writer = df.repartitionByRange(3, "id").sortWithinPartitions("id").write
    writer.options(maxRecordsPerFile=40, compression="none").parquet(
        str(tmp_path / "sorted")
    )
    stored_df = either_spark.read.parquet(str(tmp_path / "sorted"))

    indexed_df = ordering.index_in_write_order(stored_df)

    assert [row.id for row in stored_df.collect()] != list(range(300))
    assert rows_of(indexed_df, "row.id", "place") == [(n, n) for n in range(300)]
    descending_df = ordering.index_in_write_order(stored_df.orderBy(desc("id")))
    assert rows_of(descending_df, "row.id", "place") == [
        (n, 299 - n) for n in range(300)
    ]
