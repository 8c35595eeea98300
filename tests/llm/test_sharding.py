"""Tests for hierarchical sharding: weighted placement, limited reassignment, contiguous slots."""

import re
from collections import Counter, defaultdict
from copy import deepcopy

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from riskloom import runtime
from riskloom.errors import ConfigurationError
from riskloom.llm.sharding import (
    ShardTopology,
    assign_shards,
    compute_placement,
    build_uniform_topology,
    write_shards,
)
from tests.llm.corpus import create_docs_df, make_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan, rows_of

NUM_KEYS = 40_000
REGIONS = {
    "east": {"a": {0: 1.0, 1: 3.0}, "b": {2: 2.0, 3: 0.0}},
    "west": {"a": {4: 1.0, 5: 1.0}},
    "north": {"a": {6: 2.0}, "spare": {}},
}
SHARD_TREE = ShardTopology(REGIONS)


def collect_shard_assignments(spark, topology):
    placements_df = spark.range(NUM_KEYS).select(
        compute_placement(col("id"), topology).alias("place")
    )
    return placements_df.toArrow()["place"].to_pylist()


def find_shard_reassignments(spark, before, after):
    return [
        pair
        for pair in zip(
            collect_shard_assignments(spark, before),
            collect_shard_assignments(spark, after),
        )
        if pair[0] != pair[1]
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        placement["shard"] for placement in collect_shard_assignments(spark, SHARD_TREE)
    )

    shares = {shard: count / NUM_KEYS for shard, count in counts.items()}
    assert shares == pytest.approx(
        {0: 0.1, 1: 0.3, 2: 0.2, 4: 0.1, 5: 0.1, 6: 0.2}, abs=0.01
    )


def test_reweighting_within_rack_only_reassigns_keys_in_that_rack(spark):
    reweighted = deepcopy(REGIONS)
    reweighted["east"]["a"] = {0: 2.0, 1: 2.0}

    reassignments = find_shard_reassignments(
        spark, SHARD_TREE, ShardTopology(reweighted)
    )

    assert {(old["shard"], new["shard"]) for old, new in reassignments} == {(1, 0)}
    assert len(reassignments) / NUM_KEYS == pytest.approx(0.1, abs=0.01)


def test_increasing_region_weight_only_reassigns_keys_to_that_region(spark):
    expanded = deepcopy(REGIONS)
    expanded["west"]["b"] = {7: 2.0}

    reassignments = find_shard_reassignments(spark, SHARD_TREE, ShardTopology(expanded))

    assert {new["region"] for _, new in reassignments} == {"west"}
    assert {new["shard"] for old, new in reassignments if old["region"] == "west"} == {
        7
    }


@pytest.mark.parametrize("count", [3, 40, 41, 46])
def test_adding_shard_only_reassigns_its_share_of_keys(spark, count):
    reassignments = find_shard_reassignments(
        spark, build_uniform_topology(count), build_uniform_topology(count + 1)
    )

    assert {new["shard"] for _, new in reassignments} == {count}
    assert len(reassignments) / NUM_KEYS == pytest.approx(1 / (count + 1), rel=0.1)


def test_idle_shard_keys_are_redistributed_by_weight(spark):
    reassignments = find_shard_reassignments(
        spark, SHARD_TREE, ShardTopology(REGIONS, idle=[1])
    )

    counts = Counter(new["shard"] for _, new in reassignments)
    weights = {shard: 7 * count / len(reassignments) for shard, count in counts.items()}
    assert {old["shard"] for old, _ in reassignments} == {1}
    assert weights == pytest.approx({0: 1, 2: 2, 4: 1, 5: 1, 6: 2}, abs=0.1)


def test_slots_are_contiguous_and_deterministic_across_sessions(spark, huge_spark):
    rows = [
        *make_edge_case_rows(),
        *((n % 3 and n or None, f"text {n}") for n in range(100, 1000)),
    ]

    first, second = (
        assign_shards(create_docs_df(s, rows), SHARD_TREE).collect()
        for s in (spark, huge_spark)
    )

    slots_by_shard = defaultdict(list)
    for row in first:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert len({(row.doc_id, row.shard) for row in first}) == len(dict(rows))
    assert_same_rows((row[:2] for row in first), rows)
    assert_same_rows(first, second)


def test_text_column_is_scanned_once(spark):
    docs = runtime.stage(
        create_docs_df(spark, [(n, f"text {n}") for n in range(50)]), "documents"
    )

    scans = re.findall(
        "ReadSchema: (.*)", get_physical_plan(assign_shards(docs, SHARD_TREE))
    )

    assert sorted(scans) == [
        "struct<doc_id:bigint,text:string>",
        "struct<doc_id:bigint>",
    ]


def test_output_is_partitioned_by_shard_and_sorted_by_slot(spark, tmp_path):
    rows = [(n, f"text {n}") for n in range(300)]

    written_df = write_shards(
        create_docs_df(spark, rows), SHARD_TREE, str(tmp_path / "shards")
    )

    assert rows_of(written_df, "doc_id", "text") == rows
    files = [pq.ParquetFile(path) for path in tmp_path.glob("shards/shard=1/*.parquet")]
    slots_per_file = [file.read()["slot"].to_pylist() for file in files]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)


@pytest.mark.parametrize(
    "regions",
    [{}, {"r": {"a": {0: -1.0, 1: 2.0}}}, {"r": {"a": {0: 1.0}, "b": {0: 1.0}}}],
)
def test_invalid_topology_is_rejected(regions):
    with pytest.raises(ConfigurationError):
        ShardTopology(regions)
