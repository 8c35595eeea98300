"""Hierarchical sharding with weighted rendezvous hashing: region, then rack, then shard.

At each level, every child gets a score derived from the hash of the document id and the child's
name, divided by its weight, and the lowest score is selected (Weil et al., "CRUSH: controlled,
scalable, decentralized placement of replicated data"). A shard's expected share of documents is
proportional to its weight. Scores are independent of siblings, so reweighting only moves documents
into or out of the subtrees whose weights changed.

A shard can be part of the topology but idle. When it would have been selected, the scores of its
rack and region are penalised by the gap to the next best shard. Scores are exponentially
distributed, so expected shares stay exact, and activating a shard only moves documents to it.
"""

import json
import math
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom import runtime
from riskloom.errors import ConfigurationError
from riskloom.functions.columns import let
from riskloom.llm import documents
from riskloom.llm.documents import DOC_ID, KEY
from riskloom.operators.ordering import with_hash_ordered_totals

SHARD = "shard"

_LEVELS = ("region", "rack", SHARD)
_SLICES_PER_PARTITION = 8


@dataclass(frozen=True)
class ShardTopology:
    """Shard weights keyed by region, rack and shard id, plus the ids of ``idle`` shards."""

    regions: Mapping[str, Mapping[str, Mapping[int, float]]]
    idle: Collection[int] = ()

    def __post_init__(self):
        weights = dict(self.shards)
        if len(weights) < len(self.shards):
            raise ConfigurationError("A shard number occurs twice in the tree")
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ConfigurationError("Shard weights must be finite and at least 0")
        if not any(weights[shard] for shard in weights if shard not in self.idle):
            raise ConfigurationError("No shard of the tree can take documents")

    @property
    def shards(self) -> list[tuple[int, float]]:
        racks = (rack for region in self.regions.values() for rack in region.values())
        return [shard for rack in racks for shard in rack.items()]


def build_uniform_topology(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> ShardTopology:
    """Build a topology of equal-weight shards, numbered from 0, filling racks and regions in order.

    The last region is padded with idle shards, so adding a shard only moves documents to it.
    """
    capacity = num_shards + -num_shards % (shards_per_rack * racks_per_region)
    regions: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(capacity):
        region, rack = divmod(shard // shards_per_rack, racks_per_region)
        regions.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[
            shard
        ] = 1.0
    return ShardTopology(regions, idle=range(num_shards, capacity))


def compute_placement(key: Column, topology: ShardTopology) -> Column:
    """Return a key's ``region``, ``rack`` and ``shard`` as a struct. Null is a valid key."""

    def base_score(node: Column, *path: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(key, *path, node["name"]), 11)
        return -log((hash_bits + 1) / 2**53) / node["weight"]

    def adjusted_score(node: Column, *path: Column) -> Column:
        def min_child_score(score_fn: Callable[..., Column]) -> Column:
            scores = transform(
                node["children"], lambda child: score_fn(child, *path, node["name"])
            )
            return array_min(scores)

        is_shard = len(path) == len(_LEVELS) - 1
        idle_penalty = (
            math.inf
            if is_shard
            else min_child_score(adjusted_score) - min_child_score(base_score)
        )
        return base_score(node, *path) + when(node["has_idle"], idle_penalty).otherwise(
            0
        )

    def select_child(children: Column, *path: Column) -> Column:
        def score_with_index(child: Column, index: Column) -> Column:
            return struct(adjusted_score(child, *path), index.alias("place"))

        return let(
            children,
            lambda nodes: nodes[array_min(transform(nodes, score_with_index))["place"]],
        )

    def place_in_rack(region: Column, rack: Column) -> Column:
        shard = select_child(rack["children"], region["name"], rack["name"])
        names = region["name"], rack["name"], shard["name"].cast("int")
        return struct(*(name.alias(level) for name, level in zip(names, _LEVELS)))

    def place_in_region(region: Column) -> Column:
        return let(
            select_child(region["children"], region["name"]),
            lambda rack: place_in_rack(region, rack),
        )

    return let(select_child(_topology_to_literal(topology)), place_in_region)


def assign_shards(docs: DataFrame, topology: ShardTopology) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot`` to each document in a single shuffle.

    The shard depends only on the id and the topology, so rows with the same id (including null)
    go to the same shard regardless of text. ``slot`` is a contiguous, zero-based row number within
    the shard, in a deterministic pseudorandom order. Duplicate rows each get their own slot, and
    rows that share an id are spread across tasks to avoid skew.
    """
    placement = col("place")
    doc_id = documents.field(DOC_ID).cast("bigint")
    placed_docs = (
        documents.pack_documents(docs)
        .withColumn("place", compute_placement(doc_id, topology))
        .withColumns({SHARD: placement[SHARD], "rows": lit(1)})
    )
    num_slices = (
        runtime.get_shuffle_partitions(docs.sparkSession) * _SLICES_PER_PARTITION
    )
    slices_per_shard = math.ceil(num_slices / len(topology.shards))
    # Sort by the id hash first so that slices can be counted without reading the text column.
    sort_keys = xxhash64(doc_id), xxhash64(KEY)
    numbered_docs = with_hash_ordered_totals(
        placed_docs, sort_keys, [SHARD], ["rows"], slices_per_shard
    )
    level_cols = {level: placement[level] for level in _LEVELS}
    return documents.unpack_documents(
        numbered_docs, **level_cols, slot=col("rows_through") - 1
    )


def write_shards(docs: DataFrame, topology: ShardTopology, path: str) -> DataFrame:
    """Write ``assign_shards`` output to a new Parquet table partitioned by shard, and return it.

    Each shard is written by multiple tasks, each producing a file sorted by slot. Empty input
    produces an empty table.
    """
    sharded_docs = assign_shards(docs, topology).sortWithinPartitions(SHARD, "slot")
    sharded_docs.write.partitionBy(SHARD).parquet(path)
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _topology_to_literal(topology: ShardTopology) -> Column:
    """Convert the topology to nested arrays of named nodes, summing child weights into parents."""

    def build_node(name: str | int, subtree: Mapping | float) -> dict:
        if not isinstance(subtree, Mapping):
            return {
                "name": str(name),
                "weight": subtree,
                "has_idle": name in topology.idle,
            }
        children = [
            child
            for child in starmap(build_node, subtree.items())
            if child["weight"] > 0
        ]
        return {
            "name": name,
            "weight": math.fsum(child["weight"] for child in children),
            "has_idle": any(child["has_idle"] for child in children),
            "children": children,
        }

    schema = "string"
    for _ in _LEVELS:
        schema = f"array<struct<name: string, weight: double, has_idle: boolean, children: {schema}>>"
    return from_json(
        lit(json.dumps(build_node("root", topology.regions)["children"])), schema
    )
