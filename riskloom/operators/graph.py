"""Shared-device account graph: rings (connected components) and shortest paths to known fraud.

The graph is bipartite, with edges between accounts and devices, so its size is linear rather than
quadratic in the number of device uses.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from riskloom import runtime
from riskloom.operators.components import connected_components
from riskloom.operators.joins import (
    Lookup,
    materialize_lookup,
    join_lookup,
    join_skewed,
    lookup_from_materialized,
)
from riskloom.operators.ordering import top_n_per_group
from riskloom.schema import ACCOUNT, DEVICE, LABEL

# A device string shared by more accounts than this is a model name, not an individual device.
MAX_ACCOUNTS_PER_DEVICE = 20

_UNREACHED_LABEL = 2**62


def find_shared_devices(
    device_usage: DataFrame, max_accounts: int = MAX_ACCOUNTS_PER_DEVICE
) -> DataFrame:
    """Return one row per shared device, with its sorted accounts as ``members``.

    At most ``max_accounts + 1`` accounts are collected per device, which is enough to exclude it.
    """
    device_accounts = device_usage.select(DEVICE, ACCOUNT).dropna().distinct()
    return (
        top_n_per_group(device_accounts, [ACCOUNT], [DEVICE], max_accounts + 1)
        .groupBy(DEVICE)
        .agg(sort_array(collect_list(ACCOUNT)).alias("members"))
        .filter(size("members").between(2, max_accounts))
        .select("members")
    )


def count_frauds_per_account(labelled: DataFrame) -> DataFrame:
    """Count ``frauds`` per account, omitting accounts that have none."""
    frauds = labelled.filter((col(LABEL) == 1) & col(ACCOUNT).isNotNull())
    return frauds.groupBy(ACCOUNT).agg(count("*").alias("frauds"))


def find_rings(devices: DataFrame, account_frauds: DataFrame) -> DataFrame:
    """Return each linked account with its ring's id (the smallest account), size and fraud count."""
    membership = _compute_ring_membership(devices).rows
    ring_stats = (
        membership.join(account_frauds, ACCOUNT, "left")
        .groupBy("component")
        .agg(
            F.min(ACCOUNT).alias("ring_id"),
            count("*").alias("ring_size"),
            coalesce(F.sum("frauds"), lit(0)).alias("ring_frauds"),
        )
    )
    return join_lookup(membership, materialize_lookup(ring_stats), ["component"]).drop(
        "component"
    )


def compute_shortest_hops(devices: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``hops`` to the nearest ``source`` per reachable account; ties take the smallest source.

    Devices are partitioned into blocks of bounded size, and a ring that fits in one block is never
    split. In each iteration a task propagates the known distances through its whole block,
    regardless of path length. A block is reprocessed only if another block has improved the result
    for one of its accounts.
    """
    memberships = _partition_into_blocks(runtime.checkpoint(devices))
    distances = runtime.checkpoint(
        sources.selectExpr(ACCOUNT, "0 AS hops", f"{ACCOUNT} AS source")
    )
    account_blocks = memberships.select(ACCOUNT, "block").distinct()
    boundary_accounts = account_blocks.groupBy(ACCOUNT).count().filter("count > 1")
    account_blocks = runtime.checkpoint(
        account_blocks.join(boundary_accounts, ACCOUNT, "left_semi")
    )
    active_memberships = memberships
    while True:
        updates = runtime.checkpoint(
            join_skewed(active_memberships, distances, [ACCOUNT], "left")
            .groupBy("block")
            .applyInArrow(
                _propagate_labels,
                f"{ACCOUNT} bigint, hops int, source bigint, found_in bigint",
            )
        )
        nearest = F.min(struct("hops", "source")).alias("nearest")
        merged = distances.union(updates.drop("found_in")).groupBy(ACCOUNT).agg(nearest)
        distances = runtime.checkpoint(merged.select(ACCOUNT, "nearest.*"))
        boundary_updates = join_lookup(
            account_blocks, lookup_from_materialized(updates), [ACCOUNT], "inner"
        ).filter("block != found_in")
        if not (active_blocks := boundary_updates.agg(collect_set("block")).first()[0]):
            return distances
        active_memberships = memberships.filter(col("block").isin(active_blocks))


def _compute_ring_membership(devices: DataFrame) -> Lookup:
    edges = devices.selectExpr("members[0] AS a", "explode(members) AS b")
    return connected_components(edges, ACCOUNT)


def _partition_into_blocks(devices: DataFrame) -> DataFrame:
    """Stage one row per ``device`` and account, partitioned by ``block``."""
    spark = devices.sparkSession
    edge_count = F.sum(size("members"))
    max_rows = runtime.get_max_rows_per_task(spark)
    block_count = math.ceil((devices.agg(edge_count).first()[0] or 1) / max_rows)
    by_first_member = devices.withColumn(ACCOUNT, col("members")[0])
    ring_devices = join_lookup(
        by_first_member, _compute_ring_membership(devices), [ACCOUNT]
    )
    split_counts = ring_devices.groupBy("component").agg(
        ceil(edge_count / max_rows).alias("pieces")
    )

    device_id = monotonically_increasing_id().alias("device")
    salt = pmod(xxhash64("members"), coalesce("pieces", lit(1)))
    block = pmod(pmod(xxhash64("component"), block_count) + salt, block_count).alias(
        "block"
    )
    memberships = (
        join_lookup(
            ring_devices,
            materialize_lookup(split_counts.filter("pieces > 1")),
            ["component"],
        )
        .select(block, "members")
        .repartition("block")
        .select("block", device_id, "members")
        .select("device", explode("members").alias(ACCOUNT), "block")
    )
    return runtime.stage(memberships, "memberships", folder_per=["block"])


def _propagate_labels(block: pa.Table) -> pa.Table:
    """Run a multi-source shortest-path search in one block and return the accounts that improved.

    Each label encodes hops and source as a single integer, so that a lower label is always better.
    """
    accounts, account_idx = np.unique(block[ACCOUNT], return_inverse=True)
    devices, device_idx = np.unique(block["device"], return_inverse=True)
    is_reached = block["hops"].is_valid().to_numpy()
    sources, source_idx = np.unique(block["source"].drop_null(), return_inverse=True)
    hop_cost = max(len(sources), 1)
    initial_labels = np.full(len(accounts), _UNREACHED_LABEL)
    initial_labels[account_idx[is_reached]] = (
        block["hops"].drop_null().to_numpy().astype(int) * hop_cost + source_idx
    )

    account_labels = initial_labels.copy()
    device_labels = np.full(len(devices), _UNREACHED_LABEL)
    account_devices = _group_values(device_idx, by=account_idx)
    device_accounts = _group_values(account_idx, by=device_idx)
    frontier = np.flatnonzero(account_labels < _UNREACHED_LABEL)
    while len(frontier):
        device_frontier = _relax_labels(
            account_labels[frontier], account_devices.take(frontier), device_labels
        )
        frontier = _relax_labels(
            device_labels[device_frontier] + hop_cost,
            device_accounts.take(device_frontier),
            account_labels,
        )

    is_improved = account_labels < initial_labels
    hops, source_idx = np.divmod(account_labels[is_improved], hop_cost)
    columns = {
        ACCOUNT: accounts[is_improved],
        "hops": hops.astype(np.int32),
        "source": sources[source_idx],
    }
    return pa.table({**columns, "found_in": block["block"][: len(hops)]})


def _group_values(values: np.ndarray, by: np.ndarray) -> pa.LargeListArray:
    offsets = np.append(0, np.cumsum(np.bincount(by)))
    return pa.LargeListArray.from_arrays(offsets, values[np.argsort(by)])


def _relax_labels(
    candidates: np.ndarray, neighbours: pa.LargeListArray, labels: np.ndarray
) -> np.ndarray:
    """Relax each candidate's neighbours, updating ``labels`` in place; return the changed indices."""
    edge_labels = candidates[neighbours.value_parent_indices()]
    targets = neighbours.flatten().to_numpy()
    is_lower = edge_labels < labels[targets]
    np.minimum.at(labels, targets[is_lower], edge_labels[is_lower])
    return np.unique(targets[is_lower])
