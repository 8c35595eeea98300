"""Test rings and hop distances in the account graph, using breadth-first search as a reference."""

import random

from riskloom.operators import graph
from tests.support import create_df, rows_of


def create_shared_devices_df(spark, accounts_by_device):
    edges = [
        (str(device_id), account)
        for device_id, accounts in enumerate(accounts_by_device)
        for account in accounts
    ]
    return graph.find_shared_devices(
        create_df(spark, "deviceinfo string, card1 bigint", edges)
    )


def reference_hop_distances(accounts_by_device, source: int) -> dict[int, int]:
    hops = {source: 0}
    while frontier := {
        account
        for accounts in accounts_by_device
        if hops.keys() & set(accounts)
        for account in accounts
    }.difference(hops):
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
    return hops


def test_find_rings_connects_long_chains(either_spark):
    chain = [(account, account + 1) for account in range(-100, 200)]
    frauds_df = create_df(
        either_spark, "card1 bigint, frauds bigint", [(5, 2), (199, 1), (777, 9)]
    )

    rings_df = graph.find_rings(
        create_shared_devices_df(either_spark, [*chain, (900, 901, 902), (777,)]),
        frauds_df,
    )

    assert rows_of(rings_df) == [
        *((account, -100, 301, 3) for account in range(-100, 201)),
        *((account, 900, 3, 0) for account in (900, 901, 902)),
    ]


def test_excludes_devices_shared_by_more_than_twenty_accounts(spark):
    devices_df = create_shared_devices_df(
        spark, [range(21), [*range(100, 120), None] * 3]
    )

    assert rows_of(devices_df) == [(list(range(100, 120)),)]


def test_graph_without_edges_has_no_rings_and_reaches_only_sources(spark):
    devices_df = create_shared_devices_df(spark, [(1,), (2,)])
    frauds_df = create_df(spark, "card1 bigint, frauds bigint", [(1, 1)])

    assert graph.find_rings(devices_df, frauds_df).isEmpty()
    assert rows_of(graph.compute_shortest_hops(devices_df, frauds_df)) == [(1, 0, 1)]
    assert graph.compute_shortest_hops(devices_df, frauds_df.limit(0)).isEmpty()


def test_shortest_hops_break_ties_by_smallest_source_id(either_spark):
    rng = random.Random(4)
    accounts_by_device = [
        rng.sample(range(120), rng.choice([2, 2, 3])) for _ in range(70)
    ]
    sources = [3, 40, 41, 77, 500]
    nearest = {}
    for source in sources:
        for account, hops in reference_hop_distances(
            accounts_by_device, source
        ).items():
            nearest[account] = min(nearest.get(account, (hops, source)), (hops, source))

    hops_df = graph.compute_shortest_hops(
        create_shared_devices_df(either_spark, accounts_by_device),
        create_df(either_spark, "card1 bigint", zip(sources)),
    )

    assert rows_of(hops_df) == sorted(
        (account, *best) for account, best in nearest.items()
    )


def test_shortest_hops_traverse_long_chains(spark):
    devices_df = create_shared_devices_df(
        spark, [(account, account + 1) for account in range(3000)]
    )

    hops_df = graph.compute_shortest_hops(
        devices_df, create_df(spark, "card1 bigint", [(0,)])
    )

    assert rows_of(hops_df) == [(account, account, 0) for account in range(3001)]
