"""Tests for SimHash fingerprints and near-duplicate clusters against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from riskloom.llm import hamming
from riskloom.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import create_docs_df, make_edge_case_rows, words
from tests.support import assert_same_rows, create_df


def signed(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingle_starts = range(max(len(tokens) - 2, bool(tokens)))
    hashes = [xxh64_intdigest(b" ".join(tokens[i : i + 3]), 42) for i in shingle_starts]
    bits = (2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64))
    return signed(sum(is_set << bit for bit, is_set in enumerate(bits)))


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]


def make_clustered_fingerprints():
    """Generate unrelated fingerprints, a long chain of near neighbours and one dense cluster."""
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(300):
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        fingerprints.append(fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits))
    for _ in range(400):
        fingerprints.append(
            fingerprints[7] ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        )
    return sorted(set(map(signed, fingerprints)))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 30])
def test_carry_save_counters_find_exactly_the_lanes_within_the_radius(radius):
    values = np.array(make_clustered_fingerprints()[:768])
    rows, blocks = np.divmod(np.arange(768 * 12), 12)
    all_lanes_mask = np.full(len(rows), 2**64 - 1, dtype=np.uint64)

    matches, lanes = hamming.find_lanes_within_radius(
        hamming.to_bit_planes(values), values[rows], blocks, all_lanes_mask, radius
    )

    within_radius = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    )
    assert np.array_equal(
        [rows[matches], blocks[matches] * 64 + lanes], np.nonzero(within_radius)
    )


@pytest.mark.parametrize(("radius", "chunk_rows"), [(3, 1000), (3, 10), (5, 70)])
def test_similarity_edges_give_same_components_as_brute_force(
    either_spark, radius, chunk_rows
):
    values = make_clustered_fingerprints()
    fingerprints_df = create_df(either_spark, "fingerprint bigint", zip(values))

    edges = hamming.build_similarity_edges(
        fingerprints_df, radius, chunk_rows
    ).collect()

    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(
        values, find_pairs_within_radius(values, radius)
    )


def test_deduplication_matches_brute_force_on_edge_cases_and_near_duplicates(
    either_spark,
):
    original = words(9, 900)
    edited_rows = [
        (n, " ".join([*original[:n], "EDIT", *original[n:]]))
        for n in range(100, 700, 20)
    ]
    rows = [
        *make_edge_case_rows(),
        *edited_rows,
        (10, "One"),
        (11, "oNE\n"),
        (12, "É two"),
        (13, "é two"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints, find_pairs_within_radius(set(fingerprints), 3)
    )
    sorted_indices = sorted(
        range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0)
    )
    row_clusters = [
        [i for i in sorted_indices if fingerprints[i] in components[fingerprint]]
        for fingerprint in fingerprints
    ]
    docs = create_docs_df(either_spark, rows)

    assert max(len(members) for members in components.values()) > 5
    assert_same_rows(
        find_near_duplicates(docs).collect(),
        (
            (
                rows[i][0],
                fingerprints[i],
                rows[members[0]][0],
                len(members),
                i == members[0],
            )
            for i, members in enumerate(row_clusters)
        ),
    )
    canonical_indices = {members[0] for members in row_clusters}
    assert_same_rows(
        drop_near_duplicates(docs).collect(), (rows[i] for i in canonical_indices)
    )
