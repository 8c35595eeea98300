"""Connected components for graphs of any size and diameter.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis"):
every node merges into the lowest-hashing node in its neighbourhood. The graph shrinks by a constant
factor per iteration, so even a long chain converges quickly. Here the neighbourhood includes every
node reachable through the edges in the same task, which eliminates most iterations. Each iteration
ends with a checkpoint.
"""

import math
import random
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from riskloom import runtime
from riskloom.operators.joins import Lookup, materialize_lookup, join_lookup

_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame, node_column: str) -> Lookup:
    """Map each node of the undirected edges ``a``-``b`` to its ``component``.

    A component is identified by one of its member nodes.
    """
    mappings: list[Lookup] = []
    for iteration in count():
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = runtime.checkpoint(canonical_edges.distinct())
        num_partitions = math.ceil(
            edges.count() / runtime.get_max_rows_per_task(edges.sparkSession)
        )
        if not num_partitions:
            break
        # Coalesce as the graph shrinks, so that each task still sees large neighbourhoods.
        edges = edges.coalesce(num_partitions)
        mappings.append(
            mapping := materialize_lookup(_choose_leaders(edges, seed=iteration))
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping), "b", mapping, key_source=edges
        )

    # Compose the mappings in reverse, smallest first, so that all but one of the joins are small.
    components = mappings.pop() if mappings else Lookup(edges, 0)
    for previous_mapping in reversed(mappings):
        composed = _relabel_nodes(previous_mapping.rows, "leader", components)
        components = previous_mapping.narrowed(runtime.checkpoint(composed))
    return components.narrowed(components.rows.toDF(node_column, "component"))


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair in ``a`` and ``b`` using vectorized union-find.

    ``roots`` maps each element to the smallest element of its set. Returns an updated copy.
    """
    roots = roots.copy()
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the lowest-hashing node connected to it in any task."""
    # Multiplying by an odd number with overflow permutes the ids, so hashes never collide.
    multiplier = np.int64(random.Random(seed).getrandbits(63) | 1)

    def find_local_leaders(batches):
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk)]
            )
            hashes, first_indices, inverse_indices = np.unique(
                endpoints * multiplier, return_index=True, return_inverse=True
            )
            roots = union_sets(np.arange(len(hashes)), *inverse_indices.reshape(2, -1))
            nodes = endpoints[first_indices]
            yield pa.record_batch(
                {"node": nodes, "leader": nodes[roots], "hash": hashes[roots]}
            )

    candidates = edges.mapInArrow(
        find_local_leaders, "node bigint, leader bigint, hash bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "hash").alias("leader"))


def _relabel_nodes(
    df: DataFrame, column: str, mapping: Lookup, key_source: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmapped nodes unchanged."""
    leaders = mapping.narrowed(mapping.rows.toDF(column, "merged_into"))
    joined = join_lookup(df, leaders, [column], key_source=key_source)
    return joined.withColumn(column, coalesce("merged_into", column)).drop(
        "merged_into"
    )
