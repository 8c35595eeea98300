"""Bit-sliced search for 64-bit fingerprints within a given Hamming distance.

When split into ``radius + 2`` segments, two fingerprints within the radius match on at least two
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling"). Each fingerprint is
therefore bucketed by every pair of its segments and compared only within those buckets. To handle
skew, oversized buckets are split into chunks and each pair of chunks forms a separate tile, so a
tile never holds more than two chunks.

Within a task, fingerprints are stored as bit planes: one machine word holds the same bit of 64
fingerprints. A query is compared with such a block plane by plane, and carry-save adders
accumulate all 64 distances in parallel. A block is pruned as soon as all of its distances exceed
the radius.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    signum,
    xxhash64,
)

from riskloom.errors import ConfigurationError
from riskloom.llm.batches import positions_within_runs, find_run_starts
from riskloom.operators.components import union_sets
from riskloom.operators.joins import materialize_lookup, join_lookup

FINGERPRINT = "fingerprint"

_BITS = 64
_ALL_LANES_MASK = np.uint64(2**_BITS - 1)
_MATCHING_SEGMENTS = 2
# Fingerprints in a bucket share whole segments, so each group strides across all bit positions.
_BIT_PLANE_GROUPS = [range(offset, _BITS, 8) for offset in range(8)]
_BLOCKS_PER_BATCH = 2**15


def build_similarity_edges(
    fingerprints: DataFrame, radius: int, chunk_rows: int = 2**14
) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be materialised, with distinct, non-null values in ``fingerprint``. Each
    task emits a spanning forest of its matches, so a dense group yields fewer edges than members.
    """
    if not 0 <= radius <= _BITS - _MATCHING_SEGMENTS:
        raise ConfigurationError(
            f"The radius must be from 0 to {_BITS - _MATCHING_SEGMENTS} bits"
        )

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield _build_spanning_forest(batch, radius)

    tiled = _assign_tiles(fingerprints.select(FINGERPRINT), radius, chunk_rows)
    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", "side")
    return sorted_tiles.mapInArrow(build_partition_edges, "a bigint, b bigint")


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that ``planes[bit, block]`` holds that bit for a block of 64."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _BITS))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def find_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected ``lanes`` of its block and return (query, lane) matches.

    The counters are initialised to overflow exactly when a distance exceeds the radius.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(queries)), dtype=np.uint64)
    counters[[bool(initial_count >> i & 1) for i in range(counter_bits)]] = (
        _ALL_LANES_MASK
    )
    active = np.arange(len(queries))
    for bits in _BIT_PLANE_GROUPS:
        query, block = queries[active], blocks[active]
        mismatches = [
            planes[bit, block] ^ (-(query >> bit & 1)).view(np.uint64) for bit in bits
        ]
        for a, b in zip(mismatches[::2], mismatches[1::2]):
            lanes = lanes & ~_add_two_planes(counters, a, b)
        can_match = lanes != 0
        active = active[can_match]
        lanes = lanes[can_match]
        counters = counters[:, can_match]
    matches, lane_indices = np.nonzero(_unpack_bits(lanes))
    return active[matches], lane_indices


def _add_two_planes(counters: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bit planes to the per-lane counters in place and return the overflow mask."""
    partial_sum = a ^ b
    carry = a & b | partial_sum & counters[0]
    counters[0] ^= partial_sum
    for counter_plane in counters[1:]:
        counter_plane ^= carry
        carry &= ~counter_plane
    return carry


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, _BITS
    )


def _bucket_keys(fingerprint: Column, radius: int) -> Column:
    """Hash each pair of segments to a bucket key. Collisions only cost extra comparisons."""
    n_segments = radius + _MATCHING_SEGMENTS
    segments = [
        shiftrightunsigned(fingerprint, start).bitwiseAND(2 ** (end - start) - 1)
        for start, end in pairwise(
            _BITS * i // n_segments for i in range(n_segments + 1)
        )
    ]
    segment_pairs = enumerate(combinations(segments, _MATCHING_SEGMENTS))
    return array(*(xxhash64(lit(pair_id), *pair) for pair_id, pair in segment_pairs))


def _assign_tiles(fingerprints: DataFrame, radius: int, chunk_rows: int) -> DataFrame:
    """Emit a row per fingerprint and ``tile``; ``side`` is -1 or 1 across chunks, 0 within one."""
    bucketed = fingerprints.withColumn(
        "bucket", explode(_bucket_keys(col(FINGERPRINT), radius))
    )
    chunk_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / chunk_rows).alias("chunks")
    )
    skewed_buckets = materialize_lookup(chunk_counts.filter(col("chunks") > 1))
    n_chunks = coalesce("chunks", lit(1))
    chunk = pmod(xxhash64(FINGERPRINT), n_chunks)
    other_chunk = col("other")
    return (
        join_lookup(bucketed, skewed_buckets, ["bucket"])
        .withColumn("other", explode(sequence(lit(0), n_chunks - 1)))
        .select(
            xxhash64(
                "bucket", least(chunk, other_chunk), greatest(chunk, other_chunk)
            ).alias("tile"),
            signum(chunk - other_chunk).cast("tinyint").alias("side"),
            FINGERPRINT,
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = find_run_starts(rows["tile"].to_numpy())[-1]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _build_spanning_forest(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    tile, side, fingerprints = (column.to_numpy() for column in batch.columns)
    # Compare each row with later rows of its chunk (side 0), or with the tile's second chunk.
    row_indices = np.arange(len(batch))
    start = np.where(side == 0, row_indices + 1, _find_run_ends(tile, side))
    end = _find_run_ends(tile)
    block_counts = np.where(start < end, (end - 1) // _BITS - start // _BITS + 1, 0)

    planes = to_bit_planes(fingerprints)
    root = row_indices
    for sub_batch in np.split(
        row_indices, find_run_starts(np.cumsum(block_counts) // _BLOCKS_PER_BATCH)[1:]
    ):
        row = np.repeat(sub_batch, block_counts[sub_batch])
        block = start[row] // _BITS + positions_within_runs(block_counts[sub_batch])
        lanes = _lane_mask_from(start[row] - block * _BITS) & ~_lane_mask_from(
            end[row] - block * _BITS
        )
        match, lane = find_lanes_within_radius(
            planes, fingerprints[row], block, lanes, radius
        )
        root = union_sets(root, row[match], block[match] * _BITS + lane)
    has_parent = root != row_indices
    return pa.record_batch(
        {"a": fingerprints[has_parent], "b": fingerprints[root[has_parent]]}
    )


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal rows."""
    bounds = np.append(find_run_starts(*columns), len(columns[0]))
    return np.repeat(bounds[1:], np.diff(bounds))


def _lane_mask_from(start_lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES_MASK << np.clip(start_lane, 0, _BITS - 1).astype(np.uint64)
    return np.where(start_lane < _BITS, shifted, np.uint64(0))
