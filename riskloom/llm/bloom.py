"""Detect candidate duplicate hashes with a pair of Bloom filters.

One filter tracks bits set at least once, the other bits set at least twice. All bits of a
duplicate hash are in the second filter, so any hash missing from it is guaranteed to be unique.

Both filters are sharded and sized to the input. Each task shuffles the non-zero words of its
partial filters to their shards, where they are merged. Only the seen-twice filter is collected to
the driver, after being OR-folded to fit the broadcast threshold. Folding adds false positives but
no false negatives, so results that are verified exactly do not depend on the filter size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom import runtime
from riskloom.llm.batches import to_list_array, find_run_starts

# Each hash sets four bits in one 64-bit word. Its low 24 bits select the bits; the rest, the word.
_BIT_INDEX_SHIFTS = (0, 6, 12, 18)
_WORD_INDEX_SHIFT = 24
_HASHES_PER_WORD = 2
_HASHES_PER_SHARD = 2**20
# The seen-twice filter is sparse, so it stays selective when shrunk by this factor.
_FOLD_FACTOR = 16
_BATCHES_PER_CHUNK = 100


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """The seen-twice filter, which matches every duplicate hash plus a few false positives."""

    words: Broadcast

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        words = self.words.value
        indices, masks = _compute_word_masks(hashes, len(words))
        return words[indices] & masks == masks

    def may_repeat(self, hashes: Column) -> Column:
        def probe(batch: pa.Array) -> pa.Array:
            return pa.array(self.holds(batch.to_numpy()))

        return arrow_udf(probe, "boolean")(hashes)


def build_duplicate_filter(
    hashes_df: DataFrame, expected_count: int
) -> DuplicateBloomFilter:
    """Build the filter in one pass over a column of about ``expected_count`` non-null 64-bit hashes."""
    spark = hashes_df.sparkSession
    num_shards = max(
        runtime.get_shuffle_partitions(spark),
        math.ceil(expected_count / _HASHES_PER_SHARD),
    )
    words_per_shard = _floor_power_of_two(
        2 * expected_count // (num_shards * _HASHES_PER_WORD)
    )
    max_folded_words = runtime.get_broadcast_threshold(spark) // (8 * num_shards)
    folded_words = _floor_power_of_two(
        min(words_per_shard // _FOLD_FACTOR, max_folded_words)
    )

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            values = np.concatenate([batch.column(0).to_numpy() for batch in chunk])
            yield _build_partial_filters(values, num_shards, words_per_shard)

    def merge_shard(partials: pa.Table) -> pa.Table:
        seen_twice = _merge_partial_filters(partials, words_per_shard)
        folded = np.bitwise_or.reduce(seen_twice.reshape(-1, folded_words))
        return pa.table({"shard": partials["shard"][:1], "twice": [folded.tobytes()]})

    partials_df = hashes_df.mapInArrow(
        build_partials,
        "shard bigint, words array<int>, once array<bigint>, twice array<bigint>",
    )
    merged_df = partials_df.groupBy("shard").applyInArrow(
        merge_shard, "shard bigint, twice binary"
    )
    words = np.zeros((folded_words, num_shards), dtype=np.int64)
    for shard, seen_twice in merged_df.collect():
        words[:, shard] = np.frombuffer(seen_twice, dtype=np.int64)
    return DuplicateBloomFilter(spark.sparkContext.broadcast(words.ravel()))


def _compute_word_masks(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and bit mask in a filter of ``num_words`` words."""
    indices = (hashes.view(np.uint64) >> _WORD_INDEX_SHIFT).view(np.int64) % num_words
    return indices, np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in _BIT_INDEX_SHIFTS]
    )


def _build_partial_filters(
    hashes: np.ndarray, num_shards: int, words_per_shard: int
) -> pa.RecordBatch:
    """Return the non-zero words of both filters for a batch of hashes, as one row per shard."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    indices, masks = _compute_word_masks(unique_hashes, num_shards * words_per_shard)
    word_indices, shard_ids = np.divmod(indices, num_shards)
    order = np.lexsort((word_indices, shard_ids))
    starts = find_run_starts(indices[order])
    columns = {
        "words": word_indices[order[starts]].astype(np.int32),
        "once": np.bitwise_or.reduceat(masks[order], starts),
        "twice": np.bitwise_or.reduceat(np.where(counts > 1, masks, 0)[order], starts),
    }
    used_shards, sizes = np.unique(shard_ids[order[starts]], return_counts=True)
    by_shard = {name: to_list_array(values, sizes) for name, values in columns.items()}
    return pa.record_batch({"shard": used_shards, **by_shard})


def _merge_partial_filters(partials: pa.Table, num_words: int) -> np.ndarray:
    """Return a shard's seen-twice filter: bits set twice in one partial or set in two partials."""
    seen_once, seen_twice = np.zeros((2, num_words), dtype=np.int64)
    for partial in zip(partials["words"], partials["once"], partials["twice"]):
        word_indices, partial_once, partial_twice = (
            cell.values.to_numpy() for cell in partial
        )
        seen_twice[word_indices] |= (
            partial_twice | seen_once[word_indices] & partial_once
        )
        seen_once[word_indices] |= partial_once
    return seen_twice


def _floor_power_of_two(limit: int) -> int:
    """Return the largest power of two not exceeding ``limit``, with a minimum of 1."""
    return 1 << max(limit, 1).bit_length() - 1
