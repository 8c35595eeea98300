"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text. In every ten-word window, the word with the lowest
hash starts a chunk. Boundaries therefore shift with the content when text is inserted before them,
and no chunk exceeds ten words. Chunks are deduplicated by digest, and sufficiently long runs of
previously seen chunks are removed.

Chunk boundaries may differ in the first 17 and last 10 words of a repeated passage. With a minimum
run of 24 words, every repeated passage over 50 words is detected, minus a few words at each end.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    octet_length,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from riskloom import runtime
from riskloom.functions.columns import let
from riskloom.llm import documents
from riskloom.llm.batches import to_list_array, map_texts, mix_hash64, to_struct_array
from riskloom.llm.bloom import DuplicateBloomFilter, build_duplicate_filter
from riskloom.llm.documents import KEY, TEXT, WHITE_SPACE
from riskloom.llm.spans import replace_spans
from riskloom.operators.joins import materialize_lookup, join_lookup

_MAX_CHUNK_WORDS = 10
# Shorter chunks are hashed together with the following words to avoid spurious matches.
_MIN_DIGEST_WORDS = 6
_TYPICAL_CHUNK_BYTES = 32
# After this many bytes without whitespace, a word starts wherever the masked hash bits are zero.
_LONGEST_WORD_BYTES, _WORD_MASK = 32, 0x0700

_GEAR_TABLE = mix_hash64(np.arange(256)).astype(np.uint16)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))
_CHUNK_DTYPE = np.dtype(
    [("digest_a", "i8"), ("digest_b", "i8")]
    + [(name, "i4") for name in ("start", "end", "start_word", "end_word")]
)
_CHUNKS_SQL_TYPE = (
    "array<struct<digest_a: bigint, digest_b: bigint, "
    "start: int, end: int, start_word: int, end_word: int>>"
)


def chunks(text: Column | str, only: DuplicateBloomFilter | None = None) -> Column:
    """Split a text into ordered chunks, keeping just duplicate candidates if ``only`` is given.

    Each chunk holds its character offsets, word offsets and the two halves of its 128-bit digest.
    A null text has no chunks.
    """

    def chunk_batch(texts: list[bytes]) -> pa.Array:
        per_text = [_chunk_text(text) for text in texts]
        if only:
            per_text = [
                text_chunks[only.holds(text_chunks["digest_a"])]
                for text_chunks in per_text
            ]
        all_chunks = np.concatenate(per_text, dtype=_CHUNK_DTYPE)
        structs = to_struct_array(
            **{name: all_chunks[name] for name in _CHUNK_DTYPE.names}
        )
        return to_list_array(structs, [len(text_chunks) for text_chunks in per_text])

    return map_texts(chunk_batch, text, _CHUNKS_SQL_TYPE)


def remove_repeated_passages(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """Remove passages of at least ``min_words`` words that occur earlier in the corpus.

    Occurrences are ordered by id (nulls last) and then by position, so repeats within a document
    are removed too. Adds two columns of spans in the original text: ``repeated``, the passages that
    occur more than once, and ``removed``. A null text is returned as an empty string. Each input
    row produces one output row, and rows with the same id and text get the same result.
    """
    expected_chunks = (
        docs.agg(F.sum(octet_length(TEXT))).first()[0] or 0
    ) // _TYPICAL_CHUNK_BYTES
    bloom_filter = build_duplicate_filter(
        docs.select(explode(chunks(TEXT)["digest_a"])), expected_chunks
    )
    candidates = docs.select(
        documents.document_key(), chunks(TEXT, bloom_filter).alias("chunks")
    )
    candidates = runtime.stage(candidates, "suspected-chunks").filter(
        size("chunks") > 0
    )

    chunk_index = col("first.number")
    first_occurrences = (
        candidates.select(KEY, posexplode("chunks").alias("number", "chunk"))
        .groupBy("chunk.digest_a", "chunk.digest_b")
        .agg(F.min(struct(KEY, "number")).alias("first"), count("*").alias("copies"))
        .groupBy(col("first")[KEY].alias(KEY))
        .agg(
            collect_list(chunk_index).alias("original"),
            collect_list(when(col("copies") == 1, chunk_index)).alias("unique"),
        )
    )
    bounds = transform("chunks", lambda chunk: chunk.dropFields("digest_a", "digest_b"))
    passages = (
        candidates.select(KEY, bounds.alias("chunks"))
        .dropDuplicates([KEY])
        .join(first_occurrences, KEY, "left")
        .select(
            KEY,
            _merge_adjacent_chunks(_exclude_chunks("unique"), min_words).alias(
                "repeated"
            ),
            _merge_adjacent_chunks(_exclude_chunks("original"), min_words).alias(
                "removed"
            ),
        )
        .filter(size("repeated") > 0)
    )

    joined = join_lookup(
        documents.pack_documents(docs), materialize_lookup(passages), [KEY]
    )
    deletions = transform(
        "removed", lambda span: span.withField("replacement", lit(""))
    )
    return documents.unpack_documents(
        joined,
        text=replace_spans(documents.null_to_empty(documents.field(TEXT)), deletions),
        repeated=coalesce("repeated", array()),
        removed=coalesce("removed", array()),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 16-bit rolling ``hash = (hash << 1) + gear[byte]`` (a 16-byte window)."""
    hashes = _GEAR_TABLE[data]
    for stride in (1, 2, 4, 8):
        hashes[stride:] += hashes[:-stride] << stride
    return hashes


def _chunk_text(text: bytes) -> np.ndarray:
    if not text:
        return np.empty(0, dtype=_CHUNK_DTYPE)
    data = np.frombuffer(text, dtype=np.uint8)
    hashes = gear_hashes(data)
    is_char_start = data & 0xC0 != 0x80
    word_starts = np.flatnonzero(_is_word_start(data, hashes) & is_char_start)
    word_bounds = np.concatenate([[0], word_starts[word_starts > 0], [len(data)]])
    word_count = len(word_bounds) - 1

    chunk_bounds = np.array([0, word_count])
    if word_count >= _MAX_CHUNK_WORDS:
        min_offsets = sliding_window_view(
            hashes[word_bounds[:-1]], _MAX_CHUNK_WORDS
        ).argmin(axis=1)
        chunk_bounds = np.union1d(
            chunk_bounds, min_offsets + np.arange(len(min_offsets))
        )
    starts, ends = chunk_bounds[:-1], chunk_bounds[1:]
    digest_ends = np.clip(starts + _MIN_DIGEST_WORDS, ends, word_count)
    byte_ranges = map(
        slice, word_bounds[starts].tolist(), word_bounds[digest_ends].tolist()
    )
    digests = b"".join(map(xxh3_128_digest, map(text.__getitem__, byte_ranges)))

    byte_offsets = word_bounds[chunk_bounds]
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(~is_char_start), byte_offsets
    )
    result = np.empty(len(starts), dtype=_CHUNK_DTYPE)
    result["digest_a"], result["digest_b"] = (
        np.frombuffer(digests, dtype="<i8").reshape(-1, 2).T
    )
    result["start"], result["end"] = char_offsets[:-1], char_offsets[1:]
    result["start_word"], result["end_word"] = starts, ends
    return result


def _is_word_start(data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    positions = np.arange(len(data), dtype=np.int32)
    since_space = positions - np.maximum.accumulate(
        np.where(_IS_SPACE[data], positions, -1)
    )
    return (since_space == 1) | (since_space > _LONGEST_WORD_BYTES) & (
        hashes & _WORD_MASK == 0
    )


def _exclude_chunks(indices_col: str) -> Column:
    all_indices = sequence(lit(0), size("chunks") - 1)
    remaining = array_except(all_indices, coalesce(indices_col, array()))
    return transform(remaining, lambda index: get("chunks", index))


def _merge_adjacent_chunks(sorted_chunks: Column, min_words: int) -> Column:
    """Merge adjacent chunks into spans, keeping those of at least ``min_words`` words."""

    def merge_runs(parts: Column) -> Column:
        run_starts = F.filter(
            parts, lambda c, i: ~c["start"].eqNullSafe(get(parts, i - 1)["end"])
        )
        run_ends = F.filter(
            parts, lambda c, i: ~c["end"].eqNullSafe(get(parts, i + 1)["start"])
        )
        return array_compact(zip_with(run_starts, run_ends, build_span_if_long_enough))

    def build_span_if_long_enough(first: Column, last: Column) -> Column:
        span = struct(first["start"].alias("start"), last["end"].alias("end"))
        return when(last["end_word"] - first["start_word"] >= min_words, span)

    return let(sorted_chunks, merge_runs)
