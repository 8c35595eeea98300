"""Document fingerprinting based on locally consistent parsing.

A text is parsed bottom-up into a tree of phrases, where each phrase's ``name`` is a hash of its
children's names. Each level first merges runs of the same symbol, then splits the result into
blocks by deterministic coin tossing (Cole and Vishkin; Mehlhorn, Sundar and Uhrig). Whether a block
starts at a symbol depends only on the five preceding symbols and the next one. Equal substrings
therefore parse into equal phrases, except near their ends, regardless of document or position.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    concat_ws,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from riskloom.errors import ConfigurationError
from riskloom.llm import documents
from riskloom.llm.batches import (
    to_code_points,
    hash_segments,
    to_list_array,
    map_text_arrays,
    map_texts,
    to_struct_array,
)
from riskloom.llm.documents import TEXT

SKETCH_SIZE = 128
MIN_PHRASE_CHARS = 12

# Four rounds reduce 64-bit hashes to six labels, which limits each block to 12 symbols.
_COIN_TOSS_ROUNDS = 4


def extract_phrases(text: Column | str, min_chars: int = MIN_PHRASE_CHARS) -> Column:
    """Return phrases of at least ``min_chars`` as spans with a ``name`` hash, children first.

    The last phrase is the whole text, regardless of length. A null or empty text has no phrases.
    """
    sql_type = "array<struct<name: bigint, start: int, end: int>>"
    return map_texts(partial(_parse_texts, min_chars=min_chars), text, sql_type)


def fingerprint(
    text: Column | str,
    sketch_size: int = SKETCH_SIZE,
    min_chars: int = MIN_PHRASE_CHARS,
) -> Column:
    """Return a struct of a ``root`` hash identifying the text and a ``sketch`` for similarity.

    The bottom-k sketch holds the text's smallest distinct phrase hashes, which are a uniform sample
    of its phrases. A null or empty text has root 0 and an empty sketch.
    """
    return fingerprints(array(text), sketch_size, min_chars)[0]


def fingerprints(
    texts: Column, sketch_size: int = SKETCH_SIZE, min_chars: int = MIN_PHRASE_CHARS
) -> Column:
    """Compute the ``fingerprint`` of each text in an array, parsing duplicates once per batch."""
    if sketch_size < 1:
        raise ConfigurationError("A sketch needs at least one name")

    def fingerprint_batch(batch: list[bytes]) -> pa.Array:
        text_index = {text: index for index, text in enumerate(dict.fromkeys(batch))}
        trees = _parse_texts(list(text_index), min_chars)
        per_text = np.split(
            trees.values.field("name").to_numpy(), trees.offsets.to_numpy()[1:-1]
        )
        roots = np.array(
            [names[-1] if len(names) else 0 for names in per_text], dtype=np.int64
        )
        bottom_k = [np.unique(names)[:sketch_size] for names in per_text]
        sketches = to_list_array(
            np.concatenate(bottom_k), [len(names) for names in bottom_k]
        )
        return to_struct_array(root=roots, sketch=sketches).take(
            [text_index[text] for text in batch]
        )

    return map_text_arrays(
        fingerprint_batch, texts, "struct<root: bigint, sketch: array<bigint>>"
    )


def fingerprint_similarity(
    a: Column, b: Column, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Return the Jaccard similarity of two fingerprints' phrase sets, or 1 for equal texts.

    The result is exact if the combined phrases fit in one sketch, and an estimate otherwise.
    """
    sample = F.slice(sort_array(array_union(a["sketch"], b["sketch"])), 1, sketch_size)
    shared = array_intersect(sample, array_intersect(a["sketch"], b["sketch"]))
    return when(a == b, 1.0).otherwise(try_divide(size(shared), size(sample)))


def fingerprint_to_hex(fingerprint_col: Column) -> Column:
    """Format a fingerprint as ``root:sketch``, using 16 hex digits per hash."""

    def to_hex(value: Column) -> Column:
        return lpad(F.hex(value), 16, "0")

    sketch_hex = array_join(transform(fingerprint_col["sketch"], to_hex), "")
    return lower(concat_ws(":", to_hex(fingerprint_col["root"]), sketch_hex))


def with_fingerprints(
    docs: DataFrame, sketch_size: int = SKETCH_SIZE, min_chars: int = MIN_PHRASE_CHARS
) -> DataFrame:
    """Add a ``fingerprint`` column that depends only on each document's text."""
    fingerprint_col = fingerprint(documents.field(TEXT), sketch_size, min_chars)
    return documents.unpack_documents(
        documents.pack_documents(docs), fingerprint=fingerprint_col
    )


def _parse_texts(encoded: list[bytes], min_chars: int) -> pa.Array:
    """Parse a batch of texts together. The ``opens`` mask marks the first symbol of each text."""
    texts = [text.decode(errors="replace") for text in encoded]
    lengths = np.array([len(text) for text in texts])
    text_starts = np.cumsum(lengths) - lengths
    names = to_code_points(texts).astype(np.uint64)
    bounds = np.arange(len(names) + 1, dtype=np.int32)
    opens = np.zeros(len(names), dtype=bool)
    opens[text_starts[lengths > 0]] = True

    phrases = []
    while not opens.all():
        for is_phrase_start in (_is_run_start, _is_block_start):
            phrase_starts = np.flatnonzero(opens | is_phrase_start(names, opens))
            sizes = np.diff(phrase_starts, append=len(names))
            merged = sizes > 1
            children = names[np.repeat(merged, sizes)]
            names = names[phrase_starts]
            names[merged] = hash_segments(
                children, np.cumsum(sizes[merged]) - sizes[merged]
            )
            bounds = np.append(bounds[phrase_starts], bounds[-1])
            opens = opens[phrase_starts]
            is_whole_text = opens & np.roll(opens, -1)
            selected = np.flatnonzero(
                merged & ~is_whole_text & (np.diff(bounds) >= min_chars)
            )
            phrases.append((names[selected], bounds[selected], bounds[selected + 1]))
    phrases.append((names, bounds[:-1], bounds[1:]))

    name, start, end = map(np.concatenate, zip(*phrases))
    text_index = np.searchsorted(text_starts, start, side="right") - 1
    order = np.argsort(text_index, kind="stable")
    offset = text_starts[text_index].astype(np.int32)
    spans = to_struct_array(
        name=name.view(np.int64), start=start - offset, end=end - offset
    )
    return to_list_array(
        spans.take(order), np.bincount(text_index, minlength=len(texts))
    )


def _is_run_start(names: np.ndarray, opens: np.ndarray) -> np.ndarray:
    return names != np.roll(names, 1)


def _is_block_start(names: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Mark the local maxima of the coin-tossing labels. Adjacent symbols must be distinct.

    Each round relabels a symbol with the index and value of the lowest bit that differs from the
    previous symbol. Adjacent labels stay distinct while label width shrinks exponentially.
    """
    labels = names
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1) | opens
        lowest_bit = np.bitwise_count(~diff_bits & diff_bits - 1)
        labels = 2 * lowest_bit + (labels >> lowest_bit & 1).astype(np.uint8)
    near_boundary = np.roll(opens, 1) | np.roll(opens, -1)
    return (
        (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1)) & ~near_boundary
    )
