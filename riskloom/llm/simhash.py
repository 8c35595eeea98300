"""Near-duplicate detection with SimHash: similar texts have a small fingerprint Hamming distance.

Documents are first grouped by fingerprint, so any number of exact duplicates costs one comparison.
The bit-sliced search in ``hamming`` builds edges between similar fingerprints, and each connected
component is a duplicate group. Deduplication keeps the row with the smallest id in each group,
with nulls last. If several rows share that id, exactly one is kept.
"""

from itertools import batched, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
)
from xxhash import xxh64_intdigest

from riskloom import runtime
from riskloom.errors import ConfigurationError
from riskloom.llm import documents
from riskloom.llm.batches import map_texts
from riskloom.llm.documents import DOC_ID, KEY, TEXT
from riskloom.llm.hamming import FINGERPRINT, build_similarity_edges
from riskloom.operators.components import connected_components
from riskloom.operators.joins import materialize_lookup, join_lookup

# Matches the seed of Spark's xxhash64 so that shingle hashes can be reproduced in SQL.
_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash by bitwise majority over the XXH64 hashes of a text's word shingles.

    Words are split on whitespace, ASCII-lowercased and joined with single spaces. A text with fewer
    than ``shingle_words`` words forms a single shingle. Blank or null text hashes to 0.
    """
    if shingle_words < 1:
        raise ConfigurationError("A shingle needs at least one word")

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        bits = [_majority_bits(text.lower().split(), shingle_words) for text in texts]
        return pa.array(np.packbits(bits).view("<i8"))

    return map_texts(compute_fingerprints, text, "bigint")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` per row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Blank texts are matched like any other. Empty input
    produces no rows.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        col("member")[KEY][DOC_ID].alias(DOC_ID),
        FINGERPRINT,
        col("keeper")[KEY][DOC_ID].alias("component_id"),
        "group_size",
        (col("member") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row per near-duplicate group, with all its columns unchanged."""
    member_key = col("member")[KEY]
    canonical_key = col("keeper")[KEY]
    duplicate_keys = materialize_lookup(
        _group_near_duplicates(docs, shingle_words, max_distance)
        .filter(col("member") != col("keeper"))
        .select(
            member_key.alias(KEY), (member_key == canonical_key).alias("repeats_keeper")
        )
        .distinct()
    )
    packed_docs = documents.pack_documents(docs)
    deduplicated = join_lookup(packed_docs, duplicate_keys, [KEY], "left_anti")
    # The anti join also drops canonical rows that share a key with a duplicate; restore one of each.
    keys_to_restore = duplicate_keys.narrowed(
        duplicate_keys.rows.filter("repeats_keeper")
    )
    if not keys_to_restore.rows.isEmpty():
        exact_duplicates = join_lookup(packed_docs, keys_to_restore, [KEY], "left_semi")
        deduplicated = deduplicated.unionByName(
            documents.keep_first_per_group(exact_duplicates, [KEY])
        )
    return documents.unpack_documents(deduplicated)


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(shingle_size))))
    votes = np.zeros(64, dtype=np.int64)
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(_SEED)), _SHINGLES_PER_BATCH
    ):
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8)).reshape(
            -1, 64
        )
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return votes > 0


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``member`` with its ``fingerprint``, canonical ``keeper`` and ``group_size``."""
    member_id = struct(
        documents.document_key(), monotonically_increasing_id().alias("row_no")
    )
    members = docs.select(
        member_id.alias("member"), simhash(TEXT, shingle_words).alias(FINGERPRINT)
    )
    members = runtime.stage(members, "simhashes")
    distinct_fingerprints = members.groupBy(FINGERPRINT).agg(
        F.min("member").alias("first"), count("*").alias("copies")
    )
    distinct_fingerprints = runtime.stage(distinct_fingerprints, "distinct-simhashes")

    components = connected_components(
        build_similarity_edges(distinct_fingerprints, max_distance), FINGERPRINT
    )
    duplicate_fingerprints = (
        join_lookup(distinct_fingerprints, components, [FINGERPRINT])
        .filter(isnotnull("component") | (col("copies") > 1))
        .withColumn("component", coalesce("component", FINGERPRINT))
    )
    canonical_members = duplicate_fingerprints.groupBy("component").agg(
        F.min("first").alias("keeper"), F.sum("copies").alias("group_size")
    )
    groups = join_lookup(
        duplicate_fingerprints, materialize_lookup(canonical_members), ["component"]
    )
    groups = materialize_lookup(groups.select(FINGERPRINT, "keeper", "group_size"))
    return join_lookup(members, groups, [FINGERPRINT]).withColumns(
        {
            "keeper": coalesce("keeper", "member"),
            "group_size": coalesce("group_size", lit(1)),
        }
    )
