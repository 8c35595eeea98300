"""Two-pass exact deduplication that avoids shuffling unique documents.

The first pass builds a Bloom filter of potentially duplicated digests. In the second, rows that
do not match the filter skip the shuffle, and only the candidates are grouped by full digest.

Texts are compared after collapsing each run of whitespace to a single space. A null text is
treated as empty. Among duplicates, the row with the smallest id is kept, with null ids sorting
last. If several rows share that id, exactly one of them is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from riskloom import runtime
from riskloom.llm import documents
from riskloom.llm.bloom import build_duplicate_filter
from riskloom.llm.documents import DOC_ID, KEY, TEXT
from riskloom.operators.joins import materialize_lookup, join_lookup

DIGEST = "text_sha256"

# Matches any run of whitespace that is not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the whitespace-normalised text as lowercase hex."""
    return sha2(
        regexp_replace(
            documents.null_to_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " "
        ),
        256,
    )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    The text column is scanned once. Empty input produces an empty result.
    """
    row_key = struct(
        documents.document_key(), monotonically_increasing_id().alias("row_no")
    )
    digests = docs.select(row_key.alias("member"), text_digest(TEXT).alias(DIGEST))
    digests = runtime.stage(digests, "text-digests")
    unique, candidates = _split_duplicate_candidates(digests)

    groups = candidates.groupBy(DIGEST).agg(
        F.min("member").alias("keeper"), count("*").alias("group_size")
    )
    singletons = unique.withColumns(
        {"keeper": col("member"), "group_size": lit(1).cast("bigint")}
    )
    return singletons.unionByName(
        join_lookup(candidates, materialize_lookup(groups), [DIGEST])
    ).select(
        col("member")[KEY][DOC_ID].alias(DOC_ID),
        col("keeper")[KEY][DOC_ID].alias("keep_id"),
        "group_size",
        (col("member") == col("keeper")).alias("kept"),
        DIGEST,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, returning the retained rows with all columns unchanged."""
    packed = documents.pack_documents(docs).withColumn(
        DIGEST, text_digest(documents.field(TEXT))
    )
    unique, candidates = _split_duplicate_candidates(packed)
    return documents.unpack_documents(
        unique.unionByName(documents.keep_first_per_group(candidates, [DIGEST]))
    )


def _split_duplicate_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique digest and duplicate candidates."""
    digest_hash = xxhash64(DIGEST)
    is_candidate = build_duplicate_filter(
        df.select(digest_hash), df.count()
    ).may_repeat(digest_hash)
    return df.filter(~is_candidate), df.filter(is_candidate)
