"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

The first pass adds line hashes to a seen-once and a seen-twice Bloom filter. Only candidate lines
that match the second filter are shuffled, as digests, to compute exact document counts and choose
the document that keeps each line.
"""

from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from riskloom import runtime
from riskloom.errors import ConfigurationError
from riskloom.functions.columns import let
from riskloom.llm import documents
from riskloom.llm.bloom import build_duplicate_filter
from riskloom.llm.documents import DOC_ID, KEY, TEXT, WHITE_SPACE
from riskloom.operators.joins import materialize_lookup, join_lookup

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Remove lines shared by many documents, adding ``n_lines`` and ``n_dropped`` columns.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing
    A-Z. A line of at least ``min_chars`` code points that occurs in at least ``min_documents``
    distinct ids is dropped from all but the smallest (``first``) or largest (``last``) of them.

    A null or empty text counts as one empty line and is returned as an empty string. Rows with the
    same id count as one document. So do all rows with a null id, which keep such a line only if no
    other document contains it. Each input row produces one output row.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ConfigurationError(f"keep must be one of {list(_KEEP_AGGREGATES)}")
    candidates = _find_candidate_lines(docs, min_chars)
    doc_id = col(KEY)[DOC_ID]
    repeated_lines = (
        candidates.select("digest", doc_id.alias(DOC_ID))
        .distinct()
        .groupBy("digest")
        .agg(
            _KEEP_AGGREGATES[keep](DOC_ID).alias("keeper"), count("*").alias("holders")
        )
        .filter(col("holders") >= min_documents)
    )
    lines_to_drop = (
        join_lookup(candidates, materialize_lookup(repeated_lines), ["digest"], "inner")
        .filter(~doc_id.eqNullSafe(col("keeper")))
        .groupBy(KEY)
        .agg(collect_set("line_no").alias("dropped"))
    )

    joined = join_lookup(
        documents.pack_documents(docs), materialize_lookup(lines_to_drop), [KEY]
    )
    text = documents.null_to_empty(documents.field(TEXT))
    dropped = col("dropped")
    return documents.unpack_documents(
        joined,
        text=when(dropped.isNull(), text).otherwise(_remove_lines(text, dropped)),
        n_lines=size(split(text, "\n")).cast("bigint"),
        n_dropped=coalesce(array_size(dropped), lit(0)).cast("bigint"),
    )


def _find_candidate_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the ``key``, ``line_no`` and ``digest`` of each long line that may be a duplicate."""
    stripped = btrim("line", lit(WHITE_SPACE))
    lines = (
        docs.select(documents.document_key(), TEXT)
        .select(KEY, posexplode(split(TEXT, "\n")).alias("line_no", "line"))
        .filter(length(stripped) >= min_chars)
        .withColumn("line", translate(stripped, ascii_uppercase, ascii_lowercase))
        .select(KEY, "line_no", unhex(sha2("line", 256)).alias("digest"))
    )
    digest_hash = xxhash64("digest")
    bloom_filter = build_duplicate_filter(lines.select(digest_hash), lines.count())
    return runtime.stage(
        lines.filter(bloom_filter.may_repeat(digest_hash)), "suspected-lines"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda line_no: lines[line_no]), "\n")

    return let(split(text, "\n"), join_remaining_lines)
