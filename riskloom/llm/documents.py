"""Schema of the documents table and helpers for joining operator results back to it.

Operators work on narrow rows to avoid shuffling document text. Because ids may be null or
duplicated, results are joined back on a composite key of the id and a hash of the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from riskloom.operators.ordering import RANK, top_n_per_group
from riskloom.schema import Feed
from riskloom.session import apply_sql_defaults
from riskloom.sources import tables

DOC_ID = "doc_id"
TEXT = "text"
SOURCE = "source"

# Columns produced by ``pack_documents``.
KEY = "key"
ROW = "row"

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\v\f\r"

DOCUMENTS = Feed(
    "documents",
    {
        DOC_ID: "bigint",
        TEXT: "string",
        "lang": "string",
        SOURCE: "string",
        "n_chars": "bigint",
    },
    required=(DOC_ID, TEXT),
)
LABELS = Feed("labels", {DOC_ID: "bigint", "toxic": "int"}, required=(DOC_ID, "toxic"))


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents from a data directory."""
    apply_sql_defaults(spark)
    return tables.read_documents(spark, data_dir, DOCUMENTS)


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def document_key() -> Column:
    """Build a non-null join key from the id and text hash that sorts by id, nulls last."""
    # Cast to the persisted type so that joins against stored keys need no cast or extra shuffle.
    stored_type = f"struct<no_id: boolean, {DOC_ID}: bigint, text_hash: bigint>"
    return struct(isnull(DOC_ID), DOC_ID, xxhash64(TEXT)).cast(stored_type).alias(KEY)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``key`` and a ``row`` struct to avoid column name collisions."""
    return docs.select(document_key(), struct("*").alias(ROW))


def field(name: str) -> Column:
    """Return a field of the packed ``row`` struct."""
    return col(ROW)[name]


def unpack_documents(rows: DataFrame, **updates: Column) -> DataFrame:
    """Restore the original document columns, replacing or appending those in ``updates``."""
    names = rows.schema[ROW].dataType.names
    columns = [updates.get(name.lower(), field(name)).alias(name) for name in names]
    existing = {name.lower() for name in names}
    return rows.select(
        *columns,
        *(updates[name].alias(name) for name in updates if name not in existing),
    )


def keep_first_per_group(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Keep the first packed document per group, ordered by key and then by the non-text columns.

    Each map task shuffles only its first row per group, so groups can be arbitrarily large.
    """
    tiebreaker = col(ROW).dropFields(TEXT).cast("string")
    return top_n_per_group(rows, [KEY, tiebreaker], group_cols, 1).drop(RANK)
