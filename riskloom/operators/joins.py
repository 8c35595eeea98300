"""Joins whose sizes and hot keys are only known at run time.

Fitted medians and shares are usually tiny, but the number of email domains is unbounded. A lookup
is only broadcast once its size is known; otherwise a shuffle join with salting handles key skew.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode_outer,
    expr,
    isnotnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from riskloom import runtime
from riskloom.functions.columns import quoted

# A hot key is split into salt buckets, sized so that this many fill an average shuffle partition.
_PIECES_PER_PARTITION = 4
# Hot key detection: rows sampled per task's worth of input, and the minimum count for a hot key.
_COUNTED_PER_TASK, _FEWEST_COUNTED = 10_000, 10
_SALT = "_salt"
# Approximate size of the hash table that each task builds from a large lookup.
_HASH_TABLE_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Lookup:
    """A lookup table with an upper bound on its in-memory size."""

    rows: DataFrame
    size_bytes: int

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        return self.size_bytes <= runtime.get_broadcast_threshold(
            self.rows.sparkSession
        )

    def narrowed(self, rows: DataFrame) -> "Lookup":
        """Wrap a subset of this lookup's rows and columns, reusing its size as the upper bound."""
        return Lookup(rows, self.size_bytes)


def estimate_size_in_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of the rows in a hash table."""
    variable_sizes = [
        _variable_bytes_sql(quoted(field.name), field.dataType) for field in rows.schema
    ]
    row_bytes = " + ".join(
        [f"{_fixed_row_bytes(rows)}L", *filter(None, variable_sizes)]
    )
    return expr(f"coalesce(sum({row_bytes}), 0)")


def lookup_from_materialized(materialized_df: DataFrame) -> Lookup:
    """Create a lookup from an already materialized DataFrame by estimating its size."""
    return Lookup(
        materialized_df,
        materialized_df.agg(estimate_size_in_bytes(materialized_df)).first()[0],
    )


def materialize_lookup(rows: DataFrame) -> Lookup:
    """Checkpoint ``rows`` and return a lookup with its estimated size."""
    return lookup_from_materialized(runtime.checkpoint(rows))


def build_bounded_lookup(numeric_df: DataFrame, max_rows: int) -> Lookup:
    """Create a lookup of numeric columns, sized from a known row limit without scanning the data."""
    return Lookup(numeric_df, max_rows * _fixed_row_bytes(numeric_df))


def join_lookup(
    facts: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup using null-safe equality on the join keys.

    The lookup is broadcast if it fits. Otherwise hot keys in the facts are detected and salted
    across many tasks, and the lookup rows for those keys are replicated for each salt value.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``key_source`` is a cheaper
    DataFrame with the same key values as ``facts``, such as the input of a chain of joins.
    """
    if lookup.fits_broadcast:
        return _join_null_safe(facts, broadcast(lookup.rows), keys, how)
    salt_buckets = _pieces_per_key(
        _sample_keys(facts if key_source is None else key_source, keys), keys
    )
    return _join_null_safe(
        *_salt_join_inputs(facts, lookup.rows, keys, salt_buckets), how
    ).drop(_SALT)


def join_lookup_without_sort(
    facts: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left join facts to a lookup with unique, non-null keys, without sorting the facts.

    Sorting wide rows spills all of them to disk, so a lookup too large for ``join_lookup`` to
    broadcast uses a shuffle hash join, with enough partitions for each to fit in memory.
    """
    if lookup.fits_broadcast:
        return join_lookup(facts, lookup, keys)
    salt_buckets = _pieces_per_key(
        _sample_keys(facts if key_source is None else key_source, keys), keys
    )
    facts, lookup_df, keys = _salt_join_inputs(facts, lookup.rows, keys, salt_buckets)
    min_partitions = runtime.get_shuffle_partitions(facts.sparkSession)
    num_partitions = max(
        math.ceil(lookup.size_bytes / _HASH_TABLE_BYTES), min_partitions
    )
    build_side_df = lookup_df.repartition(num_partitions, *keys).hint("shuffle_hash")
    return (
        facts.repartition(num_partitions, *keys)
        .join(build_side_df, keys, "left")
        .drop(_SALT)
    )


def join_skewed(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join facts to a large table with unique keys, salting the facts' hot keys.

    Pass ``key_counts``, a materialized table of fact counts ``n`` per key, to avoid an extra scan.
    """
    salt_buckets = _pieces_per_key(
        _sample_keys(facts, keys) if key_counts is None else key_counts, keys
    )
    facts, table, keys = _salt_join_inputs(facts, table, keys, salt_buckets)
    return facts.join(table, keys, how).drop(_SALT)


def has_skewed_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether, based on a sample, any key has enough rows to overload a single task."""
    return _pieces_per_key(_sample_keys(rows, keys), keys) is not None


def is_in_oversized_group(rows: DataFrame, key: str) -> Column:
    """Return a predicate for rows whose group is too large for one task; never true for a null key.

    A group is oversized if, based on a sample, it exceeds ``get_max_rows_per_task`` or the size of
    one salt bucket. Use this only to choose between code paths that give the same result.
    """
    spark = rows.sparkSession
    counts_df = (
        _sample_keys(rows, [key]).dropna().groupBy(key).agg(F.sum("n").alias("n"))
    )
    total_buckets = runtime.get_shuffle_partitions(spark) * _PIECES_PER_PARTITION
    bucket_size = counts_df.select(F.sum("n")).scalar() / total_buckets
    max_count = least(
        bucket_size, lit(min(runtime.get_max_rows_per_task(spark), _COUNTED_PER_TASK))
    )
    is_oversized = (col("n") >= _FEWEST_COUNTED) & (col("n") > max_count)
    return col(key).isin([row[key] for row in counts_df.filter(is_oversized).collect()])


def filter_by_batch_keys(table: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large materialized table whose key occurs in a batch.

    The batch's key range is pushed down to the scan, and the table is not shuffled as long as
    the keys are small enough to broadcast.
    """
    keys_df = runtime.checkpoint(batch_df.select(key).filter(isnotnull(key)).distinct())
    size_bytes, min_key, max_key = keys_df.agg(
        estimate_size_in_bytes(keys_df), F.min(key), F.max(key)
    ).first()
    in_range_df = table.filter(col(key).between(lit(min_key), lit(max_key)))
    return join_lookup(in_range_df, Lookup(keys_df, size_bytes), [key], "left_semi")


def _fixed_row_bytes(rows: DataFrame) -> int:
    return 48 + 16 * len(rows.columns)


def _variable_bytes_sql(value_sql: str, data_type: DataType) -> str | None:
    """Return SQL for a value's variable-length size in bytes, or None for fixed-width types."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _variable_bytes_sql(f"{value_sql}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
        return " + ".join([str(16 * len(data_type)), *filter(None, field_sizes)])
    if isinstance(data_type, ArrayType):
        element_size = _variable_bytes_sql("item", data_type.elementType) or "0"
        return f"coalesce(aggregate({value_sql}, 16L, (bytes, item) -> bytes + 16 + {element_size}), 0)"
    return None


def _sample_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample the join keys, with ``n`` = 1 per row. The sample affects partitioning, not results."""
    fraction = min(
        _COUNTED_PER_TASK / runtime.get_max_rows_per_task(rows.sparkSession), 1.0
    )
    return rows.sample(fraction, seed=0).select(*keys, lit(1).alias("n"))


def _pieces_per_key(key_counts_df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt bucket count, based on its share of ``n``, or None if no key is hot."""
    if key_counts_df.isStreaming:
        return None
    # Hashes depend on the data type, so cast the keys to get the same hash on both join sides.
    key_casts = (
        f"CAST({quoted(key)} AS {dtype})"
        for key, dtype in key_counts_df.dtypes
        if key in keys
    )
    key_hash = f"xxhash64({', '.join(key_casts)})"
    totals_df = key_counts_df.groupBy(expr(key_hash).alias("item")).agg(
        F.sum("n").alias("n")
    )
    # Fewer than total_buckets keys can exceed one bucket, which bounds the collect() below.
    total_buckets = (
        runtime.get_shuffle_partitions(key_counts_df.sparkSession)
        * _PIECES_PER_PARTITION
    )
    salt_buckets = ceil(
        col("n") * total_buckets / totals_df.select(F.sum("n")).scalar()
    )
    buckets_df = totals_df.select(
        "item", when(col("n") >= _FEWEST_COUNTED, salt_buckets).alias("pieces")
    )
    hot_keys = {
        f"{hash_value}L": count
        for hash_value, count in buckets_df.filter("pieces > 1").collect()
    }
    if not hot_keys:
        return None
    map_entries = ", ".join(
        f"{hash_literal}, {count}" for hash_literal, count in hot_keys.items()
    )
    return expr(
        f"IF({key_hash} IN ({', '.join(hot_keys)}), map({map_entries})[{key_hash}], 1)"
    )


def _salt_join_inputs(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], pieces: Column | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the salted facts, the table replicated once per salt bucket, and the join keys."""
    if pieces is None:
        return facts, table, list(keys)
    # Salting by input partition ID also splits duplicate rows, and is stable across task retries.
    salted_df = facts.withColumn(_SALT, spark_partition_id() % pieces)
    replicated_df = table.withColumn(_SALT, explode_outer(sequence(lit(0), pieces - 1)))
    return salted_df, replicated_df, [*keys, _SALT]


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )
