"""Ranks and running totals over groups of any size, including the whole table.

A window function sorts each group in a single task. These operators instead split the sort order
into consecutive range buckets, process them in parallel, and add offsets from preceding buckets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from riskloom import runtime
from riskloom.functions.numeric import round_to_significant_bits
from riskloom.operators.joins import materialize_lookup, join_lookup, has_skewed_key

RANK = "rank"
GROUP_SIZE = "group_size"

_RANGE_BUCKET = "_slice"
_ORIGIN = "_origin"
# monotonically_increasing_id() stores the row index within a partition in its low 33 bits.
_ROW_IN_PARTITION_MASK = 2**33 - 1
# Running totals use buckets of 2 ** 16 rows: many per task, so that hashing spreads them evenly.
_BUCKET_BITS = 16
# The largest window limit that Spark pushes down before the shuffle by default.
_MAX_PUSHDOWN_LIMIT = 1000
# Spark part file names contain the writing task's number and that task's file counter.
_PART_FILE_PATTERNS = (r"^part-([0-9]+)", r"c([0-9]+)\.[a-z0-9.]+$")

SortKey = Column | str


def with_rank(
    df: DataFrame, order_by: Sequence[SortKey], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 1-based ``rank`` and the ``group_size`` within each ``by`` group.

    Costs one range shuffle. Rows that tie on all of ``order_by`` are ranked in arbitrary order
    and bucketed by input partition, so that heavily duplicated values do not overload one task.
    """
    sort_keys = [*by, *order_by, _RANGE_BUCKET]
    tagged_df = df.withColumn(_RANGE_BUCKET, spark_partition_id())
    sorted_df = tagged_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    local_rank = _row_index_in_partition() + 1
    # Range boundaries are sampled, so checkpoint the buckets before counting their rows.
    bucketed_df = runtime.checkpoint(
        sorted_df.withColumns({_RANGE_BUCKET: spark_partition_id(), RANK: local_rank})
    )

    bucket_sizes = dict(bucketed_df.groupBy(_RANGE_BUCKET).count().collect())
    num_buckets = max(bucket_sizes, default=0) + 1
    bucket_offsets = list(
        accumulate((bucket_sizes.get(i, 0) for i in range(num_buckets)), initial=0)
    )
    offset = expr(
        f"array({', '.join(f'{n}L' for n in bucket_offsets)})[{_RANGE_BUCKET}]"
    )
    ranked_df = bucketed_df.withColumn(RANK, col(RANK) + offset).drop(_RANGE_BUCKET)
    if not by:
        return ranked_df.withColumn(GROUP_SIZE, lit(bucket_offsets[-1]).cast("bigint"))

    group_stats_df = ranked_df.groupBy(*by).agg(
        F.min(RANK).alias("_first"), count("*").alias(GROUP_SIZE)
    )
    return (
        join_lookup(ranked_df, materialize_lookup(group_stats_df), by)
        .withColumn(RANK, col(RANK) - col("_first") + 1)
        .drop("_first")
    )


def with_running_totals(
    df: DataFrame,
    order_by: SortKey,
    by: Sequence[str],
    measures: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add running totals and the group total for each measure.

    ``<measure>_before`` excludes the current row, ``<measure>_through`` includes it, and
    ``<measure>_total`` covers the whole group.

    ``df`` must have one row per group and ``order_by`` value, and no nulls in ``by``. Pass
    ``slice_by`` if a coarser form of the sort key is available, such as the day of a timestamp;
    otherwise balanced buckets are derived by range partitioning.
    """
    if slice_by is None:
        df = df.repartitionByRange(*by, order_by).sortWithinPartitions(*by, order_by)
        slice_by = shiftright(monotonically_increasing_id(), _BUCKET_BITS)
    materialized_df = runtime.checkpoint(df.withColumn(_RANGE_BUCKET, slice_by))
    return with_bucketed_running_totals(
        materialized_df, order_by, by, measures, col(_RANGE_BUCKET)
    )


def with_bucketed_running_totals(
    materialized_df: DataFrame,
    order_by: SortKey,
    by: Sequence[str],
    measures: Sequence[str],
    slice_by: Column,
) -> DataFrame:
    """Like ``with_running_totals``, for input that is already materialized and safe to read twice."""
    bucketed_df = materialized_df.withColumn(_RANGE_BUCKET, slice_by)
    full_window = group_window(by, _RANGE_BUCKET)
    preceding_buckets = full_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        bucketed_df.groupBy(*by, _RANGE_BUCKET)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *by,
            _RANGE_BUCKET,
            *(
                F.sum(name).over(preceding_buckets).alias(f"{name}_before")
                for name in measures
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    cumulative_window = running_window([*by, _RANGE_BUCKET], order_by)
    frames = {
        "before": cumulative_window.rowsBetween(Window.unboundedPreceding, -1),
        "through": cumulative_window,
    }
    running_totals = {
        f"{name}_{suffix}": zeroifnull(f"{name}_before")
        + zeroifnull(F.sum(name).over(frame))
        for name in measures
        for suffix, frame in frames.items()
    }
    return (
        bucketed_df.join(offsets_df, [*by, _RANGE_BUCKET])
        .withColumns(running_totals)
        .drop(_RANGE_BUCKET)
    )


def with_hash_ordered_totals(
    materialized_df: DataFrame,
    hashes: Sequence[Column],
    by: Sequence[str],
    measures: Sequence[str],
    slices: int,
) -> DataFrame:
    """Like ``with_bucketed_running_totals``, ordered by 64-bit hashes on which many rows may tie.

    The first hash splits each group into at least ``slices`` buckets. If that hash is skewed, the
    same order is range partitioned instead, with the input partition as the final tiebreaker.
    """
    if not has_skewed_key(materialized_df.select(hashes[0].alias("hash")), ["hash"]):
        hash_bucket = hash_range_bucket(hashes[0], slices)
        return with_bucketed_running_totals(
            materialized_df, struct(*hashes), by, measures, hash_bucket
        )
    tagged_df = materialized_df.withColumn(_ORIGIN, spark_partition_id())
    return with_running_totals(tagged_df, struct(*hashes, _ORIGIN), by, measures).drop(
        _ORIGIN
    )


def index_in_write_order(df: DataFrame) -> DataFrame:
    """Return each ``row`` of a sorted table as a struct, with its 0-based index as ``place``.

    Spark reads files largest first, so write order is not preserved on read. The order is
    recovered from the part file numbers and each row's index in its file, without shuffling the
    rows. Input that is not read directly from Parquet is indexed in its current partition order.
    """
    row_struct = struct("*").alias("row")
    try:
        # An alias only propagates file metadata if it is applied directly to the scan.
        df = df.alias("as_written")
        metadata = df.metadataColumn("_metadata")
        file_name = metadata["file_name"]
        file_numbers = (
            regexp_extract(file_name, pattern, 1).try_cast("bigint")
            for pattern in _PART_FILE_PATTERNS
        )
        file_sort_key = struct(*file_numbers, metadata["file_path"])
        indexed_df = df.select(
            row_struct,
            file_sort_key.alias(_ORIGIN),
            metadata["row_index"].alias("place"),
        )
    except AnalysisException:
        position_columns = spark_partition_id().alias(
            _ORIGIN
        ), _row_index_in_partition().alias("place")
        indexed_df = runtime.checkpoint(df.select(row_struct, *position_columns))

    sizes_df = indexed_df.groupBy(_ORIGIN).agg((F.max("place") + 1).alias("rows"))
    offsets_df = with_running_totals(sizes_df, _ORIGIN, [], ["rows"]).select(
        _ORIGIN, "rows_before"
    )
    global_index = (col("rows_before") + col("place")).alias("place")
    return join_lookup(indexed_df, materialize_lookup(offsets_df), [_ORIGIN]).select(
        "row", global_index
    )


def numeric_range_bucket(value: Column, spark: SparkSession) -> Column:
    """Map doubles to ordered buckets, a few per shuffle partition and power of two, nulls first."""
    significant_bits = runtime.get_shuffle_partitions(spark).bit_length() + 2
    return coalesce(
        round_to_significant_bits(value, significant_bits), lit(float("-inf"))
    )


def hash_range_bucket(hash_value: Column, slices: int) -> Column:
    """Map 64-bit hashes to at least ``slices`` ordered buckets of roughly equal size."""
    return shiftright(hash_value, 64 - max(slices - 1, 1).bit_length())


def running_window(by: Sequence[SortKey], order_by: SortKey) -> WindowSpec:
    """Return a window over a group's rows up to the current row. Only use for bounded groups."""
    ordered_window = Window.partitionBy(*by).orderBy(order_by)
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def group_window(by: Sequence[SortKey], order_by: SortKey) -> WindowSpec:
    """Return a window over a whole bounded group, sharing the matching ``running_window``'s sort."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return running_window(by, order_by).rowsBetween(*unbounded_frame)


def top_n_per_group(
    df: DataFrame, order_by: Sequence[SortKey], by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``rank``.

    Spark pushes small limits down to every map task, so a huge group sends only its top rows to
    the task that ranks it. For larger limits, an extra shuffle does the same pre-filtering.
    """

    def rank_and_limit(input_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return input_df.withColumn(RANK, row_number).filter(col(RANK) <= limit)

    if limit > _MAX_PUSHDOWN_LIMIT:
        df = rank_and_limit(
            df.withColumn(_RANGE_BUCKET, spark_partition_id()), [*by, _RANGE_BUCKET]
        ).drop(_RANGE_BUCKET)
    return rank_and_limit(df, by)


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
