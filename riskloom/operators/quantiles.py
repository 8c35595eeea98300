"""Exact medians and other order statistics, without sorting or collecting a whole group.

Spark's ``median`` holds every distinct value of a group in one task's memory, and one country is
half the table. Here a first pass builds a histogram of narrow buckets (the ``cell`` column) to
locate each target position. A bucket with one distinct value resolves its positions immediately.
A second pass selects only the remaining target buckets, each usually under 1% of its group. Both
passes aggregate before shuffling, and a bucket too large for one task is sorted across several.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, expr, posexplode, struct

from riskloom import runtime
from riskloom.functions.numeric import round_to_significant_bits
from riskloom.operators.joins import Lookup, join_lookup, estimate_size_in_bytes
from riskloom.operators.ordering import (
    group_window,
    running_window,
    with_running_totals,
)
from riskloom.operators.reshape import COLUMN_NO, unpivot_columns

_BUCKET_BITS = 8
_MEDIAN_POSITIONS = ("(n + 1) div 2", "n div 2 + 1")


def compute_order_statistics(
    values_df: DataFrame, by: Sequence[str], positions: Sequence[str]
) -> DataFrame:
    """Return the numeric ``value`` at each given position per group, sorted ascending, nulls last.

    A position is a SQL expression over the group's keys, non-null count ``n`` and null count
    ``missing``. Positions are 1-based, and lower values are clamped to 1. The result has one row
    per group and index (``place``) in ``positions``, with the ``position``, its ``value``, that
    value's count (``copies``) and the count of ``smaller`` values. The input is read at most twice.
    """
    return _select_values_in_buckets(
        _find_target_buckets(values_df, by, positions), values_df, by
    )


def compute_column_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    positions: Sequence[str],
    by: Sequence[str] = (),
    sql_type: str = "double",
) -> DataFrame:
    """Compute order statistics for multiple columns at once, grouped by ``column_no`` and ``by``.

    Counts, codes and rounded measures resolve in the first pass, so the second skips those columns.
    """
    group_keys = [COLUMN_NO, *by]
    buckets_df = _find_target_buckets(
        unpivot_columns(df, columns, sql_type, by), group_keys, positions
    )
    unresolved_columns = (
        buckets_df.filter("is_mixed").select(COLUMN_NO).distinct().collect()
    )
    values_df = unpivot_columns(
        df, columns, sql_type, by, only=sorted(row[0] for row in unresolved_columns)
    )
    return _select_values_in_buckets(buckets_df, values_df, group_keys)


def medians(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the ``median`` of ``value`` per group, with the counts ``n`` and ``missing``.

    The median ignores nulls and averages the two middle values; it is null for an all-null group.
    """
    return _average_middle_values(
        compute_order_statistics(values_df, by, _MEDIAN_POSITIONS), by
    )


def compute_column_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``medians`` for multiple columns at once, grouped by ``column_no`` and ``by``."""
    middle_values_df = compute_column_order_statistics(
        df, columns, _MEDIAN_POSITIONS, by
    )
    return _average_middle_values(middle_values_df, [COLUMN_NO, *by])


def compute_weighted_medians(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``medians`` weighted by ``copies``. Only use for groups with few distinct values."""
    sort_order = asc_nulls_last("value")
    full_window = group_window(by, sort_order)
    window_columns = {
        "n": expr("sum(IF(value IS NULL, 0, copies))").over(full_window),
        "missing": expr("sum(IF(value IS NULL, copies, 0))").over(full_window),
        "through": F.sum("copies").over(running_window(by, sort_order)),
    }
    median_terms = (
        f"min(IF(through >= {position}, value, NULL)) / 2"
        for position in _MEDIAN_POSITIONS
    )
    value_counts_df = counts_df.groupBy(*by, "value").agg(
        F.sum("copies").alias("copies")
    )
    median = expr(" + ".join(median_terms)).alias("median")
    return (
        value_counts_df.withColumns(window_columns)
        .groupBy(*by, "n", "missing")
        .agg(median)
    )


def decile_position_sql(decile: int | str) -> str:
    """Return SQL for a decile's position among the non-null values: ``ceil(n * decile / 10)``."""
    return f"(n * {decile} + 9) div 10"


def _average_middle_values(middle_values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return middle_values_df.groupBy(*by, "n", "missing").agg(
        expr("sum(value / 2) AS median")
    )


def _with_bucket(values_df: DataFrame) -> DataFrame:
    return values_df.withColumn(
        "cell", round_to_significant_bits(col("value").cast("double"), _BUCKET_BITS)
    )


def _find_target_buckets(
    values_df: DataFrame, by: Sequence[str], positions: Sequence[str]
) -> DataFrame:
    """First pass: find the buckets containing a target position, with the count ``below`` each."""
    sort_order = asc_nulls_last("cell")
    full_window = group_window(by, sort_order)
    window_columns = {
        "n": expr("sum(IF(cell IS NULL, 0, in_cell))").over(full_window),
        "missing": expr("sum(IF(cell IS NULL, in_cell, 0))").over(full_window),
        "below": F.sum("in_cell").over(running_window(by, sort_order)) - col("in_cell"),
    }
    target_positions = [f"greatest({position}, 1L)" for position in positions]
    return runtime.checkpoint(
        _with_bucket(values_df)
        .groupBy(*by, "cell")
        .agg(
            count("*").alias("in_cell"),
            F.min("value").alias("lowest"),
            expr("coalesce(min(value) < max(value), false) AS is_mixed"),
        )
        .withColumns(window_columns)
        .filter(
            " OR ".join(
                f"{position} - below BETWEEN 1 AND in_cell"
                for position in target_positions
            )
        )
        .selectExpr("*", f"array({', '.join(target_positions)}) AS wanted")
    )


def _select_values_in_buckets(
    buckets_df: DataFrame, values_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Second pass: select the value at each target position.

    ``values_df`` is only read if a target bucket has more than one distinct value.
    """
    bucket_keys = [*by, "cell"]
    bucket_columns = [*bucket_keys, "n", "missing", "below", "wanted"]
    value_counts_df = buckets_df.filter("NOT is_mixed").selectExpr(
        *bucket_columns, "lowest AS value", "in_cell AS copies"
    )
    unresolved_df = buckets_df.filter("is_mixed")
    size_bytes, max_rows_per_group = unresolved_df.agg(
        estimate_size_in_bytes(unresolved_df) + expr("sum(8 * size(wanted))"),
        expr("coalesce(max(in_cell * size(wanted)), 0)"),
    ).first()
    if max_rows_per_group:
        bucketed_df = _with_bucket(values_df.select(*by, "value"))
        matched_df = join_lookup(
            bucketed_df,
            Lookup(unresolved_df.select(bucket_columns), size_bytes),
            bucket_keys,
            "inner",
        )
        value_counts_df = value_counts_df.union(
            matched_df.groupBy(*bucket_columns, "value").count()
        )

    if max_rows_per_group <= runtime.get_max_rows_per_task(values_df.sparkSession):
        running_count = F.sum("copies").over(running_window(bucket_keys, "value"))
        cumulative_df = value_counts_df.repartition(*by).withColumn(
            "copies_through", running_count
        )
    else:
        keyed_df = value_counts_df.withColumn("group_cell", struct(*bucket_keys))
        cumulative_df = with_running_totals(
            keyed_df, "value", ["group_cell"], ["copies"]
        )
    return cumulative_df.select(
        *by,
        "n",
        "missing",
        posexplode("wanted").alias("place", "position"),
        "value",
        "copies",
        expr("below + copies_through - copies AS smaller"),
    ).filter("position > smaller AND position <= smaller + copies")
