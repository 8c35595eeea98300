"""Splitting a table at exact ranks, such as "the earliest 80%" or deciles, without a global sort.

Order statistics give the boundary row at each rank. All other rows are assigned by comparison with
that boundary, so the table itself is never shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when, xxhash64

from riskloom import runtime
from riskloom.functions.numeric import DECILES
from riskloom.operators.joins import join_lookup, build_bounded_lookup
from riskloom.operators.quantiles import (
    compute_column_order_statistics,
    compute_order_statistics,
)
from riskloom.operators.reshape import COLUMN_NO, unpivot_columns
from riskloom.schema import ID

# SQL for the last rank in each decile of ``n`` values; the inverse of ``numeric.quantile_bin``.
DECILE_BOUNDARY_RANKS = tuple(
    f"((n - 1) * {decile} div {DECILES} + 1)" for decile in range(1, DECILES + 1)
)


def build_rank_predicates(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[str],
    tie_breaker: Column,
    sql_type: str = "double",
) -> dict[str, list[Column]]:
    """Build a non-nullable predicate per column and rank that selects the rows up to that rank.

    Rows are ranked by ascending value, nulls last, then by the unique numeric ``tie_breaker``.
    Each rank is a SQL expression over the column's non-null (``n``) and null (``missing``) counts.
    """
    order_stats = compute_column_order_statistics(df, columns, ranks, sql_type=sql_type)
    tied_inside_sql = f"array({', '.join(ranks)})[place] - smaller AS tied_inside"
    boundaries = runtime.checkpoint(order_stats.selectExpr("*", tied_inside_sql))
    return _build_boundary_predicates(
        df, columns, boundaries, len(ranks), tie_breaker, sql_type
    )


def sample_rows(
    df: DataFrame, key: str, sample_size: int, seed: int, among: Column | None = None
) -> DataFrame:
    """Sample ``sample_size`` rows of a materialized DataFrame by hashing a unique integer key.

    The sample does not depend on row order. If the non-nullable predicate ``among`` is given, only
    matching rows are sampled and all other rows are kept.
    """
    among = lit(True) if among is None else among
    hashed = df.withColumn("_lot", xxhash64(lit(seed), key))
    eligible = hashed.filter(among)
    [is_sampled] = build_rank_predicates(
        eligible, ["_lot"], [f"{sample_size}L"], col(key), "bigint"
    )["_lot"]
    return hashed.filter(is_sampled | ~among).drop("_lot")


def assign_deciles(
    df: DataFrame, columns: Sequence[str], decile_stats: DataFrame | None = None
) -> dict[str, Column]:
    """Return an expression per column for each row's equal-frequency decile, 0..9.

    Ties are broken by id, and null values get a null decile. Pass the materialized order statistics
    at ``DECILE_BOUNDARY_RANKS`` as ``decile_stats`` if they have already been computed.
    """
    if decile_stats is None:
        decile_stats = runtime.checkpoint(
            compute_column_order_statistics(df, columns, DECILE_BOUNDARY_RANKS[:-1])
        )
    interior_stats = decile_stats.filter(col("place") < DECILES - 1)
    boundaries = interior_stats.selectExpr("*", "position - smaller AS tied_inside")
    predicates_by_column = _build_boundary_predicates(
        df, columns, boundaries, DECILES - 1, col(ID), "double"
    )
    return {
        column: when(
            isnotnull(column),
            reduce(add, ((~predicate).cast("int") for predicate in predicates)),
        )
        for column, predicates in predicates_by_column.items()
    }


def _build_boundary_predicates(
    df: DataFrame,
    columns: Sequence[str],
    boundaries: DataFrame,
    boundaries_per_column: int,
    tie_breaker: Column,
    sql_type: str,
) -> dict[str, list[Column]]:
    boundary_rows = boundaries.collect()
    tie_cutoffs = {}
    if any(0 < boundary.tied_inside < boundary.copies for boundary in boundary_rows):
        values = unpivot_columns(
            df.withColumn("tie", tie_breaker), columns, sql_type, ["tie"]
        )
        tie_cutoffs = _find_tie_breaker_cutoffs(values, boundaries, len(boundary_rows))

    predicates = {column: [lit(False)] * boundaries_per_column for column in columns}
    for boundary in boundary_rows:
        if boundary.tied_inside > 0:
            column = columns[boundary[COLUMN_NO]]
            tie_cutoff = tie_cutoffs.get((boundary[COLUMN_NO], boundary.place))
            predicates[column][boundary.place] = _is_within_boundary(
                col(column), boundary.value, tie_breaker, tie_cutoff
            )
    return predicates


def _find_tie_breaker_cutoffs(
    values: DataFrame, boundaries: DataFrame, boundary_count: int
) -> dict:
    """Find the tie-breaker of the last included row for each boundary that splits tied values."""
    boundary_key = [COLUMN_NO, "place", "tied_inside"]
    tied_boundaries = boundaries.filter(
        "tied_inside > 0 AND tied_inside < copies"
    ).select(*boundary_key, "value")
    tied_rows = join_lookup(
        values,
        build_bounded_lookup(tied_boundaries, boundary_count),
        [COLUMN_NO, "value"],
        "inner",
    )
    tie_breakers = tied_rows.select(*boundary_key, col("tie").alias("value"))
    cutoffs = compute_order_statistics(tie_breakers, boundary_key, ["tied_inside"])
    return {(row[COLUMN_NO], row.place): row.value for row in cutoffs.collect()}


def _is_within_boundary(
    value: Column, boundary: float | None, tie_breaker: Column, tie_cutoff: object
) -> Column:
    is_below = (
        value.isNotNull()
        if boundary is None
        else value.isNotNull() & (value < boundary)
    )
    is_tied = value.eqNullSafe(boundary)
    return is_below | (
        is_tied if tie_cutoff is None else is_tied & (tie_breaker <= tie_cutoff)
    )
