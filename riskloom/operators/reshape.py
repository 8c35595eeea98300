"""Reshaping transformations shared by several jobs."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit

from riskloom.functions.columns import quoted, to_array_column, string_array_literal
from riskloom.schema import (
    ABSENT_COLUMNS,
    ANONYMOUS_MEASURES,
    DATASET,
    DAY_GAPS,
    MATCH_FLAGS,
    UNLABELLED,
    VELOCITY_COUNTS,
)

COLUMN_NO = "column_no"

_COLUMN_GROUP_SIZE = 12
_BLOCK_ARRAYS = {
    "c_values": VELOCITY_COUNTS,
    "d_values": DAY_GAPS,
    "m_values": MATCH_FLAGS,
    "v_values": ANONYMOUS_MEASURES,
}


def union_transactions(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Union both transaction tables and tag rows with ``dataset``; test rows have a null label."""
    train = add_missing_columns(labelled).withColumn(DATASET, lit("train"))
    test = add_missing_columns(unlabelled).withColumn(DATASET, lit("test"))
    return train.unionByName(test, allowMissingColumns=True)


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    sql_type: str,
    keep: Sequence[str] = (),
    only: Sequence[int] | None = None,
) -> DataFrame:
    """Unpivot columns into ``column_no`` and ``value`` rows so one aggregation covers them all.

    An integer index is much cheaper to group and shuffle than a name; ``column_name`` maps it
    back after aggregation. ``only`` selects a subset of the columns by index.

    Wide inputs are read in column groups, each by separate tasks. On Parquet this adds no extra
    I/O, and it keeps each task's generated code and hash table small.
    """
    indices = range(len(columns)) if only is None else only

    def select_group(start: int) -> DataFrame:
        group_indices = indices[start : start + _COLUMN_GROUP_SIZE]
        cast_exprs = (
            f"CAST({quoted(columns[index])} AS {sql_type})" for index in group_indices
        )
        return df.selectExpr(
            *map(quoted, keep),
            f"CAST(array({', '.join(map(str, group_indices))}) AS array<int>) AS _numbers",
            f"CAST(array({', '.join(cast_exprs)}) AS array<{sql_type}>) AS _cells",
        )

    group_dfs = [*map(select_group, range(0, len(indices), _COLUMN_GROUP_SIZE))] or [
        select_group(0).limit(0)
    ]
    return (
        reduce(DataFrame.union, group_dfs)
        .selectExpr("*", "posexplode_outer(_cells) AS (_place, _cell)")
        .selectExpr(
            *map(quoted, keep), f"_numbers[_place] AS {COLUMN_NO}", "_cell AS value"
        )
    )


def apply_with_packed_columns(
    df: DataFrame,
    numeric_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with the numeric columns it does not use packed into an array of doubles.

    Whole-stage codegen fuses a chain of broadcast joins only when the rows are narrow. A wide
    row is copied field by field at every join.
    """
    casts_sql = ", ".join(f"CAST({quoted(name)} AS double)" for name in numeric_cols)
    packed = df.withColumn("_packed", expr(f"array({casts_sql})")).drop(*numeric_cols)
    unpack_exprs = (
        f"_packed[{index}] AS {quoted(name)}" for index, name in enumerate(numeric_cols)
    )
    return transform(packed).selectExpr("*", *unpack_exprs).drop("_packed")


def column_name(columns: Sequence[str], index_col: str = COLUMN_NO) -> Column:
    """Map a column index from ``unpivot_columns`` back to the column name."""
    return string_array_literal(columns)[col(index_col)]


def create_column_names_df(
    spark: SparkSession, names: Sequence[str], output_col: str = "feature"
) -> DataFrame:
    """Create a single-column DataFrame of column names, in the order given."""
    index_df = spark.range(len(names), numPartitions=1)
    return index_df.select(column_name(names, "id").alias(output_col))


def add_missing_columns(
    df: DataFrame, types: Mapping[str, str] = UNLABELLED.types
) -> DataFrame:
    """Add expected columns missing from ``df`` as nulls, and list them in ``absent_columns``.

    Rows read from delivered files already have this list, so it is appended to.
    """
    existing_cols = set(df.columns)
    null_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in existing_cols
    }
    missing_names = string_array_literal(null_cols)
    if ABSENT_COLUMNS in existing_cols:
        missing_names = concat(ABSENT_COLUMNS, missing_names)
    return df.withColumns({**null_cols, ABSENT_COLUMNS: missing_names})


def pack_column_blocks(transactions: DataFrame) -> DataFrame:
    """Replace each block of numbered columns with one array, at its first column's position."""
    array_cols = {
        block[0]: to_array_column(block).alias(name)
        for name, block in _BLOCK_ARRAYS.items()
    }
    dropped_cols = {column for block in _BLOCK_ARRAYS.values() for column in block[1:]}
    return transactions.select(
        *(
            array_cols.get(column, column)
            for column in transactions.columns
            if column not in dropped_cols
        )
    )
