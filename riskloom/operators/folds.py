"""Time-based train/validation split, so that a model is validated on rows after its training data.

The split is by row count. Null timestamps sort last, and ties are broken by id.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from riskloom.operators.cuts import build_rank_predicates
from riskloom.operators.ordering import GROUP_SIZE, RANK, with_rank
from riskloom.schema import DATASET, ID, LABEL, TIME

TRAINING_FRACTION = Fraction(4, 5)


def earliest_share_filters(
    transactions: DataFrame, shares: Sequence[Fraction]
) -> list[Column]:
    """Return a non-null predicate per share that matches exactly that fraction of earliest rows."""
    tie_breaker = col(ID)
    if DATASET in transactions.columns:
        # In a union of datasets an id may occur once in each; its 'test' row then sorts first.
        tie_breaker = expr(
            f"CAST({ID} AS decimal(20)) * 2 + IF({DATASET} = 'test', 0, 1)"
        )
    ranks = [_fraction_count_sql("n + missing", fraction) for fraction in shares]
    return build_rank_predicates(transactions, [TIME], ranks, tie_breaker, "bigint")[
        TIME
    ]


def with_fold(
    transactions: DataFrame, training_fraction: Fraction = TRAINING_FRACTION
) -> DataFrame:
    """Add ``fold`` without a shuffle: 'train' for the earliest fraction of rows, else 'validation'."""
    [is_training] = earliest_share_filters(transactions, [training_fraction])
    return transactions.withColumn("fold", _fold_name(is_training))


def compute_time_ranks(
    transactions: DataFrame, training_fraction: Fraction = TRAINING_FRACTION
) -> DataFrame:
    """Return each transaction's 1-based ``time_rank`` and the resulting ``fold``."""
    ranked = with_rank(transactions.select(ID, TIME), [asc_nulls_last(TIME), ID])
    is_training = col(RANK) <= expr(_fraction_count_sql(GROUP_SIZE, training_fraction))
    return ranked.select(
        ID, col(RANK).alias("time_rank"), _fold_name(is_training).alias("fold")
    )


def fraud_weight() -> Column:
    """Return an aggregate for the class weight that balances frauds against legitimate rows."""
    frauds = count_if(col(LABEL) == 1)
    return (count("*") - frauds) / greatest(frauds, lit(1))


def compute_class_balance(folds_df: DataFrame) -> DataFrame:
    """Compute each fold's size, fraud rate and time span, and the training fold's class weight."""
    return folds_df.groupBy("fold").agg(
        count("*").alias("row_count"),
        count_if(col(LABEL) == 1).alias("frauds"),
        avg(LABEL).alias("fraud_rate"),
        F.min(TIME).alias("time_min"),
        F.max(TIME).alias("time_max"),
        when(col("fold") == "train", fraud_weight()).alias("scale_pos_weight"),
    )


def _fold_name(is_training: Column) -> Column:
    return when(is_training, "train").otherwise("validation")


def _fraction_count_sql(row_count: str, fraction: Fraction) -> str:
    return f"({row_count}) * {fraction.numerator} div {fraction.denominator}"
