"""Portfolio-wide rank and decile analysis of candidate fraud signals."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from riskloom import runtime
from riskloom.functions import behaviour
from riskloom.functions.numeric import quantile_bin
from riskloom.operators.cuts import DECILE_BOUNDARY_RANKS, assign_deciles
from riskloom.operators.joins import materialize_lookup, join_lookup
from riskloom.operators.lookups import AMOUNT_GROUP_COLUMNS, GLOBAL_SCOPE, AmountMedians
from riskloom.operators.ordering import GROUP_SIZE, RANK, with_rank
from riskloom.operators.quantiles import (
    compute_column_order_statistics,
    decile_position_sql,
)
from riskloom.operators.reshape import (
    COLUMN_NO,
    column_name,
    unpivot_columns,
    add_missing_columns,
)
from riskloom.operators.segments import compute_fraud_rates
from riskloom.schema import AMOUNT, ID, LABEL, RECIPIENT_AGE, SENDER_HISTORY

EXPLORATORY_SIGNALS = (
    "amt_vs_country_median",
    RECIPIENT_AGE,
    SENDER_HISTORY,
    "m_false_count",
    "c_total",
)

# Flags for the riskiest decile of a feature, grouped by whether low or high values are risky.
BOTTOM_DECILE_FLAGS = {
    "new_recipient": RECIPIENT_AGE,
    "low_sender_history": SENDER_HISTORY,
}
TOP_DECILE_FLAGS = {
    "large_amount": "amount_vs_country_median",
    "high_velocity": "c_total",
    "weak_identity": "m_false_count",
}
COMBINED_FLAGS = {
    "large_amount_x_new_recipient": ("large_amount", "new_recipient"),
    "high_velocity_x_weak_identity": ("high_velocity", "weak_identity"),
    "large_amount_x_low_sender": ("large_amount", "low_sender_history"),
}
RISK_FLAGS = (*BOTTOM_DECILE_FLAGS, *TOP_DECILE_FLAGS, *COMBINED_FLAGS)


def with_amount_ratios(
    transactions: DataFrame, group_cols: Sequence[str] = AMOUNT_GROUP_COLUMNS
) -> DataFrame:
    """Add ``amt_vs_<group>_median`` using the input's own group medians, with no fallback."""
    with_medians = AmountMedians.fit(transactions, group_cols).with_medians(
        transactions, group_cols
    )
    ratios = {
        f"amt_vs_{name}_median": try_divide(AMOUNT, f"{name}_median")
        for name in group_cols
    }
    return with_medians.withColumns(ratios).drop(
        *(f"{name}_median" for name in group_cols)
    )


def with_behaviour_summaries(transactions: DataFrame) -> DataFrame:
    """Add the exploratory summaries of match flags and velocity counts."""
    summary_cols = behaviour.match_flag_profile() | behaviour.velocity_profile()
    return add_missing_columns(transactions).withColumns(summary_cols)


def rank_by_column(transactions: DataFrame, column: str) -> DataFrame:
    """Compute each transaction's ``rank``, ``decile`` and ascending and descending percentile.

    Ties on ``column`` are ranked by id but share a percentile. Null values get null results.
    """
    values = transactions.select(ID, column)
    ranked = with_rank(values.filter(isnotnull(column)), [column, ID])
    ties = (
        ranked.groupBy(column)
        .agg(F.min(RANK).alias("first"), F.max(RANK).alias("last"))
        .filter(col("first") < col("last"))
        .select(column, ((col("first") + col("last")) / 2).alias("shared_rank"))
    )
    mean_rank = coalesce("shared_rank", RANK)
    size = col(GROUP_SIZE)
    percentiles = join_lookup(ranked, materialize_lookup(ties), [column]).select(
        ID,
        RANK,
        quantile_bin(col(RANK), size).alias("decile"),
        (mean_rank / size).alias("pct_rank_asc"),
        ((size + 1 - mean_rank) / size).alias("pct_rank_desc"),
    )
    null_df = values.filter(isnull(column)).select(ID)
    return percentiles.unionByName(null_df, allowMissingColumns=True)


def decile_profiles(labelled: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Compute the count, fraud rate and value range of each signal's equal-frequency deciles.

    Counts and ranges come from order statistics, so only fraud rows need to be assigned a decile.
    """
    staged = runtime.stage(labelled.select(ID, LABEL, *signals), "signals")
    order_stats = runtime.checkpoint(_decile_order_statistics(staged, signals))
    upper_bounds = order_stats.filter("place % 4 = 3").withColumn(
        "place", col("decile")
    )
    decile_cols = assign_deciles(staged, signals, upper_bounds)
    ranges = _decile_ranges(order_stats)
    fraud_counts = (
        unpivot_columns(
            staged.filter(col(LABEL) == 1).withColumns(decile_cols), signals, "int"
        )
        .groupBy(COLUMN_NO, col("value").alias("decile"))
        .agg(count("*").alias("frauds"))
    )
    return ranges.join(fraud_counts, [COLUMN_NO, "decile"], "left").select(
        column_name(signals).alias("signal"),
        "decile",
        "n",
        expr("coalesce(frauds, 0) / n AS fraud_rate"),
        "value_min",
        "value_median",
        "value_max",
    )


def compute_decile_grid(
    labelled: DataFrame, axes: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute fraud rates per combination of deciles and ``by``; nulls go to decile -1.

    ``axes`` maps each output decile column to the signal it bins.
    """
    staged = runtime.stage(labelled.select(ID, LABEL, *axes.values(), *by), "signals")
    decile_cols = assign_deciles(staged, list(axes.values()))
    grid_cols = {
        name: coalesce(decile_cols[signal], lit(-1)) for name, signal in axes.items()
    }
    return compute_fraud_rates(staged.withColumns(grid_cols), [*grid_cols, *by])


def with_risk_flags(transactions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add the binary ``RISK_FLAGS``, with thresholds computed from the labelled rows."""
    amount_medians = AmountMedians.fit(labelled, [GLOBAL_SCOPE, "country"])

    def with_flag_features(df: DataFrame) -> DataFrame:
        return with_behaviour_summaries(amount_medians.with_features(df))

    flag_features = BOTTOM_DECILE_FLAGS | TOP_DECILE_FLAGS
    position = decile_position_sql(
        f"IF({COLUMN_NO} < {len(BOTTOM_DECILE_FLAGS)}, 1, 9)"
    )
    order_stats = compute_column_order_statistics(
        with_flag_features(labelled), list(flag_features.values()), [position]
    )
    thresholds = dict(order_stats.select(COLUMN_NO, "value").collect())

    flags = {}
    for index, (flag, feature) in enumerate(flag_features.items()):
        value = col(feature)
        threshold = lit(thresholds.get(index))
        is_risky = (
            value <= threshold if flag in BOTTOM_DECILE_FLAGS else value >= threshold
        )
        flags[flag] = when(is_risky, 1).otherwise(0)
    combined = {
        name: col(left) * col(right) for name, (left, right) in COMBINED_FLAGS.items()
    }
    return with_flag_features(transactions).withColumns(flags).withColumns(combined)


def _decile_order_statistics(df: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Compute four order statistics per ``decile``: at its first, two middle and last ranks."""
    ranks = []
    for prev_end, end in pairwise(("0", *DECILE_BOUNDARY_RANKS)):
        middle_ranks = (f"({prev_end} + {end} + {offset}) div 2" for offset in (1, 2))
        ranks += [f"{prev_end} + 1", *middle_ranks, end]
    order_stats = compute_column_order_statistics(df, signals, ranks)
    return order_stats.withColumn("decile", expr("int(place div 4)"))


def _decile_ranges(order_stats: DataFrame) -> DataFrame:
    """Compute the row count and value range of each non-empty decile."""
    first_rank, last_rank = (
        f"max(IF(place % 4 = {offset}, position, NULL))" for offset in (0, 3)
    )
    return (
        order_stats.filter(isnotnull("value"))
        .groupBy(COLUMN_NO, "decile")
        .agg(
            expr(f"{last_rank} - {first_rank} + 1 AS n"),
            F.min("value").alias("value_min"),
            expr("sum(IF(place % 4 IN (1, 2), value / 2, 0)) AS value_median"),
            F.max("value").alias("value_max"),
        )
        .filter("n > 0")
    )
