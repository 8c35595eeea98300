"""Fraud rates for the whole portfolio and by segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    isnull,
    lit,
    try_divide,
    when,
)

from riskloom import runtime
from riskloom.functions.numeric import WEEK, floor_div
from riskloom.operators.ordering import RANK, running_window, with_rank
from riskloom.operators.quantiles import medians
from riskloom.operators.reshape import (
    COLUMN_NO,
    column_name,
    unpivot_columns,
    add_missing_columns,
)
from riskloom.schema import AMOUNT, DATASET, LABEL, REVIEW_FLAG, TIME, category_columns


def compute_fraud_rates(labelled: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Compute the row count ``n``, ``frauds`` and ``fraud_rate`` per group."""
    return labelled.groupBy(*by).agg(
        count("*").alias("n"),
        count_if(col(LABEL) == 1).alias("frauds"),
        avg(LABEL).alias("fraud_rate"),
    )


def baseline(pooled: DataFrame) -> DataFrame:
    """Return one row with row counts, the fraud rate, and whether test starts after train ends."""
    is_train, is_test = (col(DATASET) == name for name in ("train", "test"))
    train_time, test_time = (
        when(condition, col(TIME)) for condition in (is_train, is_test)
    )
    return pooled.agg(
        count_if(is_train).alias("train_rows"),
        count_if(is_test).alias("test_rows"),
        count_if(col(LABEL) == 1).alias("fraud_count"),
        avg(LABEL).alias("fraud_rate"),
        F.min(train_time).alias("train_time_min"),
        F.max(train_time).alias("train_time_max"),
        F.min(test_time).alias("test_time_min"),
        F.max(test_time).alias("test_time_max"),
        coalesce(F.min(test_time) > F.max(train_time), lit(False)).alias(
            "test_after_train"
        ),
    )


def ranked_segments(labelled: DataFrame, column: str) -> DataFrame:
    """Compute the count, fraud rate and median amount per column value, ranked by fraud rate."""
    non_null_df = labelled.filter(col(column).isNotNull())
    ranked, median_amounts = runtime.run_concurrently(
        labelled.sparkSession,
        lambda: with_rank(
            compute_fraud_rates(non_null_df, [column]), [desc("fraud_rate"), column]
        ),
        lambda: medians(non_null_df.withColumn("value", col(AMOUNT)), [column]),
    )
    return ranked.join(median_amounts.select(column, "median"), column).select(
        column,
        "n",
        "fraud_rate",
        col("median").alias("amount_median"),
        col(RANK).cast("int").alias("rate_rank"),
    )


def compute_segment_lift(labelled: DataFrame) -> DataFrame:
    """Compute lift over the portfolio fraud rate per category value and country/channel pair."""
    dimensions = [*category_columns(labelled), "country_channel"]
    with_country_channel = labelled.withColumn(
        "country_channel", concat("country", lit("/"), "channel")
    )
    segments = unpivot_columns(
        with_country_channel, dimensions, "string", keep=[LABEL]
    ).dropna(subset=["value"])
    portfolio_rate = labelled.select(avg(LABEL)).scalar()
    return compute_fraud_rates(segments, [COLUMN_NO, "value"]).select(
        column_name(dimensions).alias("dimension"),
        col("value").alias("segment"),
        "n",
        "frauds",
        "fraud_rate",
        try_divide("fraud_rate", portfolio_rate).alias("lift"),
    )


def compute_weekly_trend(labelled: DataFrame, column: str) -> DataFrame:
    """Compute the weekly and cumulative fraud rate per segment.

    Each segment's window partition holds only one row per week.
    """
    non_null_df = labelled.dropna(subset=[TIME, column])
    weekly_rates = compute_fraud_rates(
        non_null_df, [floor_div(col(TIME), WEEK).alias("week_no"), column]
    )
    window = running_window([column], "week_no")
    cumulative_rate = F.sum("frauds").over(window) / F.sum("n").over(window)
    return weekly_rates.withColumn("cumulative_fraud_rate", cumulative_rate)


def review_flag_leakage(labelled: DataFrame, unlabelled: DataFrame) -> DataFrame:
    """Compute the fraud rate per review flag value, and the flag's null rate in scoring data."""
    labelled = add_missing_columns(labelled)
    unlabelled = add_missing_columns(unlabelled)
    flagged = labelled.dropna(subset=[REVIEW_FLAG])
    missing_rate = unlabelled.select(avg(isnull(REVIEW_FLAG).cast("int"))).scalar()
    rates = compute_fraud_rates(flagged, [REVIEW_FLAG]).drop("frauds")
    return rates.withColumn("test_missing_rate", missing_rate)
