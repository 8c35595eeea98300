"""Sessionization of each account's transaction bursts into mergeable time spans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from riskloom.functions.numeric import floor_div
from riskloom.schema import ACCOUNT, TIME

MAX_GAP_SECONDS = 600
MIN_BURST_SIZE = 3

SPAN_KEY = (ACCOUNT, "start_dt", "end_dt")


def build_activity_spans(
    transactions: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Count ``transactions`` per account and time bucket, with their ``start_dt`` and ``end_dt``.

    Buckets are ``max_gap_seconds`` wide, so transactions in one bucket always belong to the same
    span. Even a high-volume account produces at most one row per bucket.
    """
    return (
        transactions.dropna(subset=[ACCOUNT, TIME])
        .groupBy(ACCOUNT, floor_div(col(TIME), max_gap_seconds))
        .agg(
            F.min(TIME).alias("start_dt"),
            F.max(TIME).alias("end_dt"),
            count("*").alias("n"),
        )
        .select(*SPAN_KEY, col("n").alias("transactions"))
    )


def merge_spans(spans: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Merge each account's spans that overlap or are at most ``max_gap_seconds`` apart."""
    account_window = Window.partitionBy(ACCOUNT).orderBy("start_dt", "end_dt")
    max_prior_end = F.max("end_dt").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", col("start_dt") - max_prior_end > max_gap_seconds
        )
        .withColumn("pauses", count_if("after_pause").over(account_window))
        .groupBy(ACCOUNT, "pauses")
        .agg(
            F.min("start_dt").alias("start_dt"),
            F.max("end_dt").alias("end_dt"),
            F.sum("transactions").alias("transactions"),
        )
        .drop("pauses")
    )


def diff_spans(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the changed spans with their new (``transactions``) and old (``previously``) counts.

    A count of 0 means that the span does not exist on that side.
    """
    current_count = col("transactions")
    previous_count = col("previously")
    return (
        after.withColumn("previously", lit(0))
        .unionByName(
            before.withColumns({"previously": current_count, "transactions": lit(0)})
        )
        .groupBy(*SPAN_KEY)
        .agg(
            F.sum(current_count).alias("transactions"),
            F.sum(previous_count).alias("previously"),
        )
        .filter(current_count != previous_count)
    )
