"""Resolve review outcomes to the latest verdict and apply it to transaction labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from riskloom.functions.numeric import WEEK, floor_div
from riskloom.schema import DATASET, ID, LABEL

LABEL_KEY = (DATASET, ID)


def decided(outcomes: DataFrame) -> DataFrame:
    """Filter to outcomes with a 0/1 label and a non-null transaction id."""
    return outcomes.filter(col(LABEL).isin(0, 1) & col(ID).isNotNull())


def get_latest_verdicts(outcomes: DataFrame) -> DataFrame:
    """Return the latest decided outcome per transaction, from a batch or streaming DataFrame.

    A null timestamp sorts as oldest. ``decided_outcomes`` counts rows, so deduplicate redelivered
    outcomes first if that count matters.
    """
    latest = F.max(struct("outcomedt", "outcome_id", "reported_by", LABEL))
    fields = ("outcome_id", "outcomedt", "reported_by", LABEL)
    return (
        decided(outcomes)
        .groupBy(ID)
        .agg(
            *(latest[field].alias(field) for field in fields),
            count("*").alias("decided_outcomes"),
            (F.min(LABEL) != F.max(LABEL)).alias("disputed"),
        )
    )


def build_label_intervals(outcomes: DataFrame) -> DataFrame:
    """Return each transaction's label as of the end of every week in which it received a verdict.

    The label is valid from ``week_no`` (inclusive) to ``next_week_no`` (exclusive), or indefinitely
    if that is null. Outcomes with a null timestamp are dropped.
    """
    latest_label = F.max(struct("outcomedt", "outcome_id", LABEL))[LABEL].alias(LABEL)
    next_week = lead("week_no").over(Window.partitionBy(ID).orderBy("week_no"))
    return (
        decided(outcomes)
        .dropna(subset=["outcomedt"])
        .groupBy(ID, floor_div(col("outcomedt"), WEEK).alias("week_no"))
        .agg(latest_label)
        .withColumn("next_week_no", next_week)
    )


def explode_intervals_by_week(intervals: DataFrame) -> DataFrame:
    """Explode materialised intervals to one row per covered week in which any verdict was given."""
    # Safe to collect: the number of distinct weeks is bounded by the date range.
    weeks = lit(intervals.agg(collect_set("week_no")).first()[0]).cast("array<bigint>")
    start = col("week_no")
    end = col("next_week_no")
    covered_weeks = F.filter(
        weeks, lambda week: (start <= week) & (end.isNull() | (week < end))
    )
    return intervals.withColumn("week_no", explode(covered_weeks)).drop("next_week_no")


def build_initial_labels(transactions: DataFrame) -> DataFrame:
    """Build the label table before any feedback. Unlabelled transactions have a null label."""
    return transactions.select(
        *LABEL_KEY,
        col(LABEL).alias("original_label"),
        LABEL,
        lit(None).cast("bigint").alias("outcome_id"),
        lit(None).cast("bigint").alias("outcomedt"),
    )


def get_label_updates(labels: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return updated rows for labels that receive their first verdict or a newer one."""
    fields = ("outcomedt", "outcome_id", LABEL)
    incoming = verdicts.select(ID, struct(*fields).alias("verdict"))
    return (
        labels.join(incoming, ID)
        .filter(isnull("outcome_id") | (col("verdict") > struct(*fields)))
        .withColumns({field: col("verdict")[field] for field in fields})
        .select(labels.columns)
    )


def label_change() -> Column:
    """Classify how feedback changed a row of the label table."""
    return (
        when(isnull("outcome_id"), "kept")
        .when(isnull("original_label"), "added")
        .when(col(LABEL) == col("original_label"), "confirmed")
        .otherwise("corrected")
    )


def apply_label_feedback(transactions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Override or fill in labels from the latest verdicts, and drop rows that remain unlabelled."""
    verdicts = get_latest_verdicts(outcomes).select(ID, col(LABEL).alias("verdict"))
    merged = transactions.join(verdicts, ID, "left").withColumn(
        LABEL, coalesce("verdict", LABEL)
    )
    return merged.drop("verdict").dropna(subset=[LABEL])
