"""Low-cost approximations with documented error bounds, for frequent checks on very large tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import estimates
from riskloom.plans.catalog import job
from riskloom.plans.evaluation import load_labelled_scores
from riskloom.schema import LABELLED, SESSIONS, numeric_columns
from riskloom.sources.tables import read_all_transactions, read_table


@job
def approx_reference_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median amounts in one pass: overall, per country and per channel.

    Each estimate has a rank error of at most 0.1% of its group's rows. The counts are exact.
    """
    return estimates.amount_medians(read_table(spark, data_dir, LABELLED))


@job
def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles and the 1st and 99th percentiles of every numeric column in one pass.

    Each estimate is an observed value with a rank error of at most 0.1% of the column's rows. That
    is accurate enough for choosing bins or monitoring outliers.
    """
    labelled = read_table(spark, data_dir, LABELLED)
    return estimates.approx_column_quantiles(labelled, numeric_columns(labelled))


@job
def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's average precision to within 0.01 and its ROC-AUC to within 0.002.

    Uses a histogram instead of a sort, so it is cheap enough to run after every batch of scores.
    """
    return estimates.bounded_ranking_quality(load_labelled_scores(spark, data_dir))


@job
def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts, recipient domains and devices per week.

    A sudden spike indicates an attack or a broken feed. The standard error is under 1%.
    """
    sessions = read_table(spark, data_dir, SESSIONS)
    return estimates.count_weekly_entities(
        read_all_transactions(spark, data_dir), sessions
    )
