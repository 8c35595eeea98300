"""Tests that models meet minimum accuracy on the largest sample with production settings."""

import pytest
from pyspark.sql.functions import col, corr, lit, nanvl, signum

from riskloom.plans import monitoring, scoring, training
from tests.support import get_sample_data_dir

pytestmark = pytest.mark.slow

LARGE_DATA_DIR = get_sample_data_dir("sf0.1")


@pytest.fixture(scope="module")
def report(spark):
    """Train the model and return its report. Later jobs on this directory reuse the bundle."""
    return training.train_fraud_model(spark, LARGE_DATA_DIR).first()


def test_holdout_meets_minimum_roc_auc(spark, report):
    assert report.tp + report.fn >= 500 and report.validation_roc_auc >= 0.75
    assert (
        monitoring.current_model_dashboard(spark, LARGE_DATA_DIR).first().threshold
        == report.threshold
    )


@pytest.mark.usefixtures("report")
def test_batch_scores_meet_minimum_roc_auc_on_delayed_labels(spark):
    last_week = max(scoring.monitor_live_performance(spark, LARGE_DATA_DIR).collect())

    assert last_week.frauds >= 500 and last_week.roc_auc >= 0.72


@pytest.mark.usefixtures("report")
def test_feature_contributions_correlate_with_fraud_drivers(spark):
    feature_names = scoring.saved_model(
        spark, LARGE_DATA_DIR, None
    ).features.feature_names
    transactions_df = spark.read.parquet(f"{LARGE_DATA_DIR}/txn_test.parquet")
    explanations_df = scoring.explain_scores(spark, LARGE_DATA_DIR).join(
        transactions_df, "transactionid"
    )

    def correlation_sign(name: str):
        contribution = col("contributions")[feature_names.index(name)]
        return signum(corr(nanvl(name, lit(None)), contribution))

    assert explanations_df.agg(
        *map(correlation_sign, ("v3", "v7", "v17", "v12"))
    ).first() == (1, 1, 1, -1)


def test_every_backtest_step_meets_minimum_roc_auc(spark):
    steps = training.walk_forward_backtest(spark, LARGE_DATA_DIR).collect()

    assert min(step.roc_auc for step in steps) > 0.75


def test_engineered_features_outperform_raw_columns(spark):
    engineered, raw = sorted(
        training.engineered_feature_lift(spark, LARGE_DATA_DIR).collect()
    )

    assert (
        engineered.roc_auc > raw.roc_auc + 0.02
        and engineered.average_precision > raw.average_precision
    )
