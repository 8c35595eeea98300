"""Jobs that build the analyst dashboard and detect drift that calls for retraining."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import runtime
from riskloom.errors import MissingInputError
from riskloom.model.reports import PublishedRun
from riskloom.operators import drift, monitoring
from riskloom.plans.catalog import job
from riskloom.plans.training import get_or_create_run
from riskloom.schema import (
    LABELLED,
    REVIEW_FLAG,
    RUNS,
    SCORES,
    TIME,
    UNLABELLED,
    category_columns,
    numeric_columns,
)
from riskloom.sources.run_summaries import (
    flatten_summaries,
    extract_feature_importances,
    extract_run_thresholds,
)
from riskloom.sources.sinks import OutputFolder
from riskloom.sources.tables import read_table


@job
def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild every dashboard table from the score archive, and return summary metrics per run.

    The tables are decisions, histogram, risk bands, review queue, top features and validation
    metrics. A run without a readable report uses a threshold of 0.75 and has no report panels.
    """
    output = OutputFolder.for_job(spark, output_dir, "dashboard")
    scores, runs = (read_table(spark, data_dir, feed) for feed in (SCORES, RUNS))
    return output.write_tables(
        _build_dashboard_panels(scores, runs, extract_feature_importances(runs))
    )["headline"]


@job
def training_run_dashboard(
    spark: SparkSession, run_dir: str, output_dir: str | None = None, run_id: int = 0
) -> DataFrame:
    """Build the dashboard from a training run's outputs; missing reports produce empty tables.

    If the run has no scores, raises ``MissingInputError`` and leaves the dashboard unchanged.
    """
    output = OutputFolder.for_job(spark, output_dir, "dashboard")
    run = PublishedRun.read(OutputFolder(spark, run_dir), run_id)
    if run.scores.isEmpty():
        raise MissingInputError(
            f"There are no scores under {run_dir}; train a model first"
        )
    panels = _build_dashboard_panels(run.scores, run.summary, run.importances)
    panels |= {"thresholds": run.threshold_table, "engineered": run.engineered_features}
    return output.write_tables(panels)["headline"]


@job
def current_model_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dashboard tables for a data directory's model, training it first if needed."""
    return training_run_dashboard(spark, get_or_create_run(spark, data_dir), output_dir)


@job
def load_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each run's JSON training report into one row for comparison across runs.

    A malformed report produces nulls rather than an error.
    """
    return flatten_summaries(read_table(spark, data_dir, RUNS))


@job
def score_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every archived score a risk band and a 'Review' or 'Approve' action.

    Band boundaries are fixed, while the action depends on the run's threshold.
    """
    return monitoring.decide(load_scores_with_thresholds(spark, data_dir))


@job
def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each run's scores, with ten bins of width 0.1."""
    return monitoring.compute_score_histogram(read_table(spark, data_dir, SCORES))


@job
def risk_band_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's Low, Medium, High and Critical scores to estimate the review workload."""
    return monitoring.count_by_risk_band(read_table(spark, data_dir, SCORES))


@job
def review_queue(
    spark: SparkSession, data_dir: str, length: int = monitoring.REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Queue each run's highest-scoring transactions for review, regardless of the threshold."""
    return monitoring.build_review_queue(score_decisions(spark, data_dir), length)


@job
def top_model_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features by importance from each run's report."""
    return monitoring.top_features(
        extract_feature_importances(read_table(spark, data_dir, RUNS))
    )


@job
def validation_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the validation metrics that each run reported, rounded for display."""
    return monitoring.build_validation_snapshot(load_run_summaries(spark, data_dir))


@job
def numeric_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each numeric input between train and test.

    A PSI above about 0.25 is the usual signal to retrain. Time and the review flag differ between
    the two periods by design, so they are excluded.
    """
    labelled, unlabelled = (
        read_table(spark, data_dir, feed) for feed in (LABELLED, UNLABELLED)
    )
    columns = numeric_columns(unlabelled.drop(TIME, REVIEW_FLAG))
    return drift.numeric_drift(labelled, unlabelled, columns)


@job
def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each categorical column between the train and test periods.

    Categories unseen in training are all encoded as 0, so their share is the fraction of rows
    whose values the model cannot distinguish.
    """
    labelled, unlabelled = (
        read_table(spark, data_dir, feed) for feed in (LABELLED, UNLABELLED)
    )
    return drift.categorical_drift(labelled, unlabelled, category_columns(labelled))


@job
def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of each week's scores against the run's first week.

    This requires no labels, so it can detect problems weeks before chargebacks arrive.
    """
    return drift.score_drift_by_week(read_table(spark, data_dir, SCORES))


def load_scores_with_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived scores joined with each run's deployed threshold."""
    scores, runs = (read_table(spark, data_dir, feed) for feed in (SCORES, RUNS))
    return monitoring.with_threshold(scores, extract_run_thresholds(runs))


def _build_dashboard_panels(
    scores: DataFrame, runs: DataFrame, importances: DataFrame
) -> dict[str, DataFrame]:
    with_thresholds = monitoring.with_threshold(scores, extract_run_thresholds(runs))
    decisions = monitoring.decide(with_thresholds)
    run_metrics = runtime.checkpoint(monitoring.aggregate_run_metrics(with_thresholds))
    return {
        "headline": run_metrics.drop(monitoring.BINS, monitoring.BANDS),
        "decisions": decisions,
        "score_histogram": monitoring.explode_run_counts(run_metrics, monitoring.BINS),
        "risk_bands": monitoring.explode_run_counts(run_metrics, monitoring.BANDS),
        "review_queue": monitoring.build_review_queue(decisions),
        "top_features": monitoring.top_features(importances),
        "validation_snapshot": monitoring.build_validation_snapshot(
            flatten_summaries(runs)
        ),
    }
