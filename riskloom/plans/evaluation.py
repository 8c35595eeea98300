"""Jobs that evaluate archived scores against labels received after scoring.

Only numeric scores of labelled transactions are evaluated. Scores are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom import runtime
from riskloom.operators import calibration, evaluation
from riskloom.plans.catalog import job
from riskloom.plans.monitoring import load_scores_with_thresholds
from riskloom.schema import AMOUNT, LABELLED, SCORES
from riskloom.sources.sinks import OutputFolder
from riskloom.sources.tables import read_table


@job
def threshold_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sweep 91 alert thresholds from 0.05 to 0.95 for each run and write the metrics as CSV.

    The sweep shows the precision-recall trade-off. A score at or above the threshold raises an
    alert, and a ratio with a zero denominator is 0.
    """
    output = OutputFolder.for_job(spark, output_dir, "threshold-screen")
    sweep = evaluation.sweep_thresholds(load_labelled_scores(spark, data_dir)).drop(
        "tn"
    )
    sweep = runtime.checkpoint(sweep.sortWithinPartitions("run_id", "step_no"))
    output.write_csv("threshold_screen", sweep)
    return sweep


@job
def best_threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold with the best F1 for each run and return its confusion matrix.

    Ties are broken by higher precision, then by lower threshold.
    """
    sweep = evaluation.sweep_thresholds(load_labelled_scores(spark, data_dir))
    return evaluation.select_best_thresholds(sweep)


@job
def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact average precision and ROC-AUC.

    Both are threshold-independent, so they are comparable across models. Average precision is
    more informative given the class imbalance.
    """
    return evaluation.compute_ranking_metrics(load_labelled_scores(spark, data_dir))


@job
def recall_at_review_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frauds among the top 1, 2, 5, 10 and 20 percent of each run's scores.

    Manual review capacity is limited, and this shows the recall gained by increasing it.
    """
    return evaluation.recall_at_budgets(load_labelled_scores(spark, data_dir))


@job
def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean score with the observed fraud rate in ten score bins.

    Class weighting inflates scores. The difference between the two is the calibration error.
    """
    return calibration.compute_reliability_curve(load_labelled_scores(spark, data_dir))


@job
def calibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each run's scores with isotonic regression and write the fitted mapping.

    Score order is preserved. The result has one row per run and distinct score; the
    ``calibration_steps`` table also covers unseen scores.
    """
    output = OutputFolder.for_job(spark, output_dir, "calibration")
    counts = runtime.checkpoint(
        calibration.count_by_score(load_labelled_scores(spark, data_dir))
    )
    steps = output.write_table("calibration_steps", calibration.fit_isotonic(counts))
    return calibration.apply_calibration(counts.drop("frauds"), steps)


@job
def channel_alarm_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert counts and caught and missed fraud amounts per run, channel and currency.

    Each run is evaluated at its deployed threshold. Amounts are never summed across currencies.
    """
    segment_cols = ["channel", "currency"]
    labelled = read_table(spark, data_dir, LABELLED).dropna(subset=segment_cols)
    scores = load_scores_with_thresholds(spark, data_dir)
    labelled_scores = evaluation.join_labels(
        scores, labelled, carry=[*segment_cols, AMOUNT]
    )
    return evaluation.compute_alert_outcomes(labelled_scores, ["run_id", *segment_cols])


@job
def shadow_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of runs on the transactions scored by both.

    Use it before switching models to see the alerts and detected frauds unique to each run.
    Duplicate scores for a transaction within a run are reduced to their maximum.
    """
    labelled = read_table(spark, data_dir, LABELLED)
    return evaluation.compare_runs(
        load_scores_with_thresholds(spark, data_dir), labelled
    )


def load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid archived scores, inner-joined to their labels."""
    scores, labelled = (
        read_table(spark, data_dir, table) for table in (SCORES, LABELLED)
    )
    return evaluation.join_labels(scores, labelled)
