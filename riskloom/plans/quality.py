"""Data quality jobs that validate model inputs before training and score files before export."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import quality
from riskloom.plans.catalog import job
from riskloom.schema import LABELLED, RUNS, SCORES
from riskloom.sources.sinks import SCORE_HEADERS, OutputFolder
from riskloom.sources.tables import read_model_inputs, read_all_transactions, read_table


@job
def input_column_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every model input column: missing count, distinct count, minimum and maximum.

    Run this before training to detect empty, constant or out-of-range columns.
    """
    return quality.per_table(quality.column_health, read_model_inputs(spark, data_dir))


@job
def dictionary_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per transaction and violated data dictionary rule.

    The model silently accepts such rows, so this check is needed to detect a faulty feed.
    """
    output = OutputFolder.for_job(spark, output_dir, "violations")
    return output.write_table(
        "violations",
        quality.find_rule_violations(read_all_transactions(spark, data_dir)),
    )


@job
def export_score_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_header: str = SCORE_HEADERS[0],
) -> DataFrame:
    """Export each run's scores as CSV with a header row, and return the exported rows.

    Scores outside [0, 1] are dropped, then the latest remaining score per transaction is kept.
    """
    output = OutputFolder.for_job(spark, output_dir, "score-export")
    scores = quality.get_latest_valid_scores(read_table(spark, data_dir, SCORES))
    output.write_scores(
        scores, "score", folder_per=["run_id"], score_header=score_header
    )
    return output.read_scores(folder_per=["run_id"]).select(scores.columns)


@job
def validate_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's scores for duplicate, missing and unexpected ids and for invalid values.

    A run passes if every labelled transaction in its period, and no other, has one valid score.
    """
    tables = (read_table(spark, data_dir, feed) for feed in (RUNS, SCORES, LABELLED))
    return quality.check_score_coverage(*tables)
