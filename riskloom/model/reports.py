"""Write and read the reports that a training run publishes alongside its model bundle."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import avg, count, lit

from riskloom import filesystem, runtime
from riskloom.model.bundle import compute_gain_importances, save_bundle
from riskloom.model.classifier import PROBABILITY
from riskloom.model.training import TrainingRun, to_evaluation_input
from riskloom.operators.evaluation import compute_ranking_metrics
from riskloom.operators.features import ENGINEERED_FEATURES
from riskloom.operators.reshape import create_column_names_df
from riskloom.schema import LABEL
from riskloom.sources.run_summaries import (
    BEST_THRESHOLD,
    BEST_THRESHOLD_KEYS,
    CONFUSION_LAYOUT,
    CONFUSION_MATRIX,
    TOP_FEATURES,
)
from riskloom.sources.sinks import OutputFolder

BUNDLE_DIR = "bundle"
THRESHOLD_TABLE = "threshold_screen"
IMPORTANCES_TABLE = "feature_importance"
ENGINEERED_FEATURES_TABLE = "engineered_features"
SUMMARY_FILE = "model_summary.json"

_SUMMARY_FEATURE_COUNT = 25


@dataclass(frozen=True)
class PublishedRun:
    """A training run's outputs, read from its folder. Missing outputs are read as empty."""

    scores: DataFrame
    threshold_table: DataFrame
    importances: DataFrame
    engineered_features: DataFrame
    summary: DataFrame

    @classmethod
    def read(cls, folder: OutputFolder, run_id: int = 0) -> "PublishedRun":
        threshold_schema = ", ".join(f"{key} double" for key in BEST_THRESHOLD_KEYS)
        tables = (
            folder.read_scores(),
            folder.read_csv(THRESHOLD_TABLE, threshold_schema),
            folder.read_csv(
                IMPORTANCES_TABLE, "feature string, gain_importance double"
            ),
            folder.read_csv(ENGINEERED_FEATURES_TABLE, "feature string"),
        )
        tables_with_run_id = (df.select(_run_id_column(run_id), "*") for df in tables)
        return cls(*tables_with_run_id, read_summary(folder, run_id))


def read_summary(folder: OutputFolder, run_id: int = 0) -> DataFrame:
    """Return one row with ``run_id`` and ``summary_json`` (null if the summary file is missing)."""
    spark = folder.spark
    path = folder.path(SUMMARY_FILE)
    summary_json = (
        filesystem.read_text(spark, path) if filesystem.exists(spark, path) else None
    )
    return spark.range(1).select(
        _run_id_column(run_id), lit(summary_json).cast("string").alias("summary_json")
    )


def publish_run(
    folder: OutputFolder, run: TrainingRun, labelled: DataFrame, unlabelled: DataFrame
) -> None:
    """Write a run's bundle, its scores for the unlabelled rows, and its reports."""

    def save_and_rank_features() -> list[Row]:
        save_bundle(run.model, folder.path(BUNDLE_DIR))
        importances = runtime.checkpoint(
            compute_gain_importances(folder.spark, folder.path(BUNDLE_DIR))
        )
        write_importances(folder, importances)
        ranked_df = importances.orderBy("importance_rank").select(
            "feature", "gain_importance"
        )
        return ranked_df.take(_SUMMARY_FEATURE_COUNT)

    thresholds = run.threshold_screen.coalesce(1).sortWithinPartitions("step_no")
    summary, top_features, *_ = runtime.run_concurrently(
        folder.spark,
        lambda: _build_summary(run, labelled, unlabelled),
        save_and_rank_features,
        lambda: folder.write_scores(run.model.score(unlabelled), PROBABILITY),
        lambda: folder.write_csv(
            THRESHOLD_TABLE, thresholds.select(*BEST_THRESHOLD_KEYS)
        ),
    )
    folder.write_json(
        SUMMARY_FILE, summary | {TOP_FEATURES: [row.asDict() for row in top_features]}
    )


def write_importances(folder: OutputFolder, importances: DataFrame) -> None:
    """Write the feature importances as one CSV sorted by rank, plus the engineered feature list."""
    ranked_df = importances.coalesce(1).sortWithinPartitions("importance_rank")
    folder.write_csv(IMPORTANCES_TABLE, ranked_df.select("feature", "gain_importance"))
    folder.write_csv(
        ENGINEERED_FEATURES_TABLE,
        create_column_names_df(folder.spark, ENGINEERED_FEATURES),
    )


def _build_summary(
    run: TrainingRun, labelled: DataFrame, unlabelled: DataFrame
) -> dict:
    """Build the run summary. "train" metrics cover all labelled rows, not just the training fold."""
    rows_train, train_fraud_rate = labelled.agg(count("*"), avg(LABEL)).first()
    metrics = compute_ranking_metrics(
        to_evaluation_input(run.validation_scores)
    ).first()
    best_threshold = run.best_threshold
    return {
        "rows_train": rows_train,
        "rows_test": unlabelled.count(),
        "train_fraud_rate": train_fraud_rate,
        "validation_fraud_rate": metrics.frauds / metrics.n,
        "features_before_imputation": len(run.model.features.feature_names),
        "scale_pos_weight": run.model.classifier.fraud_weight,
        "validation_pr_auc": metrics.average_precision,
        "validation_roc_auc": metrics.roc_auc,
        BEST_THRESHOLD: {key: best_threshold[key] for key in BEST_THRESHOLD_KEYS},
        CONFUSION_MATRIX: [
            [best_threshold[key] for key in row_keys] for row_keys in CONFUSION_LAYOUT
        ],
    }


def _run_id_column(run_id: int) -> Column:
    return lit(run_id).cast("bigint").alias("run_id")
