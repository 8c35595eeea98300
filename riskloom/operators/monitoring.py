"""Per-run score monitoring for analysts: decisions, summary metrics, risk bands and review queues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    initcap,
    inline,
    lit,
    struct,
)

from riskloom.functions import scores as score_functions
from riskloom.functions.scores import (
    BAND_LOWER_BOUNDS,
    BIN_LABELS,
    DEFAULT_THRESHOLD,
    RISK_BANDS,
)
from riskloom.operators.joins import materialize_lookup, join_lookup
from riskloom.operators.ordering import RANK, top_n_per_group
from riskloom.schema import ID

REVIEW_QUEUE_SIZE = 25
TOP_FEATURE_COUNT = 15
BINS, BANDS = "bins", "bands"

# Maps each training report metric to its display label in the validation panel.
SNAPSHOT_LABELS = {
    "validation_pr_auc": "PR-AUC",
    "validation_roc_auc": "ROC-AUC",
    "threshold": "Best F1 Threshold",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1",
}


def with_threshold(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each run's ``threshold`` to a table or stream, using the default for unmatched runs."""
    joined_df = join_lookup(scores, materialize_lookup(thresholds), ["run_id"])
    return joined_df.withColumn(
        "threshold", coalesce("threshold", lit(DEFAULT_THRESHOLD))
    )


def decide(scores: DataFrame) -> DataFrame:
    """Return the risk band and recommended action for each score, given its ``threshold``."""
    score = col("score")
    action = score_functions.recommended_action(score, col("threshold"))
    return scores.select(
        "run_id",
        ID,
        "score",
        score_functions.risk_band(score).alias("risk_band"),
        initcap(action).alias("recommended_action"),
    )


def compute_summary_metrics(scores: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Aggregate volume, average score and review counts for a table or stream with ``threshold``."""
    return scores.groupBy(*by).agg(*_summary_aggregates())


def compute_score_histogram(scores: DataFrame) -> DataFrame:
    """Count each run's scores in all ten score bins, including empty bins."""
    return explode_run_counts(
        _with_bin_and_band(scores).groupBy("run_id").agg(_bin_counts()), BINS
    )


def count_by_risk_band(scores: DataFrame) -> DataFrame:
    """Count each run's scores in all four risk bands, including empty bands."""
    return explode_run_counts(
        _with_bin_and_band(scores).groupBy("run_id").agg(_band_counts()), BANDS
    )


def aggregate_run_metrics(scores: DataFrame) -> DataFrame:
    """Compute each run's summary metrics and its ``bins`` and ``bands`` arrays in a single pass."""
    return (
        _with_bin_and_band(scores)
        .groupBy("run_id", "threshold")
        .agg(*_summary_aggregates(), _bin_counts(), _band_counts())
    )


def explode_run_counts(counts_df: DataFrame, array_column: str) -> DataFrame:
    """Explode an array of counts into one row per run and element, preserving zero counts."""
    return counts_df.select("run_id", inline(array_column))


def build_review_queue(
    decisions: DataFrame, queue_size: int = REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Return each run's highest scores for review, whether or not they reach the threshold."""
    queue_df = top_n_per_group(
        decisions, [desc_nulls_last("score"), ID], ["run_id"], queue_size
    )
    return queue_df.select(
        "run_id",
        col(RANK).alias("queue_rank"),
        ID,
        "score",
        "risk_band",
        "recommended_action",
    )


def top_features(importances: DataFrame, limit: int = TOP_FEATURE_COUNT) -> DataFrame:
    """Return each run's top features by gain importance."""
    top_df = top_n_per_group(
        importances, [desc("gain_importance"), "feature"], ["run_id"], limit
    )
    return top_df.select(
        "run_id", col(RANK).alias("driver_rank"), "feature", "gain_importance"
    )


def build_validation_snapshot(summaries: DataFrame) -> DataFrame:
    """Return one row per run and reported validation metric, rounded to four decimals."""
    metrics = [
        bround(column, 4).alias(label) for column, label in SNAPSHOT_LABELS.items()
    ]
    rounded_df = summaries.select("run_id", *metrics)
    return rounded_df.unpivot("run_id", None, "metric", "metric_value").dropna()


def _with_bin_and_band(scores: DataFrame) -> DataFrame:
    score = col("score")
    new_columns = {
        "bin": score_functions.score_bin(score),
        "band": score_functions.risk_band(score),
    }
    return scores.withColumns(new_columns)


def _summary_aggregates() -> list[Column]:
    score = col("score")
    return [
        count("*").alias("scored_transactions"),
        avg(score).alias("average_score"),
        count_if(score_functions.meets_threshold(score, col("threshold"))).alias(
            "review_count"
        ),
        count_if(
            score_functions.meets_threshold(score, BAND_LOWER_BOUNDS["Critical"])
        ).alias("critical_count"),
    ]


def _bin_counts() -> Column:
    count_structs = (
        struct(
            lit(bin_index).alias("bin_no"),
            lit(label).alias("score_band"),
            count_if(col("bin") == bin_index).alias("transactions"),
        )
        for bin_index, label in enumerate(BIN_LABELS)
    )
    return array(*count_structs).alias(BINS)


def _band_counts() -> Column:
    count_structs = (
        struct(
            lit(band).alias("risk_band"),
            lit(band_order).alias("band_order"),
            count_if(col("band") == band).alias("transactions"),
        )
        for band_order, band in enumerate(RISK_BANDS, start=1)
    )
    return array(*count_structs).alias(BANDS)
