"""Parse the JSON training reports of model runs from a table of ``run_id`` and ``summary_json``.

A report may be missing, truncated or incomplete. Unparseable values become null instead of raising.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, inline, isnotnull, lit, transform

from riskloom.functions.json_text import (
    json_elements,
    extract_json_fields,
    cast_json_value,
    parse_object,
)
from riskloom.functions.scores import DEFAULT_THRESHOLD

# JSON keys in a training report.
SUMMARY_METRIC_TYPES = {
    "rows_train": "bigint",
    "rows_test": "bigint",
    "train_fraud_rate": "double",
    "validation_fraud_rate": "double",
    "features_before_imputation": "bigint",
    "scale_pos_weight": "double",
    "validation_pr_auc": "double",
    "validation_roc_auc": "double",
}
BEST_THRESHOLD = "best_threshold_by_f1"
BEST_THRESHOLD_KEYS = ("threshold", "precision", "recall", "f1")
CONFUSION_MATRIX = "confusion_matrix_at_best_threshold"
CONFUSION_LAYOUT = (("tn", "fp"), ("fn", "tp"))
TOP_FEATURES = "top_25_features"
LEGACY_THRESHOLD = "best_threshold"


def flatten_summaries(runs: DataFrame) -> DataFrame:
    """Flatten reports to one row per run; ``readable`` is true if the report is a JSON object."""
    matrix = transform(json_elements(_report_field(CONFUSION_MATRIX)), json_elements)
    return _with_parsed_report(runs).select(
        "run_id",
        isnotnull("report").alias("readable"),
        *(
            cast_json_value(_report_field(key), sql_type).alias(key)
            for key, sql_type in SUMMARY_METRIC_TYPES.items()
        ),
        *(_best_threshold_metric(key).alias(key) for key in BEST_THRESHOLD_KEYS),
        *(
            cast_json_value(get(get(matrix, i), j), "bigint").alias(name)
            for i, names in enumerate(CONFUSION_LAYOUT)
            for j, name in enumerate(names)
        ),
    )


def extract_run_thresholds(runs: DataFrame) -> DataFrame:
    """Return the decision ``threshold`` each run was deployed with."""
    threshold = coalesce(
        _best_threshold_metric("threshold"),
        cast_json_value(_report_field(LEGACY_THRESHOLD), "double"),
        lit(DEFAULT_THRESHOLD),
    )
    return _with_parsed_report(runs).select("run_id", threshold.alias("threshold"))


def extract_feature_importances(runs: DataFrame) -> DataFrame:
    """Return one row per well-formed entry in each report's feature list."""
    field_types = {"feature": "string", "gain_importance": "double"}
    entries = transform(
        json_elements(_report_field(TOP_FEATURES)),
        lambda e: extract_json_fields(e, field_types),
    )
    return (
        _with_parsed_report(runs)
        .select("run_id", inline(entries))
        .withColumns(
            {
                key: cast_json_value(col(key), sql_type)
                for key, sql_type in field_types.items()
            }
        )
        .dropna()
    )


def _with_parsed_report(runs: DataFrame) -> DataFrame:
    keys = [
        *SUMMARY_METRIC_TYPES,
        BEST_THRESHOLD,
        CONFUSION_MATRIX,
        TOP_FEATURES,
        LEGACY_THRESHOLD,
    ]
    return runs.withColumn("report", parse_object(col("summary_json"), keys))


def _report_field(key: str) -> Column:
    return col(f"report.{key}")


def _best_threshold_metric(key: str) -> Column:
    return cast_json_value(
        extract_json_fields(_report_field(BEST_THRESHOLD), [key])[key], "double"
    )
