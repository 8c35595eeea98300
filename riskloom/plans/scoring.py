"""Jobs that score tables, delivered files and logged requests with a saved model bundle.

A job fails if ``bundle_dir`` does not contain a complete bundle. The CLI requires this argument.
If it is omitted in a Python call, the job uses the bundle that this application trained on the
same data directory with the production settings, training one first if none exists.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, try_divide

from riskloom import runtime
from riskloom.model.bundle import load_bundle, read_tree_nodes
from riskloom.model.classifier import PROBABILITY
from riskloom.model.explanation import (
    CONTRIBUTIONS,
    ValuedTrees,
    contributions_to_struct,
    explain_predictions,
)
from riskloom.model.scoring import FraudModel
from riskloom.operators import evaluation, verdicts
from riskloom.plans.catalog import job
from riskloom.plans.ingestion import (
    load_requests,
    load_transaction_lines,
    merge_identity_rollup,
)
from riskloom.plans.training import get_or_train_bundle
from riskloom.schema import ID, OUTCOMES, UNLABELLED
from riskloom.sources import requests
from riskloom.sources.delivered import LINE_KEY
from riskloom.sources.sinks import OutputFolder
from riskloom.sources.tables import read_path, read_table, resolve_table_path


@job
def score_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score the unlabelled transactions in a data directory, and write the score file.

    Each row is scored independently and gets one probability, even if it has missing values.
    """
    output = OutputFolder.for_job(spark, output_dir, "batch-scores")
    input_path = resolve_table_path(spark, data_dir, UNLABELLED)
    return score_file(
        spark,
        input_path,
        output.root,
        bundle_dir or get_or_train_bundle(spark, data_dir),
    )


@job
def score_file(
    spark: SparkSession, input_path: str, output_dir: str, bundle_dir: str
) -> DataFrame:
    """Score one Parquet or CSV input, overwriting the score file in the output directory."""
    model = load_bundle(spark, bundle_dir)
    output = OutputFolder(spark, output_dir)
    transactions = read_path(spark, input_path, model.feed)
    output.write_scores(model.score(transactions), PROBABILITY)
    return output.read_scores().withColumnRenamed("score", PROBABILITY)


@job
def score_delivered_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Score every accepted line of the delivered files, and write one score file per input file.

    Features that cannot be computed from a file's columns are imputed with their medians.
    """
    output = OutputFolder.for_job(spark, output_dir, "file-scores")
    model = saved_model(spark, data_dir, bundle_dir)
    lines = load_transaction_lines(data_dir, output, model.feed)
    scores = output.write_table(
        "line_scores", model.for_batch(lines).score(lines, [*LINE_KEY, ID])
    )
    output.write_scores_per("file_id", scores, PROBABILITY, order="line_no")
    return scores


@job
def rescore_with_fresh_identity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Rescore the unlabelled transactions whose sessions arrived after training.

    A bundle's rollup is a fixed snapshot, so its identity features are stale for these rows. The
    result has one row per transaction, with the decision before and after its ``new_sessions``.
    """
    model, rollup = runtime.run_concurrently(
        spark,
        partial(saved_model, spark, data_dir, bundle_dir),
        partial(merge_identity_rollup, spark, data_dir, output_dir),
    )
    rollup_updates = runtime.stage(
        rollup.filter("new_sessions > 0"), "changed-identities"
    )
    unlabelled = read_table(spark, data_dir, model.feed)
    affected = runtime.stage(
        unlabelled.join(rollup_updates.select(ID, "new_sessions"), ID), "affected"
    )

    def compute_decisions(fraud_model: FraudModel, prefix: str) -> DataFrame:
        return fraud_model.decide(affected).selectExpr(
            ID,
            f"{PROBABILITY} AS {prefix}_probability",
            f"recommended_action AS {prefix}_action",
        )

    return (
        affected.select(ID, "new_sessions")
        .join(compute_decisions(model.for_batch(affected), "old"), ID)
        .join(compute_decisions(model.with_rollup(rollup_updates), "new"), ID)
    )


@job
def answer_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Build a response to each logged JSON request, with a probability and action per record.

    Responses preserve record order. A rejected request gets a status but no response.
    """
    output = OutputFolder.for_job(spark, output_dir, "responses")
    model = saved_model(spark, data_dir, bundle_dir)
    parsed = load_requests(data_dir, output, model.feed)
    records = requests.request_records(parsed, model.feed)
    decisions = model.for_batch(records).decide(records, [*requests.RECORD_KEY, ID])
    return output.write_table("responses", requests.responses(parsed, decisions))


@job
def explain_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Decompose each unlabelled transaction's score into per-feature log-odds contributions.

    ``top_reason`` is the feature that increased the score most. The ``explanations`` table stores
    the contributions by feature name; the result has them as an array in model feature order.
    """
    output = OutputFolder.for_job(spark, output_dir, "explanations")
    bundle_dir = bundle_dir or get_or_train_bundle(spark, data_dir)
    model = load_bundle(spark, bundle_dir)
    tree_weights = model.classifier.trees.treeWeights
    trees = ValuedTrees.from_nodes(read_tree_nodes(spark, bundle_dir), tree_weights)
    explanations = explain_predictions(
        model, trees, read_table(spark, data_dir, model.feed)
    )
    struct_df = contributions_to_struct(explanations, model.features.feature_names)
    array_expr = expr(f"array({CONTRIBUTIONS}.*)")
    return output.write_table("explanations", struct_df).withColumn(
        CONTRIBUTIONS, array_expr
    )


@job
def monitor_live_performance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Evaluate the deployed model against point-in-time labels as of the end of each week.

    A transaction counts once, with its latest verdict at that time, so later verdicts never change
    an earlier week. ``coverage`` is the fraction of unlabelled transactions with a verdict.
    """
    output = OutputFolder.for_job(spark, output_dir, "live-performance")
    model = saved_model(spark, data_dir, bundle_dir)
    unlabelled = read_table(spark, data_dir, model.feed)
    label_intervals = runtime.checkpoint(
        verdicts.build_label_intervals(read_table(spark, data_dir, OUTCOMES))
    )
    scores = model.score(unlabelled.join(label_intervals, ID, "left_semi")).toDF(
        ID, "score"
    )
    weekly = verdicts.explode_intervals_by_week(
        runtime.checkpoint(label_intervals.join(scores, ID))
    )
    weekly = weekly.withColumn("threshold", lit(model.threshold))
    report = evaluation.compute_performance_metrics(weekly, ["week_no"]).select(
        "week_no",
        col("n").alias("judged"),
        "frauds",
        try_divide("n", lit(unlabelled.count())).alias("coverage"),
        *("threshold", "tn", "fp", "fn", "tp", "average_precision", "roc_auc", "brier"),
    )
    return output.write_table("weekly_performance", report)


def saved_model(
    spark: SparkSession, data_dir: str, bundle_dir: str | None
) -> FraudModel:
    """Load the model from ``bundle_dir``, defaulting to the data directory's current bundle."""
    return load_bundle(spark, bundle_dir or get_or_train_bundle(spark, data_dir))
