"""Jobs that prepare the folds, and train and evaluate the fraud model."""

import hashlib
import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from riskloom import filesystem, runtime
from riskloom.errors import BundleError, ConfigurationError
from riskloom.model import reports
from riskloom.model.bundle import compute_gain_importances, load_bundle, save_bundle
from riskloom.model.classifier import (
    PROBABILITY,
    PRODUCTION,
    TrainingSettings,
    fill_values_to_dict,
)
from riskloom.model.training import Folds, backtest, compare_feature_sets, train
from riskloom.operators import evaluation, folds, identity, verdicts
from riskloom.operators.features import extend_feed, impute_features
from riskloom.plans.catalog import job
from riskloom.schema import (
    DATASET,
    ID,
    LABEL,
    LABELLED,
    MODEL_INPUTS,
    OUTCOMES,
    SESSIONS,
    UNLABELLED,
    passthrough_columns,
)
from riskloom.sources.run_summaries import flatten_summaries
from riskloom.sources.sinks import OutputFolder
from riskloom.sources.tables import (
    read_as_parquet,
    read_all_transactions,
    read_table,
    resolve_table_path,
    find_undeclared_columns,
)

_SAME_SCORE_TOLERANCE = 1e-12

_log = logging.getLogger(__name__)


@job
def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = PRODUCTION,
) -> DataFrame:
    """Train on a data directory, score its unlabelled rows, and publish bundle, scores and reports.

    Returns the training report as one row. When trained with the production settings, the bundle
    becomes the default for later jobs in the same Spark application.
    """
    output = OutputFolder.for_job(spark, output_dir, "training")
    input_paths = (resolve_table_path(spark, data_dir, feed) for feed in MODEL_INPUTS)
    summary = train_from_files(spark, *input_paths, output.root, settings)
    if settings == PRODUCTION:
        filesystem.write_text(
            spark,
            _bundle_pointer_path(spark, data_dir),
            output.path(reports.BUNDLE_DIR),
        )
    return summary


@job
def train_from_files(
    spark: SparkSession,
    labelled_path: str,
    unlabelled_path: str,
    sessions_path: str,
    output_dir: str,
    settings: TrainingSettings = PRODUCTION,
    extra_columns: str = "",
    extra_session_columns: str = "",
) -> DataFrame:
    """Train on three Parquet or CSV inputs, and publish bundle, scores and reports.

    Returns the training report as one flat row. A rerun overwrites all outputs. Each of the
    ``extra_columns`` becomes a feature: numeric columns pass through, and string or boolean columns
    are frequency-encoded. The ``extra_session_columns`` are aggregated like other ``id_`` measures.
    """
    output = OutputFolder(spark, output_dir)
    labelled_feed = extend_feed(LABELLED, extra_columns)
    session_feed = SESSIONS.with_extras(extra_session_columns)
    for column in session_feed.extras.values():
        if not column.startswith("id_") or session_feed.types[column] != "double":
            raise ConfigurationError(
                f"The session column {column} must be a number named id_..."
            )

    labelled = read_as_parquet(spark, labelled_path, labelled_feed)
    unlabelled = read_as_parquet(
        spark, unlabelled_path, extend_feed(UNLABELLED, extra_columns)
    )
    sessions = read_as_parquet(spark, sessions_path, session_feed)
    for path, feed in ((labelled_path, labelled_feed), (sessions_path, session_feed)):
        if undeclared := find_undeclared_columns(spark, path, feed):
            _log.warning(
                "These columns of %s are not declared, and so not used: %s",
                path,
                undeclared,
            )
    run = train(labelled, _stage_session_rollup(sessions), settings, extra_columns)
    reports.publish_run(output, run, labelled, unlabelled)
    return flatten_summaries(reports.read_summary(output)).drop("run_id", "readable")


@job
def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the labelled transactions by time, and hold out the latest 20% for validation.

    A production model only scores future data, so a random split would overestimate performance.
    """
    return folds.compute_time_ranks(read_table(spark, data_dir, LABELLED))


@job
def fold_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud cases per fold, and compute the class weight that offsets the imbalance."""
    return folds.compute_class_balance(
        folds.with_fold(read_table(spark, data_dir, LABELLED))
    )


@job
def imputer_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and store each feature's median for imputation, or 0 if all its values are missing.

    Only the training fold is used, to avoid leaking validation data.
    """
    output = OutputFolder.for_job(spark, output_dir, "fill-values")
    return output.write_table("fill_values", _build_folds(spark, data_dir).fill_values)


@job
def imputed_scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed feature vector that the model receives for each unlabelled row."""
    split = _build_folds(spark, data_dir)
    features = split.builder.transform(read_table(spark, data_dir, UNLABELLED))
    return impute_features(
        features, fill_values_to_dict(split.fill_values, split.builder.feature_names)
    )


@job
def holdout_scores(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = PRODUCTION
) -> DataFrame:
    """Fit on the training fold and score the validation fold for downstream evaluation."""
    split = _build_folds(spark, data_dir, settings)
    classifier = split.fit(split.builder.feature_names, settings)
    return split.validation_scores(classifier)


@job
def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
) -> DataFrame:
    """Rank the features by their mean gain per split, and write the ranking as CSV.

    Engineered features are flagged so that their contribution can be assessed.
    """
    output = OutputFolder.for_job(spark, output_dir, "importances")
    bundle_dir = bundle_dir or get_or_train_bundle(spark, data_dir)
    importances = runtime.checkpoint(compute_gain_importances(spark, bundle_dir))
    reports.write_importances(output, importances)
    return importances


@job
def model_bundle_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = PRODUCTION,
) -> DataFrame:
    """Fit, save and reload a model, and score the unlabelled rows with both copies.

    Used as a release check: ``same_score`` must be true for every row.
    """
    bundle_dir = OutputFolder.for_job(spark, output_dir, "release-check").path(
        reports.BUNDLE_DIR
    )
    fitted = train(*_load_training_inputs(spark, data_dir), settings).model
    save_bundle(fitted, bundle_dir)
    reloaded = load_bundle(spark, bundle_dir)

    unlabelled = read_table(spark, data_dir, UNLABELLED)
    fitted_scores = fitted.score(unlabelled).withColumnRenamed(
        PROBABILITY, "fitted_probability"
    )
    features = reloaded.features.transform(unlabelled)
    reloaded_scores = reloaded.classifier.predict(
        features.withColumn("sessions", col("session_count").cast("bigint")),
        [ID, "sessions"],
    )
    difference = F.abs(col("fitted_probability") - col(PROBABILITY))
    return fitted_scores.join(reloaded_scores, ID).select(
        ID,
        "fitted_probability",
        col(PROBABILITY).alias("reloaded_probability"),
        (difference <= _SAME_SCORE_TOLERANCE).alias("same_score"),
        col("sessions").alias("session_count"),
    )


@job
def walk_forward_backtest(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = PRODUCTION
) -> DataFrame:
    """Train on the first 40%, 60% and 80% of history, and test each model on the next 20%.

    The three results show whether holdout performance is stable over time.
    """
    return backtest(*_load_training_inputs(spark, data_dir), settings)


@job
def engineered_feature_lift(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = PRODUCTION
) -> DataFrame:
    """Train once on the raw columns and once on all features, and compare on validation.

    The difference measures the lift from feature engineering.
    """
    labelled, rollup = _load_training_inputs(spark, data_dir)
    split = Folds.by_time(labelled, rollup, settings)
    feature_sets = {
        "raw": passthrough_columns(labelled),
        "full": split.builder.feature_names,
    }
    return compare_feature_sets(split, feature_sets, settings)


@job
def retrain_with_feedback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    settings: TrainingSettings = PRODUCTION,
) -> DataFrame:
    """Retrain on labels corrected by later verdicts, and score the holdout set with both models.

    The new bundle is saved as ``retrained_bundle`` and the old one is left unchanged. Both models'
    metrics are written to ``holdout_metrics`` to help decide whether to promote the new model.
    """
    output = OutputFolder.for_job(spark, output_dir, "retraining")
    new_bundle_dir = filesystem.qualify_path(spark, output.path("retrained_bundle"))
    if bundle_dir and filesystem.qualify_path(spark, bundle_dir) == new_bundle_dir:
        raise BundleError(
            f"Retraining would overwrite {bundle_dir}; choose another output folder"
        )

    outcomes = read_table(spark, data_dir, OUTCOMES)
    labelled = runtime.stage(
        verdicts.apply_label_feedback(read_all_transactions(spark, data_dir), outcomes),
        "relabelled",
    )
    rollup = _stage_session_rollup(read_table(spark, data_dir, SESSIONS))
    old_model, run = runtime.run_concurrently(
        spark,
        lambda: load_bundle(
            spark, bundle_dir or get_or_train_bundle(spark, data_dir, rollup)
        ),
        lambda: train(labelled, rollup, settings),
    )
    save_bundle(run.model, new_bundle_dir)

    join_keys = [DATASET, ID]
    new_scores = run.validation_scores.select(
        *join_keys, col(PROBABILITY).alias("new_probability")
    )
    holdout = labelled.filter(run.is_held_out)
    scores = old_model.score(
        holdout.join(new_scores, join_keys), [*join_keys, LABEL, "new_probability"]
    )
    scores = output.write_table(
        "holdout_scores",
        scores.select(
            *join_keys,
            LABEL,
            col(PROBABILITY).alias("old_probability"),
            "new_probability",
        ),
    )
    thresholds = {"old": old_model.threshold, "new": run.model.threshold}
    output.write_csv("holdout_metrics", _compute_holdout_metrics(scores, thresholds))
    return scores


def get_or_train_bundle(
    spark: SparkSession, data_dir: str, rollup: DataFrame | None = None
) -> str:
    """Return the path of this application's latest bundle for ``data_dir``, training one if needed.

    Pass the staged session ``rollup``, if available, to avoid recomputing it.
    """
    pointer_path = _bundle_pointer_path(spark, data_dir)
    if not filesystem.exists(spark, pointer_path):
        _log.warning(
            "No model bundle was named, so one is trained on %s first", data_dir
        )
        bundle_dir = runtime.new_scratch_path(spark, reports.BUNDLE_DIR)
        save_bundle(
            train(*_load_training_inputs(spark, data_dir, rollup)).model, bundle_dir
        )
        filesystem.write_text(spark, pointer_path, bundle_dir)
    return filesystem.read_text(spark, pointer_path)


def get_or_create_run(spark: SparkSession, data_dir: str) -> str:
    """Return the current bundle's run directory, running the training job if there is none."""
    pointer_path = _bundle_pointer_path(spark, data_dir)

    def get_run_dir() -> str:
        return posixpath.dirname(filesystem.read_text(spark, pointer_path))

    has_bundle = filesystem.exists(spark, pointer_path)
    if not has_bundle or not filesystem.exists(
        spark, f"{get_run_dir()}/{reports.SUMMARY_FILE}"
    ):
        train_fraud_model(spark, data_dir)
    return get_run_dir()


def _bundle_pointer_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the current bundle's pointer file, keyed by the training data version."""
    input_paths = (
        resolve_table_path(spark, data_dir, feed) for feed in (LABELLED, SESSIONS)
    )
    versions = "\n".join(
        filesystem.get_path_version(spark, path) for path in input_paths
    )
    digest = hashlib.sha256(versions.encode()).hexdigest()
    return f"{runtime.get_scratch_root(spark)}/current-bundles/{digest}"


def _stage_session_rollup(sessions: DataFrame) -> DataFrame:
    return runtime.stage(identity.aggregate_sessions(sessions), "identity-rollup")


def _load_training_inputs(
    spark: SparkSession, data_dir: str, rollup: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    labelled = read_table(spark, data_dir, LABELLED)
    if rollup is None:
        rollup = _stage_session_rollup(read_table(spark, data_dir, SESSIONS))
    return labelled, rollup


def _build_folds(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = PRODUCTION
) -> Folds:
    return Folds.by_time(*_load_training_inputs(spark, data_dir), settings)


def _compute_holdout_metrics(
    scores: DataFrame, thresholds: dict[str, float]
) -> DataFrame:
    """Compute each model's ranking metrics, and its confusion matrix at its own threshold."""
    score_structs = [
        struct(
            lit(model).alias("model"),
            lit(threshold).alias("threshold"),
            col(f"{model}_probability").alias("score"),
        )
        for model, threshold in thresholds.items()
    ]
    return evaluation.compute_performance_metrics(
        scores.select(LABEL, inline(array(*score_structs))), ["model"]
    )
