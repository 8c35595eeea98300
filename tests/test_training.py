"""Tests for holdout accuracy, report correctness, and label and temporal leakage in training."""

import json
import shutil
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pandas as pd
import pyarrow as pa
import pytest

from riskloom import runtime
from riskloom.errors import BundleError, TrainingError
from riskloom.model.bundle import compute_gain_importances, load_bundle, save_bundle
from riskloom.model.classifier import PRODUCTION, Classifier
from riskloom.model.scoring import FraudModel
from riskloom.operators.cuts import sample_rows
from riskloom.operators.features import FeatureBuilder
from riskloom.operators.identity import aggregate_sessions
from riskloom.plans import training
from riskloom.plans.ingestion_sql import MERGE_LABEL_FEEDBACK
from riskloom.schema import LABELLED, SESSIONS, UNLABELLED
from tests.support import (
    FAST_TRAINING_SETTINGS,
    assert_same_rows,
    write_feed_file,
    create_feed_df,
    read_csv_parts,
    read_feed,
    rows_of,
    get_sample_data_dir,
    run_duckdb_query,
)

SMALL = get_sample_data_dir("sf0.001")
MEDIUM = get_sample_data_dir("sf0.01")
TWO_TREE_SETTINGS = replace(FAST_TRAINING_SETTINGS, trees=2)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    fraud_count = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - fraud_count * (fraud_count + 1) / 2
    return u_statistic / (fraud_count * (len(labels) - fraud_count))


def read_labelled_sorted_by_time(data_dir) -> pd.DataFrame:
    labelled = read_feed(data_dir, LABELLED).to_pandas()
    return labelled.sort_values(["transactiondt", "transactionid"], ignore_index=True)


def create_labelled_data_dir(
    output_dir, labelled: pd.DataFrame, source_dir: str
) -> str:
    """Create a data directory with the given labelled rows and the sessions from ``source_dir``."""
    schema = read_feed(source_dir, LABELLED).schema
    write_feed_file(
        output_dir,
        LABELLED,
        pa.Table.from_pandas(labelled, schema, preserve_index=False),
    )
    write_feed_file(output_dir, SESSIONS, read_feed(source_dir, SESSIONS))
    return str(output_dir)


@pytest.fixture(scope="module")
def retraining_folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("retraining")


@pytest.fixture(scope="module")
def results(spark, odd_data, training_run, retraining_folder, tmp_path_factory):
    """Run all model-fitting jobs concurrently to save time and return their results by name."""
    scrambled = read_labelled_sorted_by_time(MEDIUM).assign(flagged_for_review=1.0)
    scrambled.loc[8000:, "isfraud"] = 1
    scrambled = scrambled.sample(frac=1, random_state=1)
    altered_future = read_labelled_sorted_by_time(SMALL)
    altered_future.loc[800:, ["transactionamt", "channel", "v3"]] = [1e9, "p2p", -40.0]
    scrambled_dir = create_labelled_data_dir(
        tmp_path_factory.mktemp("scrambled"), scrambled, MEDIUM
    )
    altered_future_dir = create_labelled_data_dir(
        tmp_path_factory.mktemp("future"), altered_future, SMALL
    )
    retraining_args = (
        str(retraining_folder),
        str(training_run / "bundle"),
        FAST_TRAINING_SETTINGS,
    )

    jobs = {
        "holdout": (training.holdout_scores, MEDIUM, FAST_TRAINING_SETTINGS),
        "scrambled holdout": (
            training.holdout_scores,
            scrambled_dir,
            FAST_TRAINING_SETTINGS,
        ),
        "round trip": (
            training.model_bundle_round_trip,
            str(odd_data),
            None,
            TWO_TREE_SETTINGS,
        ),
        "backtest": (training.walk_forward_backtest, SMALL, TWO_TREE_SETTINGS),
        "backtest of another future": (
            training.walk_forward_backtest,
            altered_future_dir,
            TWO_TREE_SETTINGS,
        ),
        "lift": (training.engineered_feature_lift, MEDIUM, FAST_TRAINING_SETTINGS),
        "retraining": (training.retrain_with_feedback, MEDIUM, *retraining_args),
    }
    tasks = (partial(job, spark, *args) for job, *args in jobs.values())
    return dict(zip(jobs, runtime.run_concurrently(spark, *tasks)))


@pytest.fixture(scope="module")
def holdout(results) -> pd.DataFrame:
    return results["holdout"].toPandas()


def test_holdout_is_latest_fifth_and_meets_minimum_auc(holdout):
    latest_ids = read_labelled_sorted_by_time(MEDIUM).transactionid[8000:]

    assert sorted(holdout.transactionid) == sorted(latest_ids)
    assert holdout.fraud_probability.between(0, 1).all()
    assert roc_auc(holdout.fraud_probability, holdout.isfraud) > 0.6


def test_scores_are_independent_of_validation_labels_review_flags_and_row_order(
    results, holdout
):
    assert_same_rows(
        rows_of(results["scrambled holdout"], "transactionid", "fraud_probability"),
        zip(holdout.transactionid, holdout.fraud_probability),
    )


def test_report_metrics_match_holdout_scores(training_run, holdout):
    report = json.loads((training_run / "model_summary.json").read_text())
    best_by_f1 = report["best_threshold_by_f1"]
    scores = holdout.fraud_probability
    labels = holdout.isfraud
    train_fraud_count = read_labelled_sorted_by_time(MEDIUM).isfraud[:8000].sum()
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]

    assert (report["rows_train"], report["rows_test"]) == (10_000, 3300)
    assert report["features_before_imputation"] == 79
    assert report["scale_pos_weight"] == (8000 - train_fraud_count) / train_fraud_count
    assert report["validation_roc_auc"] == pytest.approx(roc_auc(scores, labels))
    assert report["validation_pr_auc"] == pytest.approx(pd.Series(precisions).mean())
    assert report["confusion_matrix_at_best_threshold"] == (
        pd.crosstab(labels, scores >= best_by_f1["threshold"]).to_numpy().tolist()
    )
    assert len(report["top_25_features"]) == 25

    threshold_metrics = read_csv_parts(training_run / "threshold_screen")
    assert len(threshold_metrics) == 91
    assert threshold_metrics.f1.max() == best_by_f1["f1"]


def test_all_features_are_ranked_and_only_used_ones_have_gain(
    spark, training_run, tmp_path
):
    bundle_dir = str(training_run / "bundle")
    trees = load_bundle(spark, bundle_dir).classifier.trees

    importance_df = training.feature_importance(
        spark, MEDIUM, str(tmp_path), bundle_dir
    )

    ranked = importance_df.toPandas().sort_values("importance_rank")
    assert list(ranked.importance_rank) == list(range(1, 80))
    assert ranked.gain_importance.is_monotonic_decreasing
    assert ranked.gain_importance.sum() == pytest.approx(1)
    assert (ranked.gain_importance > 0).sum() == trees.featureImportances.numNonzeros()
    assert (
        ranked.engineered.sum()
        == len(read_csv_parts(tmp_path / "engineered_features"))
        == 20
    )
    assert list(read_csv_parts(tmp_path / "feature_importance").feature) == list(
        ranked.feature
    )


def test_importance_uses_mean_gain_per_split_not_total_gain(spark, tmp_path):
    # The tree splits on v1 first, and then on v2 in both branches. The classes are balanced.
    fraud_counts = {(0, 0): 0, (0, 1): 4, (1, 0): 6, (1, 1): 10}
    samples = [
        (*values, int(i < count))
        for values, count in fraud_counts.items()
        for i in range(10)
    ]
    labelled_df = create_feed_df(
        spark,
        LABELLED,
        (
            {"transactionid": txn_id, "v1": v1, "v2": v2, "isfraud": label}
            for txn_id, (v1, v2, label) in enumerate(samples)
        ),
    )
    builder = FeatureBuilder.fit(
        labelled_df, aggregate_sessions(create_feed_df(spark, SESSIONS, []))
    )
    features_df = builder.transform(labelled_df, ["transactionid", "isfraud"])
    single_tree_settings = replace(
        PRODUCTION, trees=1, row_sampling=1.0, column_sampling=1.0
    )
    classifier = Classifier.fit(features_df, ["v1", "v2", "v3"], single_tree_settings)
    save_bundle(FraudModel(builder, classifier), str(tmp_path))

    v1_gain, v2_gain = 40 * 0.3**2, 20 * 0.2**2
    assert_same_rows(
        rows_of(
            compute_gain_importances(spark, str(tmp_path)), "feature", "gain_importance"
        ),
        [
            ("v1", v1_gain / (v1_gain + v2_gain)),
            ("v2", v2_gain / (v1_gain + v2_gain)),
            ("v3", 0.0),
        ],
    )


def test_hyperparameters_are_passed_to_estimator(spark, training_run):
    trees = load_bundle(spark, str(training_run / "bundle")).classifier.trees

    assert PRODUCTION == replace(FAST_TRAINING_SETTINGS, trees=160)
    assert (trees.getNumTrees, trees.getMaxDepth(), trees.getStepSize()) == (
        12,
        4,
        0.06,
    )
    assert (trees.getSubsamplingRate(), trees.getFeatureSubsetStrategy()) == (
        0.85,
        "0.85",
    )


def test_reloaded_bundle_matches_fitted_model_on_edge_case_rows(results, odd_data):
    session_txn_ids = read_feed(odd_data, SESSIONS)["transactionid"].to_pylist()
    txn_ids = read_feed(odd_data, UNLABELLED)["transactionid"].to_pylist()

    assert rows_of(
        results["round trip"], "transactionid", "same_score", "session_count"
    ) == sorted((txn_id, True, session_txn_ids.count(txn_id)) for txn_id in txn_ids)


@pytest.mark.parametrize(
    ("lost", "complaint"),
    [
        ("*manifest.json*", "no model bundle"),
        ("trees", "trees"),
        ("*.parquet", "incomplete"),
    ],
)
def test_load_bundle_rejects_incomplete_bundle(
    spark, training_run, tmp_path, lost, complaint
):
    shutil.copytree(
        training_run / "bundle", tmp_path / "copy", ignore=shutil.ignore_patterns(lost)
    )

    with pytest.raises(BundleError, match=complaint):
        load_bundle(spark, str(tmp_path / "copy"))


def test_training_fails_with_single_labelled_row(spark, tmp_path):
    data_dir = create_labelled_data_dir(
        tmp_path, read_labelled_sorted_by_time(SMALL)[:1], SMALL
    )

    with pytest.raises(TrainingError, match="empty"):
        training.holdout_scores(spark, data_dir, TWO_TREE_SETTINGS)


def test_backtest_does_not_leak_future_transactions(results):
    labels = read_labelled_sorted_by_time(SMALL).isfraud
    fraud_counts = [labels[start : start + 200].sum() for start in (400, 600, 800)]

    original = rows_of(results["backtest"])
    altered = rows_of(results["backtest of another future"])

    assert [step[1:4] for step in original] == list(
        zip((400, 600, 800), [200] * 3, fraud_counts)
    )
    assert_same_rows(altered[:2], original[:2])
    assert altered[2] != original[2]


def test_full_feature_set_metrics_match_trained_model(results, holdout):
    full_metrics, raw_metrics = rows_of(results["lift"])

    assert full_metrics[:4] == ("full", 79, 2000, holdout.isfraud.sum())
    assert raw_metrics[:4] == ("raw", 35, 2000, holdout.isfraud.sum())
    assert full_metrics[5] == pytest.approx(
        roc_auc(holdout.fraud_probability, holdout.isfraud)
    )


def test_retraining_scores_latest_fifth_of_corrected_labels(results, retraining_folder):
    labels = run_duckdb_query(MERGE_LABEL_FEEDBACK, MEDIUM).to_pandas()
    scores = results["retraining"].toPandas()
    metrics = read_csv_parts(retraining_folder / "holdout_metrics").set_index("model")

    assert (
        len(scores) == len(scores.merge(labels)) == len(labels) - len(labels) * 4 // 5
    )
    assert roc_auc(scores.new_probability, scores.isfraud) > 0.6
    assert metrics.roc_auc["old"] == pytest.approx(
        roc_auc(scores.old_probability, scores.isfraud)
    )


@pytest.mark.usefixtures("results")
def test_retraining_preserves_old_bundle(spark, training_run, retraining_folder):
    metrics = read_csv_parts(retraining_folder / "holdout_metrics").set_index("model")
    bundle_dirs = {
        "old": training_run / "bundle",
        "new": retraining_folder / "retrained_bundle",
    }

    for model_name, bundle_dir in bundle_dirs.items():
        assert (
            load_bundle(spark, str(bundle_dir)).threshold
            == metrics.threshold[model_name]
        )
    with pytest.raises(BundleError, match="would overwrite"):
        training.retrain_with_feedback(
            spark, MEDIUM, str(retraining_folder), str(bundle_dirs["new"])
        )


def test_training_sample_is_order_independent_and_spans_fold(spark):
    fold_dfs = spark.range(10_000), spark.range(10_000).repartition(7)

    sample, repartitioned_sample = (
        rows_of(sample_rows(df, "id", 1000, seed=1)) for df in fold_dfs
    )

    decile_counts = Counter(row_id // 1000 for (row_id,) in sample)
    assert sample == repartitioned_sample and len(sample) == 1000
    assert len(decile_counts) == 10 and min(decile_counts.values()) > 70


def test_max_fit_rows_applies_only_to_tree_fitting(spark):
    fold_df = spark.range(1001).selectExpr(
        "id transactionid", "int(id < 91) isfraud", "double(id) v1"
    )

    fitted = Classifier.fit(fold_df, ["v1"], replace(TWO_TREE_SETTINGS, max_fit_rows=1))

    assert (fitted.fill_values, fitted.fraud_weight) == ({"v1": 500.0}, 10.0)
    assert fitted.trees.totalNumNodes == 2


@pytest.mark.usefixtures("training_run")
def test_trial_run_is_not_promoted_to_current_bundle(spark):
    with patch.object(training, "train", side_effect=TrainingError("asked to train")):
        with pytest.raises(TrainingError, match="asked to train"):
            training.get_or_train_bundle(spark, MEDIUM)
