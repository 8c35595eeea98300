"""Tests that training on a long history limits storage and compute without changing the model."""

import shutil
from dataclasses import replace
from unittest.mock import patch

import pytest

from riskloom import runtime
from riskloom.model import classifier
from riskloom.model.classifier import Classifier
from riskloom.model.training import Folds, backtest, compare_feature_sets, train
from riskloom.operators import identity
from riskloom.operators.folds import with_fold
from riskloom.plans import training
from riskloom.schema import LABELLED, SESSIONS
from riskloom.sources.tables import read_table
from tests.support import (
    FAST_TRAINING_SETTINGS,
    get_physical_plan,
    rows_of,
    get_sample_data_dir,
)

SMALL_DATA_DIR = get_sample_data_dir("sf0.001")
CAPPED_FIT_SETTINGS = replace(FAST_TRAINING_SETTINGS, trees=2, max_fit_rows=300)


@pytest.fixture(scope="module")
def inputs(spark):
    rollup = identity.aggregate_sessions(read_table(spark, SMALL_DATA_DIR, SESSIONS))
    return read_table(spark, SMALL_DATA_DIR, LABELLED), runtime.stage(rollup, "rollup")


@pytest.fixture(scope="module")
def folds(inputs) -> Folds:
    return Folds.by_time(*inputs, CAPPED_FIT_SETTINGS)


def test_partially_and_fully_staged_folds_produce_same_model(inputs, folds):
    feature_names = folds.builder.feature_names
    train_df = with_fold(inputs[0]).filter("fold = 'train'")
    full_df = runtime.stage(
        folds.builder.transform(train_df, ["transactionid", "isfraud"]), "whole"
    )

    fitted = folds.fit(feature_names, CAPPED_FIT_SETTINGS)
    expected = Classifier.fit(full_df, feature_names, CAPPED_FIT_SETTINGS)

    assert (folds.training.count(), folds.training_rows) == (300, 800)
    assert list(fitted.fill_values.items()) == list(expected.fill_values.items())
    assert fitted.fraud_weight == expected.fraud_weight
    scores = rows_of(folds.validation_scores(fitted))
    assert len(scores) == 200 and scores == rows_of(folds.validation_scores(expected))


def test_staged_row_count_is_constant_across_backtest_steps(inputs):
    original_stage, staged_counts = runtime.stage, []

    def stage_and_count(*args):
        staged_df = original_stage(*args)
        staged_counts.append(staged_df.count())
        return staged_df

    with patch.object(runtime, "stage", stage_and_count):
        steps_df = backtest(*inputs, CAPPED_FIT_SETTINGS)

    assert staged_counts == [300 + 200] * 3
    assert rows_of(steps_df, "train_rows", "test_rows") == [
        (400, 200),
        (600, 200),
        (800, 200),
    ]


def test_old_and_retrained_models_share_session_rollup(spark, tmp_path):
    data_dir = shutil.copytree(SMALL_DATA_DIR, tmp_path / "data")
    rollups = []

    def record_rollup_and_train(labelled, rollup, settings=None):
        rollups.append(rollup)
        return train(labelled, rollup, CAPPED_FIT_SETTINGS)

    with patch.object(training, "train", record_rollup_and_train):
        scores_df = training.retrain_with_feedback(spark, str(data_dir))

    old_rollup, new_rollup = rollups
    assert old_rollup is new_rollup
    assert scores_df.count() == scores_df.dropna().count() >= 200


@pytest.mark.parametrize(
    "wanted", [["v3", "channel_freq"], ["agg_id_01", "amount_x_velocity"]]
)
def test_transform_prunes_unselected_feature_columns(inputs, folds, wanted):
    selected_df = folds.builder.transform(inputs[0], only=wanted)

    assert "v17" not in get_physical_plan(selected_df)
    assert rows_of(selected_df) == rows_of(
        folds.builder.transform(inputs[0]), "transactionid", *wanted
    )


def test_compare_feature_sets_reuses_fold_medians(folds):
    feature_sets = {"few": ["v3"], "more": ["v3", "v7"]}

    with patch.object(
        classifier, "fit_fill_values", wraps=classifier.fit_fill_values
    ) as fill_values_spy:
        comparison_df = compare_feature_sets(folds, feature_sets, CAPPED_FIT_SETTINGS)

    assert rows_of(comparison_df, "feature_count", "validation_rows") == [
        (1, 200),
        (2, 200),
    ]
    fill_values_spy.assert_not_called()
