"""Test the output tables of the dashboard and the exploratory report."""

import json
import shutil

import pandas as pd
import pytest

from riskloom.plans import exploration, monitoring
from tests.odd_rows import SHORT_HEADER
from tests.support import read_csv_parts, rows_of, get_sample_data_dir


def count_rows_by_table(output_dir) -> dict[str, int]:
    return {
        table_path.name: len(pd.read_parquet(table_path))
        for table_path in output_dir.iterdir()
    }


def test_dashboard_matches_training_run_outputs(spark, training_run, tmp_path):
    scores = read_csv_parts(training_run / "scores").isFraud
    report = json.loads((training_run / "model_summary.json").read_text())
    threshold = report["best_threshold_by_f1"]["threshold"]

    headline_df = monitoring.training_run_dashboard(
        spark, str(training_run), str(tmp_path)
    )

    assert headline_df.first()[1:] == pytest.approx(
        (
            threshold,
            3300,
            scores.mean(),
            (scores >= threshold).sum(),
            (scores >= 0.9).sum(),
        )
    )
    assert count_rows_by_table(tmp_path) == {
        "headline": 1,
        "decisions": 3300,
        "score_histogram": 10,
        "risk_bands": 4,
        "review_queue": 25,
        "top_features": 15,
        "validation_snapshot": 6,
        "thresholds": 91,
        "engineered": 20,
    }


def test_missing_reports_leave_only_dependent_panels_empty(
    spark, training_run, tmp_path
):
    shutil.copytree(training_run / "scores", tmp_path / "run" / "scores")

    headline_df = monitoring.training_run_dashboard(
        spark, str(tmp_path / "run"), str(tmp_path / "panels")
    )

    assert headline_df.first().threshold == 0.75
    empty_tables = {
        name
        for name, row_count in count_rows_by_table(tmp_path / "panels").items()
        if row_count == 0
    }
    assert empty_tables == {
        "top_features",
        "validation_snapshot",
        "thresholds",
        "engineered",
    }


def test_dashboard_refresh_overwrites_tables(spark, odd_data, tmp_path):
    monitoring.dashboard_refresh(spark, str(odd_data), str(tmp_path))
    initial_row_counts = count_rows_by_table(tmp_path)

    monitoring.dashboard_refresh(spark, str(odd_data), str(tmp_path))

    assert count_rows_by_table(tmp_path) == initial_row_counts
    assert len(initial_row_counts) == 7


def test_exploratory_report_writes_all_sections(spark, tmp_path):
    exploration.exploratory_report(spark, get_sample_data_dir("sf0.001"), str(tmp_path))

    row_counts = count_rows_by_table(tmp_path)
    assert (
        row_counts.pop("identity_profile") > row_counts.pop("channel_fraud_rates") >= 6
    )
    assert row_counts == {
        "input_shapes": 3,
        "txn_train_preview": 5,
        "txn_test_preview": 5,
        "identity_sessions_preview": 5,
        "portfolio_baseline": 1,
        "decile_profiles": 50,
        "single_column_shortlist": 15,
        "identity_feed_audit": 1,
        "review_flag_audit": 2,
    }


def test_exploratory_report_handles_missing_optional_columns(spark, tmp_path):
    csv_contents = {
        "txn_train": f"{SHORT_HEADER},TransactionDT,isFraud,M1\n1,5,KE,p2p,1,1,7,1,\n2,,,,,,,0,F",
        "txn_test": f"{SHORT_HEADER}\n3,5,KE,p2p,1,1",
        "identity_sessions": "TransactionID\n1",
    }
    for name, text in csv_contents.items():
        (tmp_path / f"{name}.csv").write_text(text)

    deciles_df = exploration.exploratory_report(spark, str(tmp_path))

    assert rows_of(
        deciles_df.where("signal = 'm_false_count'"), "decile", "fraud_rate"
    ) == [
        (0, 1.0),
        (9, 0.0),
    ]
    profile_df = exploration.behaviour_profile(spark, str(tmp_path))
    assert rows_of(profile_df, "transactionid", "m_missing_count") == [(1, 1), (2, 0)]
