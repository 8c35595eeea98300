"""Test the CLI, Spark session configuration and shared scratch storage."""

from unittest.mock import Mock
from urllib.parse import urlparse

import pandas as pd
import pytest

from riskloom import cli, runtime
from riskloom.errors import ConfigurationError
from riskloom.model.bundle import load_bundle
from riskloom.plans.catalog import get_all_jobs
from riskloom.session import SQL_DEFAULTS, apply_sql_defaults
from tests.odd_rows import SHORT_HEADER
from tests.support import read_csv_parts, rows_of


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])

    help_text = "".join(capsys.readouterr().out.split())
    for name, job in get_all_jobs().items():
        assert name + "".join(job.__doc__.splitlines()[0].split()) in help_text


def test_writes_job_result_to_result_dir(spark, odd_data, tmp_path):
    options = [
        "--data-dir",
        str(odd_data),
        "--length",
        "1",
        "--result-dir",
        str(tmp_path),
    ]

    assert cli.main(["review_queue", *options]) == 0
    assert set(pd.read_parquet(tmp_path / "review_queue").queue_rank) == {1}


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert cli.main(["portfolio_baseline", "--data-dir", str(tmp_path)]) == 1
    assert "txn_train.parquet" in capsys.readouterr().err


def test_cli_scoring_requires_bundle_dir(odd_data, capsys):
    with pytest.raises(SystemExit):
        cli.main(["score_batch", "--data-dir", str(odd_data)])

    assert "required: --bundle-dir" in capsys.readouterr().err


def test_dashboard_fails_without_writing_when_scores_are_missing(
    spark, tmp_path, capsys
):
    options = ["--run-dir", str(tmp_path / "mistyped"), "--output-dir", str(tmp_path)]

    assert cli.main(["training_run_dashboard", *options]) == 1
    assert "no scores" in capsys.readouterr().err
    assert list(tmp_path.iterdir()) == []


def test_trains_from_csv_with_only_required_columns(spark, tmp_path):
    labels = enumerate([1, 0, 0, 0] * 10)
    labelled = (
        f"\n{i},{i + 900 * label},KE,p2p,1,1,{i},{label}" for i, label in labels
    )
    csv_contents = {
        "labelled": f"{SHORT_HEADER},TransactionDT,isFraud{''.join(labelled)}",
        "unlabelled": f"{SHORT_HEADER},V1\n50,950,KE,p2p,1,1,7\n51,2,KE,p2p,1,1,7",
        "sessions": "TransactionID\n1\n1",
    }
    options = [
        "--output-dir",
        str(tmp_path),
        "--trees",
        "2",
        "--lookups-from-training-fold",
    ]
    for name, text in csv_contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
        options += [f"--{name}-path", str(tmp_path / f"{name}.csv")]

    assert cli.main(["train_from_files", *options]) == 0

    high_amount_score, low_amount_score = (
        read_csv_parts(tmp_path / "scores").sort_values("TransactionID").isFraud
    )
    assert high_amount_score > 0.5 > low_amount_score
    assert (
        "v1" not in load_bundle(spark, str(tmp_path / "bundle")).features.feature_names
    )


def test_sql_defaults_do_not_override_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.maxFields", "77")

    apply_sql_defaults(session)

    settings = {name: session.conf.get(name) for name in SQL_DEFAULTS}
    assert settings == SQL_DEFAULTS | {"spark.sql.codegen.maxFields": "77"}


def test_staged_tables_are_written_under_checkpoint_dir(spark):
    staged_df = runtime.stage(spark.range(3), "numbers")

    checkpoint_dir = spark.conf.get(
        runtime.CHECKPOINT_DIR, spark.sparkContext.getCheckpointDir()
    )
    assert urlparse(staged_df.inputFiles()[0]).path.startswith(
        urlparse(checkpoint_dir).path
    )


def test_checkpoint_survives_source_deletion_and_cache_eviction(spark, tmp_path):
    source_path = tmp_path / "numbers.parquet"
    pd.DataFrame({"number": [1, 2]}).to_parquet(source_path)

    checkpointed_df = runtime.checkpoint(spark.read.parquet(str(source_path)))
    source_path.unlink()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

    assert rows_of(checkpointed_df) == [(1,), (2,)]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"

    with pytest.raises(ConfigurationError, match=runtime.CHECKPOINT_DIR):
        runtime.get_scratch_root(cluster_session)
