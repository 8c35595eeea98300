"""Spark session and test data fixtures shared by all tests."""

from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from riskloom import runtime
from riskloom.plans.training import train_fraud_model
from riskloom.session import apply_sql_defaults, build_session
from tests import odd_rows
from tests.support import FAST_TRAINING_SETTINGS, get_sample_data_dir

# Force small tables through the code paths normally used only for very large ones.
_LARGE_SCALE_CONF = {
    runtime.BROADCAST_BYTES: "0",
    runtime.ROWS_PER_TASK: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
# User session settings that must not affect any result.
_NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.caseSensitive": "true",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny queries, too short to benefit from the optimising JIT.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def huge_spark(spark) -> SparkSession:
    """Return a session that disables broadcasts and never assumes a group fits in one task."""
    session = spark.newSession()
    for name, value in (_LARGE_SCALE_CONF | _NON_DEFAULT_CONF).items():
        session.conf.set(name, value)
    apply_sql_defaults(session)
    return session


@pytest.fixture(params=["spark", "huge_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> Path:
    """Return a directory of the smallest sample tables, with edge-case rows added to each."""
    data_dir = tmp_path_factory.mktemp("odd-data")
    odd_rows.write_tables(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def training_run(spark, tmp_path_factory) -> Path:
    """Return the output directory of a short training run on the medium-sized sample."""
    output_dir = tmp_path_factory.mktemp("training-run")
    train_fraud_model(
        spark, get_sample_data_dir("sf0.01"), str(output_dir), FAST_TRAINING_SETTINGS
    )
    return output_dir
