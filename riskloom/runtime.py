"""Cluster runtime utilities: shared scratch space, durable intermediate results and size limits."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import riskloom
from riskloom import filesystem
from riskloom.errors import ConfigurationError

CHECKPOINT_DIR = "spark.checkpoint.dir"
BROADCAST_BYTES = "spark.riskloom.broadcastBytes"
ROWS_PER_TASK = "spark.riskloom.rowsPerTask"
ROWS_PER_RANGE = "spark.riskloom.rowsPerIdRange"

_checkpoint_setup_lock = threading.Lock()

# Pickle task-side helpers by value so that executors do not need riskloom installed.
cloudpickle.register_pickle_by_value(riskloom)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may sort or search."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def get_rows_per_range(spark: SparkSession) -> int:
    """Return the target row count per partition for tables partitioned by ID range."""
    return int(spark.conf.get(ROWS_PER_RANGE, "4000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's subdirectory of the cluster's shared checkpoint directory.

    Only local sessions may omit ``spark.checkpoint.dir``; they fall back to a temporary directory.
    """
    context = spark.sparkContext
    with _checkpoint_setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        current_dir = context.getCheckpointDir() or ""
        if configured_dir:
            if not current_dir.startswith(
                filesystem.qualify_path(spark, configured_dir) + "/"
            ):
                context.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not context.master.startswith("local"):
                raise ConfigurationError(
                    f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
                )
            context.setCheckpointDir(tempfile.mkdtemp(prefix="riskloom-"))
        return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in shared scratch space."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so that the result survives executor loss."""
    get_scratch_root(rows.sparkSession)
    # New expression IDs avoid ambiguous column references when the result is joined to its source.
    return rows.toDF(*rows.columns).checkpoint()


def stage(rows: DataFrame, purpose: str, folder_per: Sequence[str] = ()) -> DataFrame:
    """Like ``checkpoint``, but as Parquet, so wide tables get column pruning and filter pushdown."""
    spark = rows.sparkSession
    path = f"{filesystem.create_temp_dir(spark, get_scratch_root(spark), purpose)}/rows"
    rows.write.partitionBy(*folder_per).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
