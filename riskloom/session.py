"""Spark session setup and tuning. These settings never affect job results."""

from collections.abc import Callable, Mapping
from functools import wraps

from pyspark.sql import SparkSession

# Settings that must be configured before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterations generate identical code; these settings avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Above 2000 partitions Spark averages shuffle block sizes, which would hide join key skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
}

SQL_DEFAULTS = {
    # Whole-stage codegen for a 60-column row takes seconds to JIT-compile and is slow until then.
    "spark.sql.codegen.maxFields": "32",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all partitions are small at runtime, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Python workers use memory outside the JVM heap, which 10,000 long strings would exhaust.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # The streams accept arbitrarily late data, so their state must be able to exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("riskloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_sql_defaults(spark)
    return spark


def apply_sql_defaults(spark: SparkSession) -> None:
    """Apply ``SQL_DEFAULTS`` without overriding values already set on the session."""
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def with_sql_defaults[Result](function: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap a function to apply the SQL defaults to its session (first argument) before it runs."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> Result:
        apply_sql_defaults(spark)
        return function(spark, *args, **kwargs)

    return wrapper
