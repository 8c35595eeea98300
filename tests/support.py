"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom import filesystem
from riskloom.model.classifier import TrainingSettings
from riskloom.schema import Feed

NAN = float("nan")
FAST_TRAINING_SETTINGS = TrainingSettings(trees=12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def create_feed_table(feed: Feed, records: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the feed's schema. Columns missing from a record are null."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in feed.types.items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def create_feed_df(
    spark: SparkSession, feed: Feed, records: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_feed_table(feed, records))


def read_feed(data_dir: str | Path, feed: Feed) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{feed.name}.parquet")


def read_csv_parts(csv_dir: Path) -> pd.DataFrame:
    """Read the CSV part files in an output directory without using Spark."""
    parts = sorted(csv_dir.glob("*.csv"))
    return pd.concat(pd.read_csv(part, float_precision="round_trip") for part in parts)


def write_feed_file(data_dir: Path, feed: Feed, table: pa.Table) -> None:
    """Atomically add a Parquet file to a feed directory so streams never see a partial write."""
    feed_dir = data_dir / f"{feed.name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    target = feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(table, feed_dir / "_arriving")
    (feed_dir / "_arriving").rename(target)


def crash_before_commit(table: str):
    """Return a context manager that simulates a disk failure just before the table commits."""
    original_publish = filesystem.publish_text

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table}/" in path:
            raise OSError("a failure made up by the test")
        original_publish(spark, path, text)

    return patch.object(filesystem, "publish_text", publish_or_fail)


def corrupt_ranges_except(table_dir: Path, excluded_ranges: set[int]) -> int:
    """Corrupt files outside the given ID ranges so reading them fails, and return their count."""
    files = table_dir.rglob("range_no=*/*.parquet")
    files_to_corrupt = [
        file
        for file in files
        if int(file.parent.name.partition("=")[2]) not in excluded_ranges
    ]
    for file in files_to_corrupt:
        file.write_bytes(b"?" * file.stat().st_size)
    return len(files_to_corrupt)


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    selected_df = result.select(*columns) if columns else result
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. After a collect, this is the final executed plan."""
    # ``explain`` prints to stdout, which cannot be captured by several threads at once.
    sql_utils = result.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(result._jdf.queryExecution(), "formatted")


def count_shuffles(result: DataFrame) -> int:
    """Count hash-partitioning shuffles in the plan. Call before collecting the DataFrame."""
    return get_physical_plan(result).count("Arguments: hashpartitioning")


def run_duckdb_query(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, "the columns differ"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a float tolerance as summation order can vary."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 0, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 0, float(f"{value:.7g}")
    return (1, 0) if value is None else (0, value)
