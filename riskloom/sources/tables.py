"""Batch and streaming readers for the declared feeds, stored as Parquet or CSV with a header.

Every reader returns lower-case names, declared types, and null wherever the source had NaN or a
missing-value marker. Missing optional columns are not added. Undeclared columns are dropped;
use ``Feed.with_extras`` to declare more.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    lit,
    ltrim,
    raise_error,
    transform,
    when,
)

from riskloom import filesystem, runtime
from riskloom.errors import MissingInputError
from riskloom.functions.columns import quoted, string_array_literal
from riskloom.functions.csv_text import (
    BYTE_ORDER_MARK,
    null_if_missing,
    parse_cells,
    split_cells,
)
from riskloom.operators.reshape import union_transactions
from riskloom.schema import (
    AMOUNT,
    ID,
    LABELLED,
    MODEL_INPUTS,
    UNLABELLED,
    Feed,
    require_columns,
)

# Quotes inside quoted cells are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A file below this size is usually a single row group, which only one task can read.
_SMALL_FILE_THRESHOLD_BYTES = 256 * 2**20


def resolve_table_path(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Find a feed's file or directory in ``data_dir``: ``<name>.parquet`` or ``<name>.csv``."""
    candidates = [f"{data_dir}/{feed.name}.{suffix}" for suffix in ("parquet", "csv")]
    for path in candidates:
        if filesystem.exists(spark, path):
            return path
    raise MissingInputError(f"Found neither {' nor '.join(candidates)}")


def read_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed from its default path in ``data_dir``."""
    return read_as_parquet(spark, resolve_table_path(spark, data_dir, feed), feed)


def read_model_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read labelled and unlabelled transactions and sessions, in that order, keyed by table name."""
    return {feed.name: read_table(spark, data_dir, feed) for feed in MODEL_INPUTS}


def read_documents(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed of whole files or payloads, which cost much more to parse than to shuffle.

    An input of a few small files is repartitioned across all cores. A large input already has
    enough splits and is not repartitioned.
    """
    path = resolve_table_path(spark, data_dir, feed)
    df = read_path(spark, path, feed)
    if _has_few_small_files(spark, path):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_all_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union labelled and unlabelled transactions; ``dataset`` identifies the source."""
    return union_transactions(
        *(read_table(spark, data_dir, feed) for feed in (LABELLED, UNLABELLED))
    )


def read_path(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read a feed as CSV if the path ends in ``.csv`` or ``.csv.gz``, otherwise as Parquet.

    CSV files must have the same header. Columns match by exact source name, using the first of any
    duplicates. A line with an unclosed quote, extra cells, an unparseable value or a missing id
    fails the job. For files of mixed schema or quality use ``sources.delivered``, which
    quarantines bad records instead.
    """
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"{path} does not exist")
    if _is_csv_path(path):
        return _parse_csv_lines(
            spark.read.text(path), _read_header(spark, path, feed), feed, path
        )
    return conform_to_schema(spark.read.parquet(path), feed, path)


def find_undeclared_columns(spark: SparkSession, path: str, feed: Feed) -> list[str]:
    """Return the input columns that the feed does not declare, which ``read_path`` drops."""
    if _is_csv_path(path):
        return [
            name
            for name in _read_header(spark, path, feed)
            if name not in feed.source_types
        ]
    declared_names = set(map(str.lower, feed.source_types))
    return [
        name
        for name in spark.read.parquet(path).columns
        if name.lower() not in declared_names
    ]


def read_as_parquet(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read like ``read_path``, staging CSV as scratch Parquet so multi-pass jobs parse it once."""
    df = read_path(spark, path, feed)
    return runtime.stage(df, feed.name) if _is_csv_path(path) else df


def read_stream(
    spark: SparkSession, path: str, feed: Feed, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a feed's files as they arrive, in micro-batches of bounded size."""
    source = path
    if not filesystem.is_directory(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        folder, _, name = filesystem.qualify_path(spark, path).rpartition("/")
        source = f"{folder}/{{{name}}}"
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if _is_csv_path(path):
        return _parse_csv_lines(
            reader.text(source), _read_header(spark, path, feed), feed, path
        )
    return conform_to_schema(reader.schema(feed.ddl).parquet(source), feed, path)


def conform_to_schema(
    df: DataFrame, feed: Feed, input_name: str = "The input"
) -> DataFrame:
    """Rename and cast the columns of any typed DataFrame to match the feed's schema."""
    actual_names = {name.lower(): name for name in df.columns}
    expected_names = {
        column: source.lower() for column, source in feed.source_names.items()
    }
    column_mapping = {
        column: actual_names[name]
        for column, name in expected_names.items()
        if name in actual_names
    }
    require_columns(column_mapping, feed, input_name)

    def build_cast_expr(column: str) -> str:
        value = f"CAST({quoted(column_mapping[column])} AS {feed.types[column]})"
        value = f"nanvl({value}, NULL)" if feed.types[column] == "double" else value
        return f"{value} AS {quoted(column)}"

    return df.selectExpr(*map(build_cast_expr, column_mapping))


def with_parsed_cells(df: DataFrame, cells_by_type: Mapping[str, Column]) -> DataFrame:
    """For each type's array of CSV cells, add ``<type>_text`` and ``<type>_values``.

    Missing-value markers are null in both; unparseable cells are null only in ``<type>_values``.
    """
    text_columns = {
        f"{sql_type}_text": transform(cells, null_if_missing)
        for sql_type, cells in cells_by_type.items()
    }
    value_columns = {
        f"{sql_type}_values": parse_cells(col(f"{sql_type}_text"), sql_type)
        for sql_type in cells_by_type
    }
    return df.withColumns(text_columns).withColumns(value_columns)


def _is_csv_path(path: str) -> bool:
    return path.rstrip("/").endswith((".csv", ".csv.gz"))


def _split_csv_line() -> Column:
    return split_cells(ltrim("value", lit(BYTE_ORDER_MARK)))


def _read_header(spark: SparkSession, path: str, feed: Feed) -> list[str]:
    """Read the header from one of the files, or return the declared names if there is none yet."""
    first_blocks = spark.read.text(path).filter("_metadata.file_block_start = 0")
    first_line = first_blocks.select(_split_csv_line()).first()
    return (first_line[0] or []) if first_line else list(feed.source_types)


def _parse_csv_lines(
    lines: DataFrame, header: Sequence[str], feed: Feed, input_name: str
) -> DataFrame:
    """Parse CSV lines into typed rows. A mismatched header fails like any malformed line."""
    present_types = {
        source: sql_type
        for source, sql_type in feed.source_types.items()
        if source in header
    }
    projected_feed = replace(feed, source_types=present_types)
    require_columns(projected_feed.columns, feed, input_name)

    def raise_line_error(reason: str) -> Column:
        return raise_error(
            concat(lit(f"{input_name} has a line with {reason}: "), "value")
        )

    def build_validated_expr(column: str) -> str:
        cell = projected_feed.slot(column, "text")
        name = projected_feed.source_names[column].replace("'", "")
        message = (
            f"'{name} must be of type {projected_feed.types[column]}, but holds: '"
        )
        error = f"raise_error({message} || coalesce({cell}, 'nothing'))"
        # The transaction id is nullable for sessions and outcomes, but required for transactions.
        if column != ID or AMOUNT not in feed.types:
            error = f"IF({cell} IS NULL, NULL, {error})"
        return f"coalesce({projected_feed.slot(column)}, {error}) AS {quoted(column)}"

    def select_cells(sql_type: str) -> Column:
        indices = [
            header.index(source) for source in projected_feed.sources_of_type(sql_type)
        ]
        return expr(f"array({', '.join(f'get(cells, {index})' for index in indices)})")

    cells = col("cells")
    validated_cells = (
        when(cells.isNull(), raise_line_error("an unclosed quote"))
        .when(F.size(cells) > len(header), raise_line_error("surplus cells"))
        .otherwise(cells)
    )
    # Drop header lines with explode, since a row filter would split each line a second time.
    non_header_cells = F.filter(
        array(_split_csv_line()), lambda c: ~c.eqNullSafe(string_array_literal(header))
    )
    data_lines = lines.filter("value != ''").select(
        "value", explode(non_header_cells).alias("cells")
    )
    cells_by_type = {
        sql_type: select_cells(sql_type) for sql_type in projected_feed.value_types
    }
    parsed_lines = with_parsed_cells(
        data_lines.withColumn("cells", validated_cells), cells_by_type
    )
    return parsed_lines.selectExpr(*map(build_validated_expr, projected_feed.columns))


def _has_few_small_files(spark: SparkSession, path: str) -> bool:
    min_files = spark.sparkContext.defaultParallelism // 2
    sizes = list(islice(filesystem.iter_data_file_sizes(spark, path), min_files))
    return len(sizes) < min_files and all(
        size < _SMALL_FILE_THRESHOLD_BYTES for size in sizes
    )
