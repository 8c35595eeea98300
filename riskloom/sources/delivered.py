"""Ingest and validate untrusted CSV files, each with its own header.

A delivery is a table with one file per row: ``file_id``, ``file_name``, ``arrived_at`` and
``csv_text``. Headers are resolved once per file and lines are parsed within their input
partition, so loading needs no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_position,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    inline_outer,
    isnull,
    lit,
    lower,
    shiftrightunsigned,
    size,
    split,
    struct,
    substr,
    transform,
    unix_millis,
    when,
    xxhash64,
)

from riskloom import filesystem
from riskloom.functions.columns import string_array_literal
from riskloom.functions.csv_text import BYTE_ORDER_MARK, split_cells
from riskloom.operators.id_ranges import IdRanges
from riskloom.operators.joins import (
    materialize_lookup,
    join_lookup,
    filter_by_batch_keys,
)
from riskloom.schema import ABSENT_COLUMNS, ID, LABEL, LABELLED, Feed
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.tables import read_documents, with_parsed_cells

LINE_KEY = ("file_id", "line_no")


def read_delivery(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a delivery from the CSV directory named after the feed, falling back to its table."""
    if filesystem.exists(spark, folder := f"{data_dir}/{feed.name}"):
        return read_delivery_folder(spark, folder)
    return read_documents(spark, data_dir, feed)


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read ``.csv`` files as a delivery, using relative paths as file names.

    An overwritten file is treated as a redelivery: it keeps its name and gets a higher ``file_id``.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.csv", recursiveFileLookup="true"
    )
    file_name = substr(
        "path", lit(len(f"{filesystem.qualify_path(spark, folder)}/") + 1)
    )
    file_id = shiftrightunsigned(xxhash64(file_name), 2) + unix_millis(
        "modificationTime"
    )
    return reader.load(folder).select(
        file_id.alias("file_id"),
        file_name.alias("file_name"),
        col("modificationTime").alias("arrived_at"),
        col("content").cast("string").alias("csv_text"),
    )


def parse_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Parse files into one typed row per non-empty data line, plus one row per rejected file.

    ``reason`` is null for accepted lines. Otherwise it names the error, and ``rejected_text``
    holds the raw line or file. Materialize the result before filtering on ``reason``: predicate
    pushdown would repeat the parsing.
    """
    lines = _parse_lines(_inspect_files(files, feed), feed)
    rejected_text = when(col("reason").isNotNull(), coalesce("line", "unusable_text"))
    return lines.filter(col("line_no").isNotNull() | (col("status") != "ok")).select(
        *LINE_KEY,
        "file_name",
        "arrived_at",
        ABSENT_COLUMNS,
        *(expr(feed.slot(column)).alias(column) for column in feed.columns),
        "reason",
        rejected_text.alias("rejected_text"),
    )


def audit_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Report each file's status, schema drift, and accepted and rejected line counts."""
    label = LABELLED.source_names[LABEL]
    known_names = string_array_literal([*feed.source_types, label])
    unknown_names = F.filter("header", lambda name: ~array_contains(known_names, name))
    inspected_files = _inspect_files(files, feed).withColumns(
        {"unknown": size(unknown_names), "labelled": array_contains("header", label)}
    )
    file_stats = (
        _parse_lines(inspected_files, feed)
        .withColumn("absent", size(ABSENT_COLUMNS))
        .groupBy("file_id", "status", "absent", "unknown", "labelled", "line_count")
        .agg(count(when(isnull("reason"), col("line_no"))).alias("accepted"))
    )
    metrics = {
        "absent_columns": col("absent"),
        "unknown_columns": col("unknown"),
        "has_label": col("labelled"),
        "data_lines": col("line_count"),
        "accepted_lines": col("accepted"),
        "rejected_lines": col("line_count") - col("accepted"),
    }
    has_text = col("status") != "empty"
    return file_stats.select(
        "file_id",
        "status",
        *(when(has_text, metric).alias(name) for name, metric in metrics.items()),
    )


class IngestedLines:
    """Accepted and quarantined rows from all ingested files.

    Both are partitions of one table, so a delivery is parsed once and written in one commit. If
    ``ranges`` is set, the lines are also partitioned by ``range_no``.
    """

    def __init__(
        self, spark: SparkSession, path: str, feed: Feed, ranges: IdRanges | None = None
    ):
        self.feed = feed
        self._table = BatchTable(spark, path, partition_by=["outcome"], ranges=ranges)

    def load(self, files: DataFrame) -> None:
        """Parse and append the files that have not been ingested yet."""
        if self._table.exists():
            loaded_ids = filter_by_batch_keys(
                self._table.read(), files, "file_id"
            ).select("file_id")
            files = join_lookup(
                files,
                materialize_lookup(loaded_ids.distinct()),
                ["file_id"],
                "left_anti",
            )
        outcome = when(isnull("reason"), "accepted").otherwise("rejected")
        self._table.commit(parse_files(files, self.feed).withColumn("outcome", outcome))

    def accepted(self) -> DataFrame:
        accepted_lines = self._table.read().filter(col("outcome") == "accepted")
        return accepted_lines.drop("outcome", "reason", "rejected_text")

    def quarantine(self) -> DataFrame:
        """Return rejected lines and files. File-level rejections have a null ``line_no``."""
        rejected_lines = self._table.read().filter(col("outcome") == "rejected")
        return rejected_lines.select(*LINE_KEY, "file_name", "reason", "rejected_text")


def _inspect_files(files: DataFrame, feed: Feed) -> DataFrame:
    """Split each file into ``header`` and numbered ``lines``, and add a validation ``status``."""
    text = col("csv_text")
    text = when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    numbered_lines = transform(
        "all_lines",
        lambda line, i: struct((i + 1).alias("line_no"), line.alias("line")),
    )
    data_lines = F.filter(
        numbered_lines, lambda item: (item["line_no"] > 1) & (item["line"] != "")
    )
    header = coalesce(split_cells(get("all_lines", 0)), string_array_literal([]))
    missing_columns = transform(
        array_except(string_array_literal(feed.source_types), "header"), lower
    )
    status = (
        when(col("is_empty"), "empty")
        .when(
            arrays_overlap(ABSENT_COLUMNS, string_array_literal(feed.required)),
            "missing_required",
        )
        .otherwise("ok")
    )
    is_empty = coalesce("csv_text", lit("")).isin("", BYTE_ORDER_MARK)
    return (
        files.withColumns({"all_lines": split(text, r"\r?\n"), "is_empty": is_empty})
        .withColumns({"header": header, "lines": data_lines})
        .withColumns(
            {
                ABSENT_COLUMNS: missing_columns,
                "line_count": array_size("lines").cast("bigint"),
            }
        )
        .withColumn("status", status)
    )


def _parse_lines(inspected_files: DataFrame, feed: Feed) -> DataFrame:
    """Explode valid files into lines, with one array of parsed cells per type and a ``reason``.

    A file that is invalid or has no data lines yields one row with a null ``line_no``.
    """
    is_valid_file = col("status") == "ok"

    def get_header_indices(sql_type: str) -> Column:
        names = string_array_literal(feed.sources_of_type(sql_type))
        return transform(
            names, lambda name: array_position("header", name).cast("int") - 1
        )

    def select_cells(sql_type: str) -> Column:
        return transform(f"{sql_type}_at", lambda index: get("cells", index))

    def has_parse_error(sql_type: str) -> Column:
        raw_values, parsed_values = (
            array_compact(f"{sql_type}_{suffix}") for suffix in ("text", "values")
        )
        return size(parsed_values) < size(raw_values)

    reason = (
        when(col("status") == "empty", "empty_file")
        .when(~is_valid_file, "missing_required_column")
        .when(isnull("line_no"), None)
        .when(isnull("cells"), "unclosed_quote")
        .when(size("cells") > col("width"), "surplus_cells")
        .when(greatest(*map(has_parse_error, feed.value_types)), "unreadable_number")
        .when(expr(feed.slot(ID)).isNull(), "missing_id")
    )
    file_columns = {
        **{
            f"{sql_type}_at": get_header_indices(sql_type)
            for sql_type in feed.value_types
        },
        "width": size("header"),
        "unusable_text": when(~is_valid_file, col("csv_text")),
    }
    lines = (
        inspected_files.withColumns(file_columns)
        .select("*", inline_outer(when(is_valid_file, col("lines"))))
        .withColumn("cells", split_cells(col("line")))
    )
    parsed_lines = with_parsed_cells(
        lines, {sql_type: select_cells(sql_type) for sql_type in feed.value_types}
    )
    return parsed_lines.withColumn("reason", reason)
