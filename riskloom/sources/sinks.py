"""Write a job's output tables, score files and reports."""

import json
import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from riskloom import filesystem, runtime
from riskloom.errors import ConfigurationError
from riskloom.schema import ID
from riskloom.sources.tables import CSV_DIALECT

# Score file column names. Some consumers expect the score under the second name.
ID_HEADER = "TransactionID"
SCORE_HEADERS = ("isFraud", "isFraud_prob")
SCORE_FILES = "scores"

# The directory name Spark's readers expect for a null partition value.
_NULL_PARTITION_DIR = "__HIVE_DEFAULT_PARTITION__"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory. A rerun overwrites only the named outputs."""

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, output_dir: str | None, job_name: str
    ) -> "OutputFolder":
        """Use ``output_dir`` if set, otherwise a new directory in shared scratch space."""
        root = output_dir or runtime.new_scratch_path(spark, job_name)
        _log.info("Publishing %s in %s", job_name, root)
        return cls(spark, root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write_table(
        self, name: str, df: DataFrame, folder_per: Sequence[str] = ()
    ) -> DataFrame:
        """Write Parquet and read it back, so that downstream steps do not recompute it."""
        _overwrite_writer(df, folder_per).parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        writes = (partial(self.write_table, name, df) for name, df in tables.items())
        return dict(zip(tables, runtime.run_concurrently(self.spark, *writes)))

    def write_csv(
        self, name: str, df: DataFrame, folder_per: Sequence[str] = ()
    ) -> None:
        """Write CSV part files with headers, optionally partitioned by ``folder_per``."""
        _overwrite_writer(df, folder_per).options(**CSV_DIALECT).csv(self.path(name))

    def read_csv(self, name: str, schema: str) -> DataFrame:
        """Read a CSV output, applying the schema by position; a missing output reads as empty."""
        if not filesystem.exists(self.spark, self.path(name)):
            return self.spark.read.schema(schema).csv([])
        return (
            self.spark.read.schema(schema).options(**CSV_DIALECT).csv(self.path(name))
        )

    def write_json(self, name: str, document: Mapping) -> None:
        filesystem.write_text(
            self.spark, self.path(name), json.dumps(document, indent=2)
        )

    def write_scores(
        self,
        scores: DataFrame,
        score_col: str,
        folder_per: Sequence[str] = (),
        score_header: str = SCORE_HEADERS[0],
    ) -> None:
        """Export transaction ids and full-precision scores as CSV with a header."""
        if score_header not in SCORE_HEADERS:
            raise ConfigurationError(f"The score header must be one of {SCORE_HEADERS}")
        columns = [col(ID).alias(ID_HEADER), col(score_col).alias(score_header)]
        self.write_csv(SCORE_FILES, scores.select(*columns, *folder_per), folder_per)

    def write_scores_per(
        self, partition_col: str, scores: DataFrame, score_col: str, order: str
    ) -> None:
        """Write scores partitioned by a high-cardinality column, each file sorted by ``order``.

        On a mounted file system, Hadoop may spawn several processes per file to set permissions,
        and the driver then moves directories serially, so tasks write the files directly instead.
        """
        # Cost scales with the file count, so size-based partitioning would create too few tasks.
        repartitioned_scores = scores.repartition(
            runtime.get_shuffle_partitions(self.spark), partition_col
        )
        sorted_scores = repartitioned_scores.sortWithinPartitions(partition_col, order)
        scheme, _, output_dir = filesystem.qualify_path(
            self.spark, self.path(SCORE_FILES)
        ).partition(":")
        if scheme != "file":
            self.write_scores(sorted_scores, score_col, [partition_col])
            return

        empty_writer = _overwrite_writer(
            scores.select(ID, partition_col).limit(0), [partition_col]
        )
        writer_without_marker = empty_writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer_without_marker.csv(self.path(SCORE_FILES))
        partition_value = coalesce(
            col(partition_col).cast("bigint").cast("string"), lit(_NULL_PARTITION_DIR)
        )
        cells = (
            coalesce(col(column).cast("string"), lit("")) for column in (ID, score_col)
        )
        lines = sorted_scores.select(
            concat(lit(f"{partition_col}="), partition_value), concat_ws(",", *cells)
        )
        lines.foreachPartition(partial(_write_score_files, output_dir))
        filesystem.write_text(self.spark, self.path(f"{SCORE_FILES}/_SUCCESS"), "")

    def read_scores(self, folder_per: Sequence[str] = ()) -> DataFrame:
        """Read the score files as ``transactionid``, ``score`` and their partition columns."""
        columns = [
            f"{ID} bigint",
            "score double",
            *(f"{key} bigint" for key in folder_per),
        ]
        return self.read_csv(SCORE_FILES, ", ".join(columns))


def _overwrite_writer(df: DataFrame, folder_per: Sequence[str]) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*folder_per)


def _write_score_files(root: str, lines: Iterable[Row]) -> None:
    """Atomically write one file per directory from sorted (directory, line) rows; safe to retry."""
    attempt_id = uuid.uuid4().hex
    for partition_dir, group in groupby(lines, itemgetter(0)):
        temp_path = Path(root, partition_dir, f".{attempt_id}.draft")
        temp_path.parent.mkdir(exist_ok=True)
        with temp_path.open("w", encoding="utf-8", newline="") as file:
            file.write(f"{ID_HEADER},{SCORE_HEADERS[0]}\n")
            file.writelines(f"{line}\n" for _, line in group)
        temp_path.replace(temp_path.with_name("part-00000.csv"))
