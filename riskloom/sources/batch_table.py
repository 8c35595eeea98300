"""Parquet tables with atomic commits for incremental jobs, without requiring a table format.

Each batch is written to its own directory and becomes visible once its commit manifest is
published. A failed job therefore leaves the table unchanged, and write cost scales with the batch
size rather than the table size. Concurrent writers are not supported. Any Parquet reader sees each
committed row exactly once.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from riskloom import filesystem
from riskloom.errors import MissingInputError
from riskloom.operators.id_ranges import RANGE_NO, IdRanges
from riskloom.operators.ordering import RANK, top_n_per_group

_BATCH = "batch"
# Every 16th batch is compacted with the previous 15, every 256th with the previous 255, and so on,
# so reads scan few directories. Batch 0, often a large initial load, is never rewritten.
_COMPACTION_INTERVAL = 16
# Directory for compacted batches. The leading underscore makes other readers skip it.
_COMPACTED = "_folded"


class BatchTable:
    """An append-only table of batches numbered from 0, also partitioned by ID if ``ranges`` is set.

    Before the first commit, reads return no rows if ``expected_schema`` is set and fail otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        ranges: IdRanges | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = [RANGE_NO, *partition_by] if ranges else partition_by
        self.ranges = ranges
        self.expected_schema: StructType | str | None = None

    def has_batch(self, batch_id: int) -> bool:
        return filesystem.exists(self.spark, self._note_path(batch_id))

    def exists(self) -> bool:
        return self.has_batch(0)

    def batch_count(self) -> int:
        upper_bound = 1
        while self.has_batch(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch_id: not self.has_batch(batch_id)
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table at its latest commit, unaffected by later commits."""
        if not self.exists():
            if self.expected_schema is None:
                raise MissingInputError(f"No table has been committed at {self.path}")
            return self.spark.read.schema(self.expected_schema).parquet()
        manifest = self._note(self.batch_count() - 1)
        return self._read_batches(
            manifest["batches"], StructType.fromJson(manifest["schema"])
        )

    def commit(self, df: DataFrame) -> None:
        """Commit ``df`` as the next batch."""
        batch_id = self.batch_count()
        previous_ids = self._note(batch_id - 1)["batches"] if batch_id else []
        compaction_span = 1
        while batch_id and batch_id % (compaction_span * _COMPACTION_INTERVAL) == 0:
            compaction_span *= _COMPACTION_INTERVAL
        retained_ids = [i for i in previous_ids if i <= batch_id - compaction_span]
        schema = self._write(df, self.path, batch_id)
        if ids_to_compact := previous_ids[len(retained_ids) :]:
            batch_df = self._scan_under(self.path, [batch_id], schema).select(
                schema.names
            )
            compacted_df = self._combine(
                self._read_batches(ids_to_compact, schema), batch_df
            )
            self._write(compacted_df, self._home(batch_id), batch_id)
        manifest = {"batches": [*retained_ids, batch_id], "schema": schema.jsonValue()}
        filesystem.publish_text(
            self.spark, self._note_path(batch_id), json.dumps(manifest)
        )

    def _write(self, df: DataFrame, base_path: str, batch_id: int) -> StructType:
        # Overwrite any partial output left by a failed attempt at this batch.
        output_df = self._arrange(df)
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*self.partition_by).parquet(
            f"{base_path}/{_BATCH}={batch_id}"
        )
        return output_df.schema

    def _combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return new_df.unionByName(existing_df)

    def _arrange(self, df: DataFrame) -> DataFrame:
        return self.ranges.cluster(df) if self.ranges else df

    def _read_batches(self, batch_ids: Sequence[int], schema: StructType) -> DataFrame:
        return self._scan(batch_ids, schema).select(schema.names)

    def _scan(self, batch_ids: Sequence[int], schema: StructType) -> DataFrame:
        ids_by_path = groupby(batch_ids, self._home)
        return reduce(
            DataFrame.union, (self._scan_under(*group, schema) for group in ids_by_path)
        )

    def _scan_under(
        self, base_path: str, batch_ids: Iterable[int], schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(
            *(f"{base_path}/{_BATCH}={batch_id}" for batch_id in batch_ids)
        )

    def _note(self, batch_id: int) -> dict:
        return json.loads(filesystem.read_text(self.spark, self._note_path(batch_id)))

    def _note_path(self, batch_id: int) -> str:
        return f"{self.path}/_commits/{batch_id}.json"

    def _home(self, batch_id: int) -> str:
        """Return a batch's base path: the compaction directory if compacted, else the table root."""
        return (
            f"{self.path}/{_COMPACTED}"
            if batch_id and batch_id % _COMPACTION_INTERVAL == 0
            else self.path
        )


class UpsertTable(BatchTable):
    """A table of upserts: a committed row replaces any earlier row with the same non-null key."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)

    def _combine(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return new_df.unionByName(
            existing_df.join(new_df.select(self.keys), self.keys, "left_anti")
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Sort each partition by key so that key range filters can skip Parquet pages."""
        return df.sortWithinPartitions(self.keys)

    def _read_batches(self, batch_ids: Sequence[int], schema: StructType) -> DataFrame:
        # The oldest batch is the large one, so it is only probed in the anti join, never sorted.
        base_df = super()._read_batches(batch_ids[:1], schema)
        if len(batch_ids) == 1:
            return base_df
        updates_df = self._scan(batch_ids[1:], schema)
        if len(batch_ids) > 2:
            updates_df = top_n_per_group(updates_df, [desc(_BATCH)], self.keys, 1).drop(
                RANK
            )
        return self._combine(base_df, updates_df.select(schema.names))
