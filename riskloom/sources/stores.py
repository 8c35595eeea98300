"""Upsert targets for deliveries: transactions, identity roll-up and labels.

Every merge is idempotent, independent of delivery order and batching, and safe to rerun after a
failure. It reads only the stored rows affected by the delivery.
"""

import json
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from riskloom import filesystem, runtime
from riskloom.operators import identity, verdicts
from riskloom.operators.id_ranges import RANGE_NO, IdRanges
from riskloom.operators.joins import filter_by_batch_keys
from riskloom.operators.ordering import top_n_per_group
from riskloom.operators.reshape import add_missing_columns
from riskloom.schema import ID, LABEL, SESSIONS, UNLABELLED
from riskloom.sources.batch_table import BatchTable, UpsertTable
from riskloom.sources.delivered import IngestedLines

# Version columns: the line that sorts highest on these is the transaction's current row.
_LINE_VERSION_TYPES = {"arrived_at": "timestamp", "file_id": "bigint", "line_no": "int"}
# The session schema plus the source file id, which is null for sessions from the initial load.
_SESSION_WITH_FILE_TYPES = {**SESSIONS.types, "file_id": "bigint"}


class TransactionStore:
    """The transactions awaiting scoring, with one current row per id."""

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = IngestedLines(spark, f"{folder}/transaction_lines", UNLABELLED)
        self._table = UpsertTable(spark, f"{folder}/current_transactions", [ID])

    def start_from(self, transactions: DataFrame) -> None:
        """Load the initial transactions, unless the table already exists."""
        if not self._table.exists():
            initial_rows = add_missing_columns(
                transactions, UNLABELLED.types | _LINE_VERSION_TYPES
            )
            self._commit(initial_rows.withColumn("merge_action", lit("kept")))

    def merge(self, files: DataFrame) -> None:
        """Upsert the latest accepted line for each id."""
        self.lines.load(files)
        lines = filter_by_batch_keys(self.lines.accepted(), files, "file_id")
        latest_lines = top_n_per_group(
            lines, [desc(column) for column in _LINE_VERSION_TYPES], [ID], 1
        )

        version = struct(*_LINE_VERSION_TYPES)
        stored_versions = filter_by_batch_keys(self._table.read(), lines, ID).select(
            ID,
            version.alias("stored_version"),
            col("merge_action").alias("stored_action"),
        )
        action = when(col("stored_action") != "inserted", "replaced").otherwise(
            "inserted"
        )
        self._commit(
            latest_lines.join(stored_versions, ID, "left")
            .filter(isnull("stored_version") | (version > col("stored_version")))
            .withColumn("merge_action", action)
        )

    def read(self) -> DataFrame:
        """Return the current rows with their ``merge_action``, source file and line number."""
        return self._table.read().drop("arrived_at")

    def _commit(self, df: DataFrame) -> None:
        self._table.commit(
            df.select(*UNLABELLED.columns, "merge_action", *_LINE_VERSION_TYPES)
        )


class IdentityStore:
    """The identity roll-up, updated incrementally as session files arrive.

    Distinct counts cannot be updated from the roll-up alone, so the store also keeps the
    sessions, partitioned by id range, and re-aggregates the ids affected by each delivery.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._ranges_note = f"{folder}/session_id_ranges.json"
        self._counted_files = UpsertTable(
            spark, f"{folder}/counted_files", ["file_name"]
        )
        self._rollup = UpsertTable(spark, f"{folder}/current_rollup", [ID])

    @cached_property
    def lines(self) -> IngestedLines:
        return IngestedLines(
            self._spark, f"{self._folder}/session_lines", SESSIONS, self._ranges
        )

    @cached_property
    def _starting_sessions(self) -> BatchTable:
        return BatchTable(
            self._spark, f"{self._folder}/starting_sessions", ranges=self._ranges
        )

    @cached_property
    def _ranges(self) -> IdRanges:
        return IdRanges(
            **json.loads(filesystem.read_text(self._spark, self._ranges_note))
        )

    def start_from(self, sessions: DataFrame) -> None:
        """Load the initial sessions and their roll-up, unless they already exist."""
        if not filesystem.exists(self._spark, self._ranges_note):
            ranges_json = json.dumps(asdict(IdRanges.fit(sessions)))
            filesystem.publish_text(self._spark, self._ranges_note, ranges_json)
        if not self._starting_sessions.exists():
            initial_sessions = add_missing_columns(
                sessions.dropna(subset=[ID]), _SESSION_WITH_FILE_TYPES
            )
            self._starting_sessions.commit(
                initial_sessions.select(*_SESSION_WITH_FILE_TYPES)
            )
        if not self._rollup.exists():
            self._rollup.commit(self._roll_up(self._starting_sessions.read()))

    def merge(self, files: DataFrame) -> None:
        """Merge the sessions from newly delivered files into the roll-up.

        Files are deduplicated by name, keeping the lowest ``file_id``. If that file arrives after
        its redelivered copy, the copy's sessions are retracted.
        """
        incoming_files = files.groupBy("file_name").agg(
            F.min("file_id").alias("file_id")
        )
        counted_files = (
            self._counted_files.read()
            if self._counted_files.exists()
            else incoming_files.limit(0)
        )
        changes = runtime.checkpoint(
            incoming_files.join(
                counted_files.withColumnRenamed("file_id", "displaced_id"),
                "file_name",
                "left",
            ).filter(isnull("displaced_id") | (col("file_id") < col("displaced_id")))
        )
        file_upserts = changes.drop("displaced_id")
        self.lines.load(files)
        active_files = counted_files.join(
            file_upserts, "file_name", "left_anti"
        ).unionByName(file_upserts)
        self._refresh(self._ids_touched_by(changes), active_files)
        # Commit last, so a rerun after a failure sees the same changes and repeats the steps above.
        self._counted_files.commit(file_upserts)

    def read(self) -> DataFrame:
        """Return the roll-up; ``new_sessions`` counts the sessions from delivered files."""
        return self._rollup.read().filter(col("session_count") > 0)

    def _ids_touched_by(self, changes: DataFrame) -> DataFrame:
        affected_files = changes.selectExpr(
            "explode(array(file_id, displaced_id)) AS file_id"
        )
        affected_lines = filter_by_batch_keys(
            self.lines.accepted(), affected_files, "file_id"
        )
        return runtime.checkpoint(affected_lines.select(ID).distinct())

    def _refresh(self, ids: DataFrame, active_files: DataFrame) -> None:
        """Recompute the roll-up for ``ids``. An id with no sessions left gets a row of nulls."""
        delivered_sessions = self.lines.accepted().select(
            *_SESSION_WITH_FILE_TYPES, RANGE_NO
        )
        stored_sessions = self._ranges.narrow(
            self._starting_sessions.read().union(delivered_sessions), ids
        )
        initial_sessions = stored_sessions.filter(isnull("file_id"))
        sessions = initial_sessions.unionByName(
            stored_sessions.join(active_files, "file_id", "left_semi")
        )
        self._rollup.commit(ids.join(self._roll_up(sessions), ID, "left"))

    @staticmethod
    def _roll_up(sessions: DataFrame) -> DataFrame:
        return identity.aggregate_sessions(sessions, {"new_sessions": "count(file_id)"})


class LabelStore:
    """Training labels, corrected and extended by review outcomes."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = UpsertTable(spark, f"{folder}/labels", verdicts.LABEL_KEY)

    def start_from(self, transactions: DataFrame) -> None:
        """Load the initial labels, unless the table already exists."""
        if not self._table.exists():
            self._table.commit(verdicts.build_initial_labels(transactions))

    def merge(self, outcomes: DataFrame) -> None:
        """Upsert each verdict that is newer than the one stored for its transaction."""
        latest_verdicts = runtime.checkpoint(verdicts.get_latest_verdicts(outcomes))
        affected_labels = filter_by_batch_keys(self._table.read(), latest_verdicts, ID)
        self._table.commit(verdicts.get_label_updates(affected_labels, latest_verdicts))

    def read(self) -> DataFrame:
        """Return labelled transactions with their source ``outcome_id`` and ``label_change``."""
        labels = self._table.read().dropna(subset=[LABEL])
        label_change = verdicts.label_change().alias("label_change")
        return labels.select(*verdicts.LABEL_KEY, LABEL, "outcome_id", label_change)
