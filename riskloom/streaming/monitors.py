"""Streaming tables for daily scores, verdicts, identity evidence and bursts.

None of the streams uses a watermark, because late data must always be accepted: a chargeback can
take months. State is limited to keys and fixed-size counters, aggregated before the shuffle, and
never holds lists of rows. Each micro-batch upserts only the rows that changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from riskloom import runtime
from riskloom.functions.columns import row_count
from riskloom.functions.numeric import ratio_or_zero, utc_date
from riskloom.operators import bursts, monitoring, verdicts
from riskloom.operators.joins import filter_by_batch_keys
from riskloom.operators.reshape import COLUMN_NO, unpivot_columns
from riskloom.schema import ACCOUNT, DEVICE_COLUMNS, ID, SESSION_MEASURES, TIME
from riskloom.sources.batch_table import UpsertTable
from riskloom.streaming import runner


class DailyScores:
    """Score volume, average risk and review load per run and UTC day."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = UpsertTable(
            spark, f"{folder}/daily_scores", ["run_id", "score_date"]
        )

    def start(
        self, scores: DataFrame, thresholds: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        valid_scores = monitoring.with_threshold(
            scores.dropna(subset=["scored_at"]), thresholds
        )
        score_date = utc_date(col("scored_at")).alias("score_date")
        daily_metrics = monitoring.compute_summary_metrics(
            valid_scores, ["run_id", score_date]
        )
        return runner.start_table_stream(self.table, daily_metrics, self.folder, every)

    def read(self) -> DataFrame:
        return self.table.read()


class LatestVerdicts:
    """The latest verdict per transaction, allowing for duplicate and overturned outcomes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = UpsertTable(spark, f"{folder}/verdicts", [ID])

    def start(self, outcomes: DataFrame, every: str | None = None) -> StreamingQuery:
        unique_outcomes = runner.deduplicate_stream(
            verdicts.decided(outcomes), ["outcome_id"]
        )
        latest_verdicts = verdicts.get_latest_verdicts(unique_outcomes)
        return runner.start_table_stream(
            self.table, latest_verdicts, self.folder, every
        )

    def read(self) -> DataFrame:
        return self.table.read()


class IdentityEvidence:
    """Session evidence per transaction, regardless of which feed arrives first.

    A stream-stream join would keep every row of both feeds in state. Instead, both feeds become
    counter increments keyed by transaction ID, and a row is emitted once its transaction arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = UpsertTable(spark, f"{folder}/identity_evidence", [ID])

    def start(
        self, transactions: DataFrame, sessions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        sessions = sessions.dropna(subset=[ID])
        device_values = unpivot_columns(
            sessions, DEVICE_COLUMNS, "string", keep=[ID]
        ).dropna()
        unique_values = runner.deduplicate_stream(
            device_values, device_values.columns
        ).drop("value")
        non_null_counts = sessions.select(
            ID, row_count(SESSION_MEASURES, "IS NOT NULL").alias("filled")
        )
        arrivals = transactions.select(ID, lit(True).alias("arrived"))

        total_cells = count("filled") * len(SESSION_MEASURES)
        evidence = (
            arrivals.unionByName(non_null_counts, allowMissingColumns=True)
            .unionByName(unique_values, allowMissingColumns=True)
            .groupBy(ID)
            .agg(
                count("arrived").alias("arrivals"),
                count("filled").alias("session_count"),
                *(
                    count_if(col(COLUMN_NO) == index).alias(f"{column}_unique_count")
                    for index, column in enumerate(DEVICE_COLUMNS)
                ),
                ratio_or_zero(F.sum("filled"), total_cells).alias(
                    "identity_table_completeness"
                ),
            )
            .filter(col("arrivals") > 0)
            .drop("arrivals")
        )
        return runner.start_table_stream(self.table, evidence, self.folder, every)

    def read(self) -> DataFrame:
        return self.table.read()


class AccountBursts:
    """Bursts of rapid payments per account. A late payment may extend a burst or merge two.

    Spark's session windows cannot update without a watermark, so payment groups are stored in a
    table instead. Each micro-batch reads only the groups for its accounts near its time range.
    A group merged into a larger one remains as a tombstone row with 0 transactions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.groups = UpsertTable(spark, f"{folder}/payment_groups", bursts.SPAN_KEY)
        self.table = UpsertTable(spark, f"{folder}/bursts", bursts.SPAN_KEY)

    def start(
        self, transactions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        payments = transactions.select(ACCOUNT, TIME)
        self.table.expected_schema = bursts.build_activity_spans(payments).schema
        return runner.start(payments, self._write_batch, self.folder, every)

    def read(self) -> DataFrame:
        return self.table.read().filter(col("transactions") > 0)

    def _write_batch(self, payments: DataFrame, batch_id: int) -> None:
        if self.groups.has_batch(batch_id):
            return
        new_spans = runtime.checkpoint(bursts.build_activity_spans(payments))
        nearby_spans = (
            self._groups_near(new_spans) if self.groups.exists() else new_spans.limit(0)
        )
        merged_spans = bursts.merge_spans(new_spans.unionByName(nearby_spans))
        changes = runtime.checkpoint(bursts.diff_spans(nearby_spans, merged_spans))

        # Commit the groups last, because a replay recomputes the changes from their previous state.
        if not self.table.has_batch(batch_id):
            is_or_was_burst = (
                greatest("transactions", "previously") >= bursts.MIN_BURST_SIZE
            )
            self.table.commit(changes.filter(is_or_was_burst).drop("previously"))
        self.groups.commit(changes.drop("previously"))

    def _groups_near(self, spans: DataFrame) -> DataFrame:
        min_start, max_end = spans.agg(F.min("start_dt"), F.max("end_dt")).first()
        candidate_groups = self.groups.read().filter(
            (col("end_dt") >= lit(min_start) - bursts.MAX_GAP_SECONDS)
            & (col("start_dt") <= lit(max_end) + bursts.MAX_GAP_SECONDS)
            & (col("transactions") > 0)
        )
        return filter_by_batch_keys(candidate_groups, spans, ACCOUNT)
