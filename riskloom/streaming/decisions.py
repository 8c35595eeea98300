"""Score streaming transactions and requests into append-only decision tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom import runtime
from riskloom.model.scoring import FraudModel
from riskloom.schema import ID
from riskloom.sources import requests
from riskloom.sources.batch_table import BatchTable
from riskloom.streaming import runner

_DECISION_SCHEMA = f"{ID} bigint, fraud_probability double, threshold double, recommended_action string"


class TransactionDecisions:
    """Streaming job that writes a review or approve decision for each incoming transaction."""

    def __init__(self, spark: SparkSession, folder: str, model: FraudModel):
        self.folder = folder
        self.model = model
        self.decisions = BatchTable(spark, f"{folder}/decisions")
        self.decisions.expected_schema = _DECISION_SCHEMA

    def start(
        self, transactions: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        return runner.start(transactions, self._write_batch, self.folder, every)

    def read(self) -> DataFrame:
        return self.decisions.read()

    def _write_batch(self, transactions: DataFrame, batch_id: int) -> None:
        # A plain stream-static join would shuffle the whole identity roll-up for each batch.
        if not self.decisions.has_batch(batch_id):
            self.decisions.commit(
                self.model.for_batch(transactions).decide(transactions)
            )


class RequestDecisions:
    """Streaming job that writes a decision per request record and quarantines invalid requests.

    A request may be redelivered at any time, so the deduplication state retains every id seen:
    8 bytes each, with no payloads.
    """

    def __init__(self, spark: SparkSession, folder: str, model: FraudModel):
        self.folder = folder
        self.model = model
        self.decisions = BatchTable(spark, f"{folder}/decisions")
        self.decisions.expected_schema = (
            f"request_id bigint, record_no int, {_DECISION_SCHEMA}"
        )
        self.rejects = BatchTable(spark, f"{folder}/rejected_requests")

    def start(
        self, request_stream: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        new_requests = runner.deduplicate_stream(
            request_stream.select("request_id", "payload"), ["request_id"]
        )
        return runner.start(new_requests, self._write_batch, self.folder, every)

    def read(self) -> DataFrame:
        return self.decisions.read()

    def _write_batch(self, new_requests: DataFrame, batch_id: int) -> None:
        parsed_requests = runtime.checkpoint(
            requests.parse_requests(new_requests, self.model.feed, may_repeat=False)
        )
        if not self.rejects.has_batch(batch_id):
            self.rejects.commit(requests.rejected_requests(parsed_requests))
        if not self.decisions.has_batch(batch_id):
            records = requests.request_records(parsed_requests, self.model.feed)
            key_columns = [*requests.RECORD_KEY, ID]
            self.decisions.commit(
                self.model.for_batch(records).decide(records, key_columns)
            )
