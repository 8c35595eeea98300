"""Jobs that ingest delivered files and scoring requests, and merge them into the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import runtime
from riskloom.operators.reshape import pack_column_blocks
from riskloom.plans.catalog import job
from riskloom.schema import (
    OUTCOMES,
    REQUESTS,
    SESSION_FILES,
    SESSIONS,
    TRANSACTION_FILES,
    UNLABELLED,
    Feed,
)
from riskloom.sources import requests
from riskloom.sources.delivered import (
    LINE_KEY,
    IngestedLines,
    audit_files,
    read_delivery,
)
from riskloom.sources.sinks import OutputFolder
from riskloom.sources.stores import IdentityStore, LabelStore, TransactionStore
from riskloom.sources.tables import read_documents, read_all_transactions, read_table


@job
def ingest_transaction_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered transaction files into a typed table, and quarantine malformed records.

    Every file has its own header. The result has one row per accepted line, with the numbered
    columns packed into arrays. Files already loaded into the same directory are skipped.
    """
    output = OutputFolder.for_job(spark, output_dir, "transaction-files")
    lines = load_transaction_lines(data_dir, output)
    return pack_column_blocks(lines.select(*LINE_KEY, *UNLABELLED.columns))


@job
def ingest_identity_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered session files into a typed table, and quarantine malformed records.

    Returns one row per accepted line. Files already loaded into the same directory are skipped.
    """
    output = OutputFolder.for_job(spark, output_dir, "identity-files")
    lines = IngestedLines(spark, output.path("session_lines"), SESSIONS)
    lines.load(read_delivery(spark, data_dir, SESSION_FILES))
    return lines.accepted().select(*LINE_KEY, *SESSIONS.columns)


@job
def transaction_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transaction file's header against the schema, and count its rejected lines.

    The report is intended for the upstream data provider.
    """
    return audit_files(read_delivery(spark, data_dir, TRANSACTION_FILES), UNLABELLED)


@job
def validate_score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each logged scoring request, and store the rejected ones with their payloads.

    A request is accepted or rejected as a whole. Redelivered requests are deduplicated.
    """
    output = OutputFolder.for_job(spark, output_dir, "request-validation")
    parsed = requests.parse_requests(read_documents(spark, data_dir, REQUESTS))
    statuses = runtime.checkpoint(parsed.drop("records"))
    output.write_table("rejected_requests", requests.rejected_requests(statuses))
    return statuses.drop("payload")


@job
def parse_request_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the records of accepted JSON requests and write them to a typed transaction table."""
    output = OutputFolder.for_job(spark, output_dir, "request-records")
    records = requests.request_records(load_requests(data_dir, output))
    return pack_column_blocks(output.write_table("request_records", records))


@job
def upsert_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert delivered transactions into the unlabelled transaction table.

    The latest line for an id replaces the entire row. The merge is idempotent, independent of
    delivery order and atomic: an interrupted merge leaves the table unchanged.
    """
    store = TransactionStore(
        spark, OutputFolder.for_job(spark, output_dir, "transactions").root
    )
    store.start_from(read_table(spark, data_dir, UNLABELLED))
    store.merge(read_delivery(spark, data_dir, TRANSACTION_FILES))
    return pack_column_blocks(store.read())


@job
def merge_identity_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge delivered session files into the stored identity rollup.

    Only the ids present in the files are re-aggregated. Redelivered files are deduplicated.
    """
    store = IdentityStore(
        spark, OutputFolder.for_job(spark, output_dir, "identity").root
    )
    store.start_from(read_table(spark, data_dir, SESSIONS))
    store.merge(read_delivery(spark, data_dir, SESSION_FILES))
    return store.read()


@job
def merge_label_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert analyst verdicts and chargebacks into the stored labels.

    Each transaction takes its latest conclusive verdict, regardless of arrival order.
    """
    store = LabelStore(spark, OutputFolder.for_job(spark, output_dir, "labels").root)
    store.start_from(read_all_transactions(spark, data_dir))
    store.merge(read_table(spark, data_dir, OUTCOMES))
    return store.read()


def load_transaction_lines(
    data_dir: str, output: OutputFolder, feed: Feed = UNLABELLED
) -> DataFrame:
    """Ingest the delivered transaction files under ``output`` and return the accepted lines."""
    lines = IngestedLines(output.spark, output.path("transaction_lines"), feed)
    lines.load(read_delivery(output.spark, data_dir, TRANSACTION_FILES))
    return lines.accepted()


def load_requests(
    data_dir: str, output: OutputFolder, feed: Feed = UNLABELLED
) -> DataFrame:
    """Parse and checkpoint the logged requests, and write the rejected ones under ``output``."""
    raw_requests = read_documents(output.spark, data_dir, REQUESTS)
    parsed = runtime.checkpoint(requests.parse_requests(raw_requests, feed))
    output.write_table("rejected_requests", requests.rejected_requests(parsed))
    return parsed
