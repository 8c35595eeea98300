"""Streaming jobs over a data directory: each processes the available input and returns its table.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new
files. Set ``every`` to a trigger interval, such as "1 minute", to keep the job running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.catalog import job
from riskloom.plans.scoring import saved_model
from riskloom.schema import OUTCOMES, REQUESTS, RUNS, SCORES, SESSIONS, UNLABELLED, Feed
from riskloom.sources.run_summaries import extract_run_thresholds
from riskloom.sources.sinks import OutputFolder
from riskloom.sources.tables import read_stream, read_table, resolve_table_path
from riskloom.streaming.decisions import RequestDecisions, TransactionDecisions
from riskloom.streaming.monitors import (
    AccountBursts,
    LatestVerdicts,
    DailyScores,
    IdentityEvidence,
)


@job
def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append a review or approve decision for each incoming transaction.

    Scores match those of the batch job when both use the same model bundle.
    """
    model = saved_model(spark, data_dir, bundle_dir)
    table = TransactionDecisions(
        spark, _folder(spark, output_dir, "transaction_decisions"), model
    )
    table.start(
        _read_feed_stream(spark, data_dir, model.feed), every
    ).awaitTermination()
    return table.read()


@job
def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bundle_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append a decision for each record in each incoming JSON request.

    Duplicate requests are ignored. Invalid ones go to a dead-letter table without failing the job.
    """
    model = saved_model(spark, data_dir, bundle_dir)
    table = RequestDecisions(
        spark, _folder(spark, output_dir, "request_decisions"), model
    )
    table.start(_read_feed_stream(spark, data_dir, REQUESTS), every).awaitTermination()
    return table.read()


@job
def stream_identity_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update per-transaction session counts as transactions and sessions arrive, in any order."""
    table = IdentityEvidence(spark, _folder(spark, output_dir, "identity_enrichment"))
    transactions, sessions = (
        _read_feed_stream(spark, data_dir, feed) for feed in (UNLABELLED, SESSIONS)
    )
    table.start(transactions, sessions, every).awaitTermination()
    return table.read()


@job
def stream_daily_score_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each run's volume, mean score and review load per UTC day as scores arrive.

    Late-arriving scores are counted under their event date.
    """
    table = DailyScores(spark, _folder(spark, output_dir, "score_monitor"))
    thresholds = extract_run_thresholds(read_table(spark, data_dir, RUNS))
    table.start(
        _read_feed_stream(spark, data_dir, SCORES), thresholds, every
    ).awaitTermination()
    return table.read()


@job
def stream_latest_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the latest verdict for each transaction as review outcomes arrive.

    ``disputed`` flags transactions with conflicting verdicts, whose labels are less reliable.
    """
    table = LatestVerdicts(spark, _folder(spark, output_dir, "latest_outcomes"))
    table.start(_read_feed_stream(spark, data_dir, OUTCOMES), every).awaitTermination()
    return table.read()


@job
def stream_account_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect bursts of three or more payments from one account, with gaps of at most ten minutes.

    A late-arriving payment may extend a burst or merge two bursts.
    """
    table = AccountBursts(spark, _folder(spark, output_dir, "account_bursts"))
    table.start(
        _read_feed_stream(spark, data_dir, UNLABELLED), every
    ).awaitTermination()
    return table.read()


def _read_feed_stream(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_stream(spark, resolve_table_path(spark, data_dir, feed), feed)


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a per-job subdirectory, so jobs sharing ``output_dir`` never share a checkpoint."""
    return OutputFolder.for_job(spark, output_dir, "stream").path(name)
