"""Jobs that compute history and graph features for accounts and devices."""

from pyspark.sql import DataFrame, SparkSession

from riskloom import runtime
from riskloom.operators import graph, history, identity, takeover
from riskloom.plans.catalog import job
from riskloom.schema import (
    ACCOUNT,
    DATASET,
    DEVICE,
    ID,
    LABEL,
    LABELLED,
    SESSIONS,
    TIME,
)
from riskloom.sources.tables import read_all_transactions, read_table


@job
def rolling_account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count an account's payments in the hour, day and week before each transaction.

    Compromised accounts are drained quickly, so recent velocity is a fraud signal. Only strictly
    earlier seconds count, across both transaction tables. A row without account or time gets nulls.
    """
    payments = read_all_transactions(spark, data_dir).select(DATASET, ID, ACCOUNT, TIME)
    return _select_added_columns(
        history.with_account_velocity(payments), payments, DATASET, ID
    )


@job
def account_takeover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a device, address or recipient domain that is new to the account, and an unusual amount.

    An attacker rarely behaves like the account owner. The amount is compared with the account's
    historical mean in the same currency. Signals are null at an account's earliest timestamp.
    """
    sessions = read_table(spark, data_dir, SESSIONS)
    return takeover.compute_takeover_signals(
        read_all_transactions(spark, data_dir), sessions
    )


@job
def device_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time device history features for each transaction.

    A new device, or one used by many accounts, suggests a takeover. Returns one row per
    timestamped transaction and distinct device, and only strictly earlier uses count.
    """
    device_usage = runtime.checkpoint(
        _load_transaction_devices(spark, data_dir, ACCOUNT, TIME).dropna(subset=[TIME])
    )
    return _select_added_columns(
        history.with_device_history(device_usage), device_usage, DATASET, ID, DEVICE
    )


@job
def entity_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical fraud rates for each transaction's account, recipient domain and channel.

    Only labelled rows from earlier days count, so the rates are safe to train on. They are not
    smoothed, so interpret each alongside its count.
    """
    entity_cols = history.REPUTATION_ENTITIES.values()
    transactions = read_all_transactions(spark, data_dir).select(
        DATASET, ID, TIME, LABEL, *entity_cols
    )
    return _select_added_columns(
        history.with_reputation(transactions), transactions, DATASET, ID
    )


@job
def device_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical fraud rate of each transaction's device.

    Returns one row per transaction and distinct device. Only labelled uses from earlier days count,
    so the rate is safe to train on.
    """
    device_usage = runtime.checkpoint(
        _load_transaction_devices(spark, data_dir, TIME, LABEL)
    )
    reputations = history.with_reputation(device_usage, {"device": DEVICE})
    return _select_added_columns(reputations, device_usage, DATASET, ID, DEVICE)


@job
def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared devices, to investigate as one case.

    Returns one row per linked account, with its ring's id, size and fraud count. A device string
    used by more than 20 accounts is treated as a generic phone model and creates no edges.
    """
    return graph.find_rings(*_load_account_graph(spark, data_dir))


@job
def hops_to_known_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-device hops from each account to the nearest account with known fraud.

    Risk propagates along these edges. Fraud accounts have 0 hops, and accounts with no path to one
    are omitted.
    """
    distances = graph.compute_shortest_hops(*_load_account_graph(spark, data_dir))
    return distances.withColumnRenamed("source", f"nearest_fraud_{ACCOUNT}")


def _load_transaction_devices(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    transactions = read_all_transactions(spark, data_dir).select(DATASET, ID, *columns)
    return identity.get_transaction_devices(
        transactions, read_table(spark, data_dir, SESSIONS)
    )


def _load_account_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    devices = graph.find_shared_devices(
        _load_transaction_devices(spark, data_dir, ACCOUNT)
    )
    return devices, graph.count_frauds_per_account(
        read_table(spark, data_dir, LABELLED)
    )


def _select_added_columns(
    enriched: DataFrame, original: DataFrame, *key_cols: str
) -> DataFrame:
    return enriched.select(*key_cols, *enriched.drop(*original.columns).columns)
