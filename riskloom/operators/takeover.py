"""Account takeover signals that compare a transaction with its account's history.

A value is new to an account only at the second it is first seen. The history is therefore
pre-aggregated to first-seen timestamps and per-second sums. Both are joined back to the
transactions on account and second, which spreads a high-volume account across tasks to avoid skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

from riskloom import runtime
from riskloom.functions.numeric import WEEK, floor_div
from riskloom.operators.identity import get_transaction_devices
from riskloom.operators.joins import join_skewed
from riskloom.operators.ordering import with_running_totals
from riskloom.schema import ACCOUNT, AMOUNT, DATASET, DEVICE, ID, TIME

NOVELTY_SIGNALS = ("new_device", "new_address", "new_recipient_domain")
AMOUNT_SIGNAL = "amount_vs_account_mean"

_ROW_KEY = [DATASET, ID]
# A constant trait on every transaction, so it is new only when the account has no history.
_NEW_ACCOUNT_SIGNAL = "new_account"


def compute_takeover_signals(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each transaction's binary ``NOVELTY_SIGNALS`` and amount-to-historical-mean ratio.

    History is the account's transactions from strictly earlier seconds. A signal is null if there
    is no history, or if the transaction is missing the relevant value.
    """
    valid_df = transactions.dropna(subset=[ACCOUNT, TIME]).withColumns(
        {column: _finite_or_null(column) for column in (AMOUNT, "addr1")}
    )
    signal_rows = (
        transactions.select(_ROW_KEY)
        .unionByName(
            _flag_first_seen_values(valid_df, sessions), allowMissingColumns=True
        )
        .unionByName(_compute_amount_ratios(valid_df), allowMissingColumns=True)
    )

    def is_new(trait: str) -> Column:
        return F.max(when(col("trait") == trait, col("is_new")))

    return signal_rows.groupBy(_ROW_KEY).agg(
        *(
            when(is_new(_NEW_ACCOUNT_SIGNAL) == 0, is_new(name)).alias(name)
            for name in NOVELTY_SIGNALS
        ),
        F.max(AMOUNT_SIGNAL).alias(AMOUNT_SIGNAL),
    )


def _finite_or_null(column: str) -> Column:
    return when(F.abs(column) < float("inf"), col(column))


def _flag_first_seen_values(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per transaction and ``trait`` value, with an ``is_new`` flag."""
    id_cols = [*_ROW_KEY, ACCOUNT, TIME]
    device_signal, address_signal, domain_signal = NOVELTY_SIGNALS
    # Adding 0 normalises -0.0 to 0.0, which would otherwise cast to a different string.
    transaction_traits = transactions.select(
        *id_cols,
        lit("").alias(_NEW_ACCOUNT_SIGNAL),
        (col("addr1") + 0.0).cast("string").alias(address_signal),
        col("r_emaildomain").alias(domain_signal),
    )
    devices = get_transaction_devices(transactions.select(id_cols), sessions).select(
        *id_cols, lit(device_signal), DEVICE
    )
    trait_values = (
        transaction_traits.unpivot(id_cols, None, "trait", "value")
        .dropna(subset=["value"])
        .union(devices)
    )
    trait_values = runtime.stage(trait_values, "account-traits")

    first_seen = trait_values.groupBy(ACCOUNT, "trait", "value").agg(
        F.min(TIME).alias(TIME)
    )
    join_keys = first_seen.columns
    flagged = join_skewed(
        trait_values, first_seen.withColumn("is_new", lit(1)), join_keys, "left"
    )
    return flagged.select(
        *_ROW_KEY, "trait", coalesce("is_new", lit(0)).alias("is_new")
    )


def _compute_amount_ratios(transactions: DataFrame) -> DataFrame:
    """Divide each amount by the mean of the account's earlier positive amounts in that currency."""
    group_cols = [ACCOUNT, "currency"]
    payments = transactions.select(*_ROW_KEY, *group_cols, TIME, AMOUNT).dropna()
    is_positive = col(AMOUNT) > 0
    per_second_totals = payments.groupBy(*group_cols, TIME).agg(
        F.sum(when(is_positive, col(AMOUNT)).otherwise(0)).alias("spent"),
        count_if(is_positive).alias("payments"),
    )
    week = floor_div(col(TIME), WEEK)
    prior_means = with_running_totals(
        per_second_totals, TIME, group_cols, ["spent", "payments"], week
    ).select(
        *group_cols, TIME, try_divide("spent_before", "payments_before").alias("mean")
    )
    ratio = try_divide(AMOUNT, "mean").alias(AMOUNT_SIGNAL)
    return join_skewed(payments, prior_means, [*group_cols, TIME]).select(
        *_ROW_KEY, ratio
    )
