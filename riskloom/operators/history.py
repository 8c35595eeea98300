"""Point-in-time features: what was known about an account, device or domain at each transaction.

One wallet or one phone model can hold a large share of all rows. So no window runs over a busy
entity's rows. Activity is first counted per second or day, which the calendar bounds, and the
history computed on those counts is joined back by entity and time, which spreads a busy entity
over all tasks. That join is salted where a single second is crowded.

Counting per second hardly shrinks the rows of an ordinary account. Those are shuffled once, and
get their history from a window.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    lit,
    max_by,
    try_divide,
)

from riskloom import runtime
from riskloom.functions.numeric import DAY, HOUR, WEEK, floor_div
from riskloom.operators.joins import (
    Lookup,
    materialize_lookup,
    join_lookup,
    is_in_oversized_group,
    join_skewed,
)
from riskloom.operators.ordering import with_running_totals
from riskloom.schema import ACCOUNT, DEVICE, LABEL, TIME

VELOCITY_WINDOWS = {"txns_1h": HOUR, "txns_24h": DAY, "txns_7d": WEEK}
REPUTATION_ENTITIES = {
    "account": ACCOUNT,
    "domain": "r_emaildomain",
    "channel": "channel",
}


def with_account_velocity(
    transactions: DataFrame, windows: Mapping[str, int] = VELOCITY_WINDOWS
) -> DataFrame:
    """Add the account's count in each trailing window of seconds, and ``seconds_since_last``.

    Transactions in the same second do not see each other. A row without account or time gets nulls.
    """
    is_placed = isnotnull(ACCOUNT) & isnotnull(TIME)
    placed = transactions.filter(is_placed)
    unplaced = transactions.filter(~is_placed)
    is_busy = is_in_oversized_group(placed, ACCOUNT)
    timeline = Window.partitionBy(ACCOUNT).orderBy(TIME)
    return (
        _with_skewed_account_velocity(placed.filter(is_busy), windows)
        .unionByName(
            placed.filter(~is_busy).withColumns(
                _velocity_columns(lit(1), timeline, windows)
            )
        )
        .unionByName(unplaced, allowMissingColumns=True)
    )


def _with_skewed_account_velocity(
    placed: DataFrame, windows: Mapping[str, int]
) -> DataFrame:
    """The route for accounts of any size, which cuts time into periods of the longest window.

    Each period is processed apart, with the period before it as context.
    """
    period = col("period")
    seconds = runtime.checkpoint(
        placed.groupBy(ACCOUNT, TIME)
        .agg(F.count("*").alias("n"))
        .withColumn("period", floor_div(col(TIME), max(windows.values())))
    )
    own_and_next = seconds.withColumn("seen_from", explode(array(period, period + 1)))
    # After a longer silence the context is just the last second before it.
    next_active = lead(period).over(Window.partitionBy(ACCOUNT).orderBy(period))
    before_silence = (
        seconds.groupBy(ACCOUNT, period)
        .agg(F.max(TIME).alias(TIME), max_by("n", TIME).alias("n"))
        .withColumn("seen_from", next_active)
        .filter(col("seen_from") > period + 1)
    )

    timeline = Window.partitionBy(ACCOUNT, "seen_from").orderBy(TIME)
    figures = _velocity_columns(col("n"), timeline, windows)
    history = (
        own_and_next.unionByName(before_silence)
        .withColumns(figures)
        .filter(col("seen_from") == period)
        .select(ACCOUNT, TIME, *figures)
    )
    return join_skewed(placed, history, [ACCOUNT, TIME], key_counts=seconds)


def _velocity_columns(
    n: Column, timeline: WindowSpec, windows: Mapping[str, int]
) -> dict[str, Column]:
    """The velocity figures along a timeline whose rows stand for ``n`` transactions each."""

    def older_than(age: int) -> WindowSpec:
        # Frames that only grow are summed in one pass; a sliding frame is re-summed per row.
        return timeline.rangeBetween(Window.unboundedPreceding, -age - 1)

    def count(frame: WindowSpec) -> Column:
        return coalesce(F.sum(n).over(frame), lit(0))

    earlier = older_than(0)
    figures = {
        name: count(earlier) - count(older_than(length))
        for name, length in windows.items()
    }
    return figures | {"seconds_since_last": col(TIME) - F.max(TIME).over(earlier)}


def with_device_history(uses: DataFrame) -> DataFrame:
    """Add the device's ``prior_transactions``, ``prior_accounts`` and ``device_age_seconds``.

    ``uses`` has one row per timed transaction and device, and is read several times. A running
    distinct count of accounts is a running sum of their first appearances.
    """
    arrivals = uses.groupBy(DEVICE, ACCOUNT).agg(F.min(TIME).alias(TIME))
    debuts = arrivals.groupBy(DEVICE).agg(F.min(TIME).alias(TIME))
    measures = ["uses", "accounts", "debut"]
    events = (
        uses.select(DEVICE, TIME, lit(1).alias("uses"))
        .unionByName(
            arrivals.select(
                DEVICE, TIME, isnotnull(ACCOUNT).cast("int").alias("accounts")
            ),
            allowMissingColumns=True,
        )
        .unionByName(debuts.withColumn("debut", col(TIME)), allowMissingColumns=True)
        .fillna(0, measures)
    )
    seconds = events.groupBy(DEVICE, TIME).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    week = floor_div(col(TIME), WEEK)
    history = with_running_totals(
        seconds, TIME, [DEVICE], measures, slice_by=week
    ).select(
        DEVICE,
        TIME,
        (col("uses_through") - col("uses")).alias("prior_transactions"),
        (col("accounts_through") - col("accounts")).alias("prior_accounts"),
        (col(TIME) - col("debut_total")).alias("device_age_seconds"),
    )
    return join_skewed(uses, history, [DEVICE, TIME])


def with_reputation(
    transactions: DataFrame, entities: Mapping[str, str] = REPUTATION_ENTITIES
) -> DataFrame:
    """Add ``<entity>_prior_count`` and ``<entity>_prior_fraud_rate`` for each entity's column.

    History is the labelled rows of strictly earlier days, so no row sees its own label.
    """
    dated = transactions.withColumn("day", floor_div(col(TIME), DAY))
    histories = runtime.run_concurrently(
        transactions.sparkSession,
        *(
            partial(_build_daily_reputation, dated, name, column)
            for name, column in entities.items()
        ),
    )
    enriched = dated
    for column, history in zip(entities.values(), histories):
        enriched = join_lookup(enriched, history, [column, "day"], key_source=dated)
    return enriched.drop("day")


def _build_daily_reputation(dated: DataFrame, name: str, column: str) -> Lookup:
    daily = (
        dated.dropna(subset=[column, "day"])
        .groupBy(column, "day")
        .agg(F.count(LABEL).alias("labelled"), F.sum(LABEL).alias("frauds"))
    )
    earlier = (
        Window.partitionBy(column)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    labelled = F.sum("labelled").over(earlier)
    frauds = F.sum("frauds").over(earlier)
    return materialize_lookup(
        daily.select(
            column,
            "day",
            coalesce(labelled, lit(0)).alias(f"{name}_prior_count"),
            try_divide(frauds, labelled).alias(f"{name}_prior_fraud_rate"),
        )
    )
