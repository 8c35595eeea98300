"""Single-pass approximations with known error, for checks that run too often to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from riskloom import runtime
from riskloom.functions.numeric import WEEK, floor_div, round_to_significant_bits
from riskloom.operators.evaluation import class_counts, compute_ranking_metrics
from riskloom.operators.identity import get_transaction_devices
from riskloom.operators.joins import materialize_lookup, join_lookup
from riskloom.operators.lookups import (
    AMOUNT_GROUP_COLUMNS,
    GLOBAL_SCOPE,
    SCOPE_KEY,
    explode_amounts_by_scope,
)
from riskloom.operators.ordering import running_window
from riskloom.operators.reshape import COLUMN_NO, column_name, unpivot_columns
from riskloom.schema import ACCOUNT, DEVICE, ID, TIME

QUANTILE_PERCENTS = (1, *range(10, 100, 10), 99)
PRECISION_TOLERANCE = 0.01
AUC_TOLERANCE = 0.002

# Quantile sketches have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2500
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
_SCORE_CELL_BITS = 12


def amount_medians(transactions: DataFrame) -> DataFrame:
    """Estimate median amounts overall, per country and per channel, within 0.1% rank error."""
    amounts = explode_amounts_by_scope(
        transactions, [GLOBAL_SCOPE, *AMOUNT_GROUP_COLUMNS]
    )
    return amounts.groupBy(*SCOPE_KEY).agg(
        count("value").alias("n"),
        percentile_approx("value", 0.5, _QUANTILE_ACCURACY).alias("amount_median"),
    )


def approx_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = QUANTILE_PERCENTS,
) -> DataFrame:
    """Estimate each column's percentiles as observed values within 0.1% rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        unpivot_columns(df, columns, "double")
        .groupBy(COLUMN_NO)
        .agg(
            count("value").alias("n"),
            percentile_approx("value", fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    return quantiles.select(
        "*", posexplode(lit(list(percentiles))).alias("place", "pct")
    ).select(
        column_name(columns).alias("feature"),
        "pct",
        "n",
        get("estimates", col("place")).alias("estimate"),
    )


def bounded_ranking_quality(scored: DataFrame) -> DataFrame:
    """Estimate each run's average precision and ROC-AUC within tolerance from a score histogram.

    The histogram loses the ordering within each bin. The best-case and worst-case orderings bound
    each metric, and the estimate is their midpoint. Runs whose bounds are too wide, because their
    scores are concentrated in a few bins, fall back to exact computation.
    """
    group_keys = ["run_id"]
    score_bin = round_to_significant_bits(col("score"), _SCORE_CELL_BITS).alias("cell")
    is_mixed = (F.min("score") < F.max("score")).alias("is_mixed")
    descending_window = running_window(group_keys, desc("cell"))
    frauds, legit, tp, fp = map(col, ("frauds", "legit", "tp", "fp"))
    curve = (
        scored.groupBy(*group_keys, score_bin)
        .agg(*class_counts(), is_mixed)
        .withColumn("tp", F.sum(frauds).over(descending_window))
        .withColumn("fp", F.sum(legit).over(descending_window))
    )

    def bound_if_mixed(bound: Column) -> Column:
        return when(col("is_mixed"), bound).otherwise(tp / (tp + fp))

    upper_bound = bound_if_mixed(try_divide(tp, tp + fp - legit))
    lower_bound = bound_if_mixed((tp - frauds + 1) / (tp - frauds + 1 + fp))
    total_pairs = F.sum(frauds).cast("double") * F.sum(legit)
    ambiguous_pairs = F.sum(when(col("is_mixed"), frauds.cast("double") * legit))
    precision = try_divide(
        F.sum(frauds * (upper_bound + lower_bound)), 2 * F.sum(frauds)
    )
    precision_error = try_divide(
        F.sum(frauds * (upper_bound - lower_bound)), 2 * F.sum(frauds)
    )
    auc_error = try_divide(ambiguous_pairs, 2 * total_pairs)
    exceeds_tolerance = (precision_error >= PRECISION_TOLERANCE) | (
        auc_error >= AUC_TOLERANCE
    )
    estimates = runtime.checkpoint(
        curve.groupBy(*group_keys).agg(
            F.sum(frauds + legit).alias("n"),
            F.sum(frauds).alias("frauds"),
            precision.alias("average_precision"),
            try_divide(F.sum(legit * (tp - frauds / 2)), total_pairs).alias("roc_auc"),
            coalesce(exceeds_tolerance, lit(False)).alias("too_loose"),
        )
    )

    valid_estimates = estimates.filter(~col("too_loose")).drop("too_loose")
    fallback_runs = estimates.filter("too_loose").select(group_keys)
    if fallback_runs.isEmpty():
        return valid_estimates
    return valid_estimates.union(
        compute_ranking_metrics(
            join_lookup(
                scored, materialize_lookup(fallback_runs), group_keys, "left_semi"
            ),
            group_keys,
        )
    )


def count_weekly_entities(transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count transactions exactly and estimate distinct accounts, domains and devices per week."""

    def approx_distinct(column: str) -> Column:
        # HLL sketches ignore empty strings, which are valid values here, so hash them first.
        hashed = when(isnotnull(column), xxhash64(column))
        return hll_sketch_estimate(hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS))

    with_week = transactions.dropna(subset=[TIME]).withColumn(
        "week_no", floor_div(col(TIME), WEEK)
    )
    devices = get_transaction_devices(with_week.select(ID, "week_no"), sessions).drop(
        ID
    )
    return (
        with_week.select("week_no", ID, ACCOUNT, "r_emaildomain")
        .unionByName(devices, allowMissingColumns=True)
        .groupBy("week_no")
        .agg(
            count(ID).alias("transactions"),
            approx_distinct(ACCOUNT).alias("accounts"),
            approx_distinct("r_emaildomain").alias("recipient_domains"),
            approx_distinct(DEVICE).alias("devices"),
        )
    )
