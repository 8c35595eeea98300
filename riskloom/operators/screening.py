"""Bulk screening of numeric features for predictive power, target leakage and redundancy."""

from collections.abc import Sequence
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from riskloom.operators.evaluation import average_precision, class_counts
from riskloom.operators.ordering import numeric_range_bucket, with_running_totals
from riskloom.operators.quantiles import compute_column_medians
from riskloom.operators.reshape import COLUMN_NO, column_name, unpivot_columns
from riskloom.schema import LABEL

PROFILE_COLUMNS = ("missing_pct", "legit_median", "fraud_median")

# Precisions equal to this many decimals are ties; any difference comes from summation order.
_TIE_DECIMALS = 12
_CLASS_COUNT_COLUMNS = ("frauds", "legit")

_MOMENTS_SCHEMA = (
    "pair bigint, n bigint, co_moment double, "
    "mean_a double, moment_a double, min_a double, max_a double, "
    "mean_b double, moment_b double, min_b double, max_b double"
)


def profile_columns_by_class(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's missing percentage and its medians for legitimate and fraud rows."""
    class_medians = compute_column_medians(labelled, columns, by=[LABEL])
    return class_medians.groupBy(column_name(columns).alias("feature")).agg(
        (100 * F.sum("missing") / F.sum(col("n") + col("missing"))).alias(
            "missing_pct"
        ),
        F.max(when(col(LABEL) == 0, col("median"))).alias("legit_median"),
        F.max(when(col(LABEL) == 1, col("median"))).alias("fraud_median"),
    )


def rank_by_average_precision(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank columns by univariate average precision, using the better sort direction for each.

    Nulls are imputed with the column's median. One ascending running total covers both
    directions, since the count above a value is the total minus the count below. The same totals
    yield the ``profile_columns_by_class`` columns, which come first in the output.
    """
    unpivoted = unpivot_columns(labelled, columns, "double", keep=[LABEL])
    cum_counts = _median_imputed_class_counts(
        unpivoted.groupBy(COLUMN_NO, "value").agg(*class_counts())
    )
    asc_counts = [col(f"{name}_through") for name in _CLASS_COUNT_COLUMNS]
    desc_counts = [
        expr(f"{name}_total - {name}_through + {name}") for name in _CLASS_COUNT_COLUMNS
    ]
    has_values = count("value") > 0
    missing_pct = "100 * max(gap_frauds_total + gap_legit_total) / max(frauds_total + legit_total)"
    precisions = cum_counts.groupBy(column_name(columns).alias("feature")).agg(
        expr(missing_pct).alias("missing_pct"),
        F.sum("legit_median_part").alias("legit_median"),
        F.sum("frauds_median_part").alias("fraud_median"),
        when(has_values, average_precision(*desc_counts)).alias("high"),
        when(has_values, average_precision(*asc_counts)).alias("low"),
    )

    high_ap = F.round("high", _TIE_DECIMALS)
    low_ap = F.round("low", _TIE_DECIMALS)
    sort_order = [greatest(high_ap, low_ap).desc_nulls_last(), "feature"]
    sorted_features = precisions.orderBy(*sort_order).limit(len(columns))
    return sorted_features.select(
        "feature",
        *PROFILE_COLUMNS,
        greatest("high", "low").alias("best_univariate_ap"),
        when(high_ap >= low_ap, "high")
        .when(high_ap < low_ap, "low")
        .alias("direction"),
        row_number().over(Window.orderBy(*sort_order)).alias("ap_rank"),
    )


def _median_imputed_class_counts(value_counts: DataFrame) -> DataFrame:
    """Compute cumulative class counts by ascending value per column, with nulls median-imputed.

    The running totals of the non-null values locate the median, so nulls can be imputed without
    another table scan. Their counts are added to the value that contains both middle rows, or to
    an extra row after a value whose cumulative count is exactly half the total.
    """
    is_null = isnull("value").cast("int")
    count_cols = {
        **{name: col(name) * (1 - is_null) for name in _CLASS_COUNT_COLUMNS},
        **{f"gap_{name}": col(name) * is_null for name in _CLASS_COUNT_COLUMNS},
    }
    counts = value_counts.withColumns(count_cols)
    bucket = numeric_range_bucket(col("value"), value_counts.sparkSession)
    running_totals = with_running_totals(
        counts, "value", [COLUMN_NO], [*count_cols], bucket
    )

    cum_count = expr("frauds_through + legit_through")
    n = expr("frauds_total + legit_total")
    starts_before_midpoint = 2 * (cum_count - col("frauds") - col("legit")) < n
    extra_row_flag = explode(sequence(lit(0), (2 * cum_count == n).cast("int")))
    is_extra_row = col("own_step") == 1
    includes_imputed = is_extra_row | (2 * cum_count > n)

    imputed_cols = {}
    for name in _CLASS_COUNT_COLUMNS:
        null_count = col(f"gap_{name}_total")
        imputed_count = when(
            includes_imputed & starts_before_midpoint, null_count
        ).otherwise(0)
        cum_imputed_count = when(includes_imputed, null_count).otherwise(0)
        imputed_cols[name] = when(is_extra_row, 0).otherwise(col(name)) + imputed_count
        imputed_cols[f"{name}_through"] = col(f"{name}_through") + cum_imputed_count
        imputed_cols[f"{name}_total"] = col(f"{name}_total") + null_count
        imputed_cols[f"{name}_median_part"] = when(~is_extra_row, _median_part(name))
    return running_totals.withColumn("own_step", extra_row_flag).withColumns(
        imputed_cols
    )


def _median_part(count_col: str) -> Column:
    """Return a value's contribution to the class median.

    This is half the value for each of the two middle rows that has it, or null if neither does.
    """
    in_rank_range = (
        f"BETWEEN {count_col}_through - {count_col} + 1 AND {count_col}_through"
    )
    middle_count = expr(
        f"int(({count_col}_total + 1) div 2 {in_rank_range}) + int({count_col}_total div 2 + 1 {in_rank_range})"
    )
    return when(middle_count > 0, col("value") / 2 * middle_count)


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are non-null.

    MLlib's correlation matrix needs complete rows, and one ``corr`` per pair makes the aggregate
    too wide for codegen. Instead, each task computes partial moments per column pair, which are
    then merged. The result is null where either column is constant.
    """
    pairs = list(combinations(columns, 2))
    numeric_df = df.select(*(col(column).cast("double") for column in columns))
    partial_moments = numeric_df.mapInArrow(
        _make_partition_moments_fn(), _MOMENTS_SCHEMA
    )

    n = col("n")
    pair_window = Window.partitionBy("pair")
    shifts = {
        f"shift_{side}": col(f"mean_{side}")
        - try_divide(
            F.sum(n * col(f"mean_{side}")).over(pair_window), F.sum(n).over(pair_window)
        )
        for side in "ab"
    }
    shift_a, shift_b = map(col, shifts)
    co_moment = F.sum(col("co_moment") + n * shift_a * shift_b)
    norm_a = sqrt(F.sum(col("moment_a") + n * shift_a * shift_a))
    norm_b = sqrt(F.sum(col("moment_b") + n * shift_b * shift_b))
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))

    all_pairs = df.sparkSession.range(len(pairs), numPartitions=1).toDF("pair")
    return (
        partial_moments.unionByName(
            all_pairs.withColumn("n", lit(0)), allowMissingColumns=True
        )
        .withColumns(shifts)
        .groupBy("pair")
        .agg(
            column_name([a for a, _ in pairs], "pair").alias("feature_a"),
            column_name([b for _, b in pairs], "pair").alias("feature_b"),
            F.sum(n).alias("n"),
            when(both_vary, try_divide(co_moment, norm_a * norm_b)).alias(
                "correlation"
            ),
        )
        .drop("pair")
    )


def _make_partition_moments_fn():
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""
    batches_per_chunk = 25

    def compute_moments(values: np.ndarray) -> pa.RecordBatch:
        """Compute pairwise moments from ``values``, which has one row per input column.

        Matrix entry [i, j] describes column i over the records where column j is also non-null.
        """
        not_null = ~np.isnan(values)
        centres = np.zeros((len(values), 1))
        mins, maxs = np.zeros((2, len(values), len(values)))
        for i, column in enumerate(values):
            if (sorted_idx := np.argsort(column)[: not_null[i].sum()]).size:
                pair_mask = not_null[:, sorted_idx]
                centres[i] = column[sorted_idx[sorted_idx.size // 2]]
                mins[i] = column[sorted_idx[pair_mask.argmax(axis=1)]]
                maxs[i] = column[sorted_idx[::-1][pair_mask[:, ::-1].argmax(axis=1)]]

        # Centre each column on its median before summing, for numerical stability.
        centred = np.where(not_null, values - centres, 0.0)
        weights = not_null.astype(float)
        n, sums = weights @ weights.T, centred @ weights.T
        shifts = sums / np.maximum(n, 1)
        column_stats = {
            "mean": centres + shifts,
            "moment": np.square(centred) @ weights.T - sums * shifts,
            "min": mins,
            "max": maxs,
        }
        a, b = np.triu_indices(len(values), 1)
        moments = {
            "pair": np.arange(len(a)),
            "n": n[a, b].astype(np.int64),
            "co_moment": (centred @ centred.T - sums * shifts.T)[a, b],
            **{f"{name}_a": matrix[a, b] for name, matrix in column_stats.items()},
            **{f"{name}_b": matrix[b, a] for name, matrix in column_stats.items()},
        }
        return pa.record_batch(moments).filter(moments["n"] > 0)

    def compute_partition_moments(batches):
        while chunk := list(islice(batches, batches_per_chunk)):
            columns = pa.Table.from_batches(chunk).columns
            yield compute_moments(np.stack([column.to_numpy() for column in columns]))

    return compute_partition_moments
