"""Drift metrics that compare feature and score distributions against a baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    first,
    isnull,
    lit,
    log,
    posexplode,
    try_divide,
    when,
    zip_with,
)

from riskloom import runtime
from riskloom.functions.columns import row_count
from riskloom.functions.numeric import DECILES, utc_week_start
from riskloom.functions.scores import BIN_LABELS, is_probability, score_bin
from riskloom.operators.joins import join_lookup, build_bounded_lookup
from riskloom.operators.quantiles import (
    compute_column_order_statistics,
    decile_position_sql,
)
from riskloom.operators.reshape import COLUMN_NO, column_name, unpivot_columns

# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
MIN_BIN_PROPORTION = 0.0001

_EDGE_COLUMNS = tuple(f"edge_{k}" for k in range(1, DECILES))
_NULL_BIN = DECILES


def stability_term(baseline_share: Column, current_share: Column) -> Column:
    """Return one bin's population stability index (PSI) term, or null if either share is null."""
    baseline, current = (
        when(share < MIN_BIN_PROPORTION, MIN_BIN_PROPORTION).otherwise(share)
        for share in (baseline_share, current_share)
    )
    return (current - baseline) * log(current / baseline)


def numeric_drift(
    labelled: DataFrame, unlabelled: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the PSI per column, using the labelled rows' exact deciles plus a bin for nulls."""
    baseline = runtime.checkpoint(_decile_baseline(labelled, columns))
    baseline_counts = baseline.select(
        COLUMN_NO, posexplode("bin_sizes").alias("bin_no", "train")
    )
    edges = build_bounded_lookup(baseline.drop("bin_sizes"), len(columns))
    # Duplicate edges only create empty bins; they do not change how the values are grouped.
    bin_no = when(isnull("value"), _NULL_BIN).otherwise(
        row_count(_EDGE_COLUMNS, "< value")
    )
    current_counts = (
        join_lookup(unpivot_columns(unlabelled, columns, "double"), edges, [COLUMN_NO])
        .groupBy(COLUMN_NO, bin_no.alias("bin_no"))
        .agg(count("*").alias("test"))
    )

    column_window = Window.partitionBy(COLUMN_NO)
    shares = {
        split: try_divide(split, F.sum(split).over(column_window))
        for split in ("train", "test")
    }
    is_null_bin = (col("bin_no") == _NULL_BIN).cast("int")
    return (
        baseline_counts.join(current_counts, [COLUMN_NO, "bin_no"], "full")
        .fillna(0)
        .withColumns(shares)
        .groupBy(COLUMN_NO)
        .agg(
            column_name(columns).alias("feature"),
            F.sum(stability_term(col("train"), col("test"))).alias("psi"),
            *(
                F.sum(is_null_bin * col(split)).alias(f"{split}_missing_rate")
                for split in shares
            ),
        )
        .drop(COLUMN_NO)
    )


def categorical_drift(
    labelled: DataFrame, unlabelled: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute cardinalities, unseen categories and total variation distance per column.

    A category is unseen if it never appears in the labelled rows.
    """
    baseline = unpivot_columns(labelled, columns, "string").withColumn(
        "is_labelled", lit(True)
    )
    current = unpivot_columns(unlabelled, columns, "string").withColumn(
        "is_labelled", lit(False)
    )
    category_counts = (
        baseline.union(current)
        .groupBy(COLUMN_NO, "value")
        .agg(
            expr("count_if(is_labelled) AS train"),
            expr("count_if(NOT is_labelled) AS test"),
        )
    )
    train_total, test_total = (
        df.select(count("*")).scalar() for df in (labelled, unlabelled)
    )
    train_count = col("train")
    test_count = col("test")
    share_diff = F.abs(
        try_divide(train_count, train_total) - try_divide(test_count, test_total)
    )
    unseen_total = F.sum(when(train_count == 0, test_count).otherwise(0))
    return (
        category_counts.withColumn("gap", share_diff)
        .groupBy(column_name(columns).alias("column_name"))
        .agg(
            count_if(train_count > 0).alias("train_categories"),
            count_if(test_count > 0).alias("test_categories"),
            count_if(train_count == 0).alias("unseen_categories"),
            try_divide(unseen_total, F.sum(test_count)).alias("unseen_share"),
            # Cap at 1, which rounding error could otherwise exceed for disjoint distributions.
            expr("IF(sum(gap) > 2, 1, sum(gap) / 2) AS total_variation"),
        )
    )


def score_drift_by_week(scores: DataFrame) -> DataFrame:
    """Compute the PSI of the score histogram per run and UTC week, against the run's first week."""
    score = col("score")
    shares = [
        avg((col("bin") == bin_no).cast("int")) for bin_no in range(len(BIN_LABELS))
    ]
    weekly = (
        scores.filter(is_probability(score) & col("scored_at").isNotNull())
        .withColumn("bin", score_bin(score))
        .groupBy("run_id", utc_week_start(col("scored_at")).alias("week_start"))
        .agg(
            count("*").alias("n"),
            avg(score).alias("mean_score"),
            array(*shares).alias("shares"),
        )
    )
    first_week_shares = first("shares").over(
        Window.partitionBy("run_id").orderBy("week_start")
    )
    psi_terms = zip_with("baseline", "shares", stability_term)
    return (
        weekly.withColumn("baseline", first_week_shares)
        .withColumn("psi", aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term))
        .drop("shares", "baseline")
    )


def _decile_baseline(labelled: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Derive each column's nine decile edges and ``bin_sizes`` from the same order statistics."""
    positions = [decile_position_sql(decile) for decile in range(1, DECILES)]
    edges = (
        f"max(IF(place = {i}, value, NULL)) AS {name}"
        for i, name in enumerate(_EDGE_COLUMNS)
    )
    cumulative_counts = "sort_array(collect_list(least(smaller + copies, n)))"
    bin_ends = f"concat({cumulative_counts}, array(n, n + missing)) AS bin_ends"
    bin_sizes = (
        "transform(bin_ends, (last, i) -> last - coalesce(get(bin_ends, i - 1), 0))"
    )
    return (
        compute_column_order_statistics(labelled, columns, positions)
        .groupBy(COLUMN_NO, "n", "missing")
        .agg(*map(expr, (*edges, bin_ends)))
        .selectExpr(COLUMN_NO, *_EDGE_COLUMNS, f"{bin_sizes} AS bin_sizes")
    )
