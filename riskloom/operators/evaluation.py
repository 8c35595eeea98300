"""Fraud model evaluation: threshold sweeps, ranking metrics, review budgets and run comparisons.

The operators take *labelled scores*, rows with a valid ``score`` and ``isfraud``, and aggregate by
``group_cols``, usually the model run. Groups can be skewed: one may hold most of the table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from riskloom.functions.numeric import ceil_div, ratio_or_zero
from riskloom.functions.scores import (
    THRESHOLD_COUNT,
    is_score_present,
    last_step_reached,
    threshold_at,
)
from riskloom.operators.joins import join_skewed
from riskloom.operators.ordering import (
    GROUP_SIZE,
    RANK,
    numeric_range_bucket,
    top_n_per_group,
    with_rank,
    with_running_totals,
)
from riskloom.schema import AMOUNT, ID, LABEL

RUN_KEY = ("run_id",)
REVIEW_BUDGETS_PCT = (1, 2, 5, 10, 20)


def join_labels(
    scores: DataFrame, labelled: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Inner-join non-missing scores to their transactions' labels and any ``carry`` columns.

    The join is salted because a retry storm can put much of the archive under one transaction id.
    """
    valid_scores = scores.filter(is_score_present(col("score")))
    return join_skewed(valid_scores, labelled.select(ID, LABEL, *carry), [ID])


def class_counts() -> list[Column]:
    """Return aggregate expressions for the row count of each class: ``frauds`` and ``legit``."""
    frauds = count_if(col(LABEL) == 1)
    return [frauds.alias("frauds"), (count("*") - frauds).alias("legit")]


def sweep_thresholds(
    scored: DataFrame, group_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each of the 91 candidate thresholds.

    A single pass buckets rows by the highest threshold they reach. The metrics for every threshold
    are then summed from those buckets, of which there are at most 92 per group.
    """
    highest_step = last_step_reached(col("score")).alias("reached")
    counts = (
        scored.groupBy(*group_cols, highest_step)
        .agg(*class_counts())
        .repartition(*group_cols)
    )
    confusion = (
        counts.selectExpr(
            "*", f"explode(sequence(0, {THRESHOLD_COUNT - 1})) AS step_no"
        )
        .groupBy(*group_cols, "step_no")
        .agg(
            threshold_at(col("step_no")).alias("threshold"),
            expr("sum(IF(reached >= step_no, frauds, 0)) AS tp"),
            expr("sum(IF(reached >= step_no, legit, 0)) AS fp"),
            expr("sum(IF(reached < step_no, frauds, 0)) AS fn"),
            expr("sum(IF(reached < step_no, legit, 0)) AS tn"),
        )
    )
    tp, fp, fn = map(col, ("tp", "fp", "fn"))
    return confusion.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def select_best_thresholds(
    sweep: DataFrame, group_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return each group's best row by F1, breaking ties by precision, then by lowest threshold."""
    best = top_n_per_group(
        sweep, [desc("f1"), desc("precision"), "step_no"], group_cols, 1
    )
    return best.select(
        *group_cols, "threshold", "precision", "recall", "f1", "tn", "fp", "fn", "tp"
    )


def compute_ranking_metrics(
    scored: DataFrame, group_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute exact ``average_precision`` and ``roc_auc``; null if a required class is absent.

    Average precision is stepwise. MLlib's area under the PR curve interpolates and is optimistic.
    """
    per_score = scored.groupBy(*group_cols, "score").agg(*class_counts())
    score_bucket = numeric_range_bucket(-col("score"), scored.sparkSession)
    curve = with_running_totals(
        per_score, desc("score"), group_cols, ["frauds", "legit"], score_bucket
    )
    # Each legitimate row forms a concordant pair with every higher-scored fraud; ties count as half.
    concordant_pairs = F.sum(col("legit") * (col("frauds_through") - col("frauds") / 2))
    frauds, legit = F.sum("frauds"), F.sum("legit")
    avg_precision = average_precision(col("frauds_through"), col("legit_through"))
    return curve.groupBy(*group_cols).agg(
        (frauds + legit).alias("n"),
        frauds.alias("frauds"),
        avg_precision.alias("average_precision"),
        try_divide(concordant_pairs, frauds.cast("double") * legit).alias("roc_auc"),
    )


def average_precision(cumulative_frauds: Column, cumulative_legit: Column) -> Column:
    """Return the average precision aggregate, given cumulative class counts per distinct score."""
    precision = try_divide(cumulative_frauds, cumulative_frauds + cumulative_legit)
    return try_divide(F.sum(col("frauds") * precision), F.sum("frauds"))


def recall_at_budgets(
    scored: DataFrame,
    group_cols: Sequence[str] = RUN_KEY,
    budgets_pct: Sequence[int] = REVIEW_BUDGETS_PCT,
) -> DataFrame:
    """Compute precision and recall when only the top k% of scores are reviewed; ties break by id."""
    projected = scored.select(*group_cols, ID, "score", LABEL)
    ranked = with_rank(projected, [desc("score"), ID], group_cols)
    is_fraud = col(LABEL) == 1

    def budget_stats(budget_pct: int) -> Column:
        is_reviewed = col(RANK) <= ceil_div(col(GROUP_SIZE) * budget_pct, 100)
        return struct(
            lit(budget_pct).alias("budget_pct"),
            count_if(is_reviewed).alias("reviewed"),
            count_if(is_reviewed & is_fraud).alias("frauds_caught"),
            F.min(when(is_reviewed, col("score"))).alias("cutoff_score"),
        )

    rates = {
        "precision": try_divide("frauds_caught", "reviewed"),
        "recall": try_divide("frauds_caught", "frauds"),
    }
    return (
        ranked.groupBy(*group_cols)
        .agg(
            count_if(is_fraud).alias("frauds"),
            array(*map(budget_stats, budgets_pct)).alias("all"),
        )
        .select(*group_cols, "frauds", inline("all"))
        .withColumns(rates)
        .drop("frauds")
    )


def confusion_counts() -> list[Column]:
    """Return aggregates for ``tn``, ``fp``, ``fn`` and ``tp``, using each row's ``threshold``."""
    return [
        count_if(condition).alias(cell)
        for cell, condition in _confusion_conditions().items()
    ]


def compute_performance_metrics(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute ranking metrics, confusion counts and ``brier`` score per group and ``threshold``."""
    brier = avg((col("score") - col(LABEL)) ** 2).alias("brier")
    confusion = scored.groupBy(*group_cols, "threshold").agg(*confusion_counts(), brier)
    return compute_ranking_metrics(scored, group_cols).join(confusion, list(group_cols))


def compute_alert_outcomes(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and caught and missed fraud amounts per group; refunds count as 0."""

    def sum_amount(cell: str) -> Column:
        return F.sum(
            greatest(when(_confusion_conditions()[cell], col(AMOUNT)), lit(0.0))
        )

    return scored.groupBy(*group_cols).agg(
        *confusion_counts(),
        sum_amount("tp").alias("caught_amount"),
        sum_amount("fn").alias("missed_amount"),
    )


def compare_runs(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Compare the alerts of each pair of runs on the labelled transactions that both scored.

    ``scores`` must include each run's ``threshold``. Scores are first deduplicated to the highest
    per transaction and run, so a rescored transaction has at most one row per run. Only
    transactions scored by multiple runs are joined to labels and compared.
    """
    prediction = struct(
        "run_id", "score", (col("score") >= col("threshold")).alias("alarm")
    )
    multi_run_scores = (
        scores.filter(is_score_present(col("score")))
        .groupBy(ID, "run_id", "threshold")
        .agg(F.max("score").alias("score"))
        .groupBy(ID)
        .agg(sort_array(collect_list(prediction)).alias("opinions"))
        .filter(size("opinions") > 1)
        .join(labelled.select(ID, LABEL), ID)
    )
    later_runs = F.slice("opinions", col("place") + 2, size("opinions"))
    run_pairs = multi_run_scores.select(
        "*", posexplode("opinions").alias("place", "a")
    ).select(LABEL, "a", explode(later_runs).alias("b"))
    alert_a = col("a.alarm")
    alert_b = col("b.alarm")
    is_fraud = col(LABEL) == 1
    return run_pairs.groupBy(
        col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b")
    ).agg(
        count("*").alias("shared"),
        count_if(alert_a & alert_b).alias("both_alarm"),
        count_if(alert_a & ~alert_b).alias("only_a"),
        count_if(alert_b & ~alert_a).alias("only_b"),
        count_if(alert_a & ~alert_b & is_fraud).alias("frauds_only_a"),
        count_if(alert_b & ~alert_a & is_fraud).alias("frauds_only_b"),
        avg(F.abs(col("a.score") - col("b.score"))).alias("mean_abs_difference"),
    )


def _confusion_conditions() -> dict[str, Column]:
    alert = col("score") >= col("threshold")
    fraud = col(LABEL) == 1
    return {
        "tn": ~alert & ~fraud,
        "fp": alert & ~fraud,
        "fn": ~alert & fraud,
        "tp": alert & fraud,
    }
