"""Calibration of class-weighted scores, which overstate risk, into fraud probabilities."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from riskloom.functions.scores import is_probability, score_bin
from riskloom.operators.joins import materialize_lookup, join_lookup
from riskloom.schema import LABEL

_BLOCKS_SCHEMA = "run_id bigint, slice int, score double, n bigint, frauds bigint"
_SLICES_PER_MERGE = 512
_CELLS_PER_LOG_ODDS = 128
_EDGE_MARGIN = 1e-7


def compute_reliability_curve(scored: DataFrame) -> DataFrame:
    """Compute the mean score, observed fraud rate and Brier score per run and score bin."""
    score = col("score")
    return (
        scored.filter(is_probability(score))
        .groupBy("run_id", score_bin(score).alias("bin_no"))
        .agg(
            count("*").alias("n"),
            avg(score).alias("mean_score"),
            avg(LABEL).alias("fraud_rate"),
            avg((score - col(LABEL)) ** 2).alias("brier"),
        )
    )


def count_by_score(scored: DataFrame) -> DataFrame:
    """Count rows (``n``) and ``frauds`` per run and distinct score in [0, 1]."""
    valid = scored.filter(is_probability(col("score")))
    fraud_count = count_if(col(LABEL) == 1)
    return valid.groupBy("run_id", "score").agg(
        count("*").alias("n"), fraud_count.alias("frauds")
    )


def fit_isotonic(counts: DataFrame) -> DataFrame:
    """Fit an exact isotonic regression per run on ``count_by_score`` output, as a step function.

    Each step gives the ``calibrated_probability`` from ``score_from`` up to the next step. The
    pool adjacent violators algorithm (PAVA) reaches the same fit in any pooling order, so each
    range partition is pooled independently and only the remaining blocks are merged. Their fraud
    rates are distinct fractions, so n rows leave at most about n ** (2/3) blocks, and usually far
    fewer.
    """
    blocks = counts.repartitionByRange("run_id", "score").select(
        "run_id", spark_partition_id().alias("slice"), "score", "n", "frauds"
    )
    pool_blocks, pool_batches = _make_pooling_functions()
    blocks = blocks.sortWithinPartitions("run_id", "score").mapInArrow(
        pool_batches, _BLOCKS_SCHEMA
    )
    for merge_key in (floor(col("slice") / _SLICES_PER_MERGE), lit(0)):
        grouped = blocks.withColumn("slice", merge_key.cast("int")).groupBy(
            "run_id", "slice"
        )
        blocks = grouped.applyInArrow(pool_blocks, _BLOCKS_SCHEMA)
    return blocks.select(
        "run_id",
        col("score").alias("score_from"),
        (col("frauds") / col("n")).alias("calibrated_probability"),
    )


def apply_calibration(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated_probability``, keeping only scores in [0, 1] from runs that have steps.

    This is a binned range join: steps are indexed by the narrow bins of [0, 1] that they overlap,
    so a score is compared only with the steps in its own bin. Bins have equal width in log-odds
    because scores cluster near 0 and 1.
    """

    def logit_bin(column: str) -> Column:
        clipped = least(greatest(column, lit(_EDGE_MARGIN)), lit(1 - _EDGE_MARGIN))
        return floor(log(clipped / (1 - clipped)) * _CELLS_PER_LOG_ODDS)

    run_window = Window.partitionBy("run_id").orderBy("score_from")
    intervals = steps.select(
        "run_id",
        "calibrated_probability",
        when(row_number().over(run_window) > 1, col("score_from"))
        .otherwise(0.0)
        .alias("low"),
        lead("score_from", default=float("inf")).over(run_window).alias("high"),
    )
    index = materialize_lookup(
        intervals.withColumn(
            "cell", explode(sequence(logit_bin("low"), logit_bin("high")))
        )
    )
    binned_scores = scores.filter(is_probability(col("score"))).withColumn(
        "cell", logit_bin("score")
    )
    return (
        join_lookup(binned_scores, index, ["run_id", "cell"], "inner")
        .filter((col("low") <= col("score")) & (col("score") < col("high")))
        .drop("cell", "low", "high")
    )


def _make_pooling_functions():
    """Build the Arrow UDFs as closures, so executors do not need this package installed."""

    def pool_blocks(blocks: pa.Table) -> pa.Table:
        """Merge adjacent blocks until fraud rates are strictly increasing within each run."""
        blocks = blocks.sort_by([("run_id", "ascending"), ("score", "ascending")])
        run_ids, n, frauds = (
            blocks[name].to_numpy() for name in ("run_id", "n", "frauds")
        )
        first_rows = np.arange(len(blocks))
        while True:
            rate = frauds / n
            starts = np.flatnonzero(
                np.r_[True, (rate[1:] > rate[:-1]) | (run_ids[1:] != run_ids[:-1])]
            )
            if len(starts) >= len(n):
                pooled = blocks.select(["run_id", "slice", "score"]).take(first_rows)
                return pooled.append_column("n", [n]).append_column("frauds", [frauds])
            run_ids = run_ids[starts]
            first_rows = first_rows[starts]
            n = np.add.reduceat(n, starts)
            frauds = np.add.reduceat(frauds, starts)

    def pool_batches(batches):
        """Pool a sorted partition, keeping only the pooled blocks and one batch in memory."""
        pooled = []
        for batch in batches:
            pooled = pool_blocks(pa.Table.from_batches([batch])).to_batches() + pooled
            pooled = pool_blocks(pa.Table.from_batches(pooled)).to_batches()
        yield from pooled

    return pool_blocks, pool_batches
