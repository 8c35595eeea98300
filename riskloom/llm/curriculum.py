"""Interleave sources into a single training order using time-varying mixture weights.

A schedule defines each ``source``'s ``weights`` at evenly spaced points from the start to the end
of training, linearly interpolated; a single weight is constant. The total area under that curve
determines the source's share of the word budget, and the cumulative area gives its demand over
time. Each source supplies its documents in a seeded order, repeated every epoch. A document's
position, from 0 to 1, is the point at which cumulative demand reaches its middle word.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from riskloom import runtime
from riskloom.errors import ConfigurationError
from riskloom.functions.columns import let
from riskloom.llm import documents
from riskloom.llm.documents import DOC_ID, KEY, SOURCE, TEXT
from riskloom.operators.joins import (
    Lookup,
    materialize_lookup,
    join_lookup,
    join_skewed,
)
from riskloom.operators.ordering import (
    index_in_write_order,
    with_running_totals,
    with_hash_ordered_totals,
)

STEP = "step"

# The source wrapped in a struct, which makes it a null-safe join and grouping key.
_STREAM = "stream"
_SLICES_PER_PARTITION = 4


@dataclass(frozen=True)
class MixSettings:
    """``budget`` is a multiple of the total word count; ``max_epochs`` caps epochs per source."""

    budget: float = 1.5
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if not self.budget > 0 or self.max_epochs < 1:
            raise ConfigurationError(
                "The budget must be positive and max_epochs at least 1"
            )


def plan_curriculum(
    docs: DataFrame, schedule: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row per input row, sorted by first training position with unused documents last.

    The columns are ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's
    ``target`` and the ``positions`` at which the document is used. Budget that a source cannot fill
    within ``max_epochs`` is redistributed to the other sources by weight. Documents are never
    split, so a source misses its target by at most half a document.

    A null source is treated like any other. Sources missing from the schedule have target 0, and
    null or zero-word texts are never used. Duplicate rows count as separate documents.
    """
    first_position = get("positions", 0).asc_nulls_last()
    # Break ties by partition id, or all unused duplicates of a row would be sorted by a single task.
    plan_df = _compute_positions(docs, schedule, settings).withColumn(
        "origin", spark_partition_id()
    )
    sorted_df = plan_df.orderBy(first_position, KEY, "origin")
    doc_id = col(KEY)[DOC_ID].alias(DOC_ID)
    return sorted_df.select(
        doc_id, SOURCE, "size", "source_size", "target", "positions"
    )


def mix_sources(
    docs: DataFrame, schedule: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the documents sampled by ``plan_curriculum``, range-sorted into training order.

    Each occurrence is one unchanged row with all of the document's columns. Rows with the same id,
    text and source are all represented by the one that sorts first on the remaining columns.
    """
    position = explode("positions").alias("position")
    positions_df = _compute_positions(docs, schedule, settings).select(
        KEY, _STREAM, position
    )
    packed_df = documents.pack_documents(docs).withColumn(
        _STREAM, _stream_key(documents.field(SOURCE))
    )
    mixed_df = join_skewed(
        positions_df,
        documents.keep_first_per_group(packed_df, [KEY, _STREAM]),
        [KEY, _STREAM],
    )
    return documents.unpack_documents(mixed_df.orderBy("position", KEY, _STREAM))


def with_training_steps(mixed_df: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based training ``step`` to the output of ``mix_sources``.

    The input may have been written to Parquet and read back, which alone does not preserve order.
    """
    return documents.unpack_documents(index_in_write_order(mixed_df), step=col("place"))


def invert_schedule_cdf(quantile: Column, weights: Column, areas: Column) -> Column:
    """Return the position at which a schedule's CDF reaches a positive ``quantile``.

    ``areas`` holds the cumulative area at each of the ``weights``, with unit spacing between them.
    Within a segment the area is quadratic, solved in a form with no singularity at zero slope.
    """
    target_area = quantile * element_at(areas, -1)

    def solve_segment(segment: Column) -> Column:
        remaining_area = target_area - areas[segment]
        weight = weights[segment]
        discriminant = (
            weight * weight + 2 * (weights[segment + 1] - weight) * remaining_area
        )
        fraction = (
            2 * remaining_area / (weight + sqrt(greatest(discriminant, lit(0.0))))
        )
        return (segment + least(fraction, lit(1.0))) / (F.size(weights) - 1)

    return let(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, solve_segment
    )


def _stream_key(source: Column) -> Column:
    return struct(source.alias(SOURCE))


def _compute_positions(
    docs: DataFrame, schedule: DataFrame, settings: MixSettings
) -> DataFrame:
    size = col("size")
    sizes_df = docs.select(
        documents.document_key(), SOURCE, documents.word_count(TEXT).alias("size")
    )
    sizes_df = runtime.stage(sizes_df, "document-sizes").withColumn(
        _STREAM, _stream_key(col(SOURCE))
    )
    sort_hash = xxhash64(lit(settings.seed), KEY)
    num_slices = (
        runtime.get_shuffle_partitions(docs.sparkSession) * _SLICES_PER_PARTITION
    )
    cumulative_df = with_hash_ordered_totals(
        sizes_df, [sort_hash], [_STREAM], ["size"], num_slices
    )

    target = coalesce("target", lit(0.0))
    midpoints = transform(
        sequence(lit(0), lit(settings.max_epochs - 1)),
        lambda epoch: epoch * col("size_total") + col("size_through") - size / 2,
    )
    positions = transform(
        F.filter(midpoints, lambda midpoint: (size > 0) & (midpoint < target)),
        lambda midpoint: invert_schedule_cdf(
            midpoint / target, col("weights"), col("areas")
        ),
    )
    source_targets = _allocate_source_targets(
        sizes_df, _integrate_schedule(schedule), settings
    )
    return join_lookup(
        cumulative_df, source_targets, [SOURCE], key_source=sizes_df
    ).withColumns(
        {"source_size": col("size_total"), "target": target, "positions": positions}
    )


def _integrate_schedule(schedule: DataFrame) -> Lookup:
    """Return the schedule with at least two ``weights``, cumulative ``areas`` and mean ``weight``."""
    weights = col("weights")
    padded_weights = when(F.size(weights) == 1, concat(weights, weights)).otherwise(
        weights
    )

    def cumulative_area(weight: Column, index: Column) -> Column:
        prefix_sum = aggregate(F.slice(weights, 1, index), lit(0.0), operator.add)
        return prefix_sum + (weight - weights[0]) / 2

    curves = materialize_lookup(
        schedule.select(SOURCE, padded_weights.cast("array<double>").alias("weights"))
        .withColumn("areas", transform(weights, cumulative_area))
        .withColumn("weight", try_element_at("areas", lit(-1)) / (F.size(weights) - 1))
    )
    in_range = forall(weights, lambda weight: (weight >= 0) & (weight < float("inf")))
    valid_source = when(in_range & (F.size(weights) > 0), _stream_key(col(SOURCE)))
    if not curves.rows.agg(count_distinct(valid_source) == count("*")).first()[0]:
        raise ConfigurationError(
            "A schedule needs one row per source, with weights of at least 0"
        )
    return curves


def _allocate_source_targets(
    sizes_df: DataFrame, curves: Lookup, settings: MixSettings
) -> Lookup:
    """Return each weighted source's curve and water-filling ``target``: min(supply, level * weight).

    Sources are exhausted in ascending order of supply per weight. Each source gives a candidate
    level by assuming that exactly the sources before it are exhausted. A wrong assumption
    underestimates the level, so the maximum candidate is the correct one.
    """
    word_counts_df = sizes_df.groupBy(SOURCE).agg(F.sum("size").alias("words"))
    budget = settings.budget * (word_counts_df.agg(F.sum("words")).first()[0] or 0)
    supply, weight = col("supply"), col("weight")
    weighted_df = join_lookup(word_counts_df, curves, [SOURCE], "inner").filter(
        weight > 0
    )
    supply_df = weighted_df.withColumn("supply", col("words") * settings.max_epochs)
    sort_key = struct(supply / weight, SOURCE)
    cumulative_df = with_running_totals(supply_df, sort_key, [], ["supply", "weight"])

    remaining_budget = budget - (col("supply_through") - supply)
    remaining_weight = col("weight_total") - col("weight_through") + weight
    level = (
        cumulative_df.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = least(supply.cast("double"), level * weight).alias("target")
    return materialize_lookup(supply_df.select(SOURCE, "weights", "areas", target))
