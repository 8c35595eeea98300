"""Exact medians of many columns in a single scan of a wide table.

A sample is used to estimate a narrow interval (bracket) around each median. The scan counts values
relative to the bracket and retains only those strictly inside it, from which the median is selected
by rank. If the counts show that the median is outside the bracket, that column falls back to a full
search, so brackets affect only performance, never the result. Overlapping subsets of a table can
share the scan.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, expr, lit, when

from riskloom import runtime
from riskloom.functions.columns import quoted
from riskloom.operators.quantiles import (
    compute_column_medians,
    compute_order_statistics,
)
from riskloom.operators.reshape import COLUMN_NO

_GUIDING_ROWS = 30_000
# Half-width of a bracket around the sample median, in standard errors.
_REACH = 5
_COUNTS = ("n", "missing", "below", "through_low", "within", "through_high")
_MEDIANS = pa.schema(
    {
        COLUMN_NO: pa.int32(),
        "n": pa.int64(),
        "missing": pa.int64(),
        "median": pa.float64(),
    }
)


def bracketed_medians(
    rows: DataFrame, columns: Sequence[str], guide: DataFrame
) -> DataFrame:
    """Return the same result as ``compute_column_medians``, using brackets sampled from ``guide``.

    ``guide`` should be materialized. If it is representative of ``rows``, they are scanned once.
    """
    [medians] = bracketed_medians_by_subset(rows, columns, [(lit(True), guide)])
    return medians


def bracketed_medians_by_subset(
    rows: DataFrame, columns: Sequence[str], subsets: Sequence[tuple[Column, DataFrame]]
) -> list[DataFrame]:
    """Compute ``bracketed_medians`` for each subset of ``rows`` in one shared scan.

    Each subset is a pair of a non-nullable row predicate and its ``guide`` DataFrame.
    """
    spark = rows.sparkSession
    num_columns = len(columns)
    tasks = (partial(_estimate_brackets, guide, columns) for _, guide in subsets)
    # From here on, columns are numbered consecutively across subsets.
    brackets = [
        bracket
        for result in runtime.run_concurrently(spark, *tasks)
        for bracket in result
    ]
    conditions = [condition for condition, _ in subsets]
    batch_stats = runtime.checkpoint(_tally(rows, columns, conditions, brackets))
    totals = batch_stats.groupBy(COLUMN_NO).agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )
    counts = {row[COLUMN_NO]: row for row in totals.collect()}

    hits = {
        column_no: row
        for column_no, row in counts.items()
        if _bracket_contains_median(row)
    }
    hit_medians = _compute_medians_in_brackets(batch_stats, brackets, hits)

    def compute_subset_medians(subset_no: int, condition: Column) -> DataFrame:
        subset_counts = {
            no % num_columns: row
            for no, row in counts.items()
            if no // num_columns == subset_no
        }
        medians = {
            i: hit_medians.get(row[COLUMN_NO]) for i, row in subset_counts.items()
        }
        if misses := [
            i
            for i, row in subset_counts.items()
            if row.n and row[COLUMN_NO] not in hits
        ]:
            fallback_medians = compute_column_medians(
                rows.filter(condition), [columns[i] for i in misses]
            )
            medians |= {
                misses[row[COLUMN_NO]]: row.median for row in fallback_medians.collect()
            }
        records = [
            row.asDict() | {COLUMN_NO: i, "median": medians[i]}
            for i, row in subset_counts.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records, _MEDIANS))

    return [compute_subset_medians(*subset) for subset in enumerate(conditions)]


def _numbered(columns: Sequence[str]) -> list[str]:
    return [f"CAST({quoted(name)} AS double) AS _{i}" for i, name in enumerate(columns)]


def _estimate_brackets(
    guide: DataFrame, columns: Sequence[str]
) -> list[tuple[float, float]]:
    fraction = min(_GUIDING_ROWS / max(guide.count(), 1), 1.0)
    sample = guide.selectExpr(*_numbered(columns)).sample(fraction, seed=0).toArrow()
    return [_compute_bracket(column.to_numpy()) for column in sample.columns]


def _compute_bracket(values: np.ndarray) -> tuple[float, float]:
    sorted_values = np.sort(values[~np.isnan(values)])
    tail_size = math.floor(
        (len(sorted_values) - _REACH * math.sqrt(len(sorted_values))) / 2
    )
    if tail_size < 1:
        return -math.inf, math.inf
    return float(sorted_values[tail_size - 1]), float(sorted_values[-tail_size])


def _packed(
    rows: DataFrame, columns: Sequence[str], conditions: Sequence[Column]
) -> DataFrame:
    """Pack each row into two arrays: its values (``cells``) and its subset numbers (``parts``).

    When serializing to Python, Spark recomputes the size of every column in a batch after each
    appended row. With one column per value, that costs more than reading and sending the data.
    """
    values = expr(
        f"array({', '.join(f'CAST({quoted(name)} AS double)' for name in columns)})"
    )
    subset_nos = array(*(when(condition, i) for i, condition in enumerate(conditions)))
    # array_compact also keeps this step out of whole-stage codegen, where long arrays build slowly.
    return rows.select(values.alias("cells"), array_compact(subset_nos).alias("parts"))


def _tally(
    rows: DataFrame,
    columns: Sequence[str],
    conditions: Sequence[Column],
    brackets: Sequence[tuple[float, float]],
) -> DataFrame:
    """Compute ``_COUNTS`` and the values ``inside`` the bracket per batch, subset and column."""
    num_columns = len(columns)
    schema = pa.schema(
        {
            COLUMN_NO: pa.int32(),
            **dict.fromkeys(_COUNTS, pa.int64()),
            "inside": pa.list_(pa.float64()),
        }
    )

    def summarize_column(column_no: int, values: np.ndarray, null_count: int) -> tuple:
        low, high = brackets[column_no]
        is_inside = (values > low) & (values < high)
        counts = map(
            np.count_nonzero, (values < low, values <= low, is_inside, values <= high)
        )
        return (
            column_no,
            len(values) - null_count,
            null_count,
            *counts,
            values[is_inside],
        )

    def to_matrix(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False).reshape(-1, num_columns)

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_values = batch["cells"].flatten()
            subset_nos = batch["parts"].flatten().to_numpy()
            values, is_null = to_matrix(flat_values), to_matrix(flat_values.is_null())
            for subset_no in np.unique(subset_nos):
                row_indices = (
                    batch["parts"]
                    .value_parent_indices()
                    .to_numpy()[subset_nos == subset_no]
                )
                null_counts = np.count_nonzero(is_null[row_indices], axis=0)
                column_stats = (
                    summarize_column(
                        subset_no * num_columns + i,
                        values[row_indices, i],
                        null_counts[i],
                    )
                    for i in range(num_columns)
                )
                yield pa.record_batch([*map(list, zip(*column_stats))], schema=schema)

    packed = _packed(rows, columns, conditions)
    counts_ddl = ", ".join(f"{name} bigint" for name in _COUNTS)
    return packed.mapInArrow(
        summarize_batches, f"{COLUMN_NO} int, {counts_ddl}, inside array<double>"
    )


def _median_ranks(counts: Row) -> tuple[int, int]:
    return (counts.n + 1) // 2, counts.n // 2 + 1


def _bracket_contains_median(counts: Row) -> bool:
    return all(
        counts.below < rank <= counts.through_high for rank in _median_ranks(counts)
    )


def _compute_medians_in_brackets(
    batch_stats: DataFrame,
    brackets: Sequence[tuple[float, float]],
    counts: Mapping[int, Row],
) -> dict[int, float]:
    """Compute medians for columns whose middle values lie within their brackets (inclusive)."""
    middle_values, local_ranks = {}, {}
    for column_no, row in counts.items():
        for i, global_rank in enumerate(_median_ranks(row)):
            local_rank = global_rank - row.through_low
            if 1 <= local_rank <= row.within:
                local_ranks[column_no, i] = local_rank
            else:
                middle_values[column_no, i] = brackets[column_no][local_rank > 0]

    def build_rank_sql(i: int) -> str:
        literals = (
            f"{local_ranks.get((column_no, i), 1)}L"
            for column_no in range(len(brackets))
        )
        return f"array({', '.join(literals)})[{COLUMN_NO}]"

    if local_ranks:
        unresolved = batch_stats.filter(
            col(COLUMN_NO).isin(*{column_no for column_no, _ in local_ranks})
        )
        candidates = unresolved.select(COLUMN_NO, explode("inside").alias("value"))
        order_stats = compute_order_statistics(
            candidates, [COLUMN_NO], [build_rank_sql(0), build_rank_sql(1)]
        ).collect()
        middle_values = {
            (row[COLUMN_NO], row.place): row.value for row in order_stats
        } | middle_values
    return {
        column_no: sum(middle_values[column_no, i] / 2 for i in (0, 1))
        for column_no in counts
    }
