"""Helpers for running streaming queries with exactly-once output across restarts.

Spark records each micro-batch's input before running it, and replays that same input after a
failure. Micro-batch n is committed as batch n of its tables, so replays can be detected.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.batch_table import BatchTable


def start(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass new and updated rows to ``write_batch``, checkpointing under ``folder``.

    ``every`` is the processing-time trigger interval, such as "1 minute". If omitted, the query
    processes all available input and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def start_table_stream(
    table: BatchTable, df: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch to ``table`` exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Stateful operators only advance their state when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_df)

    table.expected_schema = df.schema
    return start(df, write_batch, folder, every)


def deduplicate_stream(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication shuffles all rows with the same key to one task. Deduplicating each
    Arrow batch first keeps heavily duplicated keys from skewing that shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(batches):
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
