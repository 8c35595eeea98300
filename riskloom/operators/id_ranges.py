"""Range partitioning by transaction id, so that a batch reads only the partitions it needs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from statistics import median

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, zeroifnull

from riskloom import runtime
from riskloom.operators.joins import filter_by_batch_keys
from riskloom.schema import ID

RANGE_NO = "range_no"

# Spare ranges of median width extend past the fitted ids: one per fitted range, with this minimum.
_MIN_SPARE_RANGES = 64


@dataclass(frozen=True)
class IdRanges:
    """Id ranges defined by ascending ``bounds``. The first and last ranges are open-ended."""

    bounds: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame) -> "IdRanges":
        """Fit ranges with roughly equal row counts, plus spare ranges for future ids."""
        range_count = (
            math.ceil(df.count() / runtime.get_rows_per_range(df.sparkSession)) or 1
        )
        probabilities = [i / range_count for i in range(range_count + 1)]
        quantiles = df.approxQuantile(ID, probabilities, 0.05 / range_count) or [
            0.0,
            0.0,
        ]
        width = median(high - low for low, high in pairwise(quantiles)) + 1
        spare_bounds = (
            quantiles[-1] + 1 + width * i
            for i in range(max(range_count, _MIN_SPARE_RANGES))
        )
        return cls(sorted({*quantiles[1:-1], *spare_bounds}))

    def cluster(self, df: DataFrame) -> DataFrame:
        """Add ``range_no``, then rebalance and sort the rows for a write partitioned by it."""
        return (
            self._numbered(df)
            .hint("rebalance", RANGE_NO)
            .sortWithinPartitions(RANGE_NO, ID)
        )

    def narrow(self, table: DataFrame, batch: DataFrame) -> DataFrame:
        """Filter a range-partitioned table to the ids in ``batch``, pruning all other partitions."""
        ids = self._numbered(batch.select(ID).dropna())
        batch_ranges = ids.agg(collect_set(RANGE_NO)).first()[0]
        return filter_by_batch_keys(
            table.filter(col(RANGE_NO).isin(batch_ranges)), batch, ID
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        splits = [-math.inf, *self.bounds, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol=RANGE_NO, outputCol="_found")
        bucketed = bucketizer.transform(df.withColumn(RANGE_NO, zeroifnull(ID)))
        return bucketed.withColumn(RANGE_NO, col("_found").cast("int")).drop("_found")
