"""Lookup statistics fitted on labelled transactions and used to compute features for new rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from riskloom import runtime
from riskloom.functions.behaviour import amount_features
from riskloom.functions.columns import row_count
from riskloom.operators.joins import (
    Lookup,
    materialize_lookup,
    join_lookup,
    filter_by_batch_keys,
    estimate_size_in_bytes,
)
from riskloom.operators.quantiles import compute_weighted_medians, medians
from riskloom.operators.reshape import (
    COLUMN_NO,
    column_name,
    unpivot_columns,
    add_missing_columns,
)
from riskloom.schema import ABSENT_COLUMNS, AMOUNT, category_columns, present_columns

AMOUNT_GROUP_COLUMNS = ("country", "channel")
SCOPE_KEY = ("scope", "group_value")
GLOBAL_SCOPE = "global"


def explode_amounts_by_scope(
    transactions: DataFrame, scopes: Sequence[str]
) -> DataFrame:
    """Return one row per transaction and scope with a non-null group, with the amount as ``value``.

    A scope is a column name, or 'global' with the single group 'all'.
    """
    scope_structs = [
        struct(
            lit(scope).alias("scope"),
            (lit("all") if scope == GLOBAL_SCOPE else col(scope)).alias("group_value"),
        )
        for scope in scopes
    ]
    # An all-null row affects no median, but ensures the global group exists even for empty input.
    null_row_df = transactions.sparkSession.range(1, numPartitions=1).select()
    amounts_df = transactions.select(
        AMOUNT, *(scope for scope in scopes if scope != GLOBAL_SCOPE)
    )
    padded_df = amounts_df.unionByName(null_row_df, allowMissingColumns=True)
    exploded_df = padded_df.select(
        inline(array(*scope_structs)), col(AMOUNT).alias("value")
    )
    return exploded_df.filter(col("group_value").isNotNull())


@dataclass(frozen=True)
class AmountMedians:
    """Median transaction amounts: overall, per country and per channel."""

    table: Lookup
    overall: float | None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        scopes: Sequence[str] = (GLOBAL_SCOPE, *AMOUNT_GROUP_COLUMNS),
    ) -> "AmountMedians":
        medians_df = medians(explode_amounts_by_scope(labelled_df, scopes), SCOPE_KEY)
        lookup_df = medians_df.select(*SCOPE_KEY, col("median").alias("amount_median"))
        return cls.from_table(runtime.checkpoint(lookup_df))

    @classmethod
    def from_table(cls, materialized_df: DataFrame) -> "AmountMedians":
        overall_expr = F.max(when(col("scope") == GLOBAL_SCOPE, col("amount_median")))
        size_bytes, median = materialized_df.agg(
            estimate_size_in_bytes(materialized_df), overall_expr
        ).first()
        return cls(Lookup(materialized_df, size_bytes), median)

    def with_medians(
        self, transactions: DataFrame, scopes: Sequence[str] = AMOUNT_GROUP_COLUMNS
    ) -> DataFrame:
        """Add ``<scope>_median``, null where the group is null, unseen or had no amounts."""
        joined_df = transactions
        for scope in scopes:
            scope_medians_df = self.table.rows.filter(col("scope") == scope).selectExpr(
                f"group_value AS {scope}", f"amount_median AS {scope}_median"
            )
            lookup = self.table.narrowed(scope_medians_df)
            joined_df = join_lookup(joined_df, lookup, [scope], key_source=transactions)
        return joined_df

    def with_features(self, transactions: DataFrame) -> DataFrame:
        """Add the amount features, falling back to the overall median where a group has none."""
        median_columns = [f"{scope}_median" for scope in AMOUNT_GROUP_COLUMNS]
        filled_medians = (
            coalesce(median, lit(self.overall)) for median in median_columns
        )
        joined_df = self.with_medians(transactions)
        return joined_df.withColumns(amount_features(*filled_medians)).drop(
            *median_columns
        )


@dataclass(frozen=True)
class CategoryShares:
    """Frequency encoding: each category's share of labelled rows, per column and including null."""

    table: DataFrame
    bytes_by_column: Mapping[str, int]
    # Minimum share for a value to count as common. A column has at most 1 / share such values.
    common_share: float = 1e-5

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, columns: Sequence[str] | None = None
    ) -> "CategoryShares":
        columns = category_columns(labelled_df) if columns is None else columns
        return cls.from_table(
            runtime.checkpoint(count_categories(labelled_df, columns)), columns
        )

    @classmethod
    def from_table(
        cls, materialized_df: DataFrame, columns: Sequence[str]
    ) -> "CategoryShares":
        sizes = dict(
            materialized_df.groupBy("column_name")
            .agg(estimate_size_in_bytes(materialized_df))
            .collect()
        )
        return cls(
            materialized_df, {column: sizes.get(column, 0) for column in columns}
        )

    @property
    def columns(self) -> list[str]:
        return list(self.bytes_by_column)

    @property
    def feature_names(self) -> list[str]:
        return [*map(_frequency_column_name, self.columns)]

    def with_features(self, transactions: DataFrame) -> DataFrame:
        """Add ``<column>_freq``: 0 for an unseen value, null if the row's source lacked the column.

        A high-cardinality column, such as email domain, can exceed the broadcast threshold. Its
        common values are still broadcast, so that only the few rows with a rare value are shuffled.
        """
        lookups = self._lookups()
        large_lookups = {
            column: lookup
            for column, lookup in lookups.items()
            if not lookup.fits_broadcast
        }
        small_lookups = {
            column: lookup
            for column, lookup in lookups.items()
            if column not in large_lookups
        }
        encoded_df = _join_frequencies(transactions, small_lookups)
        if large_lookups:
            is_common = col("column_name").isin(*large_lookups) & (
                col("share") >= self.common_share
            )
            common_lookup = materialize_lookup(self.table.filter(is_common))
            partly_encoded_df = _join_frequencies(
                encoded_df, dict.fromkeys(large_lookups, common_lookup)
            )
            freq_columns = [*map(_frequency_column_name, large_lookups)]
            has_rare_value = row_count(freq_columns, "IS NULL") > 0
            rare_df = _join_frequencies(
                partly_encoded_df.filter(has_rare_value).drop(*freq_columns),
                large_lookups,
            )
            encoded_df = partly_encoded_df.filter(~has_rare_value).unionByName(rare_df)

        def fill_frequency(column: str) -> Column:
            is_absent = array_contains(ABSENT_COLUMNS, column)
            return when(~is_absent, coalesce(_frequency_column_name(column), lit(0.0)))

        return encoded_df.withColumns(
            {
                _frequency_column_name(column): fill_frequency(column)
                for column in self.columns
            }
        )

    def medians(self, transactions: DataFrame) -> DataFrame:
        """Return the median of each of the ``feature_names``.

        Equivalent to ``compute_column_medians`` on the output of ``with_features``, but rows are
        counted by value first, so that each share is looked up per distinct value, not per row.
        """
        padded_df = add_missing_columns(
            transactions, dict.fromkeys(self.columns, "string")
        )
        name_expr = column_name(self.columns)
        counts_df = (
            unpivot_columns(padded_df, self.columns, "string", [ABSENT_COLUMNS])
            .groupBy(
                COLUMN_NO,
                "value",
                array_contains(ABSENT_COLUMNS, name_expr).alias("is_absent"),
            )
            .agg(count("*").alias("copies"))
        )
        join_condition = (name_expr == col("column_name")) & col("value").eqNullSafe(
            col("category")
        )
        shares_df = counts_df.join(self.table, join_condition, "left").selectExpr(
            COLUMN_NO, "IF(NOT is_absent, coalesce(share, 0d), NULL) AS value", "copies"
        )
        # Groups stay small: counts that sum to n rows have fewer than sqrt(2n) distinct values.
        return compute_weighted_medians(shares_df, [COLUMN_NO])

    def for_batch(self, transactions: DataFrame) -> "CategoryShares":
        """Return these shares, filtered to the batch's values if they are too large to broadcast."""
        if all(lookup.fits_broadcast for lookup in self._lookups().values()):
            return self
        values_df = unpivot_columns(
            transactions, present_columns(transactions, self.columns), "string"
        )
        hashed_df = self.table.withColumn("hash", xxhash64("category"))
        matched_df = filter_by_batch_keys(
            hashed_df, values_df.select(xxhash64("value").alias("hash")), "hash"
        )
        return self.from_table(
            runtime.checkpoint(matched_df.drop("hash")), self.columns
        )

    def _lookups(self) -> dict[str, Lookup]:
        return {
            column: Lookup(self.table.filter(col("column_name") == column), size_bytes)
            for column, size_bytes in self.bytes_by_column.items()
        }


def count_categories(transactions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` and ``share`` for each ``column_name`` and ``category``."""
    total_count = transactions.select(count("*")).scalar()
    return (
        unpivot_columns(transactions, columns, "string")
        .groupBy(COLUMN_NO, "value")
        .agg(count("*").alias("n"))
        .select(
            column_name(columns).alias("column_name"),
            col("value").alias("category"),
            "n",
            (col("n") / total_count).alias("share"),
        )
    )


def _frequency_column_name(column: str) -> str:
    return f"{column}_freq"


def _join_frequencies(df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Add each column's frequency from its lookup, or null where the value has no match."""
    join_keys = {column: f"_{column}_text" for column in lookups}
    keyed_df = df.withColumns(
        {key: col(column).cast("string") for column, key in join_keys.items()}
    )
    encoded_df = keyed_df
    for column, lookup in lookups.items():
        shares_df = lookup.rows.filter(col("column_name") == column).select(
            "category", "share"
        )
        column_lookup = lookup.narrowed(
            shares_df.toDF(join_keys[column], _frequency_column_name(column))
        )
        encoded_df = join_lookup(
            encoded_df, column_lookup, [join_keys[column]], key_source=keyed_df
        )
    return encoded_df.drop(*join_keys.values())
