"""Feature engineering shared by training and all scoring modes."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from riskloom import runtime
from riskloom.errors import ConfigurationError
from riskloom.functions import behaviour
from riskloom.functions.columns import quoted
from riskloom.operators.id_ranges import RANGE_NO, IdRanges
from riskloom.operators.identity import NO_SESSION_DEFAULTS, with_identity
from riskloom.operators.joins import (
    Lookup,
    materialize_lookup,
    lookup_from_materialized,
    filter_by_batch_keys,
)
from riskloom.operators.lookups import (
    AMOUNT_GROUP_COLUMNS,
    AmountMedians,
    CategoryShares,
)
from riskloom.operators.reshape import add_missing_columns, apply_with_packed_columns
from riskloom.schema import (
    ABSENT_COLUMNS,
    AMOUNT,
    DATASET,
    ID,
    SESSION_MEASURES,
    UNLABELLED,
    Feed,
    passthrough_columns,
    present_columns,
    require_columns,
)

# Derived features by group, each in model input order.
AMOUNT_FEATURES = (
    "log_transaction_amount",
    "amount_vs_country_median",
    "amount_vs_channel_median",
)
MATURITY_FEATURES = (
    "sender_maturity_score",
    "recipient_maturity_score",
    "recipient_risk",
)
VELOCITY_FEATURES = ("velocity_mean", "velocity_max", "log_velocity_total")
MATCH_FLAG_FEATURES = (
    "m_false_count",
    "m_available_count",
    "identity_false_rate",
    "identity_completeness",
)
PRESENCE_FEATURES = ("has_identity_record", "identity_table_completeness")
INTERACTION_FEATURES = tuple(behaviour.INTERACTIONS)
BEHAVIOUR_FEATURES = (
    *AMOUNT_FEATURES,
    *MATURITY_FEATURES,
    *VELOCITY_FEATURES,
    *MATCH_FLAG_FEATURES,
    *PRESENCE_FEATURES,
    *INTERACTION_FEATURES,
)
# Features that reports list as engineered, in report order.
ENGINEERED_FEATURES = (
    *AMOUNT_FEATURES,
    *MATURITY_FEATURES,
    *VELOCITY_FEATURES,
    *MATCH_FLAG_FEATURES,
    "session_count",
    *PRESENCE_FEATURES,
    *INTERACTION_FEATURES,
)

_AMOUNT_GROUP = (*AMOUNT_FEATURES, *INTERACTION_FEATURES)
# Column names reserved for the columns that feature building generates.
_RESERVED_NAMES = {
    *BEHAVIOUR_FEATURES,
    *NO_SESSION_DEFAULTS,
    *(f"agg_{measure}" for measure in SESSION_MEASURES),
    *(f"{column}_freq" for column in UNLABELLED.columns),
    *(f"{group_col}_median" for group_col in AMOUNT_GROUP_COLUMNS),
    *(ABSENT_COLUMNS, DATASET, RANGE_NO, "is_training"),
}


def extend_feed(feed: Feed, extra_columns: str) -> Feed:
    """Extend a transaction feed's schema with custom columns, each of which becomes a feature."""
    return feed.with_extras(extra_columns, _RESERVED_NAMES)


@dataclass(frozen=True)
class FeatureBuilder:
    """Holds the fitted state needed to transform transactions into features."""

    amount_medians: AmountMedians
    category_shares: CategoryShares
    identity_rollup: DataFrame
    feature_names: tuple[str, ...]
    # Set if the stored rollup is range-partitioned by id.
    rollup_ranges: IdRanges | None = None
    # The full rollup, or the subset needed by one batch. Set once its size is known.
    sized_rollup: Lookup | None = None

    @classmethod
    def fit(cls, labelled: DataFrame, identity_rollup: DataFrame) -> "FeatureBuilder":
        """Fit on labelled rows. Their schema determines the features; the labels are not used."""
        require_columns(labelled.columns, UNLABELLED)
        amount_medians, category_shares = runtime.run_concurrently(
            labelled.sparkSession,
            lambda: AmountMedians.fit(labelled),
            lambda: CategoryShares.fit(labelled),
        )
        feature_names = (
            *passthrough_columns(labelled),
            *(
                column
                for column in identity_rollup.columns
                if column not in (ID, RANGE_NO)
            ),
            *BEHAVIOUR_FEATURES,
            *category_shares.feature_names,
        )
        if duplicates := sorted(
            {name for name in feature_names if feature_names.count(name) > 1}
        ):
            raise ConfigurationError(
                f"Columns are named like derived features: {duplicates}"
            )
        return cls(amount_medians, category_shares, identity_rollup, feature_names)

    def transform(
        self,
        transactions: DataFrame,
        keep: Sequence[str] = (ID,),
        only: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return one row per transaction: the ``keep`` columns, then features as nullable doubles.

        The identity join is the only full shuffle. It runs last, after string columns have been
        encoded as numbers. Pass ``only`` to select a subset of features and keep the rest out of
        that shuffle.
        """

        def join_lookups(rows: DataFrame) -> DataFrame:
            return self._with_identity(
                self._with_references(rows), transactions.select(ID)
            )

        return self._build(transactions, only or self.feature_names, keep, join_lookups)

    def feature_groups(self, transactions: DataFrame) -> list[DataFrame]:
        """Return the ``transform`` features as two DataFrames without keys, for column statistics.

        Session features need not be joined to the other features, so only ids are shuffled.
        """
        session_df = self._session_group(transactions, ())
        non_session_cols = [
            name for name in self.feature_names if name not in session_df.columns
        ]
        return [
            self._build(transactions, non_session_cols, (), self._with_references),
            session_df,
        ]

    def unfitted_groups(
        self, transactions: DataFrame, keep: Sequence[str]
    ) -> list[DataFrame]:
        """Return ``feature_groups`` plus ``keep``, without the amount group and category shares.

        The remaining features do not depend on the data that the builder was fitted on.
        """
        session_df = self._session_group(transactions, keep)
        lookup_cols = {
            *session_df.columns,
            *_AMOUNT_GROUP,
            *self.category_shares.feature_names,
        }
        row_level_cols = [
            name for name in self.feature_names if name not in lookup_cols
        ]
        rows = add_missing_columns(transactions).withColumns(behaviour.own_features())
        return [align_features(rows, row_level_cols, keep), session_df]

    def amount_group(self, transactions: DataFrame) -> DataFrame:
        """Return the features covered by neither ``unfitted_groups`` nor the category shares."""
        return self._build(
            transactions, _AMOUNT_GROUP, (), self.amount_medians.with_features
        )

    def for_batch(self, transactions: DataFrame) -> "FeatureBuilder":
        """Return a copy with the unbounded lookups filtered to one batch, which may be far smaller."""
        if self.rollup_ranges:
            # Checkpoint the ids: every micro-batch scan reads all columns, whatever the projection.
            ids = runtime.checkpoint(transactions.select(ID))
            rollup = self.rollup_ranges.narrow(self.identity_rollup, ids)
        else:
            rollup = filter_by_batch_keys(self.identity_rollup, transactions, ID)
        shares = self.category_shares.for_batch(transactions)
        return replace(
            self, category_shares=shares, sized_rollup=materialize_lookup(rollup)
        )

    def for_whole_table(self) -> "FeatureBuilder":
        """Return a copy that records the stored rollup's size, so the join can be planned for it."""
        return replace(
            self, sized_rollup=lookup_from_materialized(self.identity_rollup)
        )

    def with_rollup(self, identity_rollup: DataFrame) -> "FeatureBuilder":
        return replace(
            self, identity_rollup=identity_rollup, rollup_ranges=None, sized_rollup=None
        )

    def _build(
        self,
        transactions: DataFrame,
        names: Sequence[str],
        keep: Sequence[str],
        join_lookups: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        require_columns(transactions.columns, UNLABELLED)
        expected_types = {
            **dict.fromkeys(self.category_shares.columns, "string"),
            **UNLABELLED.types,
        }
        rows = add_missing_columns(transactions, expected_types).withColumns(
            behaviour.own_features()
        )
        required = dict.fromkeys(
            [
                *keep,
                ID,
                ABSENT_COLUMNS,
                AMOUNT,
                *AMOUNT_GROUP_COLUMNS,
                *self.category_shares.columns,
            ]
        )
        precomputed = [
            name
            for name in present_columns(rows, self.feature_names)
            if name not in required
        ]
        # Spark prunes unused columns but not unused array elements, so pack only requested features.
        packed = [name for name in precomputed if name in names]
        rows = apply_with_packed_columns(
            rows.selectExpr(*map(quoted, [*required, *precomputed])),
            packed,
            join_lookups,
        )
        return align_features(
            rows.withColumns(behaviour.interaction_features()), names, keep
        )

    def _session_group(self, transactions: DataFrame, keep: Sequence[str]) -> DataFrame:
        session_cols = {*self.identity_rollup.columns, *PRESENCE_FEATURES}
        session_features = [name for name in self.feature_names if name in session_cols]
        ids = transactions.select(ID, *keep)
        return align_features(self._with_identity(ids, ids), session_features, keep)

    def _with_references(self, rows: DataFrame) -> DataFrame:
        return self.category_shares.with_features(
            self.amount_medians.with_features(rows)
        )

    def _with_identity(self, rows: DataFrame, ids: DataFrame) -> DataFrame:
        return with_identity(rows, self.sized_rollup or self.identity_rollup, ids)


def align_features(
    rows: DataFrame, feature_names: Sequence[str], keep: Sequence[str] = (ID,)
) -> DataFrame:
    """Select ``keep``, then the named features as doubles; missing columns and NaN become null."""
    present = set(rows.columns)

    def feature_sql(name: str) -> str:
        value = quoted(name) if name in present else "NULL"
        return f"nanvl(CAST({value} AS double), NULL) AS {quoted(name)}"

    return rows.selectExpr(*map(quoted, keep), *map(feature_sql, feature_names))


def impute_features(
    rows: DataFrame, fill_values: Mapping[str, float], keep: Sequence[str] = (ID,)
) -> DataFrame:
    """Select ``keep`` and a ``features`` array in ``fill_values`` order, imputing nulls and NaN."""
    imputed = (
        f"coalesce({quoted(name)}, double('{fill!r}'))"
        for name, fill in fill_values.items()
    )
    aligned = align_features(rows, list(fill_values), keep)
    return aligned.selectExpr(
        *map(quoted, keep), f"array({', '.join(imputed)}) AS features"
    )
