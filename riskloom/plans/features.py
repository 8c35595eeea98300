"""Jobs that build the full feature table and the individual feature groups.

All lookups and statistics are fitted on the labelled transactions only.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom import runtime
from riskloom.functions import behaviour
from riskloom.functions.columns import to_array_column
from riskloom.model.bundle import get_lookup_tables
from riskloom.model.reports import ENGINEERED_FEATURES_TABLE
from riskloom.operators import identity, signals
from riskloom.operators.features import (
    AMOUNT_FEATURES,
    ENGINEERED_FEATURES,
    INTERACTION_FEATURES,
    VELOCITY_FEATURES,
    FeatureBuilder,
)
from riskloom.operators.lookups import AmountMedians, CategoryShares, count_categories
from riskloom.operators.reshape import create_column_names_df
from riskloom.plans.catalog import job
from riskloom.plans.ingestion import load_transaction_lines
from riskloom.schema import DATASET, ID, LABEL, LABELLED, SESSIONS, category_columns
from riskloom.sources.delivered import LINE_KEY
from riskloom.sources.sinks import OutputFolder
from riskloom.sources.tables import read_all_transactions, read_table

_ROW_KEY = (DATASET, ID)


@job
def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the feature table for all transactions, along with its lookup tables.

    The written table has one column per feature; the result packs them into an array in model
    order. Nulls are not imputed, and no feature uses the label or the review flag.
    """
    output = OutputFolder.for_job(spark, output_dir, "feature-table")
    rollup = identity.aggregate_sessions(read_table(spark, data_dir, SESSIONS))
    builder, stored_rollup, transactions = runtime.run_concurrently(
        spark,
        lambda: FeatureBuilder.fit(read_table(spark, data_dir, LABELLED), rollup),
        lambda: output.write_table("identity_rollup", rollup),
        lambda: read_all_transactions(spark, data_dir),
    )
    keep_cols = [*_ROW_KEY, LABEL]
    tables = get_lookup_tables(builder)
    builder = builder.with_rollup(stored_rollup).for_whole_table()
    tables["features"] = builder.transform(transactions, keep_cols)
    stored_tables, *_ = runtime.run_concurrently(
        spark,
        lambda: output.write_tables(tables),
        lambda: output.write_csv(
            "feature_order", create_column_names_df(spark, builder.feature_names)
        ),
        lambda: output.write_csv(
            ENGINEERED_FEATURES_TABLE,
            create_column_names_df(spark, ENGINEERED_FEATURES),
        ),
    )
    return stored_tables["features"].select(
        *keep_cols, to_array_column(builder.feature_names).alias("features")
    )


@job
def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twenty engineered behavioural features for each transaction, one per column."""
    rollup = identity.aggregate_sessions(read_table(spark, data_dir, SESSIONS))
    # Fit on the required columns only, to avoid shuffling the raw numeric columns.
    labelled = read_table(spark, data_dir, LABELLED).select(*LABELLED.required)
    builder = FeatureBuilder.fit(labelled, rollup)
    features = builder.transform(read_all_transactions(spark, data_dir), _ROW_KEY)
    return features.select(*_ROW_KEY, *ENGINEERED_FEATURES)


@job
def identity_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate device sessions to one row per transaction id and write the result for scoring.

    Sessions are not deduplicated, because repeated retries are themselves a fraud signal.
    """
    output = OutputFolder.for_job(spark, output_dir, "identity-rollup")
    rollup = identity.aggregate_sessions(read_table(spark, data_dir, SESSIONS))
    return output.write_table("identity_rollup", rollup)


@job
def identity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join session features to the transactions, keeping exactly one row per transaction.

    Having no sessions is itself a signal: counts default to 0 and missing rates to 1.
    """
    rollup = identity.aggregate_sessions(read_table(spark, data_dir, SESSIONS))
    joined = identity.with_identity(
        read_all_transactions(spark, data_dir).select(*_ROW_KEY), rollup
    )
    return joined.select(*_ROW_KEY, *joined.drop(*_ROW_KEY).columns)


@job
def amount_reference_medians(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the exact median amount: overall, per country and per channel.

    Currency scales differ tenfold, so amounts must be normalised by these medians.
    """
    output = OutputFolder.for_job(spark, output_dir, "amount-medians")
    medians = AmountMedians.fit(read_table(spark, data_dir, LABELLED))
    return output.write_table("amount_medians", medians.table.rows)


@job
def category_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write the relative frequency of each value in each categorical column.

    Null is its own category. Misspellings are not corrected, because their rarity is a signal.
    """
    output = OutputFolder.for_job(spark, output_dir, "category-shares")
    labelled = read_table(spark, data_dir, LABELLED)
    shares = count_categories(labelled, category_columns(labelled))
    return output.write_table("category_shares", shares)


@job
def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log amount and the amount's ratios to its country and channel medians.

    An unknown country or channel falls back to the overall median. A median of 0 gives a null
    ratio.
    """
    return _load_with_amount_features(spark, data_dir).select(
        *_ROW_KEY, *AMOUNT_FEATURES
    )


@job
def maturity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender and recipient account maturity features for each transaction.

    Fraud is more common with new accounts, so a null recipient age gets the highest risk.
    """
    return _compute_row_features(spark, data_dir, behaviour.maturity_features())


@job
def velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and log total of each transaction's eight velocity counts."""
    return _compute_row_features(spark, data_dir, behaviour.velocity_features())


@job
def match_flag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the performed and failed identity checks for each transaction."""
    return _compute_row_features(spark, data_dir, behaviour.match_flag_features())


@job
def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise interactions of relative amount, recipient risk, failed checks and velocity.

    Shallow trees can use a product in one split, whereas its factors would need several.
    """
    base_features = _load_with_amount_features(spark, data_dir).withColumns(
        behaviour.own_features()
    )
    features = base_features.withColumns(behaviour.interaction_features())
    return features.select(*_ROW_KEY, *INTERACTION_FEATURES)


@job
def frequency_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each categorical column as its value's relative frequency in the labelled rows.

    This yields one feature per column regardless of cardinality. Unseen values are encoded as 0.
    """
    shares = CategoryShares.fit(read_table(spark, data_dir, LABELLED))
    encoded = shares.with_features(read_all_transactions(spark, data_dir))
    return encoded.select(*_ROW_KEY, *shares.feature_names)


@job
def candidate_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binary flags for the riskiest decile of five signals, plus three combined flags.

    Unlike a score, a flag can be explained to a customer. Cutoffs are fitted on the labelled rows,
    and ties may cause more than 10% of rows to be flagged.
    """
    labelled = read_table(spark, data_dir, LABELLED)
    flagged = signals.with_risk_flags(read_all_transactions(spark, data_dir), labelled)
    return flagged.select(*_ROW_KEY, *signals.RISK_FLAGS)


@job
def partial_file_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the features of ingested CSV rows that depend on which columns the file contains.

    Count and flag columns absent from the file are excluded from means, whereas empty values are
    included. An absent categorical column gets a null frequency, to be imputed like any other null.
    """
    output = OutputFolder.for_job(spark, output_dir, "partial-files")
    labelled = read_table(spark, data_dir, LABELLED)
    lines, shares = runtime.run_concurrently(
        spark,
        lambda: load_transaction_lines(data_dir, output),
        lambda: CategoryShares.fit(labelled, ["card_bank", "r_emaildomain"]),
    )
    return (
        shares.with_features(lines)
        .withColumns(behaviour.velocity_features() | behaviour.match_flag_features())
        .select(
            *LINE_KEY,
            ID,
            *VELOCITY_FEATURES,
            "identity_false_rate",
            "identity_completeness",
            *shares.feature_names,
        )
    )


def _compute_row_features(
    spark: SparkSession, data_dir: str, features: dict[str, Column]
) -> DataFrame:
    return (
        read_all_transactions(spark, data_dir)
        .withColumns(features)
        .select(*_ROW_KEY, *features)
    )


def _load_with_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    medians = AmountMedians.fit(read_table(spark, data_dir, LABELLED))
    return medians.with_features(read_all_transactions(spark, data_dir))
