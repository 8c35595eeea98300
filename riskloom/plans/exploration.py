"""Exploratory analysis jobs: fraud rates by segment, predictive signals and target leakage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom import runtime
from riskloom.functions import behaviour
from riskloom.operators import identity, quality, screening, segments, signals
from riskloom.operators.reshape import union_transactions
from riskloom.plans.catalog import job
from riskloom.schema import (
    AMOUNT,
    ANONYMOUS_MEASURES,
    ID,
    LABELLED,
    RECIPIENT_AGE,
    SESSIONS,
    UNLABELLED,
    numeric_columns,
    present_columns,
)
from riskloom.sources.sinks import OutputFolder
from riskloom.sources.tables import read_model_inputs, read_all_transactions, read_table

SHORTLIST_SIZE = 15


@job
def exploratory_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploratory report tables and return fraud rates by decile for five signals.

    The signals are relative amount, recipient age, sender history, failed identity checks and
    total activity. The model's features are derived from them.
    """
    output = OutputFolder.for_job(spark, output_dir, "exploration")
    inputs = read_model_inputs(spark, data_dir)
    labelled, unlabelled, sessions = inputs.values()
    transactions = union_transactions(labelled, unlabelled)
    table_builders = {
        "decile_profiles": partial(_profile_signal_deciles, labelled),
        "single_column_shortlist": partial(_shortlist_by_average_precision, labelled),
        "input_shapes": partial(quality.per_table, quality.shape, inputs),
        "portfolio_baseline": partial(segments.baseline, transactions),
        "channel_fraud_rates": partial(segments.ranked_segments, labelled, "channel"),
        "identity_feed_audit": partial(identity.audit_feed, transactions, sessions),
        "identity_profile": partial(identity.profile_sessions, sessions),
        "review_flag_audit": partial(
            segments.review_flag_leakage, labelled, unlabelled
        ),
        **{
            f"{name}_preview": partial(quality.preview, df)
            for name, df in inputs.items()
        },
    }

    def write_report(name: str) -> DataFrame:
        return output.write_table(name, table_builders[name]())

    deciles, *_ = runtime.run_concurrently(
        spark, *(partial(write_report, name) for name in table_builders)
    )
    return deciles


@job
def input_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the three model inputs."""
    return quality.per_table(quality.shape, read_model_inputs(spark, data_dir))


@job
def portfolio_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline row counts, fraud rate and time ranges.

    ``test_after_train`` checks that the test period starts after the training period ends.
    """
    return segments.baseline(read_all_transactions(spark, data_dir))


@job
def channel_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the payment channels by fraud rate, with each one's row count and median amount."""
    return segments.ranked_segments(read_table(spark, data_dir, LABELLED), "channel")


@job
def segment_fraud_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud lift for each categorical column value and country/channel pair.

    ``lift`` is the segment's fraud rate divided by the overall rate. Small segments are not
    filtered out, so check the sample size ``n``.
    """
    return segments.compute_segment_lift(read_table(spark, data_dir, LABELLED))


@job
def weekly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly and cumulative fraud rate for each channel.

    Drift in the rate is the reason for a time-based validation split rather than a random one.
    """
    return segments.compute_weekly_trend(
        read_table(spark, data_dir, LABELLED), "channel"
    )


@job
def amount_to_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of each labelled amount to its country median and its channel median.

    The ratios are comparable across currencies. Unlike the model features, they have no fallback
    for a missing median.
    """
    ratios = signals.with_amount_ratios(read_table(spark, data_dir, LABELLED))
    return ratios.select(ID, "amt_vs_country_median", "amt_vs_channel_median")


@job
def behaviour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each labelled transaction's match flags and velocity counts for exploration.

    Unlike the model features, a statistic that is undefined because of missing inputs stays null.
    """
    profiled = signals.with_behaviour_summaries(read_table(spark, data_dir, LABELLED))
    return profiled.select(
        ID, *behaviour.match_flag_profile(), *behaviour.velocity_profile()
    )


@job
def amount_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank labelled transactions by amount, with deciles and ascending and descending percentiles.

    Ties are ranked by id but share the same percentiles. Rows with a null amount get nulls.
    """
    ranks = signals.rank_by_column(read_table(spark, data_dir, LABELLED), AMOUNT)
    return ranks.withColumnRenamed("rank", "amount_rank")


@job
def compound_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates by amount decile, recipient-age decile and failed identity check count.

    Moderate risk factors that combine into high risk motivate the interaction features. Null
    values are assigned to decile -1.
    """
    decile_cols = {
        "amount_decile": "amt_vs_country_median",
        "age_decile": RECIPIENT_AGE,
    }
    signals_df = _with_signals(read_table(spark, data_dir, LABELLED))
    return signals.compute_decile_grid(signals_df, decile_cols, by=["m_false_count"])


@job
def class_conditional_profile(
    spark: SparkSession, data_dir: str, extra_columns: str = ""
) -> DataFrame:
    """Compute each numeric column's missing percentage and its median per class."""
    labelled = read_table(spark, data_dir, LABELLED.with_extras(extra_columns))
    return screening.profile_columns_by_class(labelled, numeric_columns(labelled))


@job
def univariate_screen(
    spark: SparkSession, data_dir: str, extra_columns: str = ""
) -> DataFrame:
    """Rank the numeric columns by univariate average precision.

    High-scoring columns are candidate features. An implausibly high score, like the review
    flag's, indicates target leakage.
    """
    labelled = read_table(spark, data_dir, LABELLED.with_extras(extra_columns))
    ranking = screening.rank_by_average_precision(labelled, numeric_columns(labelled))
    return ranking.drop(*screening.PROFILE_COLUMNS)


@job
def v_block_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the anonymised V columns to find redundant ones.

    The columns are sparse, so each pair uses all rows where both values are non-null.
    """
    labelled = read_table(spark, data_dir, LABELLED)
    return screening.compute_pairwise_correlations(
        labelled, present_columns(labelled, ANONYMOUS_MEASURES)
    )


@job
def identity_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and distinct transaction ids, and compute train and test session coverage.

    More sessions than ids means that joining the raw feed would duplicate transaction rows.
    """
    return identity.audit_feed(
        read_all_transactions(spark, data_dir), read_table(spark, data_dir, SESSIONS)
    )


@job
def identity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sessions by transaction id, with a mean and missing rate per numeric column."""
    return identity.profile_sessions(read_table(spark, data_dir, SESSIONS))


@job
def identity_footprint_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates grouped by each transaction's session count and device count."""
    labelled, sessions = (
        read_table(spark, data_dir, table) for table in (LABELLED, SESSIONS)
    )
    session_counts = identity.with_session_counts(labelled, sessions)
    return segments.compute_fraud_rates(
        session_counts, ["session_count", "device_count"]
    )


@job
def review_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the review flag for target leakage.

    The flag almost determines the label but is unavailable at scoring time, so it must not be
    used as a feature.
    """
    labelled, unlabelled = (
        read_table(spark, data_dir, table) for table in (LABELLED, UNLABELLED)
    )
    return segments.review_flag_leakage(labelled, unlabelled)


def _with_signals(labelled: DataFrame) -> DataFrame:
    return signals.with_behaviour_summaries(
        signals.with_amount_ratios(labelled, ["country"])
    )


def _profile_signal_deciles(labelled: DataFrame) -> DataFrame:
    return signals.decile_profiles(_with_signals(labelled), signals.EXPLORATORY_SIGNALS)


def _shortlist_by_average_precision(labelled: DataFrame) -> DataFrame:
    ranking = screening.rank_by_average_precision(labelled, numeric_columns(labelled))
    return ranking.filter(col("ap_rank") <= SHORTLIST_SIZE)
