"""Per-transaction behavioural features, as named column expressions.

Model features impute missing values with a neutral default. The exploratory profiles at the end
of the module preserve nulls, so analysts can distinguish missing values from zeros.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from riskloom.functions.columns import row_count, row_sum
from riskloom.functions.numeric import ratio_or_zero
from riskloom.schema import (
    ABSENT_COLUMNS,
    AMOUNT,
    MATCH_FLAGS,
    RECIPIENT_AGE,
    SENDER_HISTORY,
    VELOCITY_COUNTS,
)

# Maps each interaction feature to the two features it multiplies.
INTERACTIONS = {
    "amount_x_recipient_risk": ("amount_vs_country_median", "recipient_risk"),
    "amount_x_identity_risk": ("amount_vs_country_median", "identity_false_rate"),
    "velocity_x_identity_risk": ("log_velocity_total", "identity_false_rate"),
    "amount_x_velocity": ("amount_vs_country_median", "log_velocity_total"),
}


def _clip_at_zero(value: Column) -> Column:
    """Return ``max(value, 0)``, treating null as 0."""
    return greatest(value, lit(0.0))


def _source_column_count(columns: Sequence[str]) -> Column:
    """Count how many of the given columns were present in the row's source schema."""
    terms = (
        f"IF(array_contains({ABSENT_COLUMNS}, '{column}'), 0, 1)" for column in columns
    )
    return expr(" + ".join(terms))


def mismatch_count() -> Column:
    """Count the identity match flags that are exactly 'F'."""
    return row_count(MATCH_FLAGS, "= 'F'")


def amount_features(
    country_median: Column, channel_median: Column
) -> dict[str, Column]:
    """Return the log amount and amount-to-median ratios, which are null if the amount is null."""
    amount = col(AMOUNT)
    return {
        "log_transaction_amount": log1p(when(amount < 0, 0.0).otherwise(amount)),
        "amount_vs_country_median": try_divide(amount, country_median),
        "amount_vs_channel_median": try_divide(amount, channel_median),
    }


def maturity_features() -> dict[str, Column]:
    """Return sender and recipient maturity features. A null recipient age is treated as 0."""
    age = _clip_at_zero(col(RECIPIENT_AGE))
    return {
        "sender_maturity_score": log1p(_clip_at_zero(col(SENDER_HISTORY))),
        "recipient_maturity_score": log1p(age),
        "recipient_risk": 1 / (age + 1),
    }


def velocity_features() -> dict[str, Column]:
    """Aggregate the velocity counts. Nulls count as 0; columns absent from the source are ignored."""
    total = row_sum(VELOCITY_COUNTS)
    num_columns = _source_column_count(VELOCITY_COUNTS)
    zero_if_any_null = when(
        row_count(VELOCITY_COUNTS, "IS NOT NULL") < num_columns, 0.0
    )
    return {
        "velocity_mean": ratio_or_zero(total, num_columns),
        "velocity_max": coalesce(
            greatest(zero_if_any_null, *VELOCITY_COUNTS), lit(0.0)
        ),
        "log_velocity_total": log1p(_clip_at_zero(total)),
    }


def match_flag_features() -> dict[str, Column]:
    """Return counts and rates of available and failed identity checks."""
    failed_count = mismatch_count()
    available_count = row_count(MATCH_FLAGS, "IS NOT NULL")
    return {
        "m_false_count": failed_count,
        "m_available_count": available_count,
        "identity_false_rate": ratio_or_zero(failed_count, available_count),
        "identity_completeness": ratio_or_zero(
            available_count, _source_column_count(MATCH_FLAGS)
        ),
    }


def own_features() -> dict[str, Column]:
    """Return the features that depend only on the current row."""
    return maturity_features() | velocity_features() | match_flag_features()


def interaction_features() -> dict[str, Column]:
    """Return products of existing feature columns, to capture moderate risks that compound."""
    return {
        name: col(left) * col(right) for name, (left, right) in INTERACTIONS.items()
    }


def match_flag_profile() -> dict[str, Column]:
    """Summarise the match flags for exploration. The rate is null if no flag is 'T' or 'F'."""
    failed_count = mismatch_count()
    passed_count = row_count(MATCH_FLAGS, "= 'T'")
    return {
        "m_false_count": failed_count,
        "m_true_count": passed_count,
        "m_missing_count": _source_column_count(MATCH_FLAGS)
        - row_count(MATCH_FLAGS, "IS NOT NULL"),
        "m_match_rate": try_divide(passed_count, passed_count + failed_count),
    }


def velocity_profile() -> dict[str, Column]:
    """Summarise the velocity counts for exploration. The maximum is null if all counts are null."""
    return {
        "c_total": row_sum(VELOCITY_COUNTS, "bigint"),
        "c_max": greatest(*VELOCITY_COUNTS),
        "c_nonzero_count": row_count(VELOCITY_COUNTS, "> 0"),
    }
