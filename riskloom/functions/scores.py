"""Map fraud scores to risk bands, actions, histogram bins and threshold steps.

Spark orders NaN above every number, so each function here treats NaN as a missing score.
"""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import greatest, isnan, least, lit, rint, when

# Alert threshold for models that do not specify one.
DEFAULT_THRESHOLD = 0.75

# Risk bands in ascending severity, and the inclusive lower bound of each band after the first.
RISK_BANDS = ("Low", "Medium", "High", "Critical")
BAND_LOWER_BOUNDS = {"Medium": 0.40, "High": 0.70, "Critical": 0.90}

# Candidate alert thresholds: 0.05, 0.06, ..., 0.95.
MIN_THRESHOLD = 0.05
MAX_THRESHOLD = 0.95
THRESHOLD_COUNT = 91
_THRESHOLD_STEP = (MAX_THRESHOLD - MIN_THRESHOLD) / (THRESHOLD_COUNT - 1)

# Histogram bins are right-closed. The first label starts just below 0 so that it includes 0.
BIN_EDGES = tuple(i / 10 for i in range(11))
BIN_LABELS = tuple(
    f"({low}, {high}]" for low, high in pairwise((-0.001, *BIN_EDGES[1:]))
)


def is_score_present(score: Column) -> Column:
    return score.isNotNull() & ~isnan(score)


def is_probability(score: Column) -> Column:
    """Return whether the score is in [0, 1]. The result is never null."""
    return score.isNotNull() & score.between(0.0, 1.0)


def meets_threshold(score: Column, threshold: Column | float) -> Column:
    """Return whether the score is at or above the threshold; false for a missing score."""
    return is_score_present(score) & (score >= threshold)


def risk_band(score: Column) -> Column:
    band = lit(RISK_BANDS[0])
    for name, lower_bound in BAND_LOWER_BOUNDS.items():
        band = when(meets_threshold(score, lower_bound), name).otherwise(band)
    return band


def recommended_action(score: Column, threshold: Column | float) -> Column:
    return when(meets_threshold(score, threshold), "review").otherwise("approve")


def score_bin(score: Column) -> Column:
    """Return the score's histogram bin (0..9), or null if it is not a valid probability."""
    bin_expr = when(~is_probability(score), None)
    for bin_index, upper_edge in enumerate(BIN_EDGES[1:]):
        bin_expr = bin_expr.when(score <= upper_edge, bin_index)
    return bin_expr


def threshold_at(step_index: Column) -> Column:
    """Return the candidate threshold for a step, unrounded: step 70 is 0.7499999999999999."""
    return step_index * _THRESHOLD_STEP + MIN_THRESHOLD


def last_step_reached(score: Column) -> Column:
    """Return the highest step whose threshold a non-missing score meets, or -1 if there is none.

    Division only finds the nearest step; comparing with that step's exact threshold decides
    whether the score meets it.
    """
    clamped = least(greatest(score, lit(MIN_THRESHOLD)), lit(MAX_THRESHOLD))
    nearest_step = rint((clamped - MIN_THRESHOLD) / _THRESHOLD_STEP).cast("int")
    return nearest_step - (score < threshold_at(nearest_step)).cast("int")
