"""Deterministic arithmetic that does not depend on session configuration."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    call_function,
    coalesce,
    date_from_unix_date,
    date_sub,
    greatest,
    lit,
    pmod,
    signum,
    transform,
    try_divide,
    unix_seconds,
    weekday,
    when,
)

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

DECILES = 10

# Far larger than any realistic value, but small enough to scale or average without overflow.
_MAX_MAGNITUDE = 1e280


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Compute ``floor(value / divisor)`` in exact integer arithmetic, for a positive divisor."""
    return call_function("div", value - pmod(value, divisor), lit(divisor))


def ceil_div(value: Column, divisor: Column | int) -> Column:
    """Compute ``ceil(value / divisor)`` in exact integer arithmetic, for a positive divisor."""
    return -floor_div(-value, divisor)


def quantile_bin(rank: Column, num_rows: Column, num_bins: int = DECILES) -> Column:
    """Return the zero-based equal-frequency bin of a rank in 1..num_rows.

    Bin edges are the quantiles of the ranks and bins are right-closed, so remainder rows are
    distributed differently from ``ntile``.
    """
    upper_edge = ceil_div((rank - 1) * num_bins, greatest(num_rows - 1, lit(1)))
    return greatest(upper_edge - 1, lit(0)).cast("int")


def finite(value: Column) -> Column:
    """Clamp infinities and extreme values to ``_MAX_MAGNITUDE``, preserving sign and nulls."""
    exceeds_limit = F.abs(value) > _MAX_MAGNITUDE
    return when(exceeds_limit, signum(value) * _MAX_MAGNITUDE).otherwise(value)


def all_finite(values: Column) -> Column:
    """Apply ``finite`` to an array, only when needed because Spark interprets lambdas."""
    exceeds_limit = greatest(array_max(values), -array_min(values)) > _MAX_MAGNITUDE
    return when(exceeds_limit, transform(values, finite)).otherwise(values)


def round_to_significant_bits(value: Column, bits: int) -> Column:
    """Round a double to ``bits`` significant bits using Veltkamp splitting.

    Rounding is monotonic, so the results can serve as histogram buckets at any scale without
    scanning the data first. There are at most ``2048 * 2**bits`` buckets.
    """
    clamped = finite(value)
    scaled = clamped * (2.0 ** (53 - bits) + 1)
    return scaled - (scaled - clamped)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor_div(unix_seconds(timestamp), DAY).cast("int"))


def utc_week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    date = utc_date(timestamp)
    return date_sub(date, weekday(date))
