"""Exact sums, means and rounding, so that results do not depend on how rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod, try_divide, when

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero, without casting to double."""
    return call_function("div", dividend, lit(divisor))


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round the value down to the nearest multiple of `step`."""
    column = col(value) if isinstance(value, str) else value
    return column - pmod(column, lit(step))


def exact_sum(value: Column) -> Column:
    """Sum integers as decimals to avoid overflow for any realistic number of BIGINT values."""
    return F.sum(value.cast("decimal(28,0)"))


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a double, or null if the divisor is zero or null."""
    return try_divide(
        call_function("double", dividend), call_function("double", divisor)
    )


def percent_change(before: Column, after: Column) -> Column:
    """Return the percent change from `before` to `after`, or null if `before` is zero."""
    return ratio(after - before, before) * 100


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to zero. Unlike `greatest`, this preserves nulls."""
    return when(value < 0, 0).otherwise(value)


def format_two_decimals(value: Column | str) -> Column:
    """Format a double to two decimal places, rounding its exact binary value half to even.

    `round` and `bround` use the shortest decimal representation instead and turn 0.345 into 0.35,
    although that double is just below the midpoint.
    """
    return call_function("format_number", value, lit("0.00"))


def printed_seconds(milliseconds: Column) -> Column:
    """Convert milliseconds to seconds, rounded as in reports: 345 gives 0.34 and 125 gives 0.12."""
    # Adding zero normalizes the -0.0 from a tiny negative latency to 0.0.
    return (
        format_two_decimals(milliseconds.cast("double") / SECOND_MS).cast("double")
        + 0.0
    )


def mean_seconds(total: Column, count: Column) -> Column:
    """Compute the mean of two-decimal values from their decimal sum and count.

    Uses a single division of two integers, so equal means produce identical doubles.
    """
    return ratio(total * 100, count * 100)


def mean_sort_key(total: Column, count: Column) -> Column:
    """Return a sort key for means of two-decimal values, with higher precision than a double.

    Its 20 decimal places are enough to order any two means of up to a billion values each.
    """
    scale = lit(10**18).cast("decimal(19,0)")
    hundredths = (total * 100).cast("decimal(30,0)")
    quotient = integer_divide(hundredths, count).cast("decimal(17,0)")
    remainder = (hundredths % count).cast("decimal(18,0)")
    return quotient * scale + integer_divide(remainder * scale, count)
