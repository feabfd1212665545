"""Ratios, rounding and aggregates. Money is summed exactly; ratios are doubles."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import ColumnOrName, as_column
from spendscope.schemas import MONEY_TOTAL


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if either operand is null or the denominator is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``."""
    return safe_divide(part, whole) * 100


def relative_change(new: ColumnOrName, old: ColumnOrName) -> Column:
    """Return ``(new - old) / old``, subtracting before casting to double."""
    return safe_divide(as_column(new) - as_column(old), old)


def round_half_even(value: ColumnOrName, digits: int = 2) -> Column:
    """Round a double as NumPy does: scale, round half to even, then scale back.

    ``bround`` uses the value's decimal representation and differs on inputs such as 1.015.
    """
    scale = float(10**digits)
    return F.rint(as_column(value) * scale) / scale


def finite_or_zero(value: ColumnOrName) -> Column:
    """Cast to double, replacing null, NaN and infinity with 0."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < float("inf"), number).otherwise(0.0)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def as_money_total(value: ColumnOrName) -> Column:
    """Cast a monetary sum back to ``MONEY_TOTAL``, since Spark widens precision at every step."""
    return as_column(value).cast(MONEY_TOTAL.simpleString())


def money_sum(amount: ColumnOrName) -> Column:
    """Return the exact sum of the amounts in a group, or null if there are none."""
    return as_money_total(F.sum(amount))


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Return the exact sum of the amounts in a group, or 0 if there are none."""
    return as_money_total(total(amount))


def total(value: ColumnOrName) -> Column:
    """Return the sum of the values in a group, or 0 if there are none."""
    return zero_if_null(F.sum(value))


def mean(value: ColumnOrName) -> Column:
    """Return the group mean as a double. Spark's ``avg`` limits money to six decimal places."""
    return safe_divide(F.sum(value), F.count(value))


def money_stddev(amount: ColumnOrName) -> Column:
    """Return the sample standard deviation of a group's amounts, or null for fewer than two.

    Uses exact sums so the result rounds to the same cent regardless of row order, partitioning
    or batching. Falls back to floating point only if those sums overflow 38 digits.
    """
    amount = as_column(amount)
    exact_stddev = stddev_from_sums(
        F.count(amount), F.sum(amount), F.try_sum(amount * amount)
    )
    return F.coalesce(exact_stddev, F.stddev_samp(amount))


def stddev_from_sums(
    count: Column, amount_sum: Column, sum_of_squares: Column
) -> Column:
    """Compute the sample standard deviation from exact sums; null on overflow of 38 digits."""
    numerator = F.try_subtract(
        F.try_multiply(count, sum_of_squares), F.try_multiply(amount_sum, amount_sum)
    )
    variance_in_cents = safe_divide(
        F.try_multiply(numerator, F.lit(100 * 100)), count.cast("double") * (count - 1)
    )
    return F.sqrt(variance_in_cents) / 100


def percent_of_total(value: ColumnOrName, *partition_cols: str) -> Column:
    """Return each row's percentage of the column total, optionally within ``partition_cols``.

    Each window partition is shuffled to a single task, so use this on aggregated rows only.
    """
    return percent(value, F.sum(value).over(Window.partitionBy(*partition_cols)))
