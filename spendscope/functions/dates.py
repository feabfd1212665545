"""Calendar fields and rolling sums over date columns, independent of time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from spendscope.functions.columns import ColumnOrName, as_column
from spendscope.functions.numbers import as_money_total, zero_if_null

# Average month and year lengths, used to convert day counts into rates.
DAYS_PER_MONTH = 30.44
DAYS_PER_YEAR = 365.25

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month, a cheaper grouping key than :func:`month_label`."""
    return F.trunc(day, "month")


def month_label(day: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM``."""
    return F.substring_index(as_column(day).cast("string"), "-", 2)


def calendar_months_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def day_name(day: ColumnOrName) -> Column:
    """Return the full English weekday name."""
    return F.get(F.lit(DAY_NAMES), F.weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    return F.weekday(day) >= DAY_NAMES.index("Saturday")


def days_before(as_of: date | Column, day: ColumnOrName) -> Column:
    """Return the number of days from ``day`` to ``as_of``, negative if ``day`` is later."""
    return F.datediff(F.lit(as_of), day)


def rolling_money_sum(amount: str, key: str, day: str, start: int, end: int) -> Column:
    """Sum ``amount`` per key over a window of ``start`` to ``end`` days after each row, inclusive.

    Spark recomputes a sliding window frame for every row, so this subtracts two cumulative sums
    instead. Pre-aggregate the input to about one row per key and day.
    """
    window = Window.partitionBy(key).orderBy(F.unix_date(day))

    def cumulative_sum(offset: int) -> Column:
        return zero_if_null(
            F.sum(amount).over(window.rangeBetween(Window.unboundedPreceding, offset))
        )

    return as_money_total(cumulative_sum(end)) - as_money_total(
        cumulative_sum(start - 1)
    )
