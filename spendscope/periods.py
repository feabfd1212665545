"""Reporting periods. Jobs derive them from a single as-of date, never from the system clock."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting date used when the caller does not specify one.
DEFAULT_AS_OF = date(2024, 11, 15)

TRAILING_DAYS = 365


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``; ``None`` leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    def __str__(self) -> str:
        bounds = [
            self.first and f"from {self.first}",
            self.last and f"through {self.last}",
        ]
        return " ".join(["all days", *filter(None, bounds)])

    def covers(self, column: str) -> Column:
        """Return a predicate that checks whether a date column falls within the period.

        Null dates match only when both sides are unbounded.
        """
        date_col = F.col(column)
        if self.first and self.last:
            return date_col.between(self.first, self.last)
        if self.first:
            return date_col >= self.first
        if self.last:
            return date_col <= self.last
        return F.lit(True)


ALL_TIME = Period()


def trailing_year(as_of: date) -> Period:
    """Return the period used by the analysis tables: ``as_of`` and the preceding 365 days."""
    return Period(as_of - timedelta(days=TRAILING_DAYS), as_of)


def since_months_before(as_of: date, months: int) -> Period:
    """Return the period starting ``months`` calendar months before ``as_of``.

    It has no upper bound, so post-dated rows are included.
    """
    return Period(first=add_months(as_of, -months))


def add_months(day: date, months: int) -> date:
    """Shift a date by calendar months, clamping to the last day of a shorter month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    target_month_end = month_end(date(year, month_index + 1, 1))
    return target_month_end.replace(day=min(day.day, target_month_end.day))


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def closed_month_ends(as_of: date, count: int) -> list[date]:
    """Return the latest ``count`` month ends on or before ``as_of``, oldest first."""
    open_month = as_of + timedelta(days=1)
    return [
        month_end(add_months(open_month, -offset)) for offset in range(count, 0, -1)
    ]


def month_starts(period: Period) -> list[date]:
    """Return the first day of each month that overlaps the period. Both bounds must be set."""
    first, last = period.first, period.last
    num_months = (last.year - first.year) * 12 + last.month - first.month + 1
    return [add_months(first.replace(day=1), offset) for offset in range(num_months)]
