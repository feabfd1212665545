"""Display formatting for numbers. Reports stay numeric unless formatting is requested."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.functions.columns import ColumnOrName, as_column


def as_count(value: ColumnOrName) -> Column:
    """Format as an integer with thousands separators, e.g. ``12,345``."""
    return F.format_number(value, 0)


def as_dollars(value: ColumnOrName) -> Column:
    """Format as whole dollars, e.g. ``$12,345``."""
    return F.concat(F.lit("$"), as_count(value))


def as_millions(value: ColumnOrName) -> Column:
    """Format as millions of dollars, e.g. ``$12.3M``."""
    return F.concat(F.lit("$"), _format_one_decimal(as_column(value) / 1e6), F.lit("M"))


def as_percentage(value: ColumnOrName) -> Column:
    """Format a value already expressed in percent, e.g. ``12.3%``."""
    return F.concat(_format_one_decimal(value), F.lit("%"))


def _format_one_decimal(value: ColumnOrName) -> Column:
    return F.replace(F.format_number(value, 1), F.lit(","))
