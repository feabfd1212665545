"""String predicates. Comparisons are case- and whitespace-sensitive throughout the library."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.functions.columns import ColumnOrName, as_column


def equals_exactly(value: ColumnOrName, text: str) -> Column:
    """Check whether the value matches ``text`` exactly.

    The equality predicate is pushed down to the source, where many databases ignore case or
    trailing spaces. The second predicate runs in Spark and filters out those false positives.
    """
    value = as_column(value)
    return (value == text) & F.lit(text).startswith(value)


def is_case_or_space_variant(value: ColumnOrName, text: str) -> Column:
    """Check whether the value differs from ``text``, but only in surrounding spaces or ASCII case."""
    value = as_column(value)
    return (value != text) & value.rlike(rf"\A *(?i:{re.escape(text)}) *\z")


def has_text(value: ColumnOrName) -> Column:
    """Return a filter condition that keeps non-null, non-empty values."""
    return F.octet_length(value) > 0
