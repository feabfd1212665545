"""Helpers for handling columns of any type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown without changing the value. Select it as a top-level column.

    Spark pushes a filter below a projection by inlining the column's full expression at every
    reference. It cannot do this with the output of a generator such as ``explode``.
    """
    return F.explode(F.array(value))
