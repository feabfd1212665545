"""Bucket numeric values into named bands and quantile bins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Bands:
    """Contiguous named ranges defined by their lower bounds (``floors``).

    Lower bounds are exclusive unless ``includes_floor`` is set. Nulls and values below the
    lowest band get the ``otherwise`` label.
    """

    floors: Mapping[str, float]
    includes_floor: bool = False
    otherwise: str | None = None

    @property
    def labels(self) -> list[str]:
        """All labels, lowest band first."""
        sorted_labels = sorted(self.floors, key=self.floors.get)
        return [self.otherwise, *sorted_labels] if self.otherwise else sorted_labels

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the band containing the value."""
        value = as_column(value)
        label = F.lit(self.otherwise)
        for name, lower_bound in sorted(self.floors.items(), key=lambda band: band[1]):
            meets_bound = (
                value >= lower_bound if self.includes_floor else value > lower_bound
            )
            label = F.when(meets_bound, name).otherwise(label)
        return label

    def position(self, label: ColumnOrName) -> Column:
        """Return the label's 1-based index in :attr:`labels`, for use as a sort key."""
        return F.array_position(F.lit(self.labels), as_column(label))


def quantile_bin(
    value: ColumnOrName, edges: Sequence[Decimal | float | Column]
) -> Column:
    """Return the bin number: 1 plus the count of edges strictly below the value, or null if null.

    Equal values always share a bin, and duplicate edges produce empty bins.
    """
    value = as_column(value)
    return sum(
        ((value > edge).cast("int") for edge in edges), F.when(value.isNotNull(), 1)
    )


def quantile_label(
    value: ColumnOrName, edges: Sequence[Decimal | float], labels: Sequence[str]
) -> Column:
    """Return the label of the value's :func:`quantile_bin`, or null if the value is null."""
    # Avoid element_at: in ANSI mode it returns an element of a literal array for a null index.
    return F.get(F.lit(list(labels)), quantile_bin(value, edges) - 1)
