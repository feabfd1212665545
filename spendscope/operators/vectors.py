"""Spark ML preprocessing: feature scaling, vector assembly and deterministic partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.execution import checkpoint
from spendscope.functions.columns import ColumnOrName

# Training makes many passes over the data, so tasks should be neither too small nor too large.
# Within these bounds, task count and task size both scale with the square root of the row count.
MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class ScalingStats:
    """Per-column mean and population standard deviation, computed over ``row_count`` rows.

    Constant columns get a standard deviation of 1, so they are centred but not scaled.
    """

    means: dict[str, float]
    deviations: dict[str, float]
    row_count: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> ScalingStats:
        """Compute scaling statistics for non-null numeric columns in a single pass."""
        if df.isEmpty():
            return cls(dict.fromkeys(columns, 0.0), dict.fromkeys(columns, 1.0), 0)
        summary = Summarizer.metrics("count", "mean", "variance").summary(
            as_vector(columns)
        )
        count, means, sample_variances = df.select(summary).first()[0]
        stddevs = [
            math.sqrt(var * (count - 1) / count) or 1.0 for var in sample_variances
        ]
        return cls(
            dict(zip(columns, means.tolist())), dict(zip(columns, stddevs)), count
        )

    def standardize(self, name: str) -> Column:
        mean = self.means[name]
        stddev = self.deviations[name]
        return F.expr(f"(`{name}` - double('{mean}')) / double('{stddev}')")

    def columns(self) -> list[Column]:
        """Return a standardized expression for each column, aliased to its original name."""
        return [self.standardize(name).alias(name) for name in self.means]


def as_vector(columns: Sequence[ColumnOrName]) -> Column:
    """Assemble non-null numeric columns into a dense ML vector."""
    return array_to_vector(F.array(*columns))


def repartition_for_training(
    df: DataFrame,
    row_count: int,
    key: str = "customer_id",
    min_rows_per_task: int = MIN_ROWS_PER_TASK,
) -> DataFrame:
    """Repartition and sort deterministically based on ``key`` and ``row_count``, then checkpoint.

    Estimators sample by row position within a partition, so a seed alone does not make training
    reproducible.
    """
    target_partitions = math.isqrt(row_count // min_rows_per_task)
    num_partitions = max(1, target_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK))
    return checkpoint(df.repartition(num_partitions, key).sortWithinPartitions(key))
