"""Exact quantiles without a full sort or collecting a whole group in one task.

Spark's ``percentile`` collects every distinct value of a group in one buffer. This module uses two
passes instead. The first uses a quantile sketch with bounded error to find a narrow interval
around each quantile. The second counts the rows outside the intervals and keeps per-value counts
only inside them, which is enough to determine the exact quantile. Both passes aggregate before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Context, Decimal, localcontext

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.execution import broadcast_if_small

SKETCH_ACCURACY = 10_000

# Each interval extends three times the sketch's rank error on either side of its quantile.
_BRACKET_MARGIN = 3 / SKETCH_ACCURACY


def exact_quantiles(
    df: DataFrame, group_col: str, value: str, num_bins: int
) -> DataFrame:
    """Find the values around the edges that split each group into ``num_bins`` equal-sized bins.

    Returns one row per group and ``edge`` (1 to ``num_bins - 1``). Among the group's
    ``value_count`` sorted non-null values, the edge is at the zero-based position
    ``(value_count - 1) * edge / num_bins``, which is ``step / num_bins`` of the way from the value
    ``lower`` to the value ``upper``.

    Rows with a null group key are excluded. ``df`` is scanned twice; checkpoint it if it is
    expensive to compute.
    """
    values = df.select(group_col, F.col(value).alias("value")).dropna()
    with_bounds = values.join(
        broadcast_if_small(_estimate_quantile_bounds(values, group_col, num_bins)),
        group_col,
    )

    as_double = F.col("value").cast("double")
    edges = range(num_bins - 1)
    lows_reached = sum(
        ((as_double >= F.col("lows")[edge]).cast("int") for edge in edges), F.lit(0)
    )
    highs_exceeded = sum(
        ((as_double > F.col("highs")[edge]).cast("int") for edge in edges), F.lit(0)
    )
    # Each distinct value inside an interval gets its own bucket; values between two intervals
    # share one bucket.
    buckets = (
        with_bounds.groupBy(
            group_col,
            "value_count",
            highs_exceeded.alias("passed"),
            F.when(lows_reached > highs_exceeded, F.col("value")),
        )
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
        .withColumn("edge", F.explode(F.sequence(F.lit(1), F.lit(num_bins - 1))))
    )

    window = Window.partitionBy(group_col, "edge").orderBy("least")
    step = ((F.col("value_count") - 1) * F.col("edge") % num_bins).alias("step")
    position = F.expr(f"(value_count - 1) * edge DIV {num_bins}")
    return (
        buckets.select(
            "*", step, (F.sum("size").over(window) - F.col("size")).alias("start")
        )
        .groupBy(group_col, "edge", "value_count", "step")
        .agg(
            F.max(_value_at(position)).alias("lower"),
            F.max(_value_at(position + F.least("step", F.lit(1)))).alias("upper"),
        )
    )


def interpolate_quantile(num_bins: int) -> Column:
    """Linearly interpolate the quantile as a double from a row of :func:`exact_quantiles`."""
    lower = F.col("lower").cast("double")
    upper = F.col("upper").cast("double")
    return lower + (upper - lower) * (F.col("step") / num_bins)


def quantile_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[Decimal]]:
    """Return the exact ``num_bins - 1`` inner bin edges of each integer or money column.

    An all-null column maps to an empty list.
    """
    measures = df.unpivot([], list(columns), "measure", "value")
    quantile_rows = exact_quantiles(measures, "measure", "value", num_bins).collect()
    edges: dict[str, list[Decimal]] = {column: [] for column in columns}
    with localcontext(Context(prec=34)):
        for row in sorted(quantile_rows, key=lambda row: row.edge):
            lower, upper = Decimal(row.lower), Decimal(row.upper)
            edges[row.measure].append(lower + (upper - lower) * row.step / num_bins)
    return edges


def _estimate_quantile_bounds(
    values: DataFrame, group_col: str, num_bins: int
) -> DataFrame:
    probabilities = [edge / num_bins for edge in range(1, num_bins)]
    percentiles = [max(p - _BRACKET_MARGIN, 0.0) for p in probabilities]
    percentiles += [min(p + _BRACKET_MARGIN, 1.0) for p in probabilities]
    estimates = values.groupBy(group_col).agg(
        F.count("*").alias("value_count"),
        F.percentile_approx(
            F.col("value").cast("double"), percentiles, SKETCH_ACCURACY
        ).alias("at"),
    )
    return estimates.select(
        group_col,
        "value_count",
        F.slice("at", 1, len(probabilities)).alias("lows"),
        F.slice("at", 1 + len(probabilities), len(probabilities)).alias("highs"),
    )


def _value_at(position: Column) -> Column:
    """Return the value at a sorted position if the bucket contains it, otherwise null."""
    first = F.col("start")
    last = F.col("start") + F.col("size") - 1
    return F.when(
        position.between(first, last),
        F.when((position == first) | (F.col("least") == F.col("most")), F.col("least"))
        .when(position == last, F.col("most"))
        .otherwise(F.raise_error("The quantile sketch exceeded its error bound")),
    )
