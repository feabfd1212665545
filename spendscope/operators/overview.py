"""KPIs and distributions of the enhanced customers, formatted for a dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.execution import broadcast_if_small, checkpoint_columns
from spendscope.functions import formats
from spendscope.functions.numbers import (
    as_money_total,
    mean,
    money_sum_or_zero,
    percent,
)
from spendscope.functions.text import has_text
from spendscope.operators.management import ACTIVE_DAYS
from spendscope.operators.quantiles import exact_quantiles, interpolate_quantile

HISTOGRAM_BINS = 50

# Whiskers extend at most this many interquartile ranges below Q1 and above Q3.
WHISKER_IQR_MULTIPLIER = 1.5


def portfolio_kpis(customers: DataFrame) -> DataFrame:
    """Compute customer count, total spend, mean non-null spend and the 30-day active rate."""
    active_count = F.count_if(F.col("recency_days") <= ACTIVE_DAYS)
    return customers.agg(
        F.count("*").alias("total_customers"),
        money_sum_or_zero("total_spend").alias("total_spend"),
        mean("total_spend").alias("avg_customer_value"),
        percent(active_count, F.count("*")).alias("active_rate_30d"),
    )


def kpi_tiles(kpis: DataFrame) -> DataFrame:
    """Unpivot :func:`portfolio_kpis` to rows of ``metric`` and display text, such as ``$12.3M``."""
    formatted = kpis.select(
        formats.as_count("total_customers").alias("total_customers"),
        formats.as_millions("total_spend").alias("total_spend"),
        formats.as_dollars("avg_customer_value").alias("avg_customer_value"),
        formats.as_percentage("active_rate_30d").alias("active_rate_30d"),
    )
    return formatted.unpivot([], formatted.columns, "metric", "display_text")


def group_overview(customers: DataFrame, dimension: str) -> DataFrame:
    """Aggregate customer count, total spend and mean monthly spend by non-empty ``dimension``."""
    return (
        customers.filter(has_text(dimension))
        .groupBy(dimension)
        .agg(
            F.count("*").alias("customer_count"),
            money_sum_or_zero("total_spend").alias("total_spend"),
            F.avg("avg_monthly_spend").alias("avg_monthly_spend"),
        )
    )


def segment_overview(customers: DataFrame) -> DataFrame:
    """Aggregate customer count and total spend by segment, largest segment first."""
    overview = group_overview(customers, "customer_segment").drop("avg_monthly_spend")
    return overview.orderBy(F.desc("customer_count"), "customer_segment")


def region_overview(customers: DataFrame) -> DataFrame:
    """Aggregate customer count, total spend and mean monthly spend by region."""
    overview = group_overview(customers, "geographic_region")
    return overview.withColumnRenamed("geographic_region", "region").orderBy("region")


def spend_histogram(customers: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count customers in equal-width bins from minimum to maximum spend, including empty bins.

    Bins include their lower bound, and the last bin also includes its upper bound. Bin assignment
    uses exact arithmetic. Returns one bin if all spend values are equal, and no bins if there are
    no non-null values.
    """
    spends = checkpoint_columns(customers, "total_spend").filter(
        F.col("total_spend").isNotNull()
    )
    min_spend, max_spend = spends.agg(
        F.min("total_spend"), F.max("total_spend")
    ).first()
    if min_spend == max_spend:
        bins = 0 if min_spend is None else 1
    lower_bound = as_money_total(F.lit(min_spend))
    span = as_money_total(F.lit(max_spend)) - lower_bound

    offset = F.col("total_spend") - lower_bound
    bin_number = F.when(offset < span, F.call_function("div", offset * bins, span) + 1)
    counts = spends.groupBy(bin_number.otherwise(bins).alias("id")).count()

    def bin_edge(index: Column) -> Column:
        return (lower_bound * bins + span * index.cast("int")).cast("double") / bins

    return (
        customers.sparkSession.range(1, bins + 1, numPartitions=1)
        .join(counts, "id", "left")
        .select(
            F.col("id").cast("int").alias("bin"),
            bin_edge(F.col("id") - 1).alias("bin_low"),
            bin_edge(F.col("id")).alias("bin_high"),
            F.coalesce("count", F.lit(0)).alias("customer_count"),
        )
        .orderBy("bin")
    )


def box_stats(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each non-empty group key."""
    value = F.col(value_col)
    values = checkpoint_columns(df, group_col, value_col).filter(
        has_text(group_col) & value.isNotNull()
    )
    quartile_names = ["q1", "median", "q3"]
    quartiles = (
        exact_quantiles(values, group_col, value_col, 4)
        .groupBy(group_col)
        .agg(
            *(
                F.max(F.when(F.col("edge") == edge, interpolate_quantile(4))).alias(
                    name
                )
                for edge, name in enumerate(quartile_names, 1)
            )
        )
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    within_fences = value.between(
        F.col("q1") - fence_offset, F.col("q3") + fence_offset
    )
    return (
        values.join(broadcast_if_small(quartiles), group_col)
        .groupBy(group_col)
        .agg(
            F.count("*").alias("customer_count"),
            *(F.max(name).alias(name) for name in quartile_names),
            F.min(F.when(within_fences, value)).alias("lower_whisker"),
            F.max(F.when(within_fences, value)).alias("upper_whisker"),
            F.count_if(~within_fences).alias("outlier_count"),
        )
        .orderBy(group_col)
    )


def utilization_box_stats(customers: DataFrame) -> DataFrame:
    """Compute box-plot statistics of credit utilization for each customer segment."""
    return box_stats(customers, "customer_segment", "credit_utilization")
