"""Multidimensional spend aggregates for drill-down and live dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.dates import month_label, month_start
from spendscope.functions.numbers import (
    money_sum,
    money_sum_or_zero,
    percent,
    percent_of_total,
    safe_divide,
)
from spendscope.functions.text import equals_exactly
from spendscope.operators.extracts import APPROVED, DECLINED

CUSTOMER_DIMENSIONS = ["customer_segment", "geographic_region"]
DAILY_KEYS = ["transaction_date", *CUSTOMER_DIMENSIONS]

# Maps each cube dimension to the bit it sets in rollup_level when it is rolled up.
_LEVEL_WEIGHTS = {
    "month": 8,
    "customer_segment": 4,
    "geographic_region": 2,
    "merchant_category": 1,
}


def spend_cube(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Build a cube of spend and exact distinct customers by month, segment, region and category.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1, in that order.

    A plain ``cube`` would shuffle each transaction sixteen times to count distinct customers.
    Each customer has one segment and one region, so the counts are additive across those two
    dimensions. Only month and category are rolled up per customer; segment and region are rolled
    up from the much smaller aggregates.
    """
    sum_exprs = [F.sum("amounts").alias("amounts"), money_sum("spend").alias("spend")]
    cube_keys = ["rollup_level", *_LEVEL_WEIGHTS]
    base_totals = (
        transactions.groupBy(
            "customer_id",
            month_start("transaction_date").alias("month"),
            "merchant_category",
        )
        .agg(
            F.count("transaction_amount").alias("amounts"),
            money_sum("transaction_amount").alias("spend"),
        )
        .repartition("customer_id")
        .join(customers.select("customer_id", *CUSTOMER_DIMENSIONS), "customer_id")
        .withColumn("rollup_level", F.lit(0))
    )
    partial_cube = (
        _expand_grouping_sets(base_totals, "month", "merchant_category")
        .groupBy("customer_id", *cube_keys)
        .agg(*sum_exprs)
        .groupBy(*cube_keys)
        .agg(F.count("*").alias("customers"), *sum_exprs)
    )
    return (
        _expand_grouping_sets(partial_cube, *CUSTOMER_DIMENSIONS)
        .groupBy(*cube_keys)
        .agg(
            F.sum("amounts").alias("transaction_count"),
            money_sum_or_zero("spend").alias("total_spend"),
            F.sum("customers").alias("active_customers"),
        )
        .withColumn("month", month_label("month"))
        .withColumnRenamed("month", "transaction_month")
    )


def transaction_mix(customers: DataFrame, attempts: DataFrame) -> DataFrame:
    """Aggregate attempts, decline rate, customers and spend by segment and transaction type.

    ``attempts`` contains transactions of any status. Spend, its share within the segment and
    ``using_customers`` include approved transactions only.
    """
    is_approved = equals_exactly("transaction_status", APPROVED)
    return (
        attempts.groupBy("customer_id", "transaction_type")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(equals_exactly("transaction_status", DECLINED)).alias(
                "declines"
            ),
            F.bool_or(is_approved).alias("uses"),
            F.sum(F.when(is_approved, F.col("transaction_amount"))).alias("spend"),
        )
        .join(customers.select("customer_id", "customer_segment"), "customer_id")
        .groupBy("customer_segment", "transaction_type")
        .agg(
            F.sum("attempts").alias("attempts"),
            percent(F.sum("declines"), F.sum("attempts")).alias("decline_rate"),
            F.count_if("uses").alias("using_customers"),
            money_sum_or_zero("spend").alias("total_spend"),
        )
        .withColumn("spend_share", percent_of_total("total_spend", "customer_segment"))
        .orderBy("customer_segment", "transaction_type")
    )


def daily_totals(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute additive counts and spend totals by day, segment and region."""
    return merge_daily_totals(
        transactions.groupBy("customer_id", "transaction_date")
        .agg(
            F.count("*").alias("transaction_count"),
            money_sum("transaction_amount").alias("total_spend"),
            F.count("transaction_amount").alias("amount_count"),
        )
        .join(customers.select("customer_id", *CUSTOMER_DIMENSIONS), "customer_id")
    )


def merge_daily_totals(totals: DataFrame) -> DataFrame:
    """Sum :func:`daily_totals` rows by day, segment and region."""
    return totals.groupBy(*DAILY_KEYS).agg(
        F.sum("transaction_count").alias("transaction_count"),
        money_sum("total_spend").alias("total_spend"),
        F.sum("amount_count").alias("amount_count"),
    )


def daily_spend(totals: DataFrame) -> DataFrame:
    """Finalize :func:`daily_totals` for display, replacing ``amount_count`` with the mean amount."""
    mean_amount = safe_divide("total_spend", "amount_count")
    return totals.withColumn("avg_transaction_amount", mean_amount).drop("amount_count")


def _expand_grouping_sets(df: DataFrame, *dimensions: str) -> DataFrame:
    """Explode each row into one row per grouping set of ``dimensions``.

    Rolled-up dimensions are set to null and recorded in ``rollup_level``. Unlike ``cube``, this
    preserves the input partitioning, so the next aggregation can reuse it.
    """
    for dimension in dimensions:
        weight = F.explode(F.lit([0, _LEVEL_WEIGHTS[dimension]]))
        df = df.withColumn("weight", weight).withColumns(
            {
                dimension: F.when(F.col("weight") == 0, F.col(dimension)),
                "rollup_level": F.col("rollup_level") + F.col("weight"),
            }
        )
    return df
