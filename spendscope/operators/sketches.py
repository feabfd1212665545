"""Approximate aggregates from fixed-size sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.dates import month_label, month_start
from spendscope.functions.numbers import as_money_total, zero_if_null
from spendscope.schemas import MONEY

# 2**14 buckets keep the standard error of distinct counts below 1%.
HLL_LOG_BUCKETS = 14

# Approximate percentiles have a rank error of at most one row in 2,000.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

WHOLE_PERIOD = "all"


def reach_summaries(transactions: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of customers and merchants for each category and month."""
    merchant = F.col("merchant_name")
    # HLL sketches ignore empty strings, so hash merchant names first.
    merchant_hash = F.when(merchant.isNotNull(), F.xxhash64(merchant))
    return (
        transactions.groupBy(
            "merchant_category", month_start("transaction_date").alias("period")
        )
        .agg(
            F.count("*").alias("transaction_count"),
            F.hll_sketch_agg("customer_id", HLL_LOG_BUCKETS).alias("customers"),
            F.hll_sketch_agg(merchant_hash, HLL_LOG_BUCKETS).alias("merchants"),
        )
        .withColumn("period", month_label("period"))
    )


def category_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and merchants per category, by month and across all months."""
    merged = sketches.groupBy("merchant_category").agg(
        F.lit(WHOLE_PERIOD).alias("period"),
        F.sum("transaction_count").alias("transaction_count"),
        F.hll_union_agg("customers").alias("customers"),
        F.hll_union_agg("merchants").alias("merchants"),
    )
    return sketches.unionByName(merged).select(
        "merchant_category",
        "period",
        "transaction_count",
        _estimate_distinct_count("customers").alias("approx_customers"),
        _estimate_distinct_count("merchants").alias("approx_merchants"),
    )


def amount_percentiles(
    transactions: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Compute the exact min and max and approximate percentiles of amounts by category.

    The sketch stores doubles, so each estimate matches an actual amount to 15 significant digits.
    """
    amount = F.col("transaction_amount")
    estimates = F.percentile_approx(
        amount.cast("double"), list(PERCENTILES.values()), accuracy
    )

    def clamp_to_range(estimate: Column) -> Column:
        clamped = F.greatest(
            F.min(amount), F.least(F.max(amount), as_money_total(estimate))
        )
        return clamped.cast(MONEY.simpleString())

    return (
        transactions.filter(amount.isNotNull())
        .groupBy("merchant_category")
        .agg(
            F.count("*").alias("transaction_count"),
            F.min(amount).alias("min_amount"),
            *(
                clamp_to_range(estimates[i]).alias(name)
                for i, name in enumerate(PERCENTILES)
            ),
            F.max(amount).alias("max_amount"),
        )
    )


def _estimate_distinct_count(sketch_col: str) -> Column:
    """Estimate a sketch's distinct count independently of row order and partitioning.

    An unmerged sketch's estimate depends on its update history. Merging the sketch with itself
    makes the estimate depend only on its contents.
    """
    return zero_if_null(F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col)))
