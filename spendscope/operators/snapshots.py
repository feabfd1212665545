"""Trailing-year customer metrics for multiple snapshot dates at once.

A transaction contributes to up to twelve month-end snapshots. Instead of duplicating it for each
one, its snapshot dates are encoded in a bitmask, which reduces the number and width of shuffled
rows. Only a customer's subtotals, at most two per date, are exploded across the dates, and only
after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numbers import money_sum, money_sum_or_zero, zero_if_null
from spendscope.operators.customers import credit_utilization, with_activity_rates
from spendscope.operators.lifecycle import is_churned
from spendscope.periods import Period, trailing_year

# Each snapshot date uses one bit of a bigint bitmask.
MAX_DATES = 63


def customer_snapshots(
    customers: DataFrame, transactions: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Compute each customer's metrics and churn label at every snapshot date since they joined."""
    dates = sorted(set(snapshot_dates))
    if not 0 < len(dates) <= MAX_DATES:
        raise ValueError(
            f"Snapshots are taken 1 to {MAX_DATES} at a time, not {len(dates)}"
        )
    tagged_transactions = _with_date_bitmask(transactions, dates)
    accounts = customers.select(
        "customer_id", "customer_since_date", "credit_limit"
    ).join(_category_counts(tagged_transactions, len(dates)), "customer_id", "left")
    since_date = F.col("customer_since_date")
    metrics = (
        _totals(customers, tagged_transactions, dates)
        .join(accounts, "customer_id")
        .filter(since_date.isNull() | (since_date <= F.col("snapshot_date")))
    )
    category_count = zero_if_null(F.get("categories", F.col("position")))
    return with_activity_rates(metrics, F.col("snapshot_date")).select(
        "snapshot_date",
        "customer_id",
        "total_spend",
        "transaction_count",
        F.when(F.isnotnull("last_transaction"), category_count).alias(
            "unique_categories"
        ),
        "recency_days",
        "avg_monthly_spend",
        credit_utilization().alias("credit_utilization"),
        is_churned().alias("is_churned"),
    )


def _with_date_bitmask(transactions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add ``date_bits``, with bit n set if the transaction is in the nth date's trailing year."""
    periods = [trailing_year(snapshot_date) for snapshot_date in dates]
    bits = [
        F.shiftleft(period.covers("transaction_date").cast("bigint"), position)
        for position, period in enumerate(periods)
    ]
    in_date_range = Period(periods[0].first, periods[-1].last).covers(
        "transaction_date"
    )
    return transactions.filter(in_date_range).withColumn("date_bits", sum(bits))


def _is_date_bit_set(position: Column) -> Column:
    return F.getbit("date_bits", position) == 1


def _totals(
    customers: DataFrame, tagged_transactions: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Aggregate spend, transaction count and first and last transaction by customer and snapshot.

    The aggregates are null if the customer has no transactions in the snapshot's trailing year.
    """
    subtotals = tagged_transactions.groupBy("customer_id", "date_bits").agg(
        money_sum_or_zero("transaction_amount").alias("spend"),
        F.count("transaction_amount").alias("amounts"),
        F.min("transaction_date").alias("first_day"),
        F.max("transaction_date").alias("last_day"),
    )
    customer_spine = customers.select(
        "customer_id", F.lit(2 ** len(dates) - 1).alias("date_bits")
    )
    return (
        subtotals.unionByName(customer_spine, allowMissingColumns=True)
        .repartition("customer_id")
        .select(
            "*", F.posexplode(F.lit(list(dates))).alias("position", "snapshot_date")
        )
        .filter(_is_date_bit_set(F.col("position")))
        .groupBy("customer_id", "position", "snapshot_date")
        .agg(
            money_sum("spend").alias("total_spend"),
            F.sum("amounts").alias("transaction_count"),
            F.min("first_day").alias("first_transaction"),
            F.max("last_day").alias("last_transaction"),
        )
    )


def _category_counts(tagged_transactions: DataFrame, date_count: int) -> DataFrame:
    """Count each customer's distinct ``categories``, as an array with one count per snapshot."""
    counts = [
        F.count_if(_is_date_bit_set(F.lit(position))) for position in range(date_count)
    ]
    return (
        tagged_transactions.filter(F.isnotnull("merchant_category"))
        .groupBy("customer_id", "merchant_category")
        .agg(F.bit_or("date_bits").alias("date_bits"))
        .repartition("customer_id")
        .groupBy("customer_id")
        .agg(F.array(*counts).alias("categories"))
    )
