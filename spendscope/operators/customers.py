"""Per-customer spend statistics and the customer table used by most reports and all models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.dates import (
    DAYS_PER_MONTH,
    days_before,
    month_label,
    month_start,
)
from spendscope.functions.numbers import (
    mean,
    money_stddev,
    money_sum,
    money_sum_or_zero,
    zero_if_null,
    percent,
    safe_divide,
    relative_change,
    round_half_even,
)

TREND_PERIODS = 3


def spend_aggregates() -> list[Column]:
    """Return the aggregates for :func:`spend_statistics`, except the distinct category count."""
    amount = F.col("transaction_amount")
    return [
        money_sum_or_zero(amount).alias("total_spend"),
        round_half_even(mean(amount)).alias("avg_transaction_amount"),
        F.count(amount).alias("transaction_count"),
        round_half_even(money_stddev(amount)).alias("spend_volatility"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
    ]


def spend_statistics(transactions: DataFrame) -> DataFrame:
    """Compute spend, ticket size, volatility, date range and category count per customer."""
    # collect_set stays small with a few dozen categories and avoids a distinct count's extra shuffle.
    category_count = F.size(F.collect_set("merchant_category")).cast("bigint")
    return (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(*spend_aggregates(), category_count.alias("unique_categories"))
    )


def with_activity_rates(statistics: DataFrame, as_of: date | Column) -> DataFrame:
    """Add ``days_active``, spend and transactions per active month, and ``recency_days``.

    Rates are averaged over the days from the first to the last transaction. A customer active on
    a single day therefore has a monthly spend of about 30 times that day's spend.
    """
    days_active = F.datediff("last_transaction", "first_transaction") + 1
    return statistics.withColumns(
        {
            "days_active": days_active,
            "avg_monthly_spend": safe_divide(
                "total_spend", days_active / DAYS_PER_MONTH
            ),
            "transaction_frequency": safe_divide("transaction_count", days_active)
            * DAYS_PER_MONTH,
            "recency_days": days_before(as_of, "last_transaction"),
        }
    )


def credit_utilization() -> Column:
    """Return monthly spend as a percentage of the credit limit. The result can exceed 100."""
    return percent("avg_monthly_spend", "credit_limit")


def enhance_customers(
    customers: DataFrame, statistics: DataFrame, as_of: date
) -> DataFrame:
    """Enrich customers with spend statistics, activity rates, utilization and tenure.

    Customers without statistics are retained, with all transaction metrics null, including counts.
    """
    tenure_days = days_before(as_of, "customer_since_date")
    return customers.join(
        with_activity_rates(statistics, as_of), "customer_id", "left"
    ).withColumns(
        {
            "credit_utilization": credit_utilization(),
            "customer_tenure_months": tenure_days / DAYS_PER_MONTH,
        }
    )


def spend_trend(transactions: DataFrame, periods: int = TREND_PERIODS) -> DataFrame:
    """Compute monthly spend per customer and its change from ``periods`` active months earlier.

    For the trend, months with only null amounts are forward-filled with the last known spend.
    The trend is 0 when there is no baseline.
    """
    monthly_window = Window.partitionBy("customer_id").orderBy("month")
    baseline = F.lag("level", periods).over(monthly_window)
    return (
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month_start("transaction_date").alias("month"))
        .agg(money_sum("transaction_amount").alias("monthly_spend"))
        .withColumn(
            "level", F.last("monthly_spend", ignorenulls=True).over(monthly_window)
        )
        .select(
            "customer_id",
            month_label("month").alias("transaction_month"),
            "monthly_spend",
            zero_if_null(relative_change("level", baseline)).alias("spend_trend"),
        )
    )
