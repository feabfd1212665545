"""Standard management reports, built from approved transactions, either raw or pre-aggregated.

They follow SQL conventions: null keys form their own group, a sum with no values is null, and
nothing is rounded. Customers without a transaction in the period are excluded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.bands import Bands
from spendscope.functions.dates import DAYS_PER_YEAR, days_before, month_start
from spendscope.functions.numbers import (
    mean,
    money_sum,
    percent,
    percent_of_total,
    safe_divide,
    relative_change,
)
from spendscope.operators.tallies import count_transactions, mean_amount

# A customer counts as active for this many days after a transaction.
ACTIVE_DAYS = 30

# Lifetime value tiers by spend per year of tenure.
VALUE_TIERS = Bands(
    {"Low Value": 5_000, "Medium Value": 20_000, "High Value": 50_000},
    includes_floor=True,
    otherwise="Minimal Value",
)

# Churn risk tiers by days since the last transaction.
INACTIVITY_TIERS = Bands(
    {"Low Risk": ACTIVE_DAYS, "Medium Risk": 60, "High Risk": 90}, otherwise="Active"
)


def monthly_spend_growth(transactions: DataFrame) -> DataFrame:
    """Return monthly volume, spend and customers, with growth over the previous month with data."""
    previous_spend = F.lag("total_spend").over(Window.orderBy("month"))
    return (
        transactions.groupBy(month_start("transaction_date").alias("month"))
        .agg(
            count_transactions(transactions).alias("transaction_count"),
            money_sum("transaction_amount").alias("total_spend"),
            mean_amount(transactions).alias("avg_transaction_amount"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
        .withColumn(
            "spend_growth_pct", relative_change("total_spend", previous_spend) * 100
        )
        .orderBy(F.desc("month"))
    )


def merchant_category_share(transactions: DataFrame) -> DataFrame:
    """Return spend, distinct customers and merchants, and share of total spend per category."""
    return (
        transactions.groupBy("merchant_category")
        .agg(
            count_transactions(transactions).alias("transaction_count"),
            money_sum("transaction_amount").alias("total_spend"),
            mean_amount(transactions).alias("avg_transaction_amount"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count_distinct("merchant_name").alias("unique_merchants"),
        )
        .withColumn("spend_percentage", percent_of_total("total_spend"))
        .orderBy(F.desc_nulls_first("total_spend"), "merchant_category")
    )


def customer_activity(
    customers: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Inner join customers to their transaction totals, as input for the reports below.

    Adds ``spend``, ``recency_days`` and three transaction counts: ``row_count`` (all rows),
    ``amount_count`` (non-null amounts) and ``id_count`` (non-null IDs).
    """
    totals = transactions.groupBy("customer_id").agg(
        money_sum("transaction_amount").alias("spend"),
        days_before(as_of, F.max("transaction_date")).alias("recency_days"),
        count_transactions(transactions).alias("row_count"),
        count_transactions(transactions, "transaction_amount").alias("amount_count"),
        count_transactions(transactions, "transaction_id").alias("id_count"),
    )
    return customers.join(totals, "customer_id")


def segment_performance(activity: DataFrame) -> DataFrame:
    """Return spend, usage and 30-day activity per customer segment, highest spend first."""
    active_count = F.count_if(F.col("recency_days") <= ACTIVE_DAYS)
    return (
        activity.groupBy("customer_segment")
        .agg(
            F.count("*").alias("customer_count"),
            mean("spend").alias("avg_customer_spend"),
            money_sum("spend").alias("segment_total_spend"),
            F.avg("id_count").alias("avg_transactions_per_customer"),
            F.avg("recency_days").alias("avg_recency_days"),
            percent(active_count, F.count("*")).alias("active_rate_30d"),
        )
        .orderBy(F.desc_nulls_first("segment_total_spend"), "customer_segment")
    )


def region_performance(activity: DataFrame) -> DataFrame:
    """Return total, per-transaction and per-customer spend by region, highest spend first."""
    total_spend = money_sum("spend")
    return (
        activity.groupBy("geographic_region")
        .agg(
            F.count("*").alias("customer_count"),
            total_spend.alias("total_spend"),
            safe_divide(total_spend, F.sum("amount_count")).alias(
                "avg_transaction_amount"
            ),
            F.sum("id_count").alias("total_transactions"),
            safe_divide(total_spend, F.count("*")).alias("spend_per_customer"),
        )
        .orderBy(F.desc_nulls_first("total_spend"), "geographic_region")
    )


def value_tiers(
    activity: DataFrame, as_of: date, tiers: Bands = VALUE_TIERS
) -> DataFrame:
    """Assign a lifetime value tier from all-time activity to each customer with positive tenure."""
    tenure_years = days_before(as_of, "customer_since_date") / DAYS_PER_YEAR
    annual_spend_rate = safe_divide("spend", tenure_years)
    return activity.filter(F.col("customer_since_date") < as_of).select(
        "customer_id",
        "customer_segment",
        tenure_years.alias("tenure_years"),
        F.col("spend").alias("total_spend"),
        annual_spend_rate.alias("annual_spend_rate"),
        tiers.label(annual_spend_rate).alias("clv_segment"),
    )


def value_tier_summary(customer_tiers: DataFrame) -> DataFrame:
    """Summarize customer count, spend and tenure for :func:`value_tiers`, most valuable first."""
    return (
        customer_tiers.groupBy("clv_segment")
        .agg(
            F.count("*").alias("customer_count"),
            mean("total_spend").alias("avg_total_spend"),
            F.avg("annual_spend_rate").alias("avg_annual_spend"),
            F.avg("tenure_years").alias("avg_tenure_years"),
        )
        .orderBy(F.desc_nulls_first("avg_annual_spend"))
    )


def inactivity_tiers(activity: DataFrame, tiers: Bands = INACTIVITY_TIERS) -> DataFrame:
    """Assign each customer a rule-based churn risk tier from twelve months of activity."""
    return activity.select(
        "customer_id",
        "customer_segment",
        F.col("recency_days").alias("days_since_last_transaction"),
        F.col("row_count").alias("transaction_count_12m"),
        F.col("spend").alias("total_spend_12m"),
        tiers.label("recency_days").alias("churn_risk_category"),
    )


def inactivity_tier_summary(
    customer_tiers: DataFrame, tiers: Bands = INACTIVITY_TIERS
) -> DataFrame:
    """Summarize size, mean spend and share for :func:`inactivity_tiers`, highest risk first."""
    return (
        customer_tiers.groupBy("churn_risk_category")
        .agg(
            F.count("*").alias("customer_count"),
            mean("total_spend_12m").alias("avg_spend_12m"),
        )
        .withColumn("percentage_of_portfolio", percent_of_total("customer_count"))
        .orderBy(tiers.position("churn_risk_category").desc())
    )
