"""Spending pattern reports: merchant concentration, recurring charges and daily spend anomalies.

Each report starts with an aggregation, so skewed customer or merchant keys are partially aggregated
before any shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.dates import (
    days_before,
    rolling_money_sum,
    month_start,
    calendar_months_between,
)
from spendscope.functions.numbers import money_sum, percent, safe_divide
from spendscope.functions.text import has_text
from spendscope.periods import Period

MIN_REGULAR_MONTHS = 4
MIN_REGULAR_SHARE = 0.75
STOPPED_AFTER_DAYS = 45

BASELINE_DAYS = 90
MIN_BASELINE_DAYS = 5
UNUSUAL_SPEND_MULTIPLIER = 5


def merchant_concentration(transactions: DataFrame) -> DataFrame:
    """Return each category's top merchant and Herfindahl index (from near 0 to 10,000).

    Includes only non-empty category and merchant names, and only merchants with positive net spend.
    Ties for top merchant go to the first by name.
    """
    spend = F.col("spend")
    total_spend = money_sum("spend")
    sort_key = F.struct((-spend).alias("order"), "merchant_name")
    sum_of_squares = F.sum(spend.cast("double") ** 2)
    return (
        transactions.filter(has_text("merchant_category") & has_text("merchant_name"))
        .groupBy("merchant_category", "merchant_name")
        .agg(money_sum("transaction_amount").alias("spend"))
        .filter(spend > 0)
        .groupBy("merchant_category")
        .agg(
            F.count("*").alias("merchants"),
            total_spend.alias("total_spend"),
            F.min(sort_key)["merchant_name"].alias("top_merchant"),
            percent(F.max(spend), total_spend).alias("top_merchant_share"),
            (100**2 * sum_of_squares / total_spend.cast("double") ** 2).alias(
                "herfindahl_index"
            ),
        )
        .orderBy("merchant_category")
    )


def regular_merchants(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's merchants with recurring monthly charges, with a ``stopped`` flag.

    A merchant is regular if it charged in at least four calendar months, and in at least 75% of the
    months from its first charge to its last. It is flagged as stopped after more than 45 days
    without a charge. Refunds and rows missing a customer, date or merchant are excluded.
    """
    months_charged = F.col("months_charged")
    months_spanned = calendar_months_between("last_charge", "first_charge") + 1
    return (
        _filter_charges(transactions)
        .filter(has_text("merchant_name"))
        .groupBy("customer_id", "merchant_name")
        .agg(
            F.size(F.collect_set(month_start("transaction_date"))).alias(
                "months_charged"
            ),
            F.min("transaction_date").alias("first_charge"),
            F.max("transaction_date").alias("last_charge"),
            money_sum("transaction_amount").alias("total_spend"),
        )
        .filter(
            (months_charged >= MIN_REGULAR_MONTHS)
            & (months_charged >= MIN_REGULAR_SHARE * months_spanned)
        )
        .withColumn("monthly_spend", safe_divide("total_spend", months_charged))
        .withColumn("stopped", days_before(as_of, "last_charge") > STOPPED_AFTER_DAYS)
    )


def unusual_spend_days(transactions: DataFrame, period: Period) -> DataFrame:
    """Return the days in the period when a customer's spend exceeded five times their baseline.

    The baseline is the mean spend on days with charges in the preceding 90 days. Days with fewer
    than five baseline days are skipped. Refunds and rows missing a customer or date are excluded.
    """
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("transaction_date")
    )
    baseline_total = rolling_money_sum(
        "total_spend", "customer_id", "transaction_date", -BASELINE_DAYS, -1
    )
    baseline_days = F.col("baseline_days")
    return (
        _filter_charges(transactions)
        .groupBy("customer_id", "transaction_date")
        .agg(money_sum("transaction_amount").alias("total_spend"))
        .withColumn(
            "baseline_days",
            F.count("*").over(customer_window.rangeBetween(-BASELINE_DAYS, -1)),
        )
        .withColumn("baseline", baseline_total)
        .filter(
            period.covers("transaction_date") & (baseline_days >= MIN_BASELINE_DAYS)
        )
        .filter(
            F.col("total_spend") * baseline_days.cast("short")
            > UNUSUAL_SPEND_MULTIPLIER * F.col("baseline")
        )
        .withColumn("usual_daily_spend", safe_divide("baseline", baseline_days))
        .withColumn("times_usual", safe_divide("total_spend", "usual_daily_spend"))
        .drop("baseline")
    )


def _filter_charges(transactions: DataFrame) -> DataFrame:
    has_customer_and_date = F.isnotnull("customer_id") & F.isnotnull("transaction_date")
    return transactions.filter(
        has_customer_and_date & (F.col("transaction_amount") > 0)
    )
