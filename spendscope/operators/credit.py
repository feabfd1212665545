"""Customer credit utilization reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.bands import Bands
from spendscope.functions.dates import rolling_money_sum
from spendscope.functions.numbers import as_money_total, money_sum_or_zero, percent
from spendscope.periods import Period

# Monthly spend as a percentage of the credit limit.
UTILIZATION_CATEGORIES = Bands(
    {"Low": 0, "Medium": 25, "High": 50, "Very High": 75, "Overlimit": 100}
)

ROLLING_DAYS = 30


def underused_credit_lines(
    customers: DataFrame,
    max_utilization: float = UTILIZATION_CATEGORIES.floors["Medium"],
) -> DataFrame:
    """Summarize dormant and low-utilization credit lines by customer segment and card type."""
    is_dormant = F.col("recency_days").isNull()
    is_underused = is_dormant | (F.col("credit_utilization") <= max_utilization)
    credit_limit = F.col("credit_limit")
    return (
        customers.filter(credit_limit > 0)
        .groupBy("customer_segment", "primary_card_type")
        .agg(
            F.count("*").alias("customer_count"),
            money_sum_or_zero(credit_limit).alias("total_limit"),
            F.count_if(is_underused).alias("underused_count"),
            money_sum_or_zero(F.when(is_underused, credit_limit)).alias(
                "underused_limit"
            ),
            F.count_if(is_dormant).alias("dormant_count"),
        )
        .withColumn("underused_limit_pct", percent("underused_limit", "total_limit"))
    )


def peak_utilization(
    customers: DataFrame,
    transactions: DataFrame,
    period: Period,
    window_days: int = ROLLING_DAYS,
) -> DataFrame:
    """Compare each customer's peak rolling spend over ``window_days`` days to their credit limit.

    A window ends on each day in the period on which the customer spent. The earliest windows
    start before the period, so ``transactions`` must include that lookback data.
    """
    extended_period = Period(
        period.first - timedelta(days=window_days - 1), period.last
    )
    rolling_spend = rolling_money_sum(
        "spend", "customer_id", "transaction_date", 1 - window_days, 0
    )
    rolling_df = (
        transactions.filter(extended_period.covers("transaction_date"))
        .filter(F.col("transaction_amount").isNotNull())
        .groupBy("customer_id", "transaction_date")
        .agg(F.sum("transaction_amount").alias("spend"))
        .withColumn("rolling_spend", as_money_total(rolling_spend))
        .filter(period.covers("transaction_date"))
    )
    peak_spend = F.max("rolling_spend")
    highest_then_earliest = F.struct("rolling_spend", -F.unix_date("transaction_date"))
    is_over_limit = F.col("rolling_spend") > F.col("credit_limit")
    return (
        rolling_df.join(customers.select("customer_id", "credit_limit"), "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("spending_days"),
            peak_spend.alias("peak_spend"),
            F.max_by("transaction_date", highest_then_earliest).alias("peak_date"),
            percent(peak_spend, F.max("credit_limit")).alias("peak_utilization"),
            F.sum(is_over_limit.cast("int")).alias("days_over_limit"),
        )
    )
