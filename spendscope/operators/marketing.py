"""Marketing reports for customer targeting and campaign impact on card spend."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.dates import rolling_money_sum
from spendscope.functions.numbers import (
    as_money_total,
    money_sum,
    money_sum_or_zero,
    percent,
    percent_of_total,
    relative_change,
    total,
)
from spendscope.functions.text import has_text
from spendscope.operators.extracts import CAMPAIGN_MONTHS
from spendscope.operators.management import ACTIVE_DAYS, INACTIVITY_TIERS
from spendscope.operators.profiles import SPEND_QUARTILES, with_spend_quartile
from spendscope.periods import Period, add_months

LIFT_DAYS = 30


def response_by_category(contacts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return response and conversion metrics by RFM category and campaign type."""
    per_customer = contacts.groupBy("customer_id", "campaign_type").agg(
        F.count("*").alias("contacts"),
        F.sum("response_flag").alias("responses"),
        F.sum("conversion_flag").alias("conversions"),
        F.sum("revenue_generated").alias("revenue"),
    )
    return (
        per_customer.join(segments, "customer_id")
        .groupBy("customer_category", "campaign_type")
        .agg(
            total("contacts").alias("contacts"),
            F.count("*").alias("customers"),
            total("responses").alias("responses"),
            total("conversions").alias("conversions"),
            money_sum_or_zero("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "response_rate": percent("responses", "contacts"),
                "conversion_rate": percent("conversions", "contacts"),
            }
        )
    )


def coverage_by(customers: DataFrame, contacts: DataFrame, dimension: str) -> DataFrame:
    """Compare marketing coverage with spend for enhanced customers, by non-empty ``dimension``.

    ``attention_gap`` is the group's share of spend minus its share of contacts, in percentage
    points. Results are sorted by this gap in descending order.
    """
    per_customer = contacts.groupBy("customer_id").agg(
        F.count("*").alias("contacts"), F.sum("conversion_flag").alias("conversions")
    )
    return (
        customers.filter(has_text(dimension))
        .join(per_customer, "customer_id", "left")
        .groupBy(dimension)
        .agg(
            F.count("*").alias("customer_count"),
            percent(F.count("contacts"), F.count("*")).alias("contacted_pct"),
            total("contacts").alias("contacts"),
            percent(total("conversions"), F.sum("contacts")).alias("conversion_rate"),
            money_sum_or_zero("total_spend").alias("total_spend"),
        )
        .withColumn(
            "attention_gap",
            percent_of_total("total_spend") - percent_of_total("contacts"),
        )
        .orderBy(F.desc_nulls_last("attention_gap"), dimension)
    )


def with_event_window_spend(
    events: DataFrame, day: str, transactions: DataFrame, **windows: tuple[int, int]
) -> DataFrame:
    """Add the customer's spend in each window, given as day offsets from the date column ``day``.

    Event dates are unioned with each customer's spend and summed with window functions, which
    avoids a many-to-many join between events and transactions.
    """
    event_dates = events.select("customer_id", day, F.lit(True).alias("is_event"))
    spending = transactions.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("transaction_date").alias(day), "transaction_amount"
    )
    window_sums = {
        name: rolling_money_sum("spend", "customer_id", day, *windows[name])
        for name in windows
    }
    event_spend = (
        spending.unionByName(event_dates, allowMissingColumns=True)
        .groupBy("customer_id", day)
        .agg(
            F.sum("transaction_amount").alias("spend"),
            F.bool_or("is_event").alias("is_event"),
        )
        .withColumns(
            {name: as_money_total(spend) for name, spend in window_sums.items()}
        )
        .filter("is_event")
    )
    return events.join(event_spend.drop("spend", "is_event"), ["customer_id", day])


def spend_lift(
    contacts: DataFrame,
    transactions: DataFrame,
    as_of: date,
    window_days: int = LIFT_DAYS,
) -> DataFrame:
    """Compare contacted customers' spend before and after each campaign's start.

    Returns one row per campaign for responders and one for non-responders. Covers campaigns from
    the last twelve months whose ``window_days`` have fully elapsed, counting each customer once
    per campaign.
    """
    start_period = Period(
        add_months(as_of, -CAMPAIGN_MONTHS), as_of - timedelta(days=window_days - 1)
    )
    observation_period = Period(start_period.first - timedelta(days=window_days), as_of)
    has_customer_id = F.col("customer_id").isNotNull()

    contacted = (
        contacts.filter(start_period.covers("start_date"))
        .filter(has_customer_id & F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "customer_id")
        .agg(
            F.min("start_date").alias("day"),
            F.bool_or(F.col("response_flag").eqNullSafe(1)).alias("responded"),
        )
    )
    spending = transactions.filter(observation_period.covers("transaction_date"))
    return (
        with_event_window_spend(
            contacted,
            "day",
            spending,
            before=(-window_days, -1),
            after=(0, window_days - 1),
        )
        .groupBy("campaign_id", "responded")
        .agg(
            F.count("*").alias("customers"),
            money_sum_or_zero("before").alias("spend_before"),
            money_sum_or_zero("after").alias("spend_after"),
        )
        .withColumn("change_pct", relative_change("spend_after", "spend_before") * 100)
    )


def retention_list(customers: DataFrame, contacts: DataFrame, as_of: date) -> DataFrame:
    """Return inactive top-quartile spenders, with campaign contacts since their last transaction."""
    output_columns = [
        "customer_id",
        "customer_segment",
        "total_spend",
        "last_transaction",
        "recency_days",
    ]
    inactive_customers = (
        with_spend_quartile(customers.select(*output_columns))
        .filter(F.col("clv_quartile") == SPEND_QUARTILES[-1])
        .filter(F.col("recency_days") > ACTIVE_DAYS)
        .select(
            *output_columns,
            INACTIVITY_TIERS.label("recency_days").alias("churn_risk_category"),
        )
    )
    # Only each campaign's latest contact matters, so pre-aggregate to one row per customer and day.
    start_date = F.col("start_date")
    daily_contacts = (
        contacts.filter(start_date <= as_of)
        .groupBy(F.col("customer_id").alias("contacted_id"), "campaign_id")
        .agg(
            F.max(start_date).alias("contacted_on"),
            F.max(F.when(F.col("response_flag") == 1, start_date)).alias(
                "responded_on"
            ),
        )
        .groupBy("contacted_id", "contacted_on")
        .agg(
            F.count("campaign_id").alias("campaigns"),
            F.max("responded_on").alias("responded_on"),
        )
    )
    last_transaction = F.col("last_transaction")
    join_condition = (F.col("contacted_id") == F.col("customer_id")) & (
        F.col("contacted_on") > last_transaction
    )
    return (
        inactive_customers.join(daily_contacts, join_condition, "left")
        .groupBy(*inactive_customers.columns)
        .agg(
            total("campaigns").alias("campaigns_since"),
            F.max("contacted_on").alias("last_contact"),
            (F.count_if(F.col("responded_on") > last_transaction) > 0).alias(
                "responded_since"
            ),
        )
    )


def single_card_customers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return recently active customers with above-median spend who use only one card."""
    output_columns = [
        "customer_id",
        "customer_segment",
        "primary_card_type",
        "total_spend",
        "recency_days",
    ]
    single_card_users = (
        transactions.groupBy("customer_id")
        .agg(F.count_distinct("card_number_hash").alias("cards"))
        .filter(F.col("cards") == 1)
    )
    return (
        with_spend_quartile(customers.select(*output_columns))
        .filter(F.col("clv_quartile").isin(SPEND_QUARTILES[2:]))
        .filter(F.col("recency_days") <= ACTIVE_DAYS)
        .join(single_card_users, "customer_id", "left_semi")
    )


def favourite_categories(
    customers: DataFrame, transactions: DataFrame, k: int = 3
) -> DataFrame:
    """Return each customer's top ``k`` merchant categories by positive net spend.

    ``spend_share`` is a percentage of the customer's total over all categories with positive spend.
    """
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("category_spend"), "merchant_category"
    )
    return (
        transactions.filter(
            has_text("merchant_category") & F.col("transaction_amount").isNotNull()
        )
        .groupBy("customer_id", "merchant_category")
        .agg(
            money_sum("transaction_amount").alias("category_spend"),
            F.count("*").alias("transaction_count"),
        )
        .filter(F.col("category_spend") > 0)
        .join(customers.select("customer_id"), "customer_id")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("category_rank"),
            "merchant_category",
            "category_spend",
            "transaction_count",
            percent_of_total("category_spend", "customer_id").alias("spend_share"),
        )
        .filter(F.col("category_rank") <= k)
    )
