"""Response, conversion and ROI metrics for marketing campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.numbers import (
    money_sum_or_zero,
    percent,
    safe_divide,
    relative_change,
    round_half_even,
    total,
)
from spendscope.functions.text import has_text
from spendscope.operators.ranking import top_rows

CAMPAIGN_KEYS = ["campaign_id", "campaign_name", "campaign_type", "channel"]
RATES = ["response_rate", "conversion_rate", "roi"]


def summarize_campaigns(contacts: DataFrame) -> DataFrame:
    """Compute totals and rates per campaign and channel from batch or streaming contacts."""
    return with_campaign_rates(campaign_totals(contacts))


def campaign_totals(contacts: DataFrame) -> DataFrame:
    """Aggregate contacts, responses, conversions, cost and revenue per campaign and channel.

    Contacts with a null key are dropped. The full campaign cost is repeated on every contact, so
    a single non-null value is selected, ordered by customer ID and then cost. This makes the
    result independent of row order.
    """
    contact_metrics = contacts.dropna(subset=CAMPAIGN_KEYS).withColumn(
        "identified", F.isnotnull("customer_id").cast("int")
    )
    # Skip pre-aggregation for streaming queries, which allow only one aggregation.
    if not contacts.isStreaming:
        contact_metrics = _aggregate_by_cost(contact_metrics)
    cost_candidate = F.when(
        F.col("campaign_cost").isNotNull(), F.struct("customer_id", "campaign_cost")
    )
    return contact_metrics.groupBy(*CAMPAIGN_KEYS).agg(
        total("identified").alias("total_customers"),
        total("response_flag").alias("responses"),
        total("conversion_flag").alias("conversions"),
        F.min(cost_candidate)["campaign_cost"].alias("campaign_cost"),
        money_sum_or_zero("revenue_generated").alias("revenue"),
    )


def with_campaign_rates(totals: DataFrame) -> DataFrame:
    """Add response rate, conversion rate and ROI as percentages, plus cost per acquisition."""
    return totals.withColumns(
        {
            "response_rate": round_half_even(percent("responses", "total_customers")),
            "conversion_rate": round_half_even(
                percent("conversions", "total_customers")
            ),
            "roi": round_half_even(relative_change("revenue", "campaign_cost") * 100),
            "cost_per_acquisition": round_half_even(
                safe_divide("campaign_cost", "conversions")
            ),
        }
    )


def campaign_kpis(summary: DataFrame) -> DataFrame:
    """Return a single row of mean rates, not weighted by campaign size."""
    return summary.agg(*_mean_rates())


def performance_by(summary: DataFrame, dimension: str) -> DataFrame:
    """Return the mean rates for each non-empty campaign type or channel."""
    valid_df = summary.filter(has_text(dimension))
    return valid_df.groupBy(dimension).agg(*_mean_rates()).orderBy(dimension)


def top_campaigns(summary: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` campaigns by ROI, with nulls last."""
    sort_order = [F.desc_nulls_last("roi"), *CAMPAIGN_KEYS]
    return top_rows(summary.select(*CAMPAIGN_KEYS, *RATES), sort_order, k, "roi_rank")


def _aggregate_by_cost(contact_metrics: DataFrame) -> DataFrame:
    """Pre-aggregate contacts by campaign and cost, keeping the lowest customer ID.

    Taking the minimum of a struct forces a sort-based aggregation. This step uses hash
    aggregation and leaves only a row or two per campaign to sort.
    """
    sum_cols = ["identified", "response_flag", "conversion_flag", "revenue_generated"]
    return contact_metrics.groupBy(
        *CAMPAIGN_KEYS, "campaign_cost", F.isnull("customer_id")
    ).agg(
        F.min("customer_id").alias("customer_id"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def _mean_rates() -> list[Column]:
    return [F.avg(rate).alias(f"avg_{rate}") for rate in RATES]
