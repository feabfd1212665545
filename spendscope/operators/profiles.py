"""Analytical profiles of the processed transactions and the enhanced customers.

Profiles follow spreadsheet conventions: rows with a null or empty key are excluded, empty sums
are 0, means are rounded to cents and percentages to one decimal place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.execution import checkpoint
from spendscope.functions.bands import quantile_label
from spendscope.functions.dates import month_label, month_start
from spendscope.functions.numbers import (
    mean,
    money_sum_or_zero,
    percent_of_total,
    round_half_even,
)
from spendscope.functions.text import has_text
from spendscope.operators.labels import fill_missing_labels
from spendscope.operators.quantiles import quantile_edges
from spendscope.operators.ranking import top_rows
from spendscope.operators.tallies import count_transactions, mean_amount

SPEND_QUARTILES = ["Q1", "Q2", "Q3", "Q4"]


def ticket_aggregates(transactions: DataFrame) -> list[Column]:
    """Build aggregate expressions for the sum, rounded mean and count of transaction amounts."""
    return [
        money_sum_or_zero("transaction_amount").alias("total_spend"),
        round_half_even(mean_amount(transactions)).alias("avg_transaction"),
        count_transactions(transactions, "transaction_amount").alias(
            "transaction_count"
        ),
    ]


def monthly_performance(transactions: DataFrame) -> DataFrame:
    """Aggregate spend, ticket size, transactions and distinct customers by month, oldest first."""
    return (
        transactions.groupBy(month_start("transaction_date").alias("transaction_month"))
        .agg(*ticket_aggregates(transactions), _customers().alias("active_customers"))
        .withColumn("transaction_month", month_label("transaction_month"))
        .orderBy("transaction_month")
    )


def category_profile(transactions: DataFrame) -> DataFrame:
    """Aggregate spend metrics and distinct customers by merchant category, highest spend first."""
    return (
        transactions.filter(has_text("merchant_category"))
        .groupBy("merchant_category")
        .agg(*ticket_aggregates(transactions), _customers().alias("unique_customers"))
        .withColumn("spend_percentage", _share("total_spend"))
        .orderBy(*_spend_sort_order("merchant_category"))
    )


def top_categories(categories: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows of a :func:`category_profile` by spend.

    Percentages remain relative to the total across all categories.
    """
    return top_rows(categories, _spend_sort_order("merchant_category"), k, "spend_rank")


def segment_profile(customers: DataFrame) -> DataFrame:
    """Aggregate customer count, spend, usage, utilization, tenure and shares by segment."""
    profile = _customer_profile(
        customers,
        "customer_segment",
        avg_customer_spend="total_spend",
        avg_monthly_spend="avg_monthly_spend",
        avg_transactions="transaction_count",
        avg_utilization="credit_utilization",
        avg_tenure="customer_tenure_months",
    )
    return profile.withColumns(
        {
            "spend_percentage": _share("total_spend"),
            "customer_percentage": _share("customer_count"),
        }
    ).orderBy("customer_segment")


def region_profile(customers: DataFrame) -> DataFrame:
    """Aggregate customer count, spend and utilization by region, highest spend first."""
    return _customer_profile(
        customers,
        "geographic_region",
        avg_customer_spend="total_spend",
        avg_monthly_spend="avg_monthly_spend",
        avg_utilization="credit_utilization",
    ).orderBy(*_spend_sort_order("geographic_region"))


def with_spend_quartile(customers: DataFrame) -> DataFrame:
    """Drop customers with null spend and add the exact spend quartile as ``clv_quartile``."""
    spenders = checkpoint(customers.filter(F.col("total_spend").isNotNull()))
    edges = quantile_edges(spenders, ["total_spend"], len(SPEND_QUARTILES))[
        "total_spend"
    ]
    quartile = quantile_label("total_spend", edges, SPEND_QUARTILES)
    return spenders.withColumn("clv_quartile", quartile)


def spend_quartile_profile(customers: DataFrame) -> DataFrame:
    """Aggregate customer metrics and spend share by spend quartile.

    All four quartiles are returned, even if ties leave one empty.
    """
    mean_cols = {
        "avg_clv": "total_spend",
        "avg_tenure": "customer_tenure_months",
        "avg_transactions": "transaction_count",
        "avg_monthly_spend": "avg_monthly_spend",
    }
    spenders = with_spend_quartile(customers.select(*mean_cols.values()))
    profile = _customer_profile(spenders, "clv_quartile", **mean_cols)
    total_cols = ["customer_count", "total_spend"]
    return (
        fill_missing_labels(profile, "clv_quartile", SPEND_QUARTILES, total_cols)
        .withColumn("clv_contribution", _share("total_spend"))
        .orderBy("clv_quartile")
    )


def portfolio_insights(
    customers: DataFrame,
    segments: DataFrame,
    regions: DataFrame,
    categories: DataFrame,
    quartiles: DataFrame,
) -> DataFrame:
    """Summarize the customer portfolio in a single row.

    Includes the top segment, region and category by spend, and the top quartile's spend share.
    """

    def top_by_spend(profile: DataFrame, dimension: str) -> Column:
        return (
            profile.orderBy(*_spend_sort_order(dimension))
            .limit(1)
            .select(dimension)
            .scalar()
        )

    top_quartile = quartiles.filter(F.col("clv_quartile") == SPEND_QUARTILES[-1])
    return customers.agg(
        F.count("*").alias("customer_count"),
        money_sum_or_zero("total_spend").alias("total_spend"),
        mean("total_spend").alias("avg_customer_value"),
        mean("credit_utilization").alias("avg_credit_utilization"),
    ).withColumns(
        {
            "top_segment": top_by_spend(segments, "customer_segment"),
            "top_region": top_by_spend(regions, "geographic_region"),
            "top_category": top_by_spend(categories, "merchant_category"),
            "q4_spend_share": top_quartile.select("clv_contribution").scalar(),
        }
    )


def _customer_profile(
    customers: DataFrame, dimension: str, **mean_cols: str
) -> DataFrame:
    return (
        customers.filter(has_text(dimension))
        .groupBy(dimension)
        .agg(
            F.count("*").alias("customer_count"),
            money_sum_or_zero("total_spend").alias("total_spend"),
            *(
                round_half_even(mean(column)).alias(name)
                for name, column in mean_cols.items()
            ),
        )
    )


def _customers() -> Column:
    return F.count_distinct("customer_id")


def _share(column: str) -> Column:
    return round_half_even(percent_of_total(column), 1)


def _spend_sort_order(tiebreaker: str) -> list[Column]:
    return [F.desc("total_spend"), F.asc(tiebreaker)]
