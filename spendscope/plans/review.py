"""Trailing-year portfolio review: five profile reports and a single row of key insights."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.execution import checkpoint, unique_work_dir, map_concurrently
from spendscope.functions.dates import month_start
from spendscope.operators import profiles
from spendscope.operators.campaigns import campaign_kpis
from spendscope.operators.insights import format_insights
from spendscope.operators.tallies import count_transactions, preaggregate_transactions
from spendscope.periods import DEFAULT_AS_OF
from spendscope.plans.packs import write_reports
from spendscope.plans.portfolio import Portfolio
from spendscope.plans.refresh import (
    default_published_dir,
    portfolio_refresh,
    read_published,
)


def monthly_performance(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return spend, ticket size, transaction count and active customers by month."""
    return profiles.monthly_performance(
        Portfolio(spark, source_dir, as_of).recent_transactions()
    )


def segment_profile(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return customer count, spend, usage, utilization, tenure and shares by segment."""
    return profiles.segment_profile(
        Portfolio(spark, source_dir, as_of).customers_enhanced()
    )


def category_profile(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return spend, ticket size, reach and share by merchant category."""
    return profiles.category_profile(
        Portfolio(spark, source_dir, as_of).recent_transactions()
    )


def top_categories(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top ten merchant categories by spend."""
    return profiles.top_categories(category_profile(spark, source_dir, as_of))


def region_profile(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return active customers' count, spend, monthly spend and credit utilization by region."""
    return profiles.region_profile(
        Portfolio(spark, source_dir, as_of).customers_enhanced()
    )


def spend_quartile_profile(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Split customers into exact spend quartiles and return each quartile's contribution."""
    return profiles.spend_quartile_profile(
        Portfolio(spark, source_dir, as_of).customers_enhanced()
    )


def portfolio_review(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    published_dir: str | None = None,
) -> DataFrame:
    """Refresh the published analysis tables, then run the review on them."""
    published_dir = published_dir or default_published_dir(
        Portfolio(spark, source_dir, as_of)
    )
    portfolio_refresh(spark, source_dir, published_dir, as_of)
    return review_published(
        spark, published_dir, output_dir or unique_work_dir(spark, "review")
    )


def portfolio_insight_texts(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Format the review's eight key insights and the three campaign KPIs as display text."""
    portfolio = Portfolio(spark, source_dir, as_of)
    customers = checkpoint(portfolio.customers_enhanced())
    insights = profiles.portfolio_insights(
        customers,
        segments=profiles.segment_profile(customers),
        regions=profiles.region_profile(customers),
        categories=profiles.category_profile(portfolio.recent_transactions()),
        quartiles=profiles.spend_quartile_profile(customers),
    )
    return format_insights(insights, campaign_kpis(portfolio.campaigns_summary()))


def review_published(
    spark: SparkSession, published_dir: str, output_dir: str
) -> DataFrame:
    """Write the five profile reports for the published tables and return a one-row summary."""
    published = read_published(spark, published_dir)
    month = month_start("transaction_date").alias("month")
    preaggregated = preaggregate_transactions(
        published.transactions, "customer_id", "merchant_category", month
    )
    # CSV parsing costs more than computing the profiles, so checkpoint to parse each table once.
    transactions, customers = map_concurrently(
        spark, checkpoint, [preaggregated, published.customers]
    )
    reports = {
        "monthly_performance": lambda: profiles.monthly_performance(transactions),
        "segment_profile": lambda: profiles.segment_profile(customers),
        "category_profile": lambda: profiles.category_profile(transactions),
        "region_profile": lambda: profiles.region_profile(customers),
        "spend_quartile_profile": lambda: profiles.spend_quartile_profile(customers),
    }
    written_reports = write_reports(spark, reports, output_dir)
    insights = profiles.portfolio_insights(
        customers,
        segments=written_reports["segment_profile"],
        regions=written_reports["region_profile"],
        categories=written_reports["category_profile"],
        quartiles=written_reports["spend_quartile_profile"],
    )
    return insights.select(
        transactions.agg(count_transactions(transactions))
        .scalar()
        .alias("transaction_rows"),
        "customer_count",
        F.lit(published.campaigns.count()).cast("bigint").alias("campaign_rows"),
        *insights.drop("customer_count").columns,
    )
