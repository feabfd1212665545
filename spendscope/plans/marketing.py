"""Trailing-year campaign performance and customer targeting reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import campaigns, marketing, rfm
from spendscope.periods import DEFAULT_AS_OF
from spendscope.plans.portfolio import Portfolio


def campaign_kpis(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean response rate, conversion rate and ROI across campaigns."""
    return campaigns.campaign_kpis(
        Portfolio(spark, source_dir, as_of).campaigns_summary()
    )


def campaign_type_performance(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean response rate, conversion rate and ROI by campaign type."""
    summary = Portfolio(spark, source_dir, as_of).campaigns_summary()
    return campaigns.performance_by(summary, "campaign_type")


def channel_performance(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mean response rate, conversion rate and ROI by marketing channel."""
    summary = Portfolio(spark, source_dir, as_of).campaigns_summary()
    return campaigns.performance_by(summary, "channel")


def top_campaigns(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top ten campaigns by ROI."""
    return campaigns.top_campaigns(
        Portfolio(spark, source_dir, as_of).campaigns_summary()
    )


def campaign_response_by_rfm(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize responses by campaign type and RFM category, to guide targeting."""
    portfolio = Portfolio(spark, source_dir, as_of)
    segments = rfm.rfm_segments(portfolio.customers_enhanced())
    return marketing.response_by_category(portfolio.recent_contacts(), segments)


def region_marketing_coverage(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Identify regions with low marketing coverage relative to spend, to guide expansion."""
    portfolio = Portfolio(spark, source_dir, as_of)
    customers = portfolio.customers_enhanced()
    contacts = portfolio.recent_contacts()
    return marketing.coverage_by(customers, contacts, "geographic_region")


def campaign_spend_lift(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare responder and non-responder spend in the 30 days before and after each campaign."""
    portfolio = Portfolio(spark, source_dir)
    return marketing.spend_lift(
        portfolio.marketing_campaigns, portfolio.approved(), as_of
    )


def high_value_retention_list(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List top-quartile customers inactive for over 30 days, with subsequent marketing contacts."""
    portfolio = Portfolio(spark, source_dir, as_of)
    customers = portfolio.customers_enhanced()
    contacts = portfolio.marketing_campaigns
    return marketing.retention_list(customers, contacts, as_of)


def cross_sell_candidates(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List engaged, above-median spenders who use a single card, for cross-sell offers."""
    portfolio = Portfolio(spark, source_dir, as_of)
    customers = portfolio.customers_enhanced()
    transactions = portfolio.recent_transactions()
    return marketing.single_card_customers(customers, transactions)


def customer_top_categories(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each active customer's top three merchant categories, for rewards targeting."""
    portfolio = Portfolio(spark, source_dir, as_of)
    customers = portfolio.active_customers()
    transactions = portfolio.recent_transactions()
    return marketing.favourite_categories(customers, transactions)
