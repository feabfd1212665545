"""Detailed spend reports: account activity, credit utilization and multidimensional rollups."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from spendscope.execution import unique_work_dir
from spendscope.operators import credit, customers, habits, rollups, sketches
from spendscope.periods import DEFAULT_AS_OF, Period, since_months_before, trailing_year
from spendscope.plans.management import REPORT_MONTHS
from spendscope.plans.portfolio import Portfolio
from spendscope.sources.parquet import write_table

REVIEWED_DAYS = 30


def customer_transaction_stats(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return trailing-year statistics per transacting account, including closed or unknown ones."""
    transactions = Portfolio(spark, source_dir, as_of).recent_transactions()
    return customers.with_activity_rates(
        customers.spend_statistics(transactions), as_of
    )


def spend_trend(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each customer's monthly spend with their spend three active months earlier."""
    return customers.spend_trend(
        Portfolio(spark, source_dir, as_of).recent_transactions()
    )


def underused_credit_lines(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize credit lines with low utilization by segment and card type."""
    return credit.underused_credit_lines(
        Portfolio(spark, source_dir, as_of).customers_enhanced()
    )


def rolling_credit_utilization(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each active customer's peak 30-day credit utilization, which a yearly mean hides."""
    portfolio = Portfolio(spark, source_dir)
    active_customers = portfolio.active_customers()
    transactions = portfolio.approved()
    return credit.peak_utilization(active_customers, transactions, trailing_year(as_of))


def spend_cube(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build a cube of spend and distinct customers over month, segment, region and category."""
    portfolio = Portfolio(spark, source_dir, as_of)
    return rollups.spend_cube(
        portfolio.active_customers(), portfolio.recent_transactions()
    )


def segment_transaction_mix(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize trailing-year purchases, cash advances, fees, refunds and declines by segment."""
    portfolio = Portfolio(spark, source_dir)
    attempts = portfolio.card_transactions.filter(
        trailing_year(as_of).covers("transaction_date")
    )
    return rollups.transaction_mix(portfolio.active_customers(), attempts)


def merchant_concentration(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure merchant concentration of trailing-year spend by category, for partner offers."""
    return habits.merchant_concentration(
        Portfolio(spark, source_dir, as_of).recent_transactions()
    )


def regular_merchants(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find each account's recurring monthly merchants in the trailing year and flag lapsed ones."""
    transactions = Portfolio(spark, source_dir, as_of).recent_transactions()
    return habits.regular_merchants(transactions, as_of)


def unusual_spend_days(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Detect unusually high daily spend per account over the last 30 days."""
    start_date = as_of - timedelta(days=REVIEWED_DAYS - 1)
    lookback_period = Period(start_date - timedelta(days=habits.BASELINE_DAYS), as_of)
    transactions = Portfolio(spark, source_dir).approved(lookback_period)
    return habits.unusual_spend_days(transactions, Period(start_date, as_of))


def segment_daily_spend(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return active customers' spend by day, segment and region over the last twelve months."""
    portfolio = Portfolio(spark, source_dir)
    transactions = portfolio.approved(since_months_before(as_of, REPORT_MONTHS))
    return rollups.daily_spend(
        rollups.daily_totals(portfolio.active_customers(), transactions)
    )


def approx_category_reach(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate distinct customers and merchants per category, by month and over twelve months.

    Writes compact sketches per category and month, then derives all estimates from them alone.
    """
    transactions = Portfolio(spark, source_dir).approved(
        since_months_before(as_of, REPORT_MONTHS)
    )
    output_dir = output_dir or unique_work_dir(spark, "reach")
    reach_sketches = write_table(
        sketches.reach_summaries(transactions), output_dir, "reach_summaries"
    )
    return sketches.category_reach(reach_sketches)


def approx_amount_percentiles(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate median and tail percentiles of amounts by category, since means can mislead."""
    return sketches.amount_percentiles(
        Portfolio(spark, source_dir, as_of).recent_transactions()
    )
