"""Data quality checks on the raw sources, to run before relying on a refresh."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import changes, quality
from spendscope.periods import DEFAULT_AS_OF, trailing_year
from spendscope.plans.portfolio import Portfolio


def source_quality_audit(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Validate source schemas and count rows that reports would drop, double-count or misread."""
    portfolio = Portfolio(spark, source_dir)
    return quality.audit_sources(
        portfolio.card_transactions,
        portfolio.customer_master,
        portfolio.marketing_campaigns,
        as_of,
    )


def spend_reconciliation(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile raw transactions with the dashboard's total spend, listing differences by cause."""
    portfolio = Portfolio(spark, source_dir)
    return quality.reconcile_spend(
        portfolio.card_transactions, portfolio.customer_master, trailing_year(as_of)
    )


def late_posting_restatement(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure how much late postings changed each month's spend after month end."""
    return quality.late_postings(
        Portfolio(spark, source_dir, as_of).recent_transactions()
    )


def transaction_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate transactions, keeping the latest posting to avoid double-counting spend."""
    return changes.latest_postings(Portfolio(spark, source_dir).card_transactions)
