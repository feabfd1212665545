"""Standalone jobs for the three source extracts and the three analysis tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendscope.execution import unique_work_dir
from spendscope.operators.transactions import enrich_transactions
from spendscope.periods import DEFAULT_AS_OF, Period, trailing_year
from spendscope.plans.portfolio import Portfolio
from spendscope.schemas import (
    CAMPAIGNS_SUMMARY,
    CUSTOMERS_ENHANCED,
    TRANSACTIONS_PROCESSED,
)
from spendscope.sources.csv import read_csv, write_csv
from spendscope.sources.parquet import write_table


def extract_transactions(
    spark: SparkSession,
    source_dir: str,
    as_of: date = DEFAULT_AS_OF,
    since: date | None = None,
) -> DataFrame:
    """Extract approved transactions from ``since`` (default: 365 days back) through ``as_of``."""
    period = Period(since, as_of) if since else trailing_year(as_of)
    return Portfolio(spark, source_dir).approved(period)


def extract_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract customers with an active account."""
    return Portfolio(spark, source_dir).active_customers()


def extract_campaigns(
    spark: SparkSession, source_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Extract contacts for campaigns that started in the last twelve months or are upcoming."""
    return Portfolio(spark, source_dir, as_of).recent_contacts()


def transactions_processed(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    since: date | None = None,
) -> DataFrame:
    """Write approved transactions with calendar fields and an amount bucket, partitioned by month.

    Covers ``since`` through the as-of date, defaulting to the trailing year.
    """
    processed = enrich_transactions(
        extract_transactions(spark, source_dir, as_of, since)
    )
    output_dir = output_dir or unique_work_dir(spark, "tables")
    return write_table(
        processed, output_dir, TRANSACTIONS_PROCESSED.name, "transaction_month"
    )


def customers_enhanced(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write active customers with trailing-year spend, activity, utilization and tenure."""
    customers = Portfolio(spark, source_dir, as_of).customers_enhanced()
    output_dir = output_dir or unique_work_dir(spark, "tables")
    return write_table(customers, output_dir, CUSTOMERS_ENHANCED.name)


def campaigns_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write response, conversion, ROI and acquisition cost per recent campaign and channel."""
    summary = Portfolio(spark, source_dir, as_of).campaigns_summary()
    output_dir = output_dir or unique_work_dir(spark, "tables")
    return write_table(summary, output_dir, CAMPAIGNS_SUMMARY.name)


def processed_csv_roundtrip(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Export processed transactions to CSV and read them back as a downstream consumer would.

    All values and types are preserved, except that empty strings are read as null.
    """
    processed = Portfolio(spark, source_dir, as_of).transactions_processed()
    output_dir = output_dir or unique_work_dir(spark, "handover")
    write_csv(processed, output_dir, TRANSACTIONS_PROCESSED)
    return read_csv(spark, output_dir, TRANSACTIONS_PROCESSED, empty_as_null=True)
