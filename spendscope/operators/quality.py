"""Data quality checks for raw rows that the reports silently drop, double-count or restate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.functions.dates import month_label, month_start
from spendscope.functions.numbers import money_sum_or_zero, total
from spendscope.functions.text import is_case_or_space_variant
from spendscope.operators.campaigns import CAMPAIGN_KEYS
from spendscope.operators.extracts import ACTIVE, APPROVED
from spendscope.operators.labels import union_all, fill_missing_labels
from spendscope.periods import Period
from spendscope.schemas import (
    CARD_TRANSACTIONS,
    CUSTOMER_MASTER,
    MARKETING_CAMPAIGNS,
    Table,
)


def audit_sources(
    transactions: DataFrame,
    customer_master: DataFrame,
    contacts: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return ``failed_rows`` and ``total_rows`` for each source table and check."""
    return union_all(
        [
            audit_transactions(transactions, customer_master, as_of),
            audit_customers(customer_master, as_of),
            audit_contacts(contacts, customer_master),
        ]
    )


def audit_transactions(
    transactions: DataFrame, customer_master: DataFrame, as_of: date
) -> DataFrame:
    """Count the transactions that fail each data quality check.

    Checks for null or duplicate IDs, null or future dates, null amounts, case or whitespace
    variants of the approved status, and unknown customers.
    """
    transaction_date = F.col("transaction_date")
    id_failures = transactions.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull("transaction_id")).alias("null_id"),
        (F.count("transaction_id") - F.count_distinct("transaction_id")).alias(
            "repeated_id"
        ),
    )
    row_failures = _count_failures(
        transactions,
        customer_master,
        null_date=transaction_date.isNull(),
        future_date=transaction_date > as_of,
        null_amount=F.isnull("transaction_amount"),
        near_status=is_case_or_space_variant("transaction_status", APPROVED),
    )
    return _unpivot_check_counts(CARD_TRANSACTIONS, id_failures, row_failures)


def audit_customers(customer_master: DataFrame, as_of: date) -> DataFrame:
    """Count invalid credit limits, invalid opening dates and malformed active statuses."""
    credit_limit = F.col("credit_limit")
    since_date = F.col("customer_since_date")
    row_failures = customer_master.agg(
        F.count("*").alias("total_rows"),
        F.count_if(credit_limit.isNull() | (credit_limit <= 0)).alias("bad_limit"),
        F.count_if(since_date.isNull() | (since_date > as_of)).alias("bad_since_date"),
        F.count_if(is_case_or_space_variant("status", ACTIVE)).alias("near_status"),
    )
    return _unpivot_check_counts(CUSTOMER_MASTER, row_failures)


def audit_contacts(contacts: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Count rows with null keys, invalid flags, unknown customers or conflicting campaign costs."""

    def is_valid_flag(column: str) -> Column:
        return F.col(column).isin(0, 1).eqNullSafe(True)

    row_failures = _count_failures(
        contacts,
        customer_master,
        null_key=F.greatest(*map(F.isnull, CAMPAIGN_KEYS)),
        bad_flag=~(is_valid_flag("response_flag") & is_valid_flag("conversion_flag")),
    )
    costs_differ = F.isnotnull("campaign_id") & (
        F.min("campaign_cost") < F.max("campaign_cost")
    )
    cost_failures = (
        contacts.groupBy("campaign_id")
        .agg(
            F.count("*").alias("rows"),
            F.when(costs_differ, F.count("*")).alias("mixed_rows"),
        )
        .agg(total("rows").alias("total_rows"), total("mixed_rows").alias("mixed_cost"))
    )
    return _unpivot_check_counts(MARKETING_CAMPAIGNS, row_failures, cost_failures)


def reconcile_spend(
    transactions: DataFrame, customer_master: DataFrame, period: Period
) -> DataFrame:
    """Aggregate raw transactions into a ``reported`` bucket and one bucket per exclusion reason."""
    transaction_date = F.col("transaction_date")
    row_reasons = {
        "not_approved": ~F.col("transaction_status").eqNullSafe(APPROVED),
        "no_date": transaction_date.isNull(),
        "before_window": transaction_date < period.first,
        "after_window": transaction_date > period.last,
        "no_customer": F.isnull("customer_id"),
    }
    customer_reasons = {
        "unknown_customer": F.isnull("is_active"),
        "inactive_customer": ~F.col("is_active"),
        "reported": F.col("is_active"),
    }
    accounts = customer_master.select(
        "customer_id", F.col("status").eqNullSafe(ACTIVE).alias("is_active")
    )
    join_key = F.when(F.isnull("bucket"), F.col("customer_id"))
    buckets = (
        transactions.withColumn("bucket", _first_matching_reason(row_reasons))
        .groupBy("bucket", join_key.alias("customer_id"))
        .agg(F.count("*").alias("rows"), F.sum("transaction_amount").alias("amount"))
        .join(accounts, "customer_id", "left")
        .groupBy(
            F.coalesce("bucket", _first_matching_reason(customer_reasons)).alias(
                "bucket"
            )
        )
        .agg(
            F.sum("rows").alias("row_count"),
            money_sum_or_zero("amount").alias("amount"),
        )
    )
    labels = [*row_reasons, *customer_reasons]
    return fill_missing_labels(buckets, "bucket", labels, ["row_count", "amount"])


def late_postings(transactions: DataFrame) -> DataFrame:
    """Measure how much each month's spend was restated by rows recorded after month end."""
    created_date = F.col("created_timestamp").cast("date")
    is_late = (created_date > F.last_day("transaction_date")).eqNullSafe(True)
    amount = F.col("transaction_amount")
    delay_days = F.datediff(created_date, "transaction_date")
    return (
        transactions.withColumn("late_customer", F.when(is_late, F.col("customer_id")))
        .groupBy(month_start("transaction_date").alias("transaction_month"))
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_late).alias("late_rows"),
            money_sum_or_zero(F.when(~is_late, amount)).alias("spend_at_close"),
            money_sum_or_zero(F.when(is_late, amount)).alias("late_spend"),
            money_sum_or_zero(amount).alias("restated_spend"),
            F.count_distinct("late_customer").alias("late_customers"),
            F.max(F.when(is_late, delay_days)).alias("max_delay_days"),
        )
        .withColumn("transaction_month", month_label("transaction_month"))
        .orderBy("transaction_month")
    )


def _first_matching_reason(reasons: dict[str, Column]) -> Column:
    return F.coalesce(*(F.when(condition, name) for name, condition in reasons.items()))


def _count_failures(
    facts: DataFrame, customer_master: DataFrame, **checks: Column
) -> DataFrame:
    """Return one row with ``total_rows``, ``unknown_customer`` and a failure count per check."""
    known_customers = customer_master.select("customer_id", F.lit(True).alias("known"))
    return (
        facts.groupBy("customer_id")
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(condition).alias(name) for name, condition in checks.items()),
        )
        .join(known_customers, "customer_id", "left")
        .agg(
            total("rows").alias("total_rows"),
            total(F.when(F.isnull("known"), F.col("rows"))).alias("unknown_customer"),
            *(total(name).alias(name) for name in checks),
        )
    )


def _unpivot_check_counts(table: Table, *check_counts: DataFrame) -> DataFrame:
    """Unpivot single-row DataFrames with one column per check into one row per check."""
    results = union_all(
        df.unpivot("total_rows", None, "check_name", "failed_rows")
        for df in check_counts
    )
    return results.select(
        F.lit(table.name).alias("table_name"), "check_name", "failed_rows", "total_rows"
    )
